"""Column functions: event-time parsing, score bands, payload coercion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskbeam.functions.payload import coerce_feature_value
from riskbeam.functions.scoring import credit_score, risk_category, round_probability
from riskbeam.functions.timeparse import parse_event_time, time_parts
from riskbeam.operators.prepare import transaction_time_parts
from tests.helpers import transactions


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_event_time("t")).collect()]


def test_hour_of_a_plain_timestamp(spark):
    tx = transactions(spark, [{"TransactionStartTime": "2023-01-01 12:00:00"}])
    row = transaction_time_parts(tx).first()
    assert row["TransactionHour"] == 12


def test_offset_is_applied_to_utc(spark):
    tx = transactions(spark, [{"TransactionStartTime": "2025-10-02T01:30:00+03:00"}])
    row = transaction_time_parts(tx).first()
    assert (row["TransactionHour"], row["TransactionDay"], row["TransactionMonth"]) == (22, 1, 10)


def test_accepted_layouts(spark):
    got = _parse(
        spark,
        [
            "2025-09-01T00:04:21Z",
            "2025-09-01 00:47:58",
            "2025-09-01T03:34:42.500Z",
            "2025-09-01T08:03:01+03:00",
            "2025-09-01T08:03:01-01:30",
            "2025-09-01",
            "2025-09-01T10:03:00",
            "2025-09-01T10:03:00.1234567",
        ],
    )
    assert got == [
        dt.datetime(2025, 9, 1, 0, 4, 21),
        dt.datetime(2025, 9, 1, 0, 47, 58),
        dt.datetime(2025, 9, 1, 3, 34, 42, 500000),
        dt.datetime(2025, 9, 1, 5, 3, 1),
        dt.datetime(2025, 9, 1, 9, 33, 1),
        dt.datetime(2025, 9, 1),
        dt.datetime(2025, 9, 1, 10, 3),
        dt.datetime(2025, 9, 1, 10, 3, 0, 123456),
    ]


def test_junk_time_is_null_not_an_error(spark):
    got = _parse(
        spark,
        [None, "", "n/a", "unknown", "31/12/2025 10:15", "0000-00-00 00:00:00", "2025-13-01", "2025-02-30",
         "2025-09-01T24:00:00", "2025-09-01T10:60:00", " 2025-09-01", "2025-09-01T10:03", "2025-09-01X10:03:00"],
    )
    assert got == [None] * 13


def test_time_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-12-31T23:30:00Z",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        parts = time_parts(parse_event_time("t"))
        row = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row["TransactionHour"], row["TransactionDay"], row["TransactionYear"]) == (23, 31, 2025)


def test_score_bands_examples(spark):
    df = spark.createDataFrame([(p,) for p in [0.29, 0.5, 0.50004, 0.57, 1.0]], "p double")
    rows = df.select(credit_score("p"), risk_category("p"), round_probability("p")).collect()
    assert [(r[0], r[1]) for r in rows] == [(28, "Low"), (50, "Low"), (50, "High"), (56, "High"), (100, "High")]
    assert rows[2][2] == 0.5


def test_payload_value_coercion(spark):
    # Made-up payload values for the test.
    df = spark.createDataFrame(
        [('[1, "2.5", true, null, "abc", "NaN", false, "1e2", [1], {"a": 1}, 1e999, "inf"]',)], "body string"
    )
    elems = df.select(F.explode(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")).alias("v"))
    c = coerce_feature_value(F.col("v"))
    rows = elems.select(c["value"].alias("value"), c["problem"].alias("problem")).collect()
    values = [r["value"] for r in rows]
    assert values[:8] == [1.0, 2.5, 1.0, 0.0, 0.0, 0.0, 0.0, 100.0]
    assert values[8:11] == [None, None, None]
    assert [r["problem"] is not None for r in rows[8:11]] == [True, True, True]
    assert values[11] == 0.0


def test_probability_rounding_uses_the_stored_value(spark):
    values = [0.81695, 0.03125, 0.12345, 0.5, 0.99995, 0.56495, 1e-05, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(round_probability("p")).collect()]
    # Python's round works on the exact binary value, ties to even.
    assert got == [round(v, 4) for v in values]


def test_event_time_reads_its_text_a_few_times_only(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00+05:30",)], "event_text string")
    parsed = df.select(parse_event_time("event_text").alias("t"))
    assert parsed.first()["t"] == dt.datetime(2024, 1, 1, 4, 30)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("event_text") < 30
