"""Types inferred from all values of a CSV."""

from __future__ import annotations

import datetime as dt

from riskbeam.plans.customers import load_untyped_csv
from riskbeam.sources.inference import column_kinds, read_text_csv, with_types
from riskbeam.sources.tables import read_table

KINDS = {
    "null": [None, "", "NA", "NaN", "n/a"],
    "integer": ["0", "-7", "+12", "007", "9223372036854775807"],
    "decimal": ["1.5", "-.5", "2.", "1e9", "-INF", "infinity", "9223372036854775808"],
    "boolean": ["true", "FALSE"],
    "time": ["2025-09-01T10:15:00Z", "2025-09-01", "2025-09-01 10:15:00+03:00"],
    "text": ["abc", " 1", "1 ", "1\n", "2025-13-01", "1,5", "--1", "é", "٣", "0x1F", "1d"],
}


def test_kinds_of_single_values(spark):
    for kind, values in KINDS.items():
        df = spark.createDataFrame([(v,) for v in values], "x string")
        assert [(r.kind, r["values"]) for r in column_kinds(df).collect()] == [(kind, len(values))], kind


def test_one_value_in_the_way_is_shown(spark, tmp_path):
    lines = ["n,m,flag,at,none"] + [f"{i},{i}.5,true,2025-09-{1 + i % 30:02},NA" for i in range(999)] + ["abc,7,False,2025-09-01 01:02:03,"]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    table = read_text_csv(spark, str(tmp_path / "t.csv"))
    found = {(r.column, r.kind): (r["values"], r.example, r.type) for r in column_kinds(table).collect()}
    assert found["n", "text"] == (1, "abc", "string") and found["n", "integer"][0] == 999
    types = {column: kind for (column, _), (_, _, kind) in found.items()}
    assert types == {"n": "string", "m": "double", "flag": "boolean", "at": "timestamp_ntz", "none": "double"}
    last = with_types(table, types).where("n = 'abc'").first()
    assert tuple(last) == ("abc", 7.0, False, dt.datetime(2025, 9, 1, 1, 2, 3), None)


def test_exported_transactions_keep_their_types(spark, small_dir):
    kinds = load_untyped_csv(spark, small_dir)
    table = read_table(spark, small_dir, "transactions")
    rows = {r.column: r.n for r in kinds.groupBy("column").agg({"values": "sum"}).toDF("column", "n").collect()}
    assert rows == dict.fromkeys(table.columns, table.count())
    types = {r.column: r.type for r in kinds.collect()}
    wide = {"int": "bigint"}
    assert {c: types[c] for c in types if c != "TransactionStartTime"} == {c: wide.get(t, t) for c, t in table.dtypes if c != "TransactionStartTime"}
    assert types["TransactionStartTime"] == "string"  # some of its texts are no times


def test_cells_are_grouped_without_sorting_them(spark):
    df = spark.createDataFrame([("1", "Infinity"), ("a", None)], "x string, y string")
    kinds = column_kinds(df)
    plan = kinds._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "SortAggregate" not in plan
    assert {(r.column, r.kind, r.example) for r in kinds.collect()} == {("x", "integer", "1"), ("x", "text", "a"), ("y", "decimal", "Infinity"), ("y", "null", None)}
