"""Models of any size, malformed text, and tables stored as folders. All payloads are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskbeam.functions.timeparse import parse_event_time
from riskbeam.operators import metrics as M
from riskbeam.operators import preprocess as P
from riskbeam.operators import scoring as R
from riskbeam.operators import segments as S
from riskbeam.operators import woe as W
from riskbeam.plans import customers, features
from riskbeam.sources.sinks import overwrite_csv
from riskbeam.sources.tables import read_csv_table, read_table
from riskbeam.streaming import jobs
from tests.helpers import transactions


def test_many_categories(spark):
    df = spark.createDataFrame([(i, f"v{i % 1500:04d}") for i in range(3000)], "CustomerId long, t string")
    encoder = P.fit_one_hot(df, ["t"])
    cells = df.where("CustomerId < 3").select("CustomerId", F.inline(encoder.cells()))
    assert cells.count() == 3 * 1499
    assert {(r.CustomerId, r.feature) for r in cells.where("value = 1").collect()} == {(1, "cat__t_v0001"), (2, "cat__t_v0002")}
    exact = df.agg(F.var_samp((F.col("t") == "v0001").cast("double"))).first()[0]
    assert abs(encoder.variances()["cat__t_v0001"] - exact) < 1e-12


def test_many_woe_bins(spark):
    rows = spark.range(50_000).select(
        F.col("id").alias("CustomerId"), (F.col("id") % 25_000).cast("string").alias("t"), (F.col("id") % 3 == 0).cast("int").alias("is_high_risk")
    )
    woe, iv = W.fit_woe_tables(rows, W.WoeBinning({}, ("t",)))
    assert woe.count() == 25_000 and iv.count() == 1


def test_many_centres(spark):
    centers = spark.range(100).select(F.col("id").cast("int").alias("cluster"), *(F.col("id").cast("double").alias(c) for c in S.RFM))
    rfm = spark.range(100).select(F.col("id").alias("CustomerId"), *(F.col("id").cast("double").alias(c) for c in S.RFM))
    labeled = S.labeled_rfm(rfm, centers)
    assert labeled.where("cluster = CustomerId").count() == 100
    assert S.high_risk_cluster(centers).first()[0] == S.pick_high_risk(S.collect_centers(centers))
    assert "Join" not in S.proxy_labels(rfm, centers)._jdf.queryExecution().executedPlan().toString()


def test_payloads_with_trailing_text_and_repeated_members(spark):
    bodies = [
        '{"features":{"a":1}}',
        '{"features":{"a":1}} xyz',
        '{"features":{"a":1}}] [',
        '{"features":{"a":1}},{}',
        '{"features":{"a":9,"a":1}}\n',
        '{"features":{"a":"1\\n"}}',
    ]
    requests = spark.createDataFrame([(i, i, b) for i, b in enumerate(bodies)], "request_id long, CustomerId long, body string")
    card = R.Scorecard(1, 0.0, (("a", 0.0, 1.0, 2.0),))
    got = {r.request_id: r for r in R.score_payloads(requests, card).collect()}
    assert [got[i].error for i in range(6)] == [None, *["body is not valid JSON"] * 3, None, None]
    assert got[0].risk_probability == got[4].risk_probability == 0.8808 and got[5].risk_probability == 0.5


def test_event_time_ends_with_its_zone(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00+03:00",), ("2024-01-01 10:00:00+03:00\n",)], "t string")
    first, second = df.select(parse_event_time("t").alias("t")).collect()
    assert first.t.hour == 7 and second.t is None


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    texts = ['say "hi", ok', "two\nlines", " padded ", "back\\slash", "unknown", " n/a"]
    table = transactions(spark, [{"ProductId": t, "Amount": 0.1 * i} for i, t in enumerate(texts)])
    overwrite_csv(table, f"{tmp_path}/csv")
    loaded = read_csv_table(spark, f"{tmp_path}/csv", "transactions")
    assert sorted(map(str, loaded.collect())) == sorted(map(str, table.collect()))


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for name in ("score_requests", "model_weights", "transactions"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    scored = jobs.score_requests_stream(spark, str(tmp_path))
    n = read_table(spark, small_dir, "score_requests").count()
    assert scored.count() == n
    assert jobs.score_requests_stream(spark, str(tmp_path)).count() == n  # resumes without repeats
    assert jobs.rfm_stream(spark, str(tmp_path)).count() > 0


def test_csv_round_trip_and_drift(spark, small_dir):
    table = read_table(spark, small_dir, "transactions")
    assert customers.csv_transactions_roundtrip(spark, small_dir).count() == table.count()
    drift = {r.feature: r for r in features.feature_drift(spark, small_dir).collect()}
    names = {r.feature for r in features.preprocess_aggregates(spark, small_dir).select("feature").distinct().collect()}
    assert names <= set(drift) and drift["num__Amount_sum"].current_std > 0


def test_binned_auc_keeps_tiny_scores_apart(spark):
    rows = [(1, "logistic", i, int(i > 500), i * 1e-9) for i in range(1, 1001)]
    preds = spark.createDataFrame(rows, "run_id long, model_family string, CustomerId long, is_high_risk int, risk_probability double")
    assert abs(M.approx_roc_auc(preds).first()["roc_auc"] - 1.0) < 0.005
