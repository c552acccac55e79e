"""Segments, preprocessing, WoE, evaluation metrics and scoring on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskbeam.operators import metrics as M
from riskbeam.operators import preprocess as P
from riskbeam.operators import scoring as R
from riskbeam.operators import segments as S
from riskbeam.operators import woe as W
from riskbeam.operators.kmeans import fit_rfm_kmeans


def _centers(spark, rows):
    return spark.createDataFrame(rows, "cluster int, recency double, frequency double, monetary double")


def test_high_risk_cluster_example_and_renumbering(spark):
    rows = [(0, 5.0, 50.0, 12.0), (1, 80.0, 4.0, 9.0), (2, 40.0, 2.0, 7.0)]
    assert S.high_risk_cluster(_centers(spark, rows)).first()["cluster"] == 1
    assert S.pick_high_risk([(c, (r, f, m)) for c, r, f, m in rows]) == 1
    renumbered = [(2, 5.0, 50.0, 12.0), (0, 80.0, 4.0, 9.0), (1, 40.0, 2.0, 7.0)]
    assert S.high_risk_cluster(_centers(spark, renumbered)).first()["cluster"] == 0


def _preds(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, 0.4)]
    return spark.createDataFrame(
        [(1, "logistic", i, y, p) for i, (y, p) in enumerate(rows)],
        "run_id long, model_family string, CustomerId long, is_high_risk int, risk_probability double",
    )


def test_classification_metrics_example(spark):
    row = M.classification_metrics(_preds(spark)).first()
    assert (row["rows"], row["accuracy"], row["precision"]) == (5, 0.6, 1.0)
    assert row["recall"] == pytest.approx(1 / 3)
    assert row["f1"] == pytest.approx(0.5)
    c = M.confusion_counts(_preds(spark)).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (1, 0, 2, 2)


def test_auc_and_roc_curve_example(spark):
    assert M.roc_auc(_preds(spark)).first()["roc_auc"] == pytest.approx(0.75)
    assert M.approx_roc_auc(_preds(spark)).first()["roc_auc"] == pytest.approx(0.75, abs=0.005)
    pts = sorted(M.roc_curve(_preds(spark)).collect(), key=lambda r: r["point"])
    assert [r["fpr"] for r in pts] == pytest.approx([0, 0, 0.5, 0.5, 1])
    assert [r["tpr"] for r in pts] == pytest.approx([0, 1 / 3, 2 / 3, 1, 1])
    assert pts[0]["threshold"] == float("inf")


def test_auc_is_null_for_one_class(spark):
    one = _preds(spark).withColumn("is_high_risk", F.lit(1))
    assert M.roc_auc(one).first()["roc_auc"] is None


def test_median_and_standardize_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "a double").withColumn(
        "CustomerId", F.monotonically_increasing_id()
    )
    med = P.exact_medians(df, ["a"]).first()["median"]
    assert med == 2.5
    scaler = P.fit_standardizer(df, ["a"], {"a": med})
    assert scaler.means[0] == pytest.approx(3.7)
    assert scaler.stds[0] == pytest.approx(3.218695, abs=1e-6)


def test_one_hot_unseen_value_gives_zeros(spark):
    fit = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "CustomerId long, t string")
    enc = P.fit_one_hot(fit, ["t"])
    apply = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "z")], "CustomerId long, t string")
    rows = sorted(apply.select("CustomerId", *[e.alias(n) for n, e in enc.expressions().items()]).collect())
    assert [tuple(r)[1:] for r in rows] == [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_variance_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.2)], "a double, b double")
    got = {r["feature"]: (r["variance"], r["kept"]) for r in P.feature_variances(
        df, {"a": F.col("a"), "b": F.col("b")}, threshold=0.5).collect()}
    assert got["a"] == (0.5, False)
    assert got["b"][1] is True
    single = P.feature_variances(df.limit(1), {"a": F.col("a")}).first()
    assert single["variance"] is None and single["kept"] is False


def test_woe_iv_is_never_negative(spark):
    rows = [(i, float(i % 17), "x" if i % 3 else "y", 1 if i % 5 == 0 else 0) for i in range(200)]
    labeled = spark.createDataFrame(rows, "CustomerId long, v double, t string, is_high_risk int")
    binning = W.fit_exact_binning(labeled, ["v"], ["t"])
    enc, woe, iv = W.fit_woe_encoder(labeled, binning)
    assert all(r["iv"] >= 0 for r in iv.collect())
    bins = {r["bin"] for r in woe.where("feature = 'v'").collect()}
    assert bins <= {str(b) for b in range(10)}


def test_woe_bins_follow_rank_rule(spark):
    values = [1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    labeled = spark.createDataFrame(
        [(i, v, i % 2) for i, v in enumerate(values)], "CustomerId long, v double, is_high_risk int"
    )
    binning = W.fit_exact_binning(labeled, ["v"], [])
    got = {r["v"]: r["b"] for r in labeled.select("v", binning.bin_expressions()["v"].alias("b")).collect()}
    n = len(values)
    for v in set(values):
        r = 1 + sum(1 for w in values if w < v)
        assert got[v] == str(min(9, (10 * (r - 1)) // n))


def test_kmeans_is_a_fixed_point(spark):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(300):
        centre = [(5, 40, 11), (60, 5, 8), (30, 15, 9)][i % 3]
        rows.append((i, int(centre[0] + rng.gauss(0, 4)), int(max(1, centre[1] + rng.gauss(0, 3))),
                     centre[2] + rng.gauss(0, 0.5)))
    rfm = spark.createDataFrame(rows, "CustomerId long, recency long, frequency long, monetary double")
    seg = fit_rfm_kmeans(rfm, starts=3)
    assignment = {r["CustomerId"]: r["cluster"] for r in seg.with_clusters(rfm).collect()}
    assert set(assignment.values()) == {0, 1, 2}
    scaled = {r[0]: seg.scaling.scale_point((r[1], r[2], r[3])) for r in rows}
    means = {}
    for c in range(3):
        pts = [scaled[i] for i, k in assignment.items() if k == c]
        means[c] = tuple(sum(p[j] for p in pts) / len(pts) for j in range(3))
    for i, p in scaled.items():
        d = {c: sum((p[j] - m[j]) ** 2 for j in range(3)) for c, m in means.items()}
        assert d[assignment[i]] <= min(d.values()) + 1e-9
    recency_by_cluster = [means[c][0] for c in range(3)]
    assert recency_by_cluster == sorted(recency_by_cluster)
    again = fit_rfm_kmeans(rfm.repartition(3), starts=3)
    assert [c for c, _ in again.centers_scaled] == [c for c, _ in seg.centers_scaled]
    for (_, p), (_, q) in zip(again.centers_scaled, seg.centers_scaled):
        assert p == pytest.approx(q, abs=1e-9)


def _card():
    return R.Scorecard(version=1, intercept=-1.0, terms=(("a", 0.0, 1.0, 2.0), ("b", 10.0, 5.0, -1.0)))


def test_payload_errors_come_back_as_rows(spark):
    # Made-up request bodies: broken JSON, non-object features, a missing and an extra feature.
    bodies = [
        '{"features": {"a": 1',
        '{"features": [1, 2]}',
        '{"features": {"a": 1}}',
        '{"features": {"a": 1, "b": 2, "c": 3}}',
        '{"features": {"a": "2", "b": null}, "meta": {"x": 1}}',
    ]
    req = spark.createDataFrame([(i, 7, b) for i, b in enumerate(bodies)], "request_id long, CustomerId long, body string")
    got = sorted(R.score_payloads(req, _card()).collect())
    assert all(r["error"] and r["risk_probability"] is None for r in got[:4])
    ok = got[4]
    assert ok["error"] is None
    import math

    z = -1.0 + 2.0 * 2 + -1.0 * (0 - 10.0) / 5.0
    p = 1 / (1 + math.exp(-z))
    assert ok["risk_probability"] == round(p, 4)
    assert ok["credit_score"] == math.floor(100 * p)


def test_scorecard_requires_a_version(spark):
    empty = spark.createDataFrame(
        [], "model_version long, term string, center double, scale double, weight double, created_at timestamp_ntz"
    )
    with pytest.raises(R.NoStoredModel):
        R.load_latest_scorecard(empty)


def test_preparation_stage_equals_expressions(spark):
    # Made-up customer rows; one category holds a quote and a backslash.
    rows = [(1, 10.0, "a"), (2, 20.0, "b's\\x"), (3, None, "c"), (4, 40.0, None)]
    df = spark.createDataFrame(rows, "CustomerId long, spend double, kind string")
    prep = P.fit_preprocessor(df)
    names = prep.feature_names()
    by_expr = sorted(prep.transform_wide(df).collect())
    by_stage = sorted(prep.sql_stage().transform(df).select("CustomerId", *names).collect())
    assert by_expr == by_stage
    kept = prep.sql_stage(keep=names[:1]).transform(df)
    assert names[0] in kept.columns and names[-1] not in kept.columns
