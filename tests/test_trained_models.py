"""The training jobs on the smallest tables: what they return, save and score."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskbeam.operators import metrics as M
from riskbeam.operators import models as ML
from riskbeam.plans import scoring, training


def test_training_without_the_columns_behind_the_label(spark, small_dir):
    rows = training.train_without_label_columns(spark, small_dir).collect()
    assert [r.model_family for r in rows] == ["logistic", "random_forest", "xgboost"]
    assert [r.is_best for r in rows].count(True) == 1
    assert next(r for r in rows if r.is_best).cv_auc == max(r.cv_auc for r in rows)
    for r in rows:
        assert r.features == sorted(r.features) and r.features
        assert not any(c in name for name in r.features for c in ("recency", "frequency", "monetary", "Amount_count", "CustomerId", "is_high_risk"))
    assert max(r.roc_auc for r in rows) >= 0.8


def test_saved_model_scores_all_customers(spark, small_dir, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(scoring, "prepared_transactions", lambda *_: pytest.fail("aggregated the transactions once more after training"))
        first = scoring.score_with_saved_model(spark, small_dir).collect()  # the next run replaces the table
    scores = scoring.score_with_saved_model(spark, small_dir)
    assert sorted(first) == sorted(scores.collect())
    assert all(0 <= r.risk_probability <= 1 for r in first)
    labels = training.build_labeled_features(spark, small_dir).where("is_high_risk is not null")
    judged = scores.join(labels.select("CustomerId", "is_high_risk"), "CustomerId").withColumn("run", F.lit(1))
    assert M.roc_auc(judged, ["run"]).first()["roc_auc"] >= 0.9


def test_boosted_candidates_share_one_fit(spark):
    rows = [(i, float(i % 7 in (1, 4)), "train", i % 3, Vectors.dense(i % 7, i % 5)) for i in range(300)]
    schema = ["CustomerId", "is_high_risk", "split", "fold", "features"]
    data = ML.ModelData(spark.createDataFrame(rows, schema), ["a", "b"], None, len(rows))
    few, many = (ML.Candidate("xgboost", (("n_estimators", n), ("max_depth", 2))) for n in (1, 4))
    whole = ML.make_classifier(many, len(rows)).fit(data.train)
    part, alone = ML.first_rounds(whole, 1), ML.make_classifier(few, len(rows)).fit(data.train)
    assert part.toDebugString.split("\n")[1:] == alone.toDebugString.split("\n")[1:]
    assert ML.fold_aucs(data, [few, many], 0) == [ML.fold_auc(data, few, 0), ML.fold_auc(data, many, 0)]
