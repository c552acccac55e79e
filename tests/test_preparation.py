"""The preparation stage: in a pipeline, saved, and with very many categories."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression

from riskbeam.operators.preparation import CustomerPreparation


def test_pipeline_with_many_categories_survives_saving(spark, tmp_path):
    rows = [(i, float(i % 7), f"kind'{i % 1500}`\\", float(i % 1500 < 700)) for i in range(6000)]
    df = spark.createDataFrame(rows, "CustomerId bigint, spend double, kind string, is_high_risk double")
    stages = [CustomerPreparation(ignored=["is_high_risk"], threshold=0.0), LogisticRegression(labelCol="is_high_risk", maxIter=20)]
    model = Pipeline(stages=stages).fit(df)
    assert len(model.stages[0].feature_names()) == 1 + 1499
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    # A category that was never seen is no error.
    unseen = spark.createDataFrame([(1, 1.0, "new", 0.0), (2, None, None, 0.0)], df.schema)
    assert [r.features.numNonzeros() for r in loaded.stages[0].transform(unseen.limit(1)).collect()] == [1]
    scored = loaded.transform(df)
    assert scored.where("prediction = is_high_risk").count() > 5900
    first, again = (m.transform(df.limit(50)).select("CustomerId", "probability").collect() for m in (model, loaded))
    assert sorted(first) == sorted(again)


def test_learned_scaling_ignores_later_customers(spark):
    schema = "CustomerId bigint, spend double, kind string"
    past = spark.createDataFrame([(1, 1.0, "a"), (2, 3.0, "b"), (3, 5.0, None)], schema)
    model = CustomerPreparation(fillMedians=True).fit(past)
    now = spark.createDataFrame([(9, 3.0, "b"), (10, None, "z")], schema)
    found = {(r.CustomerId, r.feature): r.value for r in model.to_long(now).collect()}
    assert found == {(9, "num__spend"): 0.0, (9, "cat__kind_b"): 1.0, (10, "num__spend"): 0.0, (10, "cat__kind_b"): 0.0}
