"""Forests and boosted trees: as good as MLlib's own, and the same however rows are spread."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskbeam.operators import models as ML
from riskbeam.operators import trees
from riskbeam.operators.trees import TreeClassifier


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(3000, 5)), 2)
    y = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(scale=0.5, size=3000) > 0.4).astype(float)
    made = [(i, float(b), i % 3, Vectors.dense(a)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(made, ["CustomerId", "is_high_risk", "fold", "features"]).cache()


def _chances(model, rows):
    scored = model.transform(rows).select("CustomerId", ML.positive_probability().alias("p"))
    return np.array([r["p"] for r in scored.orderBy("CustomerId").collect()])


def _fit(family, trees, depth, rows):
    return ML.make_classifier(ML.Candidate(family, (("n_estimators", trees), ("max_depth", depth))), 0).fit(rows)


def test_boosted_trees_equal_those_of_mllib(rows):
    theirs = GBTClassifier(labelCol="is_high_risk", maxIter=8, maxDepth=3, stepSize=0.3, seed=42).fit(rows)
    assert _chances(_fit("xgboost", 8, 3, rows), rows) == pytest.approx(_chances(theirs, rows), abs=1e-4)


def test_forest_is_as_good_as_that_of_mllib(rows):
    fit, held_out = rows.where("fold > 0"), rows.where("fold = 0")
    theirs = RandomForestClassifier(labelCol="is_high_risk", numTrees=30, maxDepth=6, featureSubsetStrategy="sqrt", seed=42).fit(fit)
    ours = _fit("random_forest", 30, 6, fit)
    assert ML.auc_of(ours.transform(held_out)) > ML.auc_of(theirs.transform(held_out)) - 0.01
    assert ours.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=0.05)


@pytest.mark.parametrize("family", ["random_forest", "xgboost"])
def test_trees_do_not_depend_on_partitions(rows, family):
    spread = rows.repartition(7, F.rand(1))
    assert (_chances(_fit(family, 4, 4, rows), rows) == _chances(_fit(family, 4, 4, spread), rows)).all()


def test_smaller_forests_are_parts_of_the_largest(rows):
    most = ML.make_classifier(ML.Candidate("random_forest", (("n_estimators", 6), ("max_depth", 5))), 0)
    part = most.fit_part(rows, 3, 2)
    assert (_chances(part, rows) == _chances(_fit("random_forest", 3, 2, rows), rows)).all()


@pytest.mark.parametrize("family", ["random_forest", "xgboost"])
def test_shared_search_judges_like_separate_fits(rows, family):
    data = ML.ModelData(rows.withColumn("split", F.lit("train")), list("abcde"), None, 3000)
    grid = [ML.Candidate(family, (("n_estimators", n), ("max_depth", d))) for n in (2, 3) for d in (2, 4)]
    together = dict(ML.grid_search(data, grid))
    assert together[grid[2]] == pytest.approx(ML.cross_validate(data, grid[2]), abs=0.005)


@pytest.mark.parametrize("family", ["random_forest", "xgboost"])
def test_search_grows_the_chosen_model_too(rows, family, monkeypatch):
    data = ML.ModelData(rows.withColumn("split", F.when(F.col("CustomerId") < 2500, "train").otherwise("test")), list("abcde"), None, 2500)
    grid = [ML.Candidate(family, (("n_estimators", n), ("max_depth", d))) for n in (2, 3) for d in (2, 4)]
    with monkeypatch.context() as patch:
        patch.setattr(TreeClassifier, "fit", lambda *_: pytest.fail("read all rows once more"))
        found = ML.train_families(data, grid)[1][family]
    alone = ML.make_classifier(found.best, data.n_train).fit(data.train)
    assert (_chances(found.model, rows) == _chances(alone, rows)).all()


def test_features_counted_together_have_their_own_sums():
    rng = np.random.default_rng(4)
    sizes = [32, 2, 1, 32, 7, 2, 20, 3]
    bins = np.stack([rng.integers(0, n, 999) for n in sizes]).astype(np.uint8)
    weights = rng.integers(0, 2, 999) * (rng.choice([-1.0, 1.0], 999) + trees.COUNT)
    tree = np.zeros(7, trees.NODE)
    tree["gain"][:3], tree["feature"][:3], tree["cut"][:3] = 1, [0, 3, 6], [15, 9, 4]
    nodes, bundles = np.array([3, 6]), trees._bundles(sizes)
    every = trees._all_sums(bins, trees._combinations(bins, bundles), bundles, weights, tree, 2, nodes)
    assert len(bundles) < len(sizes)
    assert (every == trees._chosen_sums(bins, weights, tree, 2, nodes, np.tile(np.arange(8), (2, 1)))).all()
