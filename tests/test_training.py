"""Model fitting: the logistic scorecard reaches the unique optimum; grids and choice."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from riskbeam.operators import models as ML
from riskbeam.operators.logistic import fit_logistics, logistic_probabilities


def _newton_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimise c * sum(log-loss) + |w|^2 / 2 (intercept unpenalised) by Newton steps."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = c * xb.T @ (p - y) + penalty @ beta
        hess = c * (xb.T * (p * (1 - p))) @ xb + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


@pytest.mark.parametrize("c", [1.0, 0.1])
def test_logistic_weights_match_the_unique_minimiser(spark, c):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3)) * np.array([1.0, 2.0, 0.5])
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.5, -0.7, 2.0]))))).astype(float)
    rows = [(int(yi), *map(float, xi)) for yi, xi in zip(y, x)]
    df = spark.createDataFrame(rows, "is_high_risk int, a double, b double, d double")
    got = dict(ML.fit_logistic_weights(df, ["a", "b", "d"], c=c))
    want = _newton_logistic(x, y, c)
    assert got["(intercept)"] == pytest.approx(want[0], abs=1e-4)
    for name, w in zip(["a", "b", "d"], want[1:]):
        assert got[name] == pytest.approx(w, abs=1e-4)


def test_grid_and_best_choice():
    grid = ML.default_grid()
    assert [c.family for c in grid].count("logistic") == 3
    assert [c.family for c in grid].count("random_forest") == 4
    assert [c.family for c in grid].count("xgboost") == 4
    scored = [(grid[0], 0.9), (grid[1], 0.95), (grid[2], 0.95), (grid[3], 0.8)]
    best = ML.choose_best(scored)
    assert best["logistic"][0] == grid[1]
    assert best["random_forest"][0] == grid[3]
    assert grid[0].label == "C=0.1" and grid[3].label == "n_estimators=50, max_depth=5"


def test_saved_model_scores_like_the_fitted_one(spark, tmp_path):
    from pyspark.sql import functions as F

    from riskbeam.operators.sampling import stratified_split

    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] - x[:, 1] + rng.normal(scale=0.3, size=300) > 0).astype(int)
    rows = [(i, int(y[i]), float(x[i, 0]) * 10 + 3, float(x[i, 1])) for i in range(300)]
    df = spark.createDataFrame(rows, "CustomerId long, is_high_risk int, spend double, gap double")
    split = stratified_split(df.select("CustomerId", "is_high_risk"))
    named = df.select("CustomerId", "is_high_risk", F.col("spend").alias("x0"), F.col("gap").alias("x1"))
    data = ML.prepare_model_data(named, split, ["x0", "x1"])
    model, preds = ML.refit_and_predict(data, ML.default_grid()[1])
    pipeline = ML.scoring_pipeline(data, model, {"x0": "spend", "x1": "gap"})
    root = str(tmp_path / "models")
    assert ML.save_model(pipeline, root, "inputs") == 1
    loaded = ML.load_model(spark, root)
    test_rows = df.join(split.where("split = 'test'").select("CustomerId"), "CustomerId")
    again = {r["CustomerId"]: r["risk_probability"] for r in ML.score_with_model(loaded, test_rows).collect()}
    for r in preds.collect():
        assert again[r["CustomerId"]] == pytest.approx(r["risk_probability"], abs=1e-12)
    assert ML.saved_versions(spark, root) == [1]
    with pytest.raises(FileNotFoundError):
        ML.load_model(spark, str(tmp_path / "missing"))


def test_versions_appear_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    root = tmp_path / "models"
    for name in ("a", "b", "c"):
        (root / f".saving-{name}").mkdir(parents=True)
        (root / f".saving-{name}" / "model").write_text(name)
    assert ML.saved_versions(spark, str(root)) == []
    assert ML.publish_version(spark, str(root / ".saving-a"), str(root)) == 1
    # Another job takes the next number after this one has looked.
    seen = iter([[], [1]])
    with monkeypatch.context() as patch:
        patch.setattr(ML, "saved_versions", lambda *_: next(seen))
        assert ML.publish_version(spark, str(root / ".saving-b"), str(root)) == 2
    assert ML.saved_versions(spark, str(root)) == [1, 2]
    assert [(root / f"version={v}" / "model").read_text() for v in (1, 2)] == ["a", "b"]


def test_logistic_fits_in_shared_passes_match_separate_ones(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4)) * np.array([1.0, 3.0, 0.2, 1.0])
    y = (x @ np.array([2.0, -1.0, 4.0, 0.0]) + rng.normal(size=500) > 0.5).astype(int)
    fold = rng.integers(0, 3, 500)
    rows = [(int(a), int(k), Vectors.dense(v)) for a, k, v in zip(y, fold, x)]
    df = spark.createDataFrame(rows, ["is_high_risk", "fold", "features"])
    fits = [(c, k) for c in (0.1, 1.0, 10.0) for k in (0, 1, 2, None)]
    for (c, k), found in zip(fits, fit_logistics(df, "is_high_risk", fits)):
        used = fold != (-1 if k is None else k)
        assert found == pytest.approx(_newton_logistic(x[used], y[used], c), abs=1e-6)


def test_logistic_fit_of_separable_classes_ends(spark):
    df = spark.createDataFrame([(int(i > 5), 0, Vectors.dense([float(i) * 1e3, 1.0])) for i in range(12)], ["is_high_risk", "fold", "features"])
    weights = fit_logistics(df, "is_high_risk", [(10.0, None)])
    chances = [r[0][0] for r in df.select(logistic_probabilities(df, weights)).collect()]
    assert np.isfinite(weights).all() and [p > 0.5 for p in chances] == [i > 5 for i in range(12)]


def test_grid_search_laws_on_built_rows(spark):
    from riskbeam.operators.sampling import stratified_split

    rng = np.random.default_rng(9)
    x = rng.normal(size=(240, 2))
    y = (x[:, 0] + 0.5 * rng.normal(size=240) > 0).astype(int)
    df = spark.createDataFrame(
        [(i, int(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(240)],
        "CustomerId long, is_high_risk int, x0 double, x1 double",
    )
    data = ML.prepare_model_data(df, stratified_split(df.select("CustomerId", "is_high_risk")), ["x0", "x1"])
    grid = [c for c in ML.default_grid() if c.family == "logistic"] + ML.default_grid()[3:4]
    scored = ML.grid_search(data, grid)
    assert [c for c, _ in scored] == grid
    assert all(0.0 <= auc <= 1.0 for _, auc in scored)
    best = ML.choose_best(scored)
    assert set(best) == {"logistic", "random_forest"}
    assert ML.grid_search(data, grid) == scored
