"""Calibrated probabilities on built rows."""

from __future__ import annotations

import random

from riskbeam.operators.calibration import calibrate

SCHEMA = "run_id long, model_family string, is_high_risk int, risk_probability double"


def fitted(rows):
    """Best rising fit of (score, label) pairs, by its definition as highest of lowest rates."""
    scores = sorted({p for p, _ in rows})
    rate = lambda a, b: (lambda ys: sum(ys) / len(ys))([y for p, y in rows if a <= p <= b])
    return {p: max(min(rate(a, b) for b in scores if b >= p) for a in scores if a <= p) for p in scores}


def test_small_example_and_rows_that_do_not_count(spark):
    rows = [(1, "a", y, p) for p, y in [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]]
    rows += [(1, "a", None, 0.5), (1, "a", 2, 0.5), (1, "a", 1, float("nan")), (None, None, 1, 0.7), (None, None, 0, 0.8)]
    got = {(r.run_id, r.risk_probability): r.calibrated for r in calibrate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0.1): 0, (1, 0.2): 0.5, (1, 0.3): 0.5, (1, 0.4): 1, (None, 0.7): 0.5, (None, 0.8): 0.5}
    assert calibrate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stretches_pooled_apart_give_the_whole_fit(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(60) / 60, int(rng.random() < 0.4)) for _ in range(200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = calibrate(spark.createDataFrame([(1, "a", y, p) for p, y in pairs], SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.risk_probability: r.calibrated for r in got} == fitted(pairs)
    assert sum(r.customers for r in got) == len(pairs) and sum(r.high_risk for r in got) == sum(y for _, y in pairs)
