"""Evaluation of held-out predictions, per (run, model family).

Rows without a label or a probability are skipped. A row is predicted high
risk when its probability is strictly above 0.5. Every metric is an
aggregation grouped by run and family; the exact ROC AUC and the ROC curve are
computed from distinct-score counts with the distributed ordered scan, so no
group is ever sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.scoring import HIGH_RISK_THRESHOLD, credit_score, risk_category, round_probability
from riskbeam.operators.ordering import ordered_scan

GROUP = ["run_id", "model_family"]
LABEL = "is_high_risk"
PROB = "risk_probability"

# Tie-break order of model families in a leaderboard (others follow by name).
FAMILY_ORDER = ["logistic", "random_forest", "xgboost"]

# Cells of each factor of two between a score and the nearer of 0 and 1.
AUC_CELLS = 1 << 10


def scored_rows(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return preds.where(F.col(LABEL).isNotNull() & F.col(PROB).isNotNull()).select(*group, LABEL, PROB)


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """tp, fp, tn, fn at the 0.5 threshold per group."""
    s = scored_rows(preds, group)
    pred = F.col(PROB) > HIGH_RISK_THRESHOLD
    y = F.col(LABEL) == 1
    return s.groupBy(*group).agg(
        F.count_if(y & pred).alias("tp"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(~y & ~pred).alias("tn"),
        F.count_if(y & ~pred).alias("fn"),
    )


def classification_metrics(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """rows, accuracy, precision, recall, f1 of the high-risk class per group."""
    c = confusion_counts(preds, group)
    rows = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *group,
        rows.cast("long").alias("rows"),
        _safe_div(F.col("tp") + F.col("tn"), rows).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


def _score_counts(s: DataFrame, group: list[str], score: Column) -> DataFrame:
    return s.groupBy(*group, score.alias("score")).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) != 1).alias("neg"),
    )


def _auc_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """Mann-Whitney AUC from per-score (pos, neg) counts; ties count one half."""
    scanned = ordered_scan(counts, group, ["score"], sum_cols=["neg"])
    return scanned.groupBy(*group).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).select(
        *group,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p").cast("double") * F.col("_n"))).alias("roc_auc"),
    )


def roc_auc(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Exact ROC AUC per group; NULL when a group lacks either class."""
    s = scored_rows(preds, group)
    return _auc_from_counts(_score_counts(s, group, F.col(PROB)), group)


def _score_cell(p: Column, cells: int) -> Column:
    """Order-preserving cell number whose width follows the distance to 0 or 1."""
    rest = F.least(p, 1 - p)
    octave = F.floor(F.log2(rest))
    cell = octave * cells + F.floor((rest / F.pow(F.lit(2.0), octave) - 1) * cells)
    cell = F.when(rest > 0, cell).otherwise(F.lit(-(1 << 40)))
    return F.when(p <= 0.5, cell).otherwise(-cell).cast("long")


def approx_roc_auc(preds: DataFrame, group: list[str] = GROUP, cells: int = AUC_CELLS) -> DataFrame:
    """ROC AUC from scores binned to cells that get finer towards 0 and 1.

    State is bounded per group whatever the number of rows; scores sharing a
    cell count as ties, and very small scores keep apart as well as others.
    """
    s = scored_rows(preds, group)
    return _auc_from_counts(_score_counts(s, group, _score_cell(F.col(PROB), cells)), group)


def roc_curve(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """ROC points thinned to corners, with (+inf, 0, 0) first, per group."""
    s = scored_rows(preds, group)
    counts = _score_counts(s, group, F.col(PROB)).withColumn("one", F.lit(1))
    scanned = ordered_scan(
        counts, group, ["score"], sum_cols=["pos", "neg", "one"], next_cols=["pos", "neg"], descending=True
    )
    is_first = F.col("one_before") == 0
    is_last = F.col("pos_next").isNull()
    corner = (F.col("pos_next") != F.col("pos")) | (F.col("neg_next") != F.col("neg"))
    kept = scanned.where(is_first | is_last | corner).select(
        *group,
        F.col("score").alias("threshold"),
        (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"),
        F.lit(1).alias("one"),
    )
    numbered = ordered_scan(kept, group, ["threshold"], sum_cols=["one"], descending=True)
    totals = s.groupBy(*group).agg(
        F.count_if(F.col(LABEL) == 1).alias("_p"), F.count_if(F.col(LABEL) != 1).alias("_n")
    )
    points = numbered.select(
        *group, (F.col("one_before") + 1).cast("int").alias("point"), "threshold", "tp", "fp"
    ).unionByName(
        totals.select(
            *group,
            F.lit(0).alias("point"),
            F.lit(float("inf")).alias("threshold"),
            F.lit(0).cast("long").alias("tp"),
            F.lit(0).cast("long").alias("fp"),
        )
    )
    return points.join(totals, on=group).select(
        *group,
        "point",
        "threshold",
        F.when(F.col("_n") > 0, F.col("fp") / F.col("_n")).alias("fpr"),
        F.when(F.col("_p") > 0, F.col("tp") / F.col("_p")).alias("tpr"),
    )


def family_rank_key(family: Column) -> Column:
    """Position of a family in FAMILY_ORDER (unknown families after)."""
    expr = F.lit(len(FAMILY_ORDER))
    for i, name in reversed(list(enumerate(FAMILY_ORDER))):
        expr = F.when(family == name, F.lit(i)).otherwise(expr)
    return expr


def model_leaderboard(preds: DataFrame) -> DataFrame:
    """Families of each run ranked by held-out ROC AUC; the winner is flagged."""
    auc = roc_auc(preds)
    w = Window.partitionBy("run_id").orderBy(
        F.col("roc_auc").desc_nulls_last(), family_rank_key(F.col("model_family")), F.col("model_family")
    )
    ranked = auc.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", (F.col("rank") == 1) & F.coalesce(F.col("roc_auc") > 0, F.lit(False)))


def run_metrics(preds: DataFrame) -> DataFrame:
    """The five held-out metrics per (run, family)."""
    m = classification_metrics(preds)
    return m.join(roc_auc(preds), on=GROUP, how="left").select(
        *GROUP, "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def risk_bands(preds: DataFrame) -> DataFrame:
    """Probability to rounded probability, 0-100 credit score and risk band."""
    p = F.col(PROB)
    return preds.select(
        "run_id",
        "model_family",
        "CustomerId",
        round_probability(p).alias("probability_4dp"),
        credit_score(p).alias("credit_score"),
        risk_category(p).alias("risk_category"),
    )
