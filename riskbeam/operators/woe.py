"""Weight of evidence (WoE) and information value (IV) against the proxy label.

Binning (bad = label 1, good = label 0):

* a numeric feature over n customers puts a value with lowest rank r
  (1 = smallest, ties share the rank) in bin min(9, floor(10 (r - 1) / n));
* every text value is its own bin.

For numeric features the bin of a value v equals the number of k in 1..9
with v > s[ceil(k n / 10) - 1] (s sorted ascending, 0-based), so only nine
exact order statistics per feature are needed. They come from the distributed
ordered scan over distinct values; customers are then binned with literal
comparisons, a narrow projection with no join. The approximate variant takes
the nine edges from quantile sketches instead.

woe = ln(((good + 0.5) / sum(good + 0.5)) / ((bad + 0.5) / sum(bad + 0.5)))
over the feature's bins; iv = sum((gs - bs) * woe).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.operators.ordering import ordered_scan
from riskbeam.session import materialize

KEY = "CustomerId"
LABEL = "is_high_risk"
BINS = 10
IV_THRESHOLD = 0.02
SMOOTHING = 0.5


@dataclass(frozen=True)
class WoeBinning:
    """Nine ascending edges per numeric feature, plus the text features."""

    edges: dict[str, tuple[float | None, ...]]
    text_features: tuple[str, ...]

    def bin_expressions(self) -> dict[str, Column]:
        out: dict[str, Column] = {}
        for feature, edges in self.edges.items():
            x = F.col(feature).cast("double")
            count = F.lit(0)
            for e in edges:
                if e is not None:
                    count = count + F.when(x > F.lit(e), F.lit(1)).otherwise(F.lit(0))
            out[feature] = F.when(x.isNotNull(), count.cast("string"))
        for feature in self.text_features:
            out[feature] = F.col(feature)
        return out


def _edge_positions(n: int) -> list[int]:
    """0-based sorted positions whose values are the nine bin edges."""
    return [math.ceil(k * n / BINS) - 1 for k in range(1, BINS)]


def fit_exact_binning(labeled: DataFrame, numeric: list[str], text: list[str]) -> WoeBinning:
    """Exact decile edges of every numeric feature (distributed ranks)."""
    if not numeric:
        return WoeBinning({}, tuple(text))
    cells = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric]
    )
    values = labeled.select(F.inline(cells)).where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    sizes = {r["feature"]: int(r["n"]) for r in counts.groupBy("feature").agg(F.sum("cnt").alias("n")).collect()}
    scanned = ordered_scan(counts, ["feature"], ["value"], sum_cols=["cnt"])
    wanted = [(f, p) for f, n in sizes.items() for p in sorted(set(_edge_positions(n)))]
    spark = labeled.sparkSession
    positions = spark.createDataFrame(wanted, "feature string, pos long")
    hits = (
        scanned.join(F.broadcast(positions), "feature")
        .where((F.col("cnt_before") <= F.col("pos")) & (F.col("pos") < F.col("cnt_before") + F.col("cnt")))
        .select("feature", "pos", "value")
        .collect()
    )
    at = {(r["feature"], int(r["pos"])): float(r["value"]) for r in hits}
    edges = {
        f: tuple(at.get((f, p)) for p in _edge_positions(sizes[f])) if f in sizes else tuple()
        for f in numeric
    }
    return WoeBinning(edges, tuple(text))


def fit_approx_binning(labeled: DataFrame, numeric: list[str], text: list[str], accuracy: int = 10_000) -> WoeBinning:
    """Decile edges from mergeable quantile sketches (one aggregation)."""
    probs = [k / BINS for k in range(1, BINS)]
    row = labeled.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"e{i}") for i, c in enumerate(numeric)]
    ).first()
    edges = {c: tuple(row[f"e{i}"] or ()) for i, c in enumerate(numeric)}
    return WoeBinning(edges, tuple(text))


def binned_long(labeled: DataFrame, binning: WoeBinning, key: str = KEY, label: str = LABEL) -> DataFrame:
    """(key, label, feature, bin) for every customer and feature."""
    exprs = binning.bin_expressions()
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), e.alias("bin")) for f, e in exprs.items()])
    return labeled.select(key, label, F.inline(cells))


def woe_table(binned: DataFrame, label: str = LABEL) -> DataFrame:
    """(feature, bin, good, bad, woe) for every non-empty bin.

    The counting is a partial + final aggregation over (feature, bin); the
    per-feature sums run over the bin table, which is bounded by the bins.
    """
    counts = binned.where(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count_if(F.col(label) == 0).alias("good"),
        F.count_if(F.col(label) == 1).alias("bad"),
    )
    per_feature = Window.partitionBy("feature")
    g = F.col("good") + SMOOTHING
    b = F.col("bad") + SMOOTHING
    return counts.select(
        "feature",
        "bin",
        "good",
        "bad",
        F.ln((g / F.sum(g).over(per_feature)) / (b / F.sum(b).over(per_feature))).alias("woe"),
    )


def information_value(woe: DataFrame, threshold: float = IV_THRESHOLD) -> DataFrame:
    """(feature, iv, kept) from a WoE table."""
    per_feature = Window.partitionBy("feature")
    g = F.col("good") + SMOOTHING
    b = F.col("bad") + SMOOTHING
    shares = woe.select(
        "feature",
        "woe",
        (g / F.sum(g).over(per_feature)).alias("gs"),
        (b / F.sum(b).over(per_feature)).alias("bs"),
    )
    return shares.groupBy("feature").agg(F.sum((F.col("gs") - F.col("bs")) * F.col("woe")).alias("iv")).withColumn(
        "kept", F.col("iv") > threshold
    )


@dataclass(frozen=True)
class WoeEncoder:
    """Fitted WoE lookup for the features that information value keeps."""

    binning: WoeBinning
    woe: dict[str, dict[str, float]]

    @property
    def features(self) -> list[str]:
        return sorted(self.woe)

    def expressions(self) -> dict[str, Column]:
        bins = self.binning.bin_expressions()
        out = {}
        for f in self.features:
            lookup = F.create_map(*[x for k, v in sorted(self.woe[f].items()) for x in (F.lit(k), F.lit(v))])
            out[f] = F.element_at(lookup, bins[f])
        return out


def fit_woe_tables(labeled: DataFrame, binning: WoeBinning, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """The WoE table and the information value of each feature."""
    woe = materialize(woe_table(binned_long(labeled, binning, label=label), label))
    return woe, information_value(woe)


def woe_values(labeled: DataFrame, binning: WoeBinning, woe: DataFrame, iv: DataFrame, key: str = KEY) -> DataFrame:
    """(key, feature, woe) of the features that information value keeps, by a join on the bin."""
    kept = woe.join(iv.where("kept").select("feature"), "feature").select("feature", "bin", "woe")
    return binned_long(labeled, binning, key).join(kept, ["feature", "bin"]).select(key, "feature", "woe")


def fit_woe_encoder(labeled: DataFrame, binning: WoeBinning, label: str = LABEL) -> tuple[WoeEncoder, DataFrame, DataFrame]:
    """Fit bins, WoE and IV; return the encoder with the WoE and IV tables.

    The encoder is part of a model: it holds one number for each bin of the kept features.
    """
    woe, iv = fit_woe_tables(labeled, binning, label)
    lookup: dict[str, dict[str, float]] = {}
    for r in woe.join(iv.where("kept").select("feature"), "feature").collect():
        lookup.setdefault(r["feature"], {})[r["bin"]] = float(r["woe"])
    return WoeEncoder(binning, lookup), woe, iv
