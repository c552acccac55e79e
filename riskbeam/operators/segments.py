"""RFM segmentation and the proxy high-risk label.

Customers are placed in RFM space standardised by the mean and population
standard deviation over the customers being segmented (a zero deviation
counts as 1). Centres are the model: one row a segment, held as one array
literal, so assigning customers is a narrow projection with no join and no
shuffle.

The disengaged (high-risk) segment is the centre ranked best on high recency
and, separately, on low frequency + monetary value.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RFM = ["recency", "frequency", "monetary"]


@dataclass(frozen=True)
class RfmScaling:
    """Mean and population deviation of recency, frequency and monetary."""

    mean: tuple[float, float, float]
    scale: tuple[float, float, float]

    def scaled(self, col: str) -> Column:
        i = RFM.index(col)
        return (F.col(col).cast("double") - F.lit(self.mean[i])) / F.lit(self.scale[i])

    def scale_point(self, point: tuple[float, float, float]) -> tuple[float, float, float]:
        return tuple((point[i] - self.mean[i]) / self.scale[i] for i in range(3))

    def unscale_point(self, point: tuple[float, float, float]) -> tuple[float, float, float]:
        return tuple(point[i] * self.scale[i] + self.mean[i] for i in range(3))


def segmentable(rfm: DataFrame) -> DataFrame:
    """Customers that take part in segmentation (a valid latest time)."""
    return rfm.where(F.col("recency").isNotNull())


def fit_scaling(rfm: DataFrame) -> RfmScaling:
    """One aggregation over segmentable customers, collected as six numbers."""
    row = segmentable(rfm).agg(
        *[F.avg(c).alias(f"m_{c}") for c in RFM], *[F.stddev_pop(c).alias(f"s_{c}") for c in RFM]
    ).first()
    mean = tuple(float(row[f"m_{c}"] or 0.0) for c in RFM)
    scale = tuple(float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in RFM)
    return RfmScaling(mean=mean, scale=scale)


def collect_centers(centers: DataFrame) -> list[tuple[int, tuple[float, float, float]]]:
    """(cluster, (recency, frequency, monetary)) of every centre: the model, not customer data."""
    rows = centers.select("cluster", *RFM).collect()
    return sorted((int(r["cluster"]), (float(r["recency"]), float(r["frequency"]), float(r["monetary"]))) for r in rows)


def nearest_center(scaled: list[Column], centers_scaled: list[tuple[int, tuple[float, float, float]]]) -> Column:
    """struct(distance, cluster) of the nearest centre; ties to the lower id.

    A missing coordinate sits at the mean (0 in scaled units).
    """
    coords = [F.coalesce(c, F.lit(0.0)) for c in scaled]
    points = F.array(*(
        F.struct(F.lit(cid).cast("int").alias("cluster"), *(F.lit(float(x)).alias(f"x{i}") for i, x in enumerate(point)))
        for cid, point in centers_scaled
    ))

    def candidate(point: Column) -> Column:
        square = sum(((coords[i] - point[f"x{i}"]) ** 2 for i in range(3)), F.lit(0.0))
        return F.struct(F.sqrt(square).alias("distance"), point["cluster"].alias("cluster"))

    return F.array_min(F.transform(points, candidate))


def with_clusters(
    rfm: DataFrame,
    centers: list[tuple[int, tuple[float, float, float]]],
    scaling: RfmScaling,
    centers_in_rfm_units: bool = True,
) -> DataFrame:
    """``rfm`` with ``cluster`` and ``distance``, NULL for customers that take no part."""
    pts = [(cid, scaling.scale_point(p) if centers_in_rfm_units else p) for cid, p in centers]
    nearest = F.when(F.col("recency").isNotNull(), nearest_center([scaling.scaled(c) for c in RFM], pts))
    return rfm.withColumn("_nearest", nearest).select(
        *rfm.columns, F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.distance").alias("distance")
    )


def assigned(clustered: DataFrame) -> DataFrame:
    """CustomerId, cluster, distance for every segmentable customer."""
    return segmentable(clustered).select("CustomerId", "cluster", "distance")


def high_risk_cluster(centers: DataFrame) -> DataFrame:
    """One row: the disengaged cluster of a centre table.

    Rank by recency descending and by frequency + monetary ascending (equal
    values share the lower rank); lowest rank sum wins, then higher recency,
    then lower id.
    """
    volume = (F.col("frequency") + F.col("monetary")).alias("volume")
    table = centers.agg(F.collect_list(F.struct(F.col("cluster").cast("int").alias("cluster"), "recency", volume)).alias("all"))

    def rated(c: Column) -> Column:
        ahead = F.filter("all", lambda d: d["recency"] > c["recency"])
        below = F.filter("all", lambda d: d["volume"] < c["volume"])
        return F.struct((F.size(ahead) + F.size(below)).alias("ranks"), (-c["recency"]).alias("recency"), c["cluster"].alias("cluster"))

    return table.select(F.array_min(F.transform("all", rated))["cluster"].alias("cluster")).where("cluster is not null")


def pick_high_risk(centers: list[tuple[int, tuple[float, float, float]]]) -> int:
    """The disengaged cluster id of a collected centre list."""
    def rank(values: list[float], descending: bool) -> list[int]:
        return [1 + sum(1 for w in values if (w > v if descending else w < v)) for v in values]

    rec = [p[0] for _, p in centers]
    fm = [p[1] + p[2] for _, p in centers]
    r1, r2 = rank(rec, True), rank(fm, False)
    best = min(range(len(centers)), key=lambda i: (r1[i] + r2[i], -rec[i], centers[i][0]))
    return centers[best][0]


def label_customers(clustered: DataFrame, high_risk: int) -> DataFrame:
    """``clustered`` with ``is_high_risk``; customers without a cluster have no label."""
    return clustered.withColumn("is_high_risk", (F.col("cluster") == high_risk).cast("int"))


def labeled_rfm(rfm: DataFrame, centers: DataFrame) -> DataFrame:
    """``rfm`` with cluster, distance and proxy label from given centres in RFM units."""
    pts = collect_centers(centers)
    return label_customers(with_clusters(rfm, pts, fit_scaling(rfm)), pick_high_risk(pts))


def proxy_labels(rfm: DataFrame, centers: DataFrame) -> DataFrame:
    """CustomerId, cluster, is_high_risk of every customer."""
    return labeled_rfm(rfm, centers).select("CustomerId", "cluster", "is_high_risk")


def cluster_profile(clustered: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre: customers assigned and their mean RFM (NULL when none)."""
    members = segmentable(clustered).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in RFM]
    )
    return centers.select(F.col("cluster").cast("int").alias("cluster")).join(members, "cluster", "left").select(
        "cluster", F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"), *RFM
    )


def label_summary(labels: DataFrame) -> DataFrame:
    """high_risk, total and rate over labeled customers."""
    return labels.where(F.col("is_high_risk").isNotNull()).agg(
        F.count_if(F.col("is_high_risk") == 1).alias("high_risk"),
        F.count(F.lit(1)).alias("total"),
    ).select(
        "high_risk",
        "total",
        F.when(F.col("total") > 0, F.col("high_risk") / F.col("total")).alias("rate"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Share of labeled customers per label value, most frequent first."""
    labeled = labels.where(F.col("is_high_risk").isNotNull())
    counts = labeled.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("customers"))
    total = labeled.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "is_high_risk", "customers", (F.col("customers") / total).alias("share")
    ).orderBy(F.desc("share"), F.asc("is_high_risk"))


def rfm_by_risk(labeled: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary per label value."""
    return (
        labeled.where(F.col("is_high_risk").isNotNull())
        .groupBy("is_high_risk")
        .agg(*[F.avg(c).alias(c) for c in RFM])
    )
