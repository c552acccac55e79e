"""How customers move between risk segments from month to month.

Transactions are grouped once, by customer and month. Running totals over a
customer's active months then give the state at the end of each, and a state
holds for all following months until the customer is active again. Labels are
given within every month, and neighbouring months of a customer are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.numeric import log_total, whole_days_between
from riskbeam.operators.segments import RFM, collect_centers, pick_high_risk
from riskbeam.session import materialize

KEY = "CustomerId"


def monthly_totals(prepared: DataFrame) -> DataFrame:
    """Totals of every customer up to the end of each month with activity.

    ``until`` is the customer's next such month, NULL for the last.
    """
    month = F.trunc(F.col("TransactionStartTime").cast("date"), "month").alias("month")
    timed = prepared.where(F.col(KEY).isNotNull() & F.col("TransactionStartTime").isNotNull())
    active = timed.groupBy(KEY, month).agg(
        F.max("TransactionStartTime").alias("last_time"), F.count("*").alias("rows"), F.coalesce(F.sum("Value"), F.lit(0.0)).alias("value")
    )
    months = Window.partitionBy(KEY).orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    return active.select(
        KEY, "month", "last_time", F.sum("rows").over(so_far).alias("frequency"), F.sum("value").over(so_far).alias("value_total"),
        F.lead("month").over(months).alias("until"),
    )


def monthly_rfm(totals: DataFrame) -> DataFrame:
    """RFM of every customer seen so far at the end of every month in which anyone was active."""
    # One row with one date for each calendar month.
    months = totals.agg(F.collect_set("month").alias("months"))
    held = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    carried = totals.crossJoin(F.broadcast(months)).select(KEY, "last_time", "frequency", "value_total", F.explode(held).alias("month"))
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    return carried.select(
        KEY, "month", whole_days_between("last_time", month_end).alias("recency"), "frequency", F.coalesce(log_total("value_total"), F.lit(0.0)).alias("monetary")
    )


def monthly_labels(rfm: DataFrame, centers: DataFrame) -> DataFrame:
    """``rfm`` with ``risk``: High for customers nearest to the disengaged centre among that month's customers."""
    points = collect_centers(centers)
    high_risk = pick_high_risk(points)
    spread = [F.stddev_pop(c).alias(f"{c}_spread") for c in RFM]
    # One row a calendar month.
    scales = rfm.groupBy("month").agg(*(F.avg(c).alias(f"{c}_mean") for c in RFM), *spread)

    def scaled(value: Column, name: str) -> Column:
        unit = F.when(F.col(f"{name}_spread") > 0, F.col(f"{name}_spread")).otherwise(1.0)
        return (value - F.col(f"{name}_mean")) / unit

    def distance(point: tuple[float, float, float]) -> Column:
        return F.sqrt(sum(((scaled(F.col(c), c) - scaled(F.lit(x), c)) ** 2 for c, x in zip(RFM, point)), F.lit(0.0)))

    nearest = F.array_min(F.array(*(F.struct(distance(p).alias("distance"), F.lit(cluster).alias("cluster")) for cluster, p in points)))
    risk = F.when(nearest["cluster"] == high_risk, "High").otherwise("Low")
    return rfm.join(F.broadcast(scales), "month").select(KEY, "month", risk.alias("risk"))


def risk_migration(prepared: DataFrame, centers: DataFrame) -> DataFrame:
    """Customers per month, previous label and label; ``New`` stands for customers not seen before."""
    labels = monthly_labels(monthly_rfm(materialize(monthly_totals(prepared))), centers)
    before = F.lag("risk").over(Window.partitionBy(KEY).orderBy("month"))
    moves = labels.withColumn("previous_risk", F.coalesce(before, F.lit("New")))
    return moves.groupBy("month", "previous_risk", "risk").agg(F.count("*").alias("customers"))
