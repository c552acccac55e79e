"""Probability to credit score and risk band. Higher scores mean riskier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities strictly above this are the 'High' band; exactly 0.5 is 'Low'.
HIGH_RISK_THRESHOLD = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def logistic(z: Column | str) -> Column:
    """1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def credit_score(p: Column | str) -> Column:
    """floor(100 * p) as int, on the unrounded double (0.29 gives 28)."""
    return F.floor(F.lit(100.0) * _col(p)).cast("int")


def risk_category(p: Column | str) -> Column:
    """'High' when p > 0.5, else 'Low'; NULL probability gives NULL."""
    x = _col(p)
    return F.when(x > HIGH_RISK_THRESHOLD, F.lit("High")).when(x.isNotNull(), F.lit("Low"))


# Veltkamp splitting constant (2^27 + 1) for an error-free double product.
_SPLIT = 134217729.0


def round_probability(p: Column | str, places: int = 4) -> Column:
    """Half-even rounding of the double's exact value, for display.

    The scaled value p * 10^places is formed with its exact rounding error
    (Dekker's product, plain double arithmetic). When the rounded product sits
    exactly on .5, the error's sign says which side the true value lies on, so
    a stored value just above or below a printed ...5 rounds the right way and
    only exact ties go to the even neighbour. Bands use the unrounded value.
    """
    x = _col(p)
    scale = F.lit(float(10**places))
    y = x * scale
    c = x * F.lit(_SPLIT)
    x_hi = c - (c - x)
    x_lo = x - x_hi
    err = (x_hi * scale - y) + x_lo * scale
    low = F.floor(y)
    tie = (y - low) == F.lit(0.5)
    k = F.when(tie & (err > 0), low + 1).when(tie & (err < 0), low).otherwise(F.rint(y))
    return k / scale


def round_probability_sql(expr: str, places: int = 4) -> str:
    """The same exact half-even rounding written as SQL over ``expr``."""
    s = f"CAST({float(10**places)!r} AS DOUBLE)"
    y = f"(({expr}) * {s})"
    c = f"(({expr}) * CAST({_SPLIT!r} AS DOUBLE))"
    x_hi = f"({c} - ({c} - ({expr})))"
    err = f"(({x_hi} * {s} - {y}) + ((({expr}) - {x_hi}) * {s}))"
    return (
        f"(CASE WHEN {y} - floor({y}) = CAST(0.5 AS DOUBLE) AND {err} > 0 THEN floor({y}) + 1 "
        f"WHEN {y} - floor({y}) = CAST(0.5 AS DOUBLE) AND {err} < 0 THEN floor({y}) "
        f"ELSE round_even({y}, 0) END / {s})"
    )
