"""Numeric column helpers with explicit null / NaN semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it instead of spreading it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def log_abs1p(c: Column | str) -> Column:
    """ln(1 + |x|): the sign is dropped; NULL / NaN give NULL."""
    return F.log1p(F.abs(nan_to_null(c)))


def log_total(total: Column | str) -> Column:
    """ln(1 + total), NULL when total is -1 or less."""
    x = _col(total)
    return F.when(x > -1, F.log1p(x))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_days(micros: Column | str) -> Column:
    """Whole 24-hour periods in a microsecond span, rounded down (exact integers)."""
    diff = _col(micros)
    day = F.lit(MICROS_PER_DAY)
    return ((diff - F.pmod(diff, day)) / day).cast("long")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from start to end, rounded down.

    Not a calendar-day difference: 26 hours across two midnights is 1.
    Negative when start is after end. Exact integer arithmetic on microseconds.
    """
    return floor_days(micros_between(start, end))


def int_stddev_samp(c: Column | str) -> Column:
    """Sample standard deviation of an integer column from exact integer sums.

    n * sum(x^2) - sum(x)^2 is formed exactly (decimal) and divided once, so
    equal multisets always give bit-identical results whatever the order in
    which partial aggregates merge; NULL with fewer than two values.
    """
    x = _col(c).cast("long")
    return int_spread(F.count(x), F.sum(x), F.sum(x * x))


def int_spread(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from the count, sum and sum of squares of integers."""
    whole = "decimal(38,0)"
    spread = n.cast(whole) * squares.cast(whole) - total.cast(whole) * total.cast(whole)
    return F.when(n >= 2, F.sqrt(spread.cast("double") / (n.cast("double") * (n - 1))))
