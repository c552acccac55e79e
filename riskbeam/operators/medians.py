"""Exact medians by narrowing value brackets, without sorting the values.

Each pass counts a column's values per bracket and goes on with the bracket
that holds the middle one, until that bracket's values are known from its least
and greatest. A pass is one aggregation over all columns, and what reaches the
driver is one count per bracket, however many rows there are. Bracket edges are
spaced evenly over the doubles that exist between two values, so outliers of any
size cost no extra passes: eight are always enough.
"""

from __future__ import annotations

import struct

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRACKETS = 256


def _place(value: float) -> int:
    """A double's place in the order of all doubles."""
    (bits,) = struct.unpack("<q", struct.pack("<d", value + 0.0))
    return bits if bits >= 0 else -(bits & (2**63 - 1))


def _double(place: int) -> float:
    (value,) = struct.unpack("<d", struct.pack("<q", abs(place)))
    return value if place >= 0 else -value


def bracket_edges(low: float, high: float, brackets: int) -> list[float]:
    """Inner edges that cut the values from ``low`` to ``high`` into at most ``brackets`` parts."""
    first, last = _place(low), _place(high)
    parts = min(brackets, last - first + 1)
    return sorted({_double(first + (last - first + 1) * i // parts) for i in range(1, parts)})


def narrowed_medians(df: DataFrame, columns: list[str], brackets: int = BRACKETS) -> dict[str, float | None]:
    """Exact median of each numeric column: the mean of the two middle values for an even count.

    Missing and non-finite values don't count; a column without others has None.
    """
    if not columns:
        return {}
    values = df.select(*(F.when(F.abs(x) < float("inf"), x).alias(f"c{i}") for i, x in enumerate(F.col(f"`{c}`").cast("double") for c in columns)))
    ends = values.agg(*(f(f"c{i}").alias(f"{name}{i}") for i in range(len(columns)) for name, f in (("n", F.count), ("low", F.min), ("high", F.max)))).first()
    # What is left to find: (column, which middle value) -> (least, greatest, rank) of its bracket.
    todo = {(i, middle): (ends[f"low{i}"], ends[f"high{i}"], (ends[f"n{i}"] - 1 + middle) // 2) for i in range(len(columns)) if ends[f"n{i}"] for middle in (0, 1)}
    sizes = {(i, *todo[i, 0][:2]): ends[f"n{i}"] for i, middle in todo if not middle}
    found = {}
    while True:
        for key, (low, high, rank) in list(todo.items()):
            if low == high or rank in (0, sizes[key[0], low, high] - 1):
                found[key] = high if rank else low
                del todo[key]
        if not todo:
            break
        searched = sorted({(i, low, high) for (i, _), (low, high, _) in todo.items()})
        counted = _count_brackets(values, searched, brackets)
        for key, (low, high, rank) in todo.items():
            for least, greatest, n in counted[key[0], low, high]:
                if rank < n:
                    break
                rank -= n
            todo[key] = (least, greatest, rank)
            sizes[key[0], least, greatest] = n
    return {c: (found[i, 0] + found[i, 1]) / 2 if (i, 0) in found else None for i, c in enumerate(columns)}


def _count_brackets(values: DataFrame, searched: list[tuple[int, float, float]], brackets: int) -> dict[tuple, list[tuple[float, float, int]]]:
    """Least, greatest and number of the values in each part of the searched brackets, in order."""
    inside = values.select(*(F.when(F.col(f"c{i}").between(low, high), F.col(f"c{i}")).alias(f"v{s}") for s, (i, low, high) in enumerate(searched)))
    numbers = range(len(searched))
    splits = [[-float("inf"), *bracket_edges(low, high, brackets), float("inf")] for _, low, high in searched]
    cut = Bucketizer(inputCols=[f"v{s}" for s in numbers], outputCols=[f"b{s}" for s in numbers], splitsArray=splits, handleInvalid="keep")
    cells = F.array(*(F.struct(F.lit(s).alias("search"), F.col(f"b{s}").alias("part"), F.col(f"v{s}").alias("value")) for s in numbers))
    parts = cut.transform(inside).select(F.inline(cells)).where("value is not null").groupBy("search", "part")
    out = {s: [] for s in searched}
    for r in sorted(parts.agg(F.min("value").alias("least"), F.max("value").alias("greatest"), F.count("*").alias("n")).collect()):
        out[searched[r["search"]]].append((r["least"], r["greatest"], r["n"]))
    return out
