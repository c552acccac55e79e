"""Model-input preparation of the customer aggregate table.

Numeric columns (every numeric column but the key) are median-imputed and
standardised with the population deviation; text columns are imputed with
their most frequent value and dummy-encoded over their sorted categories with
the first dropped. Features are then kept when their sample variance clears a
threshold.

Fitting only collects statistics to the driver - a mean and deviation per
column, a size-checked vocabulary per text column, a variance per feature - and
applying them is a single projection. Results can be reported in long form
(CustomerId, feature, value), whose columns do not depend on the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskbeam.operators.medians import narrowed_medians
from riskbeam.operators.ordering import ordered_scan

KEY = "CustomerId"

# Features whose sample variance is at or below this are dropped.
VARIANCE_THRESHOLD = 0.02


def numeric_columns(df: DataFrame, key: str = KEY) -> list[str]:
    """Numeric columns other than the key (integer-coded categories included)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != key]


def text_columns(df: DataFrame, key: str = KEY) -> list[str]:
    """Text columns other than the key."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != key]


def _cells(features: dict[str, Column], name_col: str = "feature") -> Column:
    return F.array(
        *[F.struct(F.lit(name).alias(name_col), expr.cast("double").alias("value")) for name, expr in features.items()]
    )


def to_long(df: DataFrame, features: dict[str, Column], key: str = KEY, also: list[str] = ()) -> DataFrame:
    """(key, feature, value) rows from named feature expressions, with the columns ``also``."""
    if not features:
        raise ValueError("no features to report")
    return df.select(key, *also, F.inline(_cells(features)))


def _ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ---------------------------------------------------------------- medians


def exact_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, median) with the exact median of each column over all rows.

    Distinct values are counted per column, ranked with the distributed
    ordered scan, and the middle one (or the mean of the two middle ones) is
    picked; a column without values gets NULL.
    """
    spark = df.sparkSession
    values = df.select(F.inline(_cells({c: F.col(c) for c in columns}, "column")))
    counts = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    scanned = ordered_scan(counts, ["column"], ["value"], sum_cols=["cnt"])
    sizes = counts.groupBy("column").agg(F.sum("cnt").alias("n"))
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    picked = scanned.join(sizes, "column").groupBy("column").agg(
        F.max(F.when(_covers(lo), F.col("value"))).alias("_lo"),
        F.max(F.when(_covers(hi), F.col("value"))).alias("_hi"),
    )
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return names.join(picked, "column", "left").select(
        "column", ((F.col("_lo") + F.col("_hi")) / 2).alias("median")
    )


def _covers(position: Column) -> Column:
    """The distinct value whose run of equal values holds this 0-based position."""
    return (F.col("cnt_before") <= position) & (position < F.col("cnt_before") + F.col("cnt"))


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """(column, median) from mergeable quantile sketches (rank error ~ 1/accuracy)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns])
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("median")) for c in columns]))
    )


# ------------------------------------------------------------ standardise


@dataclass(frozen=True)
class Standardizer:
    """Population mean and deviation per numeric column, plus imputation medians."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    medians: tuple[float | None, ...] = ()

    def expressions(self, prefix: str = "num__") -> dict[str, Column]:
        out = {}
        for i, c in enumerate(self.columns):
            x = F.col(c).cast("double")
            if self.medians and self.medians[i] is not None:
                x = F.coalesce(x, F.lit(self.medians[i]))
            std = self.stds[i]
            expr = F.lit(0.0) if not std else (x - F.lit(self.means[i])) / F.lit(std)
            out[f"{prefix}{c}"] = expr
        return out


def fit_standardizer(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None) -> Standardizer:
    """One aggregation: mean and population deviation of every column, missing values filled first."""
    if not columns:
        return Standardizer((), (), ())
    filled = []
    for c in columns:
        x, median = F.col(c).cast("double"), (medians or {}).get(c)
        filled.append(x if median is None else F.coalesce(x, F.lit(median)))
    row = df.agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)],
    ).first()
    means = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(columns)))
    stds = tuple(float(row[f"s{i}"] or 0.0) for i in range(len(columns)))
    med = tuple((medians or {}).get(c) for c in columns) if medians else ()
    return Standardizer(tuple(columns), means, stds, med)


# ---------------------------------------------------------------- one-hot


def _dummy_of(x: Column):
    """Turns a (name, value) struct into the cell of the dummy that ``x`` equals the value."""
    return lambda k: F.struct(
        k["name"].alias("feature"), F.coalesce((x == k["value"]).cast("double"), F.lit(0.0)).alias("value")
    )


@dataclass(frozen=True)
class OneHot:
    """Sorted categories per text column; the first of each is dropped.

    ``rows`` counts the fitted rows of every category, missing values included
    in the one that fills them.
    """

    vocab: dict[str, tuple[str, ...]]
    fill: dict[str, str | None]
    rows: dict[str, tuple[int, ...]]

    def cells(self, keep: set[str] | None = None, prefix: str = "cat__") -> Column:
        """All dummies of a row as one array, from one array of names and values a column.

        Its plan has the same size for any number of categories.
        """
        parts = [F.array().cast("array<struct<feature: string, value: double>>")]
        for c, values in self.vocab.items():
            x = F.coalesce(F.col(c), F.lit(self.fill[c])) if self.fill.get(c) is not None else F.col(c)
            named = [(f"{prefix}{c}_{v}", v) for v in values[1:] if keep is None or f"{prefix}{c}_{v}" in keep]
            if named:
                known = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(v).alias("value")) for n, v in named))
                parts.append(F.transform(known, _dummy_of(x)))
        return F.concat(*parts)

    def variances(self, prefix: str = "cat__") -> dict[str, float | None]:
        """Sample variance of every dummy over the fitted rows, from the category counts."""
        out = {}
        for c, values in self.vocab.items():
            n = sum(self.rows[c])
            for v, k in list(zip(values, self.rows[c]))[1:]:
                out[f"{prefix}{c}_{v}"] = k * (n - k) / (n * (n - 1)) if n > 1 else None
        return out

    def expressions(self, prefix: str = "cat__") -> dict[str, Column]:
        out = {}
        for c, values in self.vocab.items():
            x = F.col(c)
            if self.fill.get(c) is not None:
                x = F.coalesce(x, F.lit(self.fill[c]))
            for v in values[1:]:
                out[f"{prefix}{c}_{v}"] = F.coalesce((x == F.lit(v)).cast("double"), F.lit(0.0))
        return out


def fit_one_hot(df: DataFrame, columns: list[str]) -> OneHot:
    """Distinct values of every text column with their counts, in one distributed job.

    Also fits the most-frequent-value imputation (ties to the smallest value).
    The categories are the feature names of the fitted preparation, and reach
    the driver as such.
    """
    if not columns:
        return OneHot({}, {}, {})
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    )
    counts: dict[str, dict[str | None, int]] = {c: {} for c in columns}
    for r in pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["column"]][r["value"]] = int(r["n"])
    vocab, fill, rows = {}, {}, {}
    for c, found in counts.items():
        missing = found.pop(None, 0)
        # Python orders text by code point, as Spark orders UTF-8 strings.
        vocab[c] = tuple(sorted(found))
        fill[c] = min(found, key=lambda v: (-found[v], v)) if found else None
        if found:
            found[fill[c]] += missing
        rows[c] = tuple(found[v] for v in vocab[c])
    return OneHot(vocab, fill, rows)


# -------------------------------------------------------- full preprocess


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preparation: standardised numeric columns and dummies."""

    standardizer: Standardizer
    one_hot: OneHot

    def expressions(self) -> dict[str, Column]:
        return {**self.standardizer.expressions(), **self.one_hot.expressions()}

    def feature_names(self) -> list[str]:
        return list(self.expressions().keys())

    def transform_long(self, df: DataFrame, key: str = KEY, also: list[str] = (), keep: list[str] | None = None) -> DataFrame:
        """(key, feature, value) of the features ``keep`` (default: all), with the columns ``also``."""
        names = None if keep is None else set(keep)
        numeric = {n: e for n, e in self.standardizer.expressions().items() if names is None or n in names}
        dummies = self.one_hot.cells(names)
        return df.select(key, *also, F.inline(F.concat(_cells(numeric), dummies) if numeric else dummies))

    def variances(self, df: DataFrame, threshold: float = VARIANCE_THRESHOLD) -> list[tuple[str, float | None, bool]]:
        """(feature, sample variance, kept) over the rows that the preparation was fitted on."""
        numeric = self.standardizer.expressions()
        found = {r["feature"]: r["variance"] for r in feature_variances(df, numeric).collect()} if numeric else {}
        found.update(self.one_hot.variances())
        return [(n, v, v is not None and v > threshold) for n, v in found.items()]

    def sql_stage(self, keep: list[str] | None = None) -> SQLTransformer:
        """The fitted preparation as a pipeline stage (saved with a model).

        Adds one column per kept feature to whatever table it transforms.
        """
        names = set(keep) if keep is not None else None
        parts = []
        s = self.standardizer
        for i, c in enumerate(s.columns):
            name = f"num__{c}"
            if names is not None and name not in names:
                continue
            x = f"CAST({_ident(c)} AS DOUBLE)"
            if s.medians and s.medians[i] is not None:
                x = f"coalesce({x}, {s.medians[i]!r})"
            expr = "0.0D" if not s.stds[i] else f"({x} - ({s.means[i]!r})) / ({s.stds[i]!r})"
            parts.append(f"{expr} AS {_ident(name)}")
        for c, values in self.one_hot.vocab.items():
            x = _ident(c)
            if self.one_hot.fill.get(c) is not None:
                x = f"coalesce({x}, {_text(self.one_hot.fill[c])})"
            for v in values[1:]:
                name = f"cat__{c}_{v}"
                if names is not None and name not in names:
                    continue
                parts.append(f"CASE WHEN {x} = {_text(v)} THEN 1.0D ELSE 0.0D END AS {_ident(name)}")
        return SQLTransformer(statement="SELECT *" + "".join(f", {p}" for p in parts) + " FROM __THIS__")

    def transform_wide(self, df: DataFrame, key: str = KEY, keep: list[str] | None = None) -> DataFrame:
        exprs = self.expressions()
        names = keep if keep is not None else list(exprs)
        return df.select(key, *[exprs[n].alias(n) for n in names])


def fit_preprocessor(df: DataFrame, key: str = KEY, impute_medians: bool = False) -> Preprocessor:
    """Fit standardisation of numeric columns and dummies of text columns.

    ``impute_medians`` fits exact medians that fill missing numbers before
    scaling, and leaves out columns without any number; the filled customer
    aggregate table has no NULLs, so it is off by default.
    """
    num = numeric_columns(df, key)
    medians = None
    if impute_medians:
        medians = {c: m for c, m in narrowed_medians(df, num).items() if m is not None}
        num = list(medians)
    return Preprocessor(fit_standardizer(df, num, medians), fit_one_hot(df, text_columns(df, key)))


def feature_variances(
    df: DataFrame, features: dict[str, Column], threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """(feature, variance, kept): sample variance of each feature expression.

    ``kept`` is variance strictly above ``threshold``; a single row has a NULL
    variance and is never kept.
    """
    names = list(features)
    row = df.agg(*[F.var_samp(e.cast("double")).alias(f"v{i}") for i, e in enumerate(features.values())])
    return row.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"v{i}").alias("variance")) for i, n in enumerate(names)])
        )
    ).withColumn("kept", F.coalesce(F.col("variance") > threshold, F.lit(False)))
