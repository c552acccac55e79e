"""Column types of text tables, inferred from all values.

One aggregation counts each column's values by kind. A column takes the
narrowest type that fits every value, and the counts show which values stand in
the way of a narrower one: a thousand numbers with one ``abc`` among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.timeparse import parse_event_time
from riskbeam.sources.tables import CSV_NULL_TOKENS

NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_text_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """A headered CSV with every field as text.

    With ``line_breaks``, quoted fields may span lines; each file is then read
    by one task, while files are otherwise split.
    """
    return spark.read.option("header", True).option("multiLine", line_breaks).option("escape", '"').csv(path)


def value_kind(text: Column) -> Column:
    """The first of null, integer, decimal, boolean, time and text that fits a whole text."""
    word = F.lower(text)
    return (
        F.when(text.isNull() | text.isin(CSV_NULL_TOKENS), "null")
        .when(word.isin([sign + name for sign in ("", "+", "-") for name in ("inf", "infinity")]), "decimal")
        .when(word.isin("true", "false"), "boolean")
        # All other kinds begin like a number, so most texts need no pattern.
        .when(~F.substring(text, 1, 1).isin(*"+-.0123456789"), "text")
        .when(text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull(), "integer")
        .when(text.rlike(NUMBER), "decimal")
        .when(parse_event_time(text).isNotNull(), "time")
        .otherwise("text")
    )


def column_kinds(table: DataFrame) -> DataFrame:
    """(column, kind, values, example, type) for each kind found in each column of a text table.

    ``type`` is the whole column's; a column with only missing values counts as
    numbers. A table without rows has no kinds.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("text")) for c in table.columns))
    found = table.select(F.inline(cells)).withColumn("kind", value_kind(F.col("text"))).groupBy("column", "kind")
    # Spark would sort all cells to find the least text of each group. With a list
    # among the results, here an empty one, it keeps the few groups in a hash table.
    empty = F.collect_list(F.lit(None).cast("string"))
    found = found.agg(F.count("*").alias("values"), F.coalesce(F.min("text"), F.get(empty, F.lit(0))).alias("example"))
    kinds = F.array_remove(F.collect_set("kind").over(Window.partitionBy("column")), "null")

    def only(*names: str) -> Column:
        return F.size(F.array_except("kinds", F.array(*map(F.lit, names)))) == 0

    kind_type = (
        F.when(F.size("kinds") == 0, "double").when(only("integer"), "bigint").when(only("integer", "decimal"), "double")
        .when(only("boolean"), "boolean").when(only("time"), "timestamp_ntz").otherwise("string")
    )
    example = F.when(F.col("kind") != "null", F.col("example"))
    return found.withColumn("kinds", kinds).select("column", "kind", "values", example.alias("example"), kind_type.alias("type"))


def with_types(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """A text table with its columns cast to ``types``; null tokens become NULL."""

    def typed(name: str) -> Column:
        text = F.col(f"`{name}`")
        known = F.when(~text.isin(CSV_NULL_TOKENS), text)
        kind = types.get(name, "double")
        return (parse_event_time(known) if kind == "timestamp_ntz" else known.try_cast(kind)).alias(name)

    return table.select(*map(typed, table.columns))
