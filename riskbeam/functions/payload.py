"""Scoring-request payloads: JSON text to a map of feature values.

A payload is ``{"features": {name: value, ...}, ...}``; other members are
ignored. Values are coerced to doubles with these rules:

* JSON numbers as given; ``true`` 1 and ``false`` 0;
* strings holding a decimal or exponent number are parsed;
* ``null``, ``"NaN"`` and any other string give 0;
* infinite values, arrays and objects are problems (no value).

Parsing uses Spark's VARIANT type, so JSON numbers, strings and booleans stay
distinguishable (``"true"`` the string is 0, ``true`` the boolean is 1).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text that counts as a number inside a JSON string: optional sign, digits with
# an optional decimal point (or a leading point), optional exponent.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

PAYLOAD_FEATURES_TYPE = "map<string,variant>"


# Closes the array that a body is parsed in; see ``payload_document``.
END_MARK = "end of body"


def payload_document(body: Column | str) -> Column:
    """The body parsed as VARIANT; NULL when it is not valid JSON.

    The parser stops after the first value and ignores what follows. Parsed as
    the first of two array members, a body counts only if nothing follows it.
    """
    b = F.col(body) if isinstance(body, str) else body
    pair = F.try_parse_json(F.concat(F.lit("["), b, F.lit(f', "{END_MARK}"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == END_MARK
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def allow_repeated_members(spark: SparkSession) -> None:
    """Let JSON objects name a member twice; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def payload_problem(doc: Column) -> Column:
    """Why a parsed body is not a usable payload, else NULL."""
    feats_kind = F.schema_of_variant(F.try_variant_get(doc, "$.features", "variant"))
    return (
        F.when(doc.isNull(), F.lit("body is not valid JSON"))
        .when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("body is not a JSON object"))
        .when(feats_kind.isNull(), F.lit("missing member 'features'"))
        .when(~feats_kind.startswith("OBJECT"), F.lit("'features' is not an object"))
    )


def payload_features(doc: Column) -> Column:
    """The 'features' object as map<string, variant> (NULL when not an object)."""
    return F.try_variant_get(doc, "$.features", PAYLOAD_FEATURES_TYPE)


def parse_payload(body: Column | str) -> dict[str, Column]:
    """Parse a payload body in one expression set (see the staged helpers above).

    Returns ``ok``, ``problem`` (why not usable, else NULL) and ``features``.
    """
    doc = payload_document(body)
    problem = payload_problem(doc)
    return {"ok": problem.isNull(), "problem": problem, "features": F.when(problem.isNull(), payload_features(doc))}


def coerce_feature_value(v: Column) -> dict[str, Column]:
    """Coerce one VARIANT feature value.

    Returns ``value`` (double, NULL when not coercible) and ``problem``
    (a message when the value is an error, else NULL).
    """
    kind = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    as_text = F.try_variant_get(v, "$", "string")
    text_number = F.when(as_text.rlike(NUMERIC_TEXT_PATTERN), as_text.try_cast("double"))
    is_array = kind.startswith("ARRAY")
    is_object = kind.startswith("OBJECT")
    is_null = (kind == "VOID") | v.isNull()
    is_bool = kind == "BOOLEAN"
    is_text = kind == "STRING"
    raw = (
        F.when(is_null, F.lit(0.0))
        .when(is_bool, F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(is_text, F.coalesce(text_number, F.lit(0.0)))
        .when(is_array | is_object, F.lit(None).cast("double"))
        .otherwise(as_double)
    )
    infinite = raw.isNotNull() & ((raw == float("inf")) | (raw == float("-inf")))
    problem = (
        F.when(is_array, F.lit("array value"))
        .when(is_object, F.lit("object value"))
        .when(infinite, F.lit("infinite value"))
        .when(raw.isNull(), F.lit("value is not a number"))
    )
    value = F.when(problem.isNull(), raw)
    return {"value": value, "problem": problem}
