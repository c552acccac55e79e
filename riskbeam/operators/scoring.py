"""Scoring customers and request payloads with a stored linear scorecard.

A scorecard version is a set of rows (term, center, scale, weight): the
log-odds are the weight of term '(intercept)' plus, for every other term,
weight * (x - center) / scale, where x is the customer's value of the column
named by the term (NULL counts as 0). The latest version (largest
model_version) is loaded once per job: it is the model, one row a term, and its
size follows the number of features, not of customers. It is applied as
literals, so scoring is a narrow projection with no join and no shuffle,
identical in batch and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.payload import (
    allow_repeated_members,
    coerce_feature_value,
    payload_document,
    payload_features,
    payload_problem,
)
from riskbeam.functions.scoring import credit_score, logistic, risk_category, round_probability

INTERCEPT = "(intercept)"
SCORECARD_TYPE = "array<struct<term: string, center: double, scale: double, weight: double>>"


class NoStoredModel(LookupError):
    """Raised when the weight table holds no scorecard version."""


@dataclass(frozen=True)
class Scorecard:
    version: int
    intercept: float
    terms: tuple[tuple[str, float, float, float], ...]  # (term, center, scale, weight)

    @property
    def feature_names(self) -> list[str]:
        return [t for t, _, _, _ in self.terms]

    def log_odds(self, value_of) -> Column:
        """Intercept + sum of weight * (x - center) / scale; ``value_of(term)`` gives x."""
        z = F.lit(self.intercept)
        for term, center, scale, weight in self.terms:
            x = F.coalesce(value_of(term).cast("double"), F.lit(0.0))
            z = z + F.lit(weight) * (x - F.lit(center)) / F.lit(scale)
        return z


def load_latest_scorecard(weights: DataFrame) -> Scorecard:
    """Rows of the largest model_version, collected once; fails when none exists."""
    latest = weights.agg(F.max("model_version").alias("v")).first()["v"]
    if latest is None:
        raise NoStoredModel("no stored scorecard: the model weight table is empty")
    rows = weights.where(F.col("model_version") == latest).collect()
    intercept = sum(float(r["weight"]) for r in rows if r["term"] == INTERCEPT)
    terms = tuple(
        sorted(
            (r["term"], float(r["center"]), float(r["scale"]), float(r["weight"]))
            for r in rows
            if r["term"] != INTERCEPT
        )
    )
    return Scorecard(version=int(latest), intercept=intercept, terms=terms)


def _check_terms(customers: DataFrame, card: Scorecard) -> None:
    missing = [t for t in card.feature_names if t not in customers.columns]
    if missing:
        raise ValueError(f"scorecard terms without a customer column: {missing}")


def explain_scores(customers: DataFrame, card: Scorecard, key: str = "CustomerId") -> DataFrame:
    """(key, term, value, contribution): what each term adds to a customer's log-odds.

    The intercept has no value; a missing input counts as 0. A customer's
    contributions add up to the log-odds that ``score_table`` scores.
    """
    _check_terms(customers, card)
    parts = [F.struct(F.lit(INTERCEPT).alias("term"), F.lit(None).cast("double").alias("value"), F.lit(card.intercept).alias("contribution"))]
    for term, center, scale, weight in card.terms:
        x = F.coalesce(F.col(term).cast("double"), F.lit(0.0))
        parts.append(F.struct(F.lit(term).alias("term"), x.alias("value"), (F.lit(weight) * (x - F.lit(center)) / F.lit(scale)).alias("contribution")))
    return customers.select(key, F.inline(F.array(*parts)))


def score_table(customers: DataFrame, card: Scorecard, key: str = "CustomerId") -> DataFrame:
    """key, risk_probability, credit_score, risk_category for every row."""
    _check_terms(customers, card)
    p = logistic(card.log_odds(lambda t: F.col(t)))
    scored = customers.select(key, p.alias("risk_probability"))
    return scored.select(
        key, "risk_probability", credit_score("risk_probability").alias("credit_score"),
        risk_category("risk_probability").alias("risk_category"),
    )


def parsed_payloads(requests: DataFrame, body: str = "body") -> DataFrame:
    """Requests with ``_problem`` and ``_features`` (map<string, variant>).

    Parsing is its own projection, so later stages read the parsed map
    instead of re-parsing the body per feature.
    """
    allow_repeated_members(requests.sparkSession)
    staged = requests.withColumn("_doc", payload_document(body))
    return staged.withColumn("_problem", payload_problem(F.col("_doc"))).withColumn(
        "_features", F.when(F.col("_problem").isNull(), payload_features(F.col("_doc")))
    ).drop("_doc")


def expand_payloads(requests: DataFrame, body: str = "body") -> DataFrame:
    """request_id, feature, value for every key of every well-formed payload.

    Values follow the coercion rules of ``riskbeam.functions.payload``; values
    that cannot be coerced (infinite, arrays, objects) are NULL.
    """
    entries = parsed_payloads(requests, body).select(
        "request_id", F.explode("_features").alias("feature", "_v")
    )
    return entries.select("request_id", "feature", coerce_feature_value(F.col("_v"))["value"].alias("value"))


def score_payloads(requests: DataFrame, card: Scorecard, body: str = "body") -> DataFrame:
    """Validate, coerce and score payloads; malformed ones get an error message.

    Feature keys must equal the scorecard's terms exactly (case-sensitive);
    a missing or extra key, or a value that cannot be coerced, is an error.
    The map of values is coerced once, and the scorecard is an array that one
    ``aggregate`` sums over, so the generated code has one size for any number
    of terms.
    """
    parsed = parsed_payloads(requests, body)
    terms = [
        F.struct(F.lit(t).alias("term"), F.lit(m).alias("center"), F.lit(s).alias("scale"), F.lit(w).alias("weight"))
        for t, m, s, w in sorted(card.terms)
    ]
    scorecard = F.array(*terms) if terms else F.array().cast(SCORECARD_TYPE)
    coerced = parsed.select(
        "request_id",
        "CustomerId",
        "_problem",
        F.transform_values("_features", lambda _, v: F.struct(*(c.alias(n) for n, c in coerce_feature_value(v).items()))).alias("_x"),
        scorecard.alias("_card"),
    )
    expected, keys = F.transform("_card", lambda t: t["term"]), F.map_keys("_x")
    missing, extra = F.array_sort(F.array_except(expected, keys)), F.array_sort(F.array_except(keys, expected))
    bad = F.filter("_card", lambda t: F.element_at("_x", t["term"])["problem"].isNotNull())
    bad_term = F.get(bad, 0)["term"]
    error = F.coalesce(
        F.col("_problem"),
        F.when(F.size(missing) > 0, F.concat(F.lit("missing features: "), F.array_join(missing, ", "))),
        F.when(F.size(extra) > 0, F.concat(F.lit("unexpected features: "), F.array_join(extra, ", "))),
        F.concat(F.lit("feature '"), bad_term, F.lit("': "), F.element_at("_x", bad_term)["problem"]),
    )

    def add(total: Column, t: Column) -> Column:
        x = F.coalesce(F.element_at("_x", t["term"])["value"], F.lit(0.0))
        return total + t["weight"] * (x - t["center"]) / t["scale"]

    log_odds = F.aggregate("_card", F.lit(card.intercept), add)
    staged = coerced.select("request_id", "CustomerId", error.alias("error"), logistic(log_odds).alias("_p"))
    ok = F.col("error").isNull()
    return staged.select(
        "request_id",
        "CustomerId",
        "error",
        F.when(ok, round_probability("_p")).alias("risk_probability"),
        F.when(ok, credit_score("_p")).alias("credit_score"),
        F.when(ok, risk_category("_p")).alias("risk_category"),
    )


def score_band_distribution(scores: DataFrame) -> DataFrame:
    """Customers and their share per credit-score decile band and risk category.

    Bands are 0-9, 10-19, ..., 90-100 (a score of 100 joins the top band).
    The total is a scalar subquery, so no window runs over the whole table.
    """
    band_low = F.least(F.floor(F.col("credit_score") / 10) * 10, F.lit(90)).cast("int")
    banded = scores.where(F.col("credit_score").isNotNull()).select(
        band_low.alias("band_low"), "risk_category"
    )
    total = banded.agg(F.count(F.lit(1))).scalar()
    counts = banded.groupBy("band_low", "risk_category").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select(
        F.concat(
            F.col("band_low").cast("string"),
            F.lit("-"),
            F.when(F.col("band_low") == 90, F.lit("100")).otherwise((F.col("band_low") + 9).cast("string")),
        ).alias("score_band"),
        "risk_category",
        "customers",
        (F.col("customers") / total).alias("share"),
    )
