"""Customer preparation as an MLlib stage: learned once, saved, and applied unchanged.

Fitting learns each number's mean and deviation, each text column's categories
and which features vary enough to keep. What is learned is data of the fitted
stage, so its query has the same size for five categories or thousands, and it
can stand in a ``Pipeline`` and be saved with it.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.operators.preprocess import KEY, VARIANCE_THRESHOLD, fit_preprocessor


def _equals(x: Column):
    """Turns a category into 1 where ``x`` equals it, else 0."""
    return lambda value: F.coalesce((value == x).cast("double"), F.lit(0.0))


class CustomerPreparation(Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns to turn customer columns into one vector of scaled numbers and category dummies.

    The key and the columns in ``ignored`` are no features. With ``fillMedians``
    missing numbers count as the column's median, else as missing.
    """

    fillMedians = Param(Params._dummy(), "fillMedians", "fill missing numbers with medians", TypeConverters.toBoolean)
    ignored = Param(Params._dummy(), "ignored", "columns that are no features", TypeConverters.toListString)
    threshold = Param(Params._dummy(), "threshold", "features of this sample variance or less are dropped", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, outputCol: str = "features", fillMedians: bool = False, ignored: list[str] = (), threshold: float = VARIANCE_THRESHOLD):
        super().__init__()
        self._set(outputCol=outputCol, fillMedians=fillMedians, ignored=list(ignored), threshold=threshold)

    def _fit(self, dataset: DataFrame) -> CustomerPreparationModel:
        columns = dataset.drop(*self.getOrDefault("ignored"))
        prep = fit_preprocessor(columns, KEY, impute_medians=self.getOrDefault("fillMedians"))
        keep = {name for name, variance, _ in prep.variances(columns) if variance is not None and variance > self.getOrDefault("threshold")}
        scaler, dummies = prep.standardizer, prep.one_hot
        medians = scaler.medians or (None,) * len(scaler.columns)
        numbers = [list(n) for n in zip(scaler.columns, scaler.means, scaler.stds, medians) if f"num__{n[0]}" in keep]
        texts = [[c, dummies.fill[c], [v for v in values[1:] if f"cat__{c}_{v}" in keep]] for c, values in dummies.vocab.items()]
        return CustomerPreparationModel(outputCol=self.getOutputCol(), learned=json.dumps({"numbers": numbers, "texts": texts}))


class CustomerPreparationModel(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a learned preparation; a category it doesn't know gives only zeros."""

    learned = Param(Params._dummy(), "learned", "scaling and categories as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, outputCol: str = "features", learned: str = '{"numbers": [], "texts": []}'):
        super().__init__()
        self._set(outputCol=outputCol, learned=learned)

    def _learned(self) -> dict:
        return json.loads(self.getOrDefault("learned"))

    def feature_names(self) -> list[str]:
        """Names of the vector's places, in order."""
        learned = self._learned()
        return [f"num__{n[0]}" for n in learned["numbers"]] + [f"cat__{c}_{v}" for c, _, values in learned["texts"] for v in values]

    def values(self) -> Column:
        """All feature values of a row as one array."""
        learned = self._learned()
        parts = [F.array().cast("array<double>")]
        for column, mean, deviation, median in learned["numbers"]:
            x = F.col(f"`{column}`").cast("double")
            x = x if median is None else F.coalesce(x, F.lit(median))
            parts.append(F.array((x - F.lit(mean)) / F.lit(deviation)))
        for column, fill, values in learned["texts"]:
            if values:
                x = F.coalesce(F.col(f"`{column}`"), F.lit(fill))
                parts.append(F.transform(F.lit(values), _equals(x)))
        return F.concat(*parts)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(self.values()))

    def to_long(self, dataset: DataFrame, key: str = KEY) -> DataFrame:
        """(key, feature, value) with one row for each customer and feature."""
        names = self.feature_names()
        if not names:
            return dataset.limit(0).select(key, F.lit("").alias("feature"), F.lit(0.0).alias("value"))
        return dataset.select(key, F.inline(F.arrays_zip(F.lit(names).alias("feature"), self.values().alias("value"))))
