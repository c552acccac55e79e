"""Training and tuning the three classifier families.

Families and grids (each fitted with seed 42):

* ``logistic``: L2 logistic regression minimising C * sum(log-loss) + |w|^2 / 2
  with an unpenalised intercept, C in {0.1, 1, 10}. MLlib minimises
  mean(log-loss) + regParam * |w|^2 / 2, so regParam = 1 / (C * n) where n is
  the number of rows of each fit, with standardisation off;
* ``random_forest``: bootstrapped trees, sqrt(features) candidates per split,
  trees in {50, 100} x depth in {5, 10};
* ``xgboost``: gradient-boosted trees with logistic loss and learning rate
  0.3, rounds in {50, 100} x depth in {3, 6}.

Trees are grown by ``riskbeam.operators.trees`` and end up as MLlib's models.

Candidates are scored by the mean ROC AUC over stratified folds (fit on two
folds, evaluate on the third), the best per family (earliest on ties) is
refitted on all training rows. The candidates and folds of a family are fitted
together in shared passes, and the families at the same time from a small thread
pool, like CrossValidator's ``parallelism``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators.logistic import MAX_FEATURES, fit_logistics, logistic_probabilities
from riskbeam.operators.metrics import PROB, roc_auc
from riskbeam.operators.trees import TreeClassifier
from riskbeam.session import ensure_checkpoint_dir, materialize

log = logging.getLogger(__name__)

KEY = "CustomerId"
LABEL = "is_high_risk"
SEED = 42
FAMILIES = ["logistic", "random_forest", "xgboost"]

# Rows per partition aimed at when sizing model inputs: MLlib's per-task
# overhead dominates small fits, large inputs still spread over the cluster.
ROWS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class Candidate:
    family: str
    params: tuple[tuple[str, float], ...]

    @property
    def label(self) -> str:
        return ", ".join(f"{k}={_fmt(v)}" for k, v in self.params)

    def param(self, name: str) -> float:
        return dict(self.params)[name]


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() and abs(v) >= 1 else str(v)


def default_grid() -> list[Candidate]:
    """The 11 candidates, in grid order."""
    grid = [Candidate("logistic", (("C", c),)) for c in (0.1, 1.0, 10.0)]
    grid += [
        Candidate("random_forest", (("n_estimators", n), ("max_depth", d))) for n in (50, 100) for d in (5, 10)
    ]
    grid += [Candidate("xgboost", (("n_estimators", n), ("max_depth", d))) for n in (50, 100) for d in (3, 6)]
    return grid


def make_classifier(candidate: Candidate, n_rows: int, features_col: str = "features"):
    """What fits a candidate over ``n_rows`` rows and gives a model of MLlib."""
    if candidate.family == "logistic":
        return LogisticRegression(
            featuresCol=features_col,
            labelCol=LABEL,
            regParam=1.0 / (candidate.param("C") * max(n_rows, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-8,
        )
    if candidate.family in ("random_forest", "xgboost"):
        return TreeClassifier(
            trees=int(candidate.param("n_estimators")),
            depth=int(candidate.param("max_depth")),
            rate=0.3 if candidate.family == "xgboost" else None,
            label=LABEL,
            key=KEY,
            seed=SEED,
            features=features_col,
        )
    raise ValueError(f"unknown model family {candidate.family}")


def positive_probability() -> Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def auc_of(predictions: DataFrame) -> float:
    """Exact ROC AUC (no score binning) of MLlib predictions."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(predictions))


@dataclass
class FeatureScaling:
    """Mean / population deviation of each feature over training rows."""

    columns: list[str]
    means: list[float]
    stds: list[float]

    def scaled(self) -> list[Column]:
        return [
            ((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s if s else 1.0)).alias(c)
            for c, m, s in zip(self.columns, self.means, self.stds)
        ]


def fit_scaling(train: DataFrame, columns: list[str]) -> FeatureScaling:
    row = train.agg(
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    return FeatureScaling(
        columns,
        [float(row[f"m{i}"] or 0.0) for i in range(len(columns))],
        [float(row[f"s{i}"] or 0.0) for i in range(len(columns))],
    )


def _partitions_for(n_rows: int) -> int:
    """Follows the rows, never the cluster, since tree fits depend on the partitions."""
    return max(1, -(-n_rows // ROWS_PER_PARTITION))


@dataclass
class ModelData:
    """Scaled, assembled model rows with split and fold columns, materialised."""

    rows: DataFrame
    features: list[str]
    scaling: FeatureScaling
    n_train: int
    assembler: VectorAssembler = field(init=False)

    def __post_init__(self):
        self.assembler = VectorAssembler(inputCols=self.features, outputCol="features")

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def prepare_model_data(labeled: DataFrame, split: DataFrame, features: list[str]) -> ModelData:
    """Join features to the split, scale by training rows, assemble and cache.

    ``labeled`` holds CustomerId, is_high_risk and the feature columns;
    ``split`` holds CustomerId, split and fold. The result is checkpointed
    (lineage cut, survives executor loss) and kept in memory for the fits.
    """
    ensure_checkpoint_dir(labeled.sparkSession)
    joined = labeled.join(split.select(KEY, "split", "fold"), KEY)
    scaling = fit_scaling(joined.where(F.col("split") == "train"), features)
    staged = joined.select(KEY, F.col(LABEL).cast("double").alias(LABEL), "split", "fold", *scaling.scaled())
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(staged)
    n = assembled.count()
    parts = _partitions_for(n)
    rows = materialize(assembled.repartition(parts, KEY).sortWithinPartitions(KEY)).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = rows.where(F.col("split") == "train").count()
    return ModelData(rows=rows, features=features, scaling=scaling, n_train=n_train)


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after its first ``rounds`` rounds."""
    java, jvm = model._java_obj, SparkSession.active().sparkContext._jvm
    kept = java.trees()[:rounds], java.treeWeights()[:rounds]
    return GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(java.uid(), *kept))


def fold_aucs(data: ModelData, candidates: list[Candidate], fold: int) -> list[float]:
    """ROC AUC on one held-out fold of candidates fitted on the other folds.

    Several candidates must be boosted trees that differ in their rounds only:
    one fit of the most rounds holds them all.
    """
    train = data.train
    fit_rows, held_out = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
    largest = max(candidates, key=lambda c: c.param("n_estimators") if len(candidates) > 1 else 0)
    model = make_classifier(largest, fit_rows.count()).fit(fit_rows)
    models = [model if c == largest else first_rounds(model, int(c.param("n_estimators"))) for c in candidates]
    return [auc_of(m.transform(held_out)) for m in models]


def fold_auc(data: ModelData, candidate: Candidate, fold: int) -> float:
    """ROC AUC on one held-out fold of a candidate fitted on the other folds."""
    return fold_aucs(data, [candidate], fold)[0]


def cross_validate(data: ModelData, candidate: Candidate, folds: int = 3) -> float:
    """Mean held-out-fold ROC AUC of a candidate over the training rows."""
    return sum(fold_auc(data, candidate, k) for k in range(folds)) / folds


@dataclass
class FamilyResult:
    family: str
    best: Candidate
    cv_auc: float
    model: object
    test_predictions: DataFrame


def mean_aucs(judged: DataFrame, candidates: int) -> list[float]:
    """Mean ROC AUC over the folds of each numbered candidate."""
    aucs = roc_auc(judged, ["candidate", "fold"])
    means = {r["candidate"]: r["auc"] for r in aucs.groupBy("candidate").agg(F.avg("roc_auc").alias("auc")).collect()}
    return [float(means.get(i) or 0.0) for i in range(candidates)]


def logistic_fold_aucs(data: ModelData, candidates: list[Candidate], folds: int = 3) -> list[float]:
    """Mean held-out-fold ROC AUC of every logistic candidate, from fits and scores that share their passes."""
    fits = [(c.param("C"), k) for c in candidates for k in range(folds)]
    weights = fit_logistics(data.train, LABEL, fits)
    numbered = [F.struct(F.lit(i).alias("candidate"), F.get("p", F.lit(i * folds) + F.col("fold").cast("int")).alias(PROB)) for i in range(len(candidates))]
    held_out = data.train.select(F.col(LABEL).cast("int").alias(LABEL), "fold", logistic_probabilities(data.train, weights).alias("p"))
    return mean_aucs(held_out.select(LABEL, "fold", F.inline(F.array(*numbered))), len(candidates))


def tree_fold_aucs(data: ModelData, candidates: list[Candidate], folds: int = 3, refits: dict[Candidate, Callable] | None = None) -> list[float]:
    """Mean held-out-fold ROC AUC of tree candidates of one family, all fitted in the same passes.

    If ``refits`` is given, the candidates are fitted on all training rows as well, and it gets what makes their models.
    """
    sizes = [(int(c.param("n_estimators")), int(c.param("max_depth"))) for c in candidates]
    largest = Candidate(candidates[0].family, tuple(zip(("n_estimators", "max_depth"), map(max, zip(*sizes)))))
    chances, refitted = make_classifier(largest, data.n_train).held_out_chances(data.train, sizes, folds, refit=refits is not None)
    if refits is not None:
        refits |= {c: partial(refitted, *size) for c, size in zip(candidates, sizes)}
    judged = chances.select("candidate", "fold", F.col("label").cast("int").alias(LABEL), F.col("chance").alias(PROB))
    return mean_aucs(judged, len(candidates))


def grid_search(
    data: ModelData, grid: list[Candidate], parallelism: int = 8, folds: int = 3, refits: dict[Candidate, Callable] | None = None
) -> list[tuple[Candidate, float]]:
    """(candidate, mean CV AUC) for every candidate, in grid order.

    ``refits``, if given, gets what makes the tree candidates' models of all
    training rows, which are grown along with those of the folds.

    The candidates of a family share their passes over the rows, except logistic
    ones with very wide inputs. The families, and the fits of such wide inputs, are independent sets of
    distributed jobs; ``parallelism`` of them are submitted at a time.
    """
    alone = [c for c in grid if c.family == "logistic" and len(data.features) > MAX_FEATURES]
    shared = {f: [c for c in grid if c.family == f and c not in alone] for f in dict.fromkeys(c.family for c in grid)}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        together = {
            f: pool.submit(logistic_fold_aucs, data, own, folds) if f == "logistic" else pool.submit(tree_fold_aucs, data, own, folds, refits)
            for f, own in shared.items()
            if own
        }
        aucs = list(pool.map(lambda t: fold_auc(data, *t), [(c, k) for c in alone for k in range(folds)]))
        scores = {c: sum(aucs[i * folds : (i + 1) * folds]) / folds for i, c in enumerate(alone)}
        for f, found in together.items():
            scores |= dict(zip(shared[f], found.result()))
    return [(c, scores[c]) for c in grid]


def choose_best(results: list[tuple[Candidate, float]]) -> dict[str, tuple[Candidate, float]]:
    """Highest CV AUC per family; the earlier grid candidate wins ties."""
    best: dict[str, tuple[Candidate, float]] = {}
    for cand, score in results:
        cur = best.get(cand.family)
        if cur is None or score > cur[1]:
            best[cand.family] = (cand, score)
    return best


def refit_and_predict(data: ModelData, candidate: Candidate, refitted: Callable | None = None) -> tuple[object, DataFrame]:
    """Refit on all training rows, unless ``refitted`` makes that model; (model, test rows with risk_probability)."""
    model = refitted() if refitted else make_classifier(candidate, data.n_train).fit(data.train)
    preds = model.transform(data.test).select(
        KEY, F.col(LABEL).cast("int").alias(LABEL), positive_probability().alias("risk_probability")
    )
    return model, preds


def train_families(
    data: ModelData, grid: list[Candidate] | None = None, parallelism: int = 8
) -> tuple[list[tuple[Candidate, float]], dict[str, FamilyResult]]:
    """Grid search every family, with each family's best candidate fitted on all training rows."""
    grid, refits = grid or default_grid(), {}
    scored = grid_search(data, grid, parallelism, refits=refits)
    best = choose_best(scored)
    families = [f for f in FAMILIES if f in best] + [f for f in best if f not in FAMILIES]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(families)))) as pool:
        refits = list(pool.map(lambda f: refit_and_predict(data, best[f][0], refits.get(best[f][0])), families))
    results = {
        f: FamilyResult(f, best[f][0], best[f][1], model, preds) for f, (model, preds) in zip(families, refits)
    }
    return scored, results


def scaling_stage(scaling: FeatureScaling, input_names: dict[str, str]) -> SQLTransformer:
    """A pipeline stage turning named input columns into the scaled model columns.

    ``input_names`` maps each model column (x0, x1, ...) to the input column it
    reads; NULL inputs count as 0, as in training.
    """
    parts = []
    for col, mean, std in zip(scaling.columns, scaling.means, scaling.stds):
        source = input_names[col].replace("`", "``")
        parts.append(
            f"(coalesce(CAST(`{source}` AS DOUBLE), 0.0) - ({mean!r})) / ({(std or 1.0)!r}) AS `{col}`"
        )
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def scoring_pipeline(
    data: ModelData, classifier_model, input_names: dict[str, str], before: list | None = None
) -> PipelineModel:
    """[before stages] + scaling + assembler + fitted classifier.

    Scores rows of named, unscaled inputs; ``before`` can hold fitted
    preparation stages so the model reads raw customer columns.
    """
    stages = list(before or []) + [scaling_stage(data.scaling, input_names), data.assembler, classifier_model]
    return PipelineModel(stages=stages)


def publish_version(spark, staged: str, root: str) -> int:
    """Make the finished folder ``staged`` the next version under ``root``; returns its number.

    One rename claims the number, which fails if it is taken: a version is there
    as a whole or not at all, and two jobs that save at once get two numbers.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = hadoop.Path(staged)
    files = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    plainly = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    while True:
        version = max(saved_versions(spark, root), default=0) + 1
        try:
            files.rename(source, hadoop.Path(f"{root}/version={version}"), plainly)
            return version
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise


def save_model(model: PipelineModel, root: str, signature: str) -> int:
    """Save a scoring pipeline with a text that describes its inputs, as the next version under ``root``.

    Everything is written to a hidden folder first, so a save that is cut off
    leaves no version behind.
    """
    spark = SparkSession.active()
    staged = f"{root}/.saving-{uuid.uuid4().hex}"
    model.write().save(f"{staged}/model")
    spark.createDataFrame([(signature,)], "signature string").coalesce(1).write.text(f"{staged}/signature")
    return publish_version(spark, staged, root)


def load_model(spark, root: str, version: int | None = None, fallback: str | None = None) -> PipelineModel:
    """Load a saved scoring pipeline: the given version, else the latest one.

    ``fallback`` is used only when no saved version exists under ``root``.
    """
    versions = saved_versions(spark, root)
    if version is None and versions:
        version = max(versions)
    if version is not None and version in versions:
        return PipelineModel.load(f"{root}/version={version}/model")
    if version is not None:
        raise FileNotFoundError(f"no saved model version {version} under {root}")
    if fallback is not None:
        return PipelineModel.load(fallback)
    raise FileNotFoundError(f"no saved model under {root}")


def saved_versions(spark, root: str) -> list[int]:
    """Version numbers saved under ``root`` (empty when the folder is missing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and name.split("=", 1)[1].isdigit():
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def score_with_model(model: PipelineModel, rows: DataFrame, key: str = KEY) -> DataFrame:
    """key, risk_probability of class 1 for every row, from a saved pipeline."""
    return model.transform(rows).select(key, positive_probability().alias("risk_probability"))


def fit_logistic_weights(rows: DataFrame, features: list[str], c: float = 1.0) -> list[tuple[str, float]]:
    """Unique L2 logistic minimiser (C * sum log-loss + |w|^2 / 2) as (term, weight)."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        rows.select(F.col(LABEL).cast("double").alias(LABEL), *[F.col(f).cast("double") for f in features])
    )
    n = assembled.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=10_000,
        tol=1e-12,
    )
    model = lr.fit(assembled)
    weights = [(f, float(w)) for f, w in zip(features, model.coefficients.toArray())]
    return [("(intercept)", float(model.intercept))] + weights

