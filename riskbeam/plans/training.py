"""Jobs that label customers, split them, tune and train classifiers, and log runs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.timeparse import ntz_literal
from riskbeam.operators import metrics as M
from riskbeam.operators import models as ML
from riskbeam.operators import preprocess as P
from riskbeam.operators import segments as S
from riskbeam.operators import woe as W
from riskbeam.operators.aggregates import AGGREGATE_COLUMNS, NUMERIC_AGGREGATES, TEXT_AGGREGATES
from riskbeam.operators.kmeans import fit_rfm_kmeans
from riskbeam.operators.sampling import stratified_split as split_customers
from riskbeam.plans.features import customer_table, fit_selected_features, selected_features
from riskbeam.session import job_output
from riskbeam.sources.sinks import append_table, overwrite_table
from riskbeam.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

KEY = "CustomerId"
LABEL = "is_high_risk"
RFM = ["recency", "frequency", "monetary"]


# ------------------------------------------------------------------ labels


def given_center_labels(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    """CustomerId, cluster, is_high_risk from the stored cluster centres."""
    rfm = customers.select(KEY, *RFM)
    return S.proxy_labels(rfm, read_table(spark, data_dir, "cluster_centers"))


def kmeans_labels(customers: DataFrame):
    """(customers with cluster and label, segmentation) from k-means on their RFM.

    The high-risk segment is picked from the segments' mean RFM.
    """
    seg = fit_rfm_kmeans(customers.select(KEY, *RFM))
    return S.label_customers(seg.with_clusters(customers), S.pick_high_risk(seg.centers_rfm())), seg


def _split_of(labels: DataFrame) -> DataFrame:
    labeled = labels.where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return split_customers(labeled, test_share=0.2, seed=ML.SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test split of labeled customers with exact class shares."""
    labels = given_center_labels(spark, data_dir, customer_table(spark, data_dir))
    return _split_of(labels).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class-balanced cross-validation folds of the training customers."""
    labels = given_center_labels(spark, data_dir, customer_table(spark, data_dir))
    return _split_of(labels).where(F.col("split") == "train").select(KEY, LABEL, "fold")


# ------------------------------------------------------------ model inputs


def _safe_features(named: dict[str, object]) -> tuple[dict[str, object], dict[str, str]]:
    """Internal column names (x0, x1, ...) for named feature expressions."""
    internal = {f"x{i}": expr for i, expr in enumerate(named.values())}
    names = {f"x{i}": name for i, name in enumerate(named)}
    return internal, names


def aggregate_model_data(spark: SparkSession, data_dir: str) -> tuple[ML.ModelData, dict[str, str]]:
    """Model rows from the stored centres' labels.

    Features: numeric aggregates, RFM (NULL as 0) and the category dummies,
    scaled by the training rows; never the key or the label.
    """
    customers = customer_table(spark, data_dir)
    labels = given_center_labels(spark, data_dir, customers).where(F.col(LABEL).isNotNull())
    aggregates = customers.select(*AGGREGATE_COLUMNS)
    dummies = P.fit_one_hot(aggregates, list(TEXT_AGGREGATES)).expressions()
    named = {c: F.col(c) for c in NUMERIC_AGGREGATES}
    named.update({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in RFM})
    named.update(dummies)
    internal, names = _safe_features(named)
    labeled = customers.join(labels.select(KEY, LABEL), KEY).select(
        KEY, LABEL, *[e.cast("double").alias(n) for n, e in internal.items()]
    )
    data = ML.prepare_model_data(labeled, _split_of(labels), list(internal))
    return data, names


def _family_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    data, _ = aggregate_model_data(spark, data_dir)
    grid = [c for c in ML.default_grid() if c.family == family]
    _, results = ML.train_families(data, grid)
    return results[family].test_predictions


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned L2 logistic regression; probabilities of the test customers."""
    return _family_job(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned random forest; probabilities of the test customers."""
    return _family_job(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned gradient-boosted trees; probabilities of the test customers."""
    return _family_job(spark, data_dir, "xgboost")


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold CV ROC AUC of all 11 candidates; the best per family is chosen."""
    data, _ = aggregate_model_data(spark, data_dir)
    scored = ML.grid_search(data, ML.default_grid())
    best = ML.choose_best(scored)
    rows = [
        (c.family, c.label, float(score), best[c.family][0] == c) for c, score in scored
    ]
    return spark.createDataFrame(rows, "model_family string, params string, cv_auc double, chosen boolean")


# ---------------------------------------------------- labeled feature table


def build_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM, k-means segments and the proxy label per customer, with reports.

    Writes the labeled feature table (selected features joined with RFM and
    label) and small report tables: label summary, label shares, mean RFM per
    label and the segment centroids in RFM units.
    """
    customers = customer_table(spark, data_dir)
    labels, seg = kmeans_labels(customers)
    out = job_output(spark, "build_labeled_features")
    labeled = selected_features(labels, [*RFM, LABEL])
    overwrite_table(labeled, f"{out}/labeled_features")
    overwrite_table(S.label_summary(labels), f"{out}/report_label_summary")
    overwrite_table(S.label_distribution(labels), f"{out}/report_label_distribution")
    overwrite_table(S.rfm_by_risk(labels), f"{out}/report_rfm_by_risk")
    centroids = spark.createDataFrame(
        [(cid, *p) for cid, p in seg.centers_rfm()], "cluster int, recency double, frequency double, monetary double"
    )
    overwrite_table(centroids, f"{out}/report_centroids")
    result = labels.select(KEY, "recency", "frequency", "monetary", LABEL)
    return overwrite_table(result, f"{out}/labels")


# ------------------------------------------------------------ full training


def model_registry(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model versions trained on one transaction table."""
    source = hashlib.sha1(table_path(data_dir, "transactions").encode()).hexdigest()[:12]
    return f"{job_output(spark, 'train_risk_models')}/models/source-{source}"


SUMMARY = (
    "model_family string, features array<string>, best_params string, cv_auc double, accuracy double, precision double, "
    "recall double, f1 double, roc_auc double, is_best boolean"
)

#: What the proxy label is made from, directly (RFM) or nearly so.
LABEL_COLUMNS = (*RFM, "Amount_count")


@dataclass
class TrainedFamilies:
    """Tuned and tested models of all families, with what is needed to save one."""

    preparation: P.Preprocessor
    kept: list[str]
    data: ML.ModelData
    names: dict[str, str]
    results: dict[str, ML.FamilyResult]
    predictions: DataFrame
    metrics: dict[str, Row]

    @property
    def families(self) -> list[str]:
        return [f for f in ML.FAMILIES if f in self.results]

    def best(self, score: Callable[[str], float | None]) -> str | None:
        """The family of the highest score, the earlier one on ties."""
        scored = [f for f in self.families if score(f) is not None]
        return max(scored, key=score, default=None)

    def summary(self, spark: SparkSession, best: str | None) -> DataFrame:
        rows = []
        for family in self.families:
            result, tested = self.results[family], self.metrics[family]
            figures = [tested[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")]
            rows.append((family, sorted(self.names.values()), result.best.label, float(result.cv_auc), *figures, family == best))
        return spark.createDataFrame(rows, SUMMARY)


def _train_families(customers: DataFrame, excluded: Sequence[str] = ()) -> TrainedFamilies:
    """Label customers, split them, and tune and test all families without the columns ``excluded``."""
    labels, _ = kmeans_labels(customers)
    labels = labels.where(F.col(LABEL).isNotNull())
    prep, keep = fit_selected_features(customers)
    gone = {f"num__{c}" for c in excluded} | {f"cat__{c}_{v}" for c in excluded for v in prep.one_hot.vocab.get(c, ())}
    keep = [name for name in keep if name not in gone]
    expressions = prep.expressions()
    named = {k: expressions[k] for k in sorted(keep)}
    named.update({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in RFM if c not in excluded})
    internal, names = _safe_features(named)
    labeled = customers.join(labels.select(KEY, LABEL), KEY).select(
        KEY, LABEL, *[e.cast("double").alias(n) for n, e in internal.items()]
    )
    data = ML.prepare_model_data(labeled, _split_of(labels), list(internal))
    _, results = ML.train_families(data)

    preds = None
    for fam, res in results.items():
        p = res.test_predictions.withColumn("model_family", F.lit(fam)).withColumn("run_id", F.lit(0).cast("long"))
        preds = p if preds is None else preds.unionByName(p)
    metrics = {r["model_family"]: r for r in M.run_metrics(preds).drop("run_id").collect()}
    return TrainedFamilies(prep, keep, data, names, results, preds, metrics)


def _log_run(summary: DataFrame, out: str, run_id: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    append_table(summary.withColumn("run", F.lit(run_id)).withColumn("logged_at", ntz_literal(now)), f"{out}/run_log")


def train_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, split, tune three families, evaluate, log, and keep the best model.

    Appends one run-log row per family, saves the best model (preparation,
    scaling, assembler and classifier, so it scores raw customer aggregates
    and RFM) with its input schema as a new version, writes each family's
    test ROC points, and returns one row per family with its chosen
    parameters, CV AUC and test metrics.
    """
    return train_on_customers(spark, data_dir, customer_table(spark, data_dir))


def train_on_customers(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    """``train_risk_models`` for a customer table that was made before."""
    trained = _train_families(customers)
    best = trained.best(lambda family: trained.metrics[family]["roc_auc"])
    summary = trained.summary(spark, best).drop("features")
    run_id, out = uuid.uuid4().hex, job_output(spark, "train_risk_models")
    _log_run(summary, out, run_id)
    roc = M.roc_curve(trained.predictions).drop("run_id").withColumn("run", F.lit(run_id))
    overwrite_table(roc, f"{out}/roc/run={run_id}")
    data = trained.data
    if best is not None:
        stage = trained.preparation.sql_stage(keep=trained.kept)
        pipeline = ML.scoring_pipeline(data, trained.results[best].model, trained.names, before=[stage])
        model_inputs = {*AGGREGATE_COLUMNS, *RFM} - {KEY}
        signature = {
            "family": best,
            "params": trained.results[best].best.label,
            "inputs": {f.name: f.dataType.simpleString() for f in customers.schema.fields if f.name in model_inputs},
            "features": [trained.names[c] for c in data.features],
            "input_columns": data.features,
            "scaling": {"means": data.scaling.means, "stds": data.scaling.stds},
            "run": run_id,
        }
        ML.save_model(pipeline, model_registry(spark, data_dir), json.dumps(signature))
    data.rows.unpersist()
    return summary


def train_without_label_columns(spark: SparkSession, data_dir: str, excluded: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Tune and test the three families without the columns that define the label.

    A model that sees them only repeats the rule behind the label; without them,
    the figures tell how well risk is really predicted. The winner is chosen by
    cross-validation, so the test customers don't take part in the choice.
    """
    trained = _train_families(customer_table(spark, data_dir), excluded)
    summary = trained.summary(spark, trained.best(lambda family: trained.results[family].cv_auc))
    _log_run(summary, job_output(spark, "train_without_label_columns"), uuid.uuid4().hex)
    trained.data.rows.unpersist()
    return summary


# --------------------------------------------------------- WoE scorecard


def train_woe_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic scorecard (C = 1) on the WoE values of the features IV keeps."""
    customers = customer_table(spark, data_dir)
    labels = given_center_labels(spark, data_dir, customers).where(F.col(LABEL).isNotNull())
    labeled = customers.select(*AGGREGATE_COLUMNS).join(labels.select(KEY, LABEL), KEY)
    binning = W.fit_exact_binning(labeled, list(NUMERIC_AGGREGATES), list(TEXT_AGGREGATES))
    encoder, _, _ = W.fit_woe_encoder(labeled, binning)
    exprs = encoder.expressions()
    internal, names = _safe_features(exprs)
    rows = labeled.select(LABEL, *[e.alias(n) for n, e in internal.items()])
    weights = ML.fit_logistic_weights(rows, list(internal))
    out = [(names.get(t, t), w) for t, w in weights]
    return spark.createDataFrame(out, "term string, weight double")
