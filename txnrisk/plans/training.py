"""Training, exporting and checking the fraud model.

The training rows are the prepared table's rows whose salted md5 of line_no
falls in the 80% training range; the rest are held out.  Types are indexed by
descending training count (ties by name) and each becomes a 0/1 feature.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import RiskModel, score, scorable
from txnrisk.functions.hashing import fold_of
from txnrisk.operators import model as model_ops
from txnrisk.operators import sampling
from txnrisk.operators.evaluation import auc_by_version, score_versions
from txnrisk.operators.pipeline_model import apply_model, fit_pipeline, load_pipeline, pipeline_parameters, save_pipeline
from txnrisk.plans.preparation import PREPARED_ROWS_SQL, prepared_rows
from txnrisk.session import reliable_checkpoint, run_folder
from txnrisk.sources.sinks import write_batch
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.runner import run_stream

log = logging.getLogger(__name__)

#: Iterations allowed when fitting to convergence (the production fit uses 20).
CONVERGED_MAX_ITER = 500
CONVERGED_TOL = 1e-12
#: Iterations allowed per fit when settings are compared; more change an AUC by less than 0.0001.
TUNING_MAX_ITER = 100


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.training_rows(prepared_rows(spark, data_dir))


def index_type_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training types with their counts and model index."""
    return model_ops.index_type_categories(training_split(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_models")


def assemble_feature_vectors(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Model input arrays for scorable txn_raw rows, in a saved model's feature order."""
    model = model_ops.load_model(model_table(spark, data_dir), model_version)
    raw = scorable(read_table(spark, data_dir, "txn_raw"))
    return model_ops.assemble_feature_vectors(raw, model.type_labels)


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net model on the training split to convergence.

    Returns 'intercept' and one coefficient per feature on unscaled inputs.
    """
    train = training_split(spark, data_dir).cache()
    try:
        labels = model_ops.type_labels(train)
        _, exported = model_ops.fit_logistic(train, labels, max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL,
                                             rows=train.count())
    finally:
        train.unpersist()
    return model_ops.coefficient_table(spark, exported)


def train_risk_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The production training job; returns the saved model as a model-table row.

    Fits on the training split with at most 20 iterations, logs ten held-out
    predictions, and saves the Spark ML model, the model-table row and the
    pipeline that the scorer loads under ``output`` (default: a new folder under
    the shared checkpoint folder), overwriting.
    """
    prepared = prepared_rows(spark, data_dir).cache()
    try:
        train = sampling.training_rows(prepared)
        labels = model_ops.type_labels(train)
        fitted, exported = model_ops.fit_logistic(train, labels, rows=train.count())
        preview = holdout_preview(sampling.held_out_rows(prepared), exported)
        for row in preview.collect():
            log.info("held out: %s", row.asDict())
    finally:
        prepared.unpersist()
    target = output or run_folder(spark, "train_risk_model")
    model_ops.save_model(spark, fitted, exported, target)
    save_pipeline(exported, target)
    saved = model_ops.read_models(spark, target)
    return saved.select("model_version", "type_labels", "feature_names", "coefficients", "intercept",
                        "threshold", "max_iter", "reg_param", "elastic_net_param")


#: Regularisation settings tried by ``tune_regularisation``: (reg_param, elastic_net_param).
SETTINGS = [(r, e) for r in (0.001, 0.01, 0.1) for e in (0.0, 0.8)]


def tune_regularisation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean AUC of every regularisation setting in three-fold cross-validation on the training rows.

    Folds without fraud, or with nothing else, don't count.  The model is refitted
    on all training rows with the best setting (ties: the stronger one) and saved
    under ``output``, by default a new folder under the shared checkpoint folder,
    where the scorer can load it.
    """
    train = reliable_checkpoint(training_split(spark, data_dir).withColumn("fold", fold_of(F.col("line_no"))))
    labels = model_ops.type_labels(train)  # a type absent from some folds gets weight 0 there

    def fit(rows: DataFrame, count: int, setting: int):
        reg, elastic = SETTINGS[setting]
        return model_ops.fit_logistic(rows, labels, max_iter=TUNING_MAX_ITER, reg_param=reg, elastic_net_param=elastic,
                                      version=setting, rows=count)

    sizes = train.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("isFraud") == 1).alias("fraud")).collect()
    total = sum(r["n"] for r in sizes)
    found = [[] for _ in SETTINGS]
    with ThreadPoolExecutor(len(SETTINGS)) as pool:  # the fits of a fold are independent Spark jobs
        for fold in (r for r in sizes if 0 < r["fraud"] < r["n"] < total):
            others = train.where(F.col("fold") != fold["fold"])
            models = [m for _, m in pool.map(lambda i: fit(others, total - fold["n"], i), range(len(SETTINGS)))]
            scored = score_versions(train.where(F.col("fold") == fold["fold"]), models)
            for r in auc_by_version(scored).collect():
                found[r["model_version"]].append(r["auc"])
    mean = [sum(a) / len(a) if a else None for a in found]
    best = max(range(len(SETTINGS)), key=lambda i: (mean[i] or 0.0, SETTINGS[i]))
    if total:
        fitted, exported = fit(train, total, best)
        target = output or run_folder(spark, "tune_regularisation")
        model_ops.save_model(spark, fitted, replace(exported, model_version=1), target)
        save_pipeline(exported, target)
    return spark.createDataFrame([(*s, m, i == best) for i, (s, m) in enumerate(zip(SETTINGS, mean))],
                                 "reg_param double, elastic_net_param double, mean_auc double, best boolean")


def promote_best_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """AUC of every saved version and of a newly trained one on held-out rows; the best is saved whole.

    The new model's version follows the highest saved one.  Ties go to the higher
    version.  ``output`` (default: a new folder under the shared checkpoint folder)
    gets the promoted model as the ``pipeline`` that the scorer loads, the held-out
    rows it scores once loaded (``held_out``), and all of txn_raw scored by it as a
    stream (``scored``, which goes on where an earlier run stopped).
    """
    target = output or run_folder(spark, "promote_best_model")
    prepared = reliable_checkpoint(prepared_rows(spark, data_dir))
    held_out = sampling.held_out_rows(prepared)
    versions = {r["model_version"]: RiskModel.from_row(r) for r in model_table(spark, data_dir).collect()}  # a row per version
    new = max(versions, default=0) + 1
    versions[new] = pipeline_parameters(fit_pipeline(sampling.training_rows(prepared)), new)
    auc = {r["model_version"]: r["auc"] for r in auc_by_version(score_versions(held_out, list(versions.values()))).collect()}
    best = max(versions, key=lambda v: (-1.0 if auc.get(v) is None else auc[v], v))
    save_pipeline(versions[best], target)

    loaded = load_pipeline(target)
    apply_model(held_out, loaded).write.mode("overwrite").parquet(f"{target}/held_out")
    run_stream(apply_model(stream_table(spark, data_dir, "txn_raw"), loaded), f"{target}/checkpoint",
               lambda rows, batch: write_batch(rows, f"{target}/scored", batch))
    return spark.createDataFrame([(v, auc.get(v), v == best) for v in versions], "model_version long, auc double, promoted boolean")


def score_holdout(held_out: DataFrame, model) -> DataFrame:
    scored = score(scorable(held_out), model)
    return scored.select("line_no", F.col("isFraud").cast("double").alias("label"), "prediction",
                         "fraud_probability")


def holdout_preview(held_out: DataFrame, model, k: int = 10) -> DataFrame:
    """The k held-out rows with the smallest line_no, scored."""
    return score_holdout(held_out, model).orderBy("line_no").limit(k)


def score_holdout_split(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Held-out prepared rows scored with a saved model version (default newest)."""
    model = model_ops.load_model(model_table(spark, data_dir), model_version)
    return score_holdout(sampling.held_out_rows(prepared_rows(spark, data_dir)), model)


def holdout_prediction_preview(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Ten held-out rows (smallest line_no) with label, prediction and probability."""
    model = model_ops.load_model(model_table(spark, data_dir), model_version)
    return holdout_preview(sampling.held_out_rows(prepared_rows(spark, data_dir)), model)


# Reference SQL (DuckDB) over the table views, used as a test of the job above.

INDEX_TYPE_CATEGORIES_SQL = f"""
SELECT type, count(*) AS type_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS INTEGER) AS type_index
FROM ({PREPARED_ROWS_SQL}) p
WHERE md5('split:42:' || CAST(line_no AS VARCHAR)) < 'cccccccd' AND type IS NOT NULL
GROUP BY type
"""
