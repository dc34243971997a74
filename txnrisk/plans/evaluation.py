"""Scoring stored transactions and measuring saved models on labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import score, scorable
from txnrisk.operators import evaluation
from txnrisk.operators import model as model_ops
from txnrisk.plans.preparation import cleaned_table
from txnrisk.sources.tables import read_table


def _models(spark: SparkSession, data_dir: str, version: int | None):
    table = read_table(spark, data_dir, "risk_models")
    return [model_ops.load_model(table, version)]


def score_transaction_table(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Every scorable txn_raw row (dirty and repeated ones too) scored by one model."""
    model = _models(spark, data_dir, model_version)[0]
    rows = scorable(read_table(spark, data_dir, "txn_raw"))
    return score(rows, model).select("line_no", "type", "amount", "isFraud", "prediction", "fraud_probability")


def evaluate_model_confusion(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Confusion matrix of one model on the cleaned labelled table (four rows)."""
    scored = evaluation.score_versions(cleaned_table(spark, data_dir), _models(spark, data_dir, model_version))
    return evaluation.confusion(scored)


def model_roc_auc(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Exact ROC AUC of one model on the cleaned labelled table."""
    models = _models(spark, data_dir, model_version)
    scored = evaluation.score_versions(cleaned_table(spark, data_dir), models)
    out = evaluation.auc_by_version(scored)
    # With no rows the aggregation is empty; report the version with zero counts.
    return out.unionByName(
        scored.sparkSession.createDataFrame([(models[0].model_version, 0, 0, None)],
                                            "model_version bigint, positives bigint, negatives bigint, auc double")
    ).groupBy("model_version").agg(F.max("positives").alias("positives"), F.max("negatives").alias("negatives"),
                                   F.max("auc").alias("auc"))


def threshold_sweep(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Flagged, true positives, precision and recall at thresholds 0.05..0.95."""
    scored = evaluation.score_versions(cleaned_table(spark, data_dir), _models(spark, data_dir, model_version))
    return evaluation.threshold_sweep(scored)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved version on the same cleaned data: flags, precision, recall, AUC."""
    models = model_ops.load_models(read_table(spark, data_dir, "risk_models"))
    scored = evaluation.score_versions(cleaned_table(spark, data_dir), models)
    return evaluation.compare_versions(scored)


def model_drift_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved version's mean score and flag rate per hourly step of the cleaned labelled table."""
    models = model_ops.load_models(read_table(spark, data_dir, "risk_models"))
    scored = evaluation.score_versions(cleaned_table(spark, data_dir), models, keep=["step"])
    return evaluation.drift_by_step(scored)
