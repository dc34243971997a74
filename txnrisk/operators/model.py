"""Training the logistic-regression fraud model and managing saved versions.

Training uses Spark ML: ``LogisticRegression`` with elastic-net
regularisation, fitted on features standardised to unit sample standard
deviation (intercept unpenalised), which minimises

    mean log-loss + reg * (a * sum|w| + (1 - a) / 2 * sum w^2)

over the scaled weights.  Its distributed optimiser aggregates gradients with
``treeAggregate``; only the coefficients return to the driver.

A fitted model is exported as one row of the model table (type labels,
feature names, coefficients, intercept and settings), so fitted and stored
models share a single scoring path (``functions.features.RiskModel``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import RiskModel, feature_array, feature_expr, feature_names
from txnrisk.schemas import MODEL_SCHEMA

#: Hyperparameters of the production model.
MAX_ITER = 20
REG_PARAM = 0.1
ELASTIC_NET_PARAM = 0.8
THRESHOLD = 0.5


def index_type_categories(train: DataFrame) -> DataFrame:
    """Types of the training rows numbered by descending count, ties by name.

    With k types the indices are 0..k-1; an unseen or null type maps to k and
    gets no indicator.
    """
    counts = train.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("type_count"))
    # One row per distinct type, so a global window over the counts is small.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("type_count").desc(), F.col("type").asc())
    return counts.select("type", "type_count", (F.row_number().over(order) - 1).cast("int").alias("type_index"))


def type_labels(train: DataFrame) -> list[str]:
    """The training types in index order (collected: one string per type)."""
    return [r["type"] for r in index_type_categories(train).orderBy("type_index").collect()]


def assemble_feature_vectors(df: DataFrame, labels: list[str], keep: list[str] = ("line_no",)) -> DataFrame:
    """Each row's model input as ``array<double>`` (8 numbers, then one indicator per label)."""
    return df.select(*keep, feature_array(labels).alias("features"))


#: Rows per partition of the optimizer's input; each iteration runs one task per partition.
ROWS_PER_FIT_PARTITION = 1_000_000


def fit_logistic(train: DataFrame, labels: list[str], label_col: str = "isFraud", max_iter: int = MAX_ITER,
                 reg_param: float = REG_PARAM, elastic_net_param: float = ELASTIC_NET_PARAM,
                 tol: float = 1e-6, threshold: float = THRESHOLD, version: int = 1,
                 trained_at: dt.datetime | None = None, rows: int | None = None):
    """Fit the model on ``train`` and return (Spark ML model, exported ``RiskModel``).

    With ``rows`` (the number of training rows) the input is coalesced to
    about ``ROWS_PER_FIT_PARTITION`` rows per partition, without a shuffle,
    so small training sets do not pay for many near-empty tasks per iteration.
    """
    data = train.select(array_to_vector(feature_array(labels)).alias("features"),
                        F.col(label_col).cast("double").alias("label"))
    if rows is not None:
        data = data.coalesce(max(1, -(-rows // ROWS_PER_FIT_PARTITION)))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=elastic_net_param, standardization=True, fitIntercept=True,
                            tol=tol, threshold=threshold, family="binomial")
    fitted = lr.fit(data)
    exported = RiskModel(model_version=version, type_labels=list(labels), feature_names=feature_names(labels),
                         coefficients=[float(c) for c in fitted.coefficients.toArray()],
                         intercept=float(fitted.intercept), threshold=threshold, max_iter=max_iter,
                         reg_param=reg_param, elastic_net_param=elastic_net_param,
                         trained_at=trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return fitted, exported


def coefficient_table(spark: SparkSession, model: RiskModel) -> DataFrame:
    """'intercept' first, then one row per feature, with unscaled coefficients."""
    rows = [("intercept", model.intercept)] + list(zip(model.feature_names, model.coefficients))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def model_rows(spark: SparkSession, models: list[RiskModel]) -> DataFrame:
    """Models as rows of the model table."""
    rows = [(m.model_version, m.trained_at, m.type_labels, m.feature_names, m.coefficients, m.intercept,
             m.threshold, m.max_iter, m.reg_param, m.elastic_net_param) for m in models]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(spark: SparkSession, fitted: LogisticRegressionModel, exported: RiskModel, folder: str) -> None:
    """Save the Spark ML model and its model-table row under ``folder``, replacing earlier ones."""
    fitted.write().overwrite().save(f"{folder}/spark_model")
    model_rows(spark, [exported]).write.mode("overwrite").parquet(f"{folder}/risk_models")


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    """The model table that a training run saved under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/risk_models")


def load_models(models: DataFrame, version: int | None = None) -> list[RiskModel]:
    """Read model rows (all, or one version) into parameters, newest first.

    The model table holds one small row per version.
    """
    rows = models if version is None else models.where(F.col("model_version") == F.lit(version))
    got = rows.orderBy(F.col("model_version").desc()).collect()
    if not got:
        raise LookupError(f"no model version {version}" if version is not None else "model table is empty")
    return [RiskModel.from_row(r) for r in got]


def load_model(models: DataFrame, version: int | None = None) -> RiskModel:
    """One model: the given version, or the highest."""
    if version is None:
        row = models.orderBy(F.col("model_version").desc()).limit(1).collect()
        if not row:
            raise LookupError("model table is empty")
        return RiskModel.from_row(row[0])
    return load_models(models, version)[0]


def objective(df: DataFrame, model: RiskModel, label_col: str = "isFraud") -> float:
    """Value of the training objective for ``model`` on ``df`` (a model check).

    Computed with one aggregation over the rows: mean log-loss plus the
    elastic-net penalty on coefficients scaled by each feature's sample
    standard deviation.
    """
    z = model.margin()
    y = F.col(label_col).cast("double")
    # log(1 + exp(-|z|)) + max(z, 0) - y z, written to avoid overflow.
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
    aggs = [F.avg(loss).alias("loss")] + [F.stddev_samp(feature_expr(n)).alias(f"s{i}")
                                         for i, n in enumerate(model.feature_names)]
    row = df.agg(*aggs).first()
    l1 = l2 = 0.0
    for i, c in enumerate(model.coefficients):
        s = row[f"s{i}"] or 0.0
        l1 += abs(c * s)
        l2 += (c * s) ** 2
    a = model.elastic_net_param
    return float(row["loss"]) + model.reg_param * (a * l1 + (1 - a) / 2 * l2)


def load_saved_model(spark: SparkSession, folder: str) -> RiskModel:
    """The model a training run saved under ``folder`` (its model-table row)."""
    return load_model(spark.read.parquet(f"{folder}/risk_models"))


def score_with_spark_model(df: DataFrame, fitted: LogisticRegressionModel, labels: list[str]) -> DataFrame:
    """Score with a fitted Spark ML model: prediction and probability of fraud.

    The class-1 probability is element 1 of the model's probability vector,
    taken with ``vector_to_array`` inside the JVM (no Python function).
    """
    with_features = df.withColumn("features", array_to_vector(feature_array(labels)))
    out = fitted.transform(with_features)
    return out.withColumn("fraud_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability")


def load_spark_model(folder: str) -> LogisticRegressionModel:
    """The Spark ML model a training run saved under ``folder``."""
    return LogisticRegressionModel.load(f"{folder}/spark_model")
