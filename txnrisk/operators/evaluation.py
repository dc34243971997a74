"""Quality of saved models against the labels of the cleaned table.

Each model scores rows with a projection of literals, so several versions are
scored in one scan (one probability column per version, then unpivoted) with
no join against the model table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import RiskModel, scorable
from txnrisk.operators.ordered import totals_before

#: Threshold ladder 0.05, 0.10, ..., 0.95 (as written decimals).
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def score_versions(df: DataFrame, models: list[RiskModel], label: str = "isFraud",
                   keep: list[str] = ()) -> DataFrame:
    """Long table (model_version, actual, fraud_probability, prediction) for every row and model."""
    rows = scorable(df)
    cols = {f"_p{m.model_version}": m.probability() for m in models}
    wide = rows.select(*keep, F.col(label).alias("actual"), *[c.alias(n) for n, c in cols.items()])
    pairs = ", ".join(f"{m.model_version}L, `_p{m.model_version}`" for m in models)
    long = wide.select(*keep, "actual",
                       F.expr(f"stack({len(models)}, {pairs}) as (model_version, fraud_probability)"))
    thresholds = F.create_map(*[x for m in models for x in (F.lit(m.model_version), F.lit(float(m.threshold)))])
    return long.withColumn(
        "prediction",
        F.when(F.col("fraud_probability") > thresholds[F.col("model_version")], F.lit(1.0)).otherwise(F.lit(0.0)))


def confusion(scored: DataFrame) -> DataFrame:
    """Exactly four rows: actual in {0, 1} x predicted in {0.0, 1.0}, zeros included."""
    a, p = F.col("actual"), F.col("prediction")
    agg = scored.agg(*[F.count_if((a == x) & (p == y)).alias(f"c{x}{int(y)}") for x in (0, 1) for y in (0.0, 1.0)])
    return agg.select(F.expr(
        "stack(4, 0, 0.0D, c00, 0, 1.0D, c01, 1, 0.0D, c10, 1, 1.0D, c11) as (actual, predicted, rows)"))


def version_quality(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Flags, precision, recall and exact ROC AUC per model, from one pass over its rows.

    AUC is the share of (fraud, non-fraud) pairs ranked right, ties half.  Rows are
    first counted per distinct probability, which also decides whether they are
    flagged; running negative counts in probability order come from
    ``totals_before``, which spreads the work over ranges instead of sorting a
    model's scores in one task.
    """
    fraud = F.col("actual") == 1
    counts = scored.groupBy("model_version", "fraud_probability", "prediction").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("pos"), F.count_if(F.col("actual") == 0).alias("neg"))
    running = totals_before(counts, ["model_version"], ["fraud_probability"], {"neg": F.col("neg")}, ranges)
    # Twice the number of correctly ranked pairs, as an exact decimal.
    pairs2 = F.col("pos").cast("decimal(38,0)") * (F.col("neg_before") * 2 + F.col("neg")).cast("decimal(38,0)")
    flagged = F.col("prediction") == 1.0
    none = F.lit(0).cast("long")
    agg = running.groupBy("model_version").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(pairs2).alias("_pairs2"),
        F.sum(F.when(flagged, F.col("rows")).otherwise(none)).alias("flagged"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(none)).alias("true_positives"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0
    return agg.select("model_version", "positives", "negatives", "flagged", "true_positives",
                      F.try_divide(F.col("true_positives").cast("double"), F.col("flagged")).alias("precision"),
                      F.try_divide(F.col("true_positives").cast("double"), F.col("positives")).alias("recall"),
                      F.when(denom > 0, F.col("_pairs2").cast("double") / denom).alias("auc"))


def auc_by_version(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC per model, with its numbers of fraud and other rows."""
    unflagged = scored.withColumn("prediction", F.lit(0.0))  # flags don't matter here
    return version_quality(unflagged, ranges).select("model_version", "positives", "negatives", "auc")


def threshold_sweep(scored: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Flagged count, precision and recall at each threshold, in one pass."""
    p, fraud = F.col("fraud_probability"), F.col("actual") == 1
    aggs = [F.count_if(fraud).alias("_fraud")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(p > F.lit(t)).alias(f"f{i}"), F.count_if((p > F.lit(t)) & fraud).alias(f"t{i}")]
    wide = scored.agg(*aggs)
    body = ", ".join(f"{t}D, f{i}, t{i}" for i, t in enumerate(thresholds))
    long = wide.select("_fraud", F.expr(f"stack({len(thresholds)}, {body}) as (threshold, flagged, true_positives)"))
    return long.select("threshold", "flagged", "true_positives",
                       F.try_divide(F.col("true_positives").cast("double"), F.col("flagged")).alias("precision"),
                       F.try_divide(F.col("true_positives").cast("double"), F.col("_fraud")).alias("recall"))


def compare_versions(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Flagged count, precision, recall and AUC for every version."""
    return version_quality(scored, ranges).select(
        "model_version", "flagged", "true_positives", "precision", "recall", "auc")


def drift_by_step(scored: DataFrame) -> DataFrame:
    """Per model version and step: rows, labelled fraud, mean probability and flagged share."""
    agg = scored.groupBy("model_version", "step").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("actual") == 1).alias("fraud_rows"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.count_if(F.col("prediction") == 1.0).alias("flagged"))
    return agg.select("model_version", "step", "rows", "fraud_rows", "mean_probability", "flagged",
                      (F.col("flagged") / F.col("rows")).alias("flagged_share"))
