"""Dashboard and monitoring reports over the scored-transaction table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from txnrisk.operators import reports
from txnrisk.operators.calibration import calibrate
from txnrisk.session import reliable_checkpoint, run_folder
from txnrisk.sources.tables import read_table

log = logging.getLogger(__name__)


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_scored")


def working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 scored rows with the greatest transaction IDs."""
    return reports.working_set(scored_table(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures on the working set."""
    return reports.dashboard_kpis(working_set(spark, data_dir))


def fraud_kpis_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures on every distinct scored transaction."""
    return reports.fraud_kpis_total(scored_table(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-set rows per type with shares."""
    return reports.type_distribution(working_set(spark, data_dir))


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged working-set rows per type."""
    return reports.fraud_by_type(working_set(spark, data_dir))


def top_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-probability flagged working-set rows."""
    return reports.top_fraud_alerts(working_set(spark, data_dir))


def probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 greatest-ID working-set rows for the probability scatter."""
    return reports.probability_series(working_set(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 rows in working-set order."""
    return reports.raw_preview(scored_table(spark, data_dir))


def format_kpi_text(spark: SparkSession, data_dir: str, as_of: Column | None = None) -> DataFrame:
    """Dashboard headline figures as display text."""
    return reports.format_kpi_text(dashboard_kpis(spark, data_dir), as_of)


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged transaction of the whole table, once each."""
    return reports.flagged_transactions(scored_table(spark, data_dir))


def fraud_kpis_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly step: transactions, flagged count, volume and rate."""
    return reports.fraud_kpis_by_step(scored_table(spark, data_dir))


def daily_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of send time: transactions, alerts, alert rate, mean probability."""
    return reports.daily_alert_rate(scored_table(spark, data_dir))


def scored_vs_labels_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the live model per day, from fraud labels that arrive after scoring."""
    return reports.live_precision(scored_table(spark, data_dir), read_table(spark, data_dir, "txn_labels"))


def top_alerts_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-probability flagged transactions of each type."""
    return reports.top_alerts_per_type(scored_table(spark, data_dir))


def scored_table_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Scored rows that break the sink's rules, per transaction and problem.

    One copy of each offending row (with its number of copies and problem
    names) is written to ``<quarantine>/rows`` (default: a new folder under
    the shared checkpoint folder).
    """
    groups = reports.with_problems(reports.validation_groups(scored_table(spark, data_dir)))
    target = quarantine or run_folder(spark, "scored_table_validation")
    # The offending transactions are written once; both outputs derive from them.
    groups.write.mode("overwrite").parquet(f"{target}/checks")
    checks = spark.read.parquet(f"{target}/checks")
    reports.quarantine_rows(checks).write.mode("overwrite").parquet(f"{target}/rows")
    return reports.problem_list(checks)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions and flagged ones in ten probability bins."""
    return reports.probability_histogram(scored_table(spark, data_dir))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quantiles of the fraud probability over every stored row."""
    return reports.approx_probability_quantiles(scored_table(spark, data_dir))


def refresh_reports(scored: DataFrame, output: str, as_of: Column | None = None) -> dict[str, str]:
    """Recompute every dashboard report from one snapshot of the scored table.

    The working set is taken once and checkpointed, all reports are computed
    from that same snapshot (so they agree with each other), and each is
    written to ``<output>/<report>``.  Call it on demand or from a streaming
    ``foreachBatch`` after each append.  Returns report name -> folder.
    """
    built = reports.dashboard_reports(reliable_checkpoint(reports.working_set(scored)), as_of)
    return write_reports(built, output)


def write_reports(built: dict[str, DataFrame], output: str) -> dict[str, str]:
    """Write reports to ``<output>/<report>``, replacing earlier ones; returns report name -> folder."""
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{output}/{name}")
    return {name: f"{output}/{name}" for name in built}


def refresh_dashboard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all dashboard reports from one snapshot of txn_scored; returns them as one table.

    Its columns are report, position (from 1), item and value.
    """
    written = refresh_reports(scored_table(spark, data_dir), output or run_folder(spark, "refresh_dashboard"))
    return reports.dashboard_table({name: spark.read.parquet(path) for name, path in written.items()})


def calibrate_live_scores(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The fraud frequency that live scores stand for, as rising steps, saved for later scores.

    The model is trained on 40% fraud, so its probabilities are far too high for
    live traffic.  The steps are written to ``output`` (default: a new folder under
    the shared checkpoint folder).
    """
    scores = reports.distinct_transactions(scored_table(spark, data_dir).select("transaction_id", "fraud_probability"))
    labelled = scores.join(reports.newest_labels(read_table(spark, data_dir, "txn_labels")), "transaction_id")
    target = output or run_folder(spark, "calibrate_live_scores")
    calibrate(labelled).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


WORKING_SET_SQL = "SELECT * FROM txn_scored ORDER BY transaction_id DESC LIMIT 5000"

_DISTINCT_SCORED = "(SELECT DISTINCT * FROM txn_scored)"

DASHBOARD_KPIS_SQL = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE prediction = 1.0) AS fraud_detected,
       coalesce(count(*) FILTER (WHERE prediction = 1.0) * 100.0 / nullif(count(*), 0), 0.0) AS fraud_rate,
       CAST(round_even(coalesce(sum(TRY_CAST(amount AS DECIMAL(38,18))) FILTER (WHERE prediction = 1.0), 0), 2)
            AS DOUBLE) AS fraud_volume
FROM ({WORKING_SET_SQL}) w
"""

FRAUD_KPIS_TOTAL_SQL = f"""
SELECT count(*) AS transactions, count(*) FILTER (WHERE prediction = 1.0) AS flagged,
       coalesce(count(*) FILTER (WHERE prediction = 1.0) * 100.0 / nullif(count(*), 0), 0.0) AS fraud_rate,
       CAST(round_even(coalesce(sum(TRY_CAST(amount AS DECIMAL(38,18))) FILTER (WHERE prediction = 1.0), 0), 2)
            AS DOUBLE) AS flagged_volume,
       coalesce(avg(fraud_probability), 0.0) AS mean_probability
FROM {_DISTINCT_SCORED} d
"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT type AS transaction_type, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM ({WORKING_SET_SQL}) w WHERE type IS NOT NULL GROUP BY type
"""

FRAUD_BY_TYPE_SQL = f"""
SELECT type, count(*) AS count FROM ({WORKING_SET_SQL}) w
WHERE prediction = 1.0 AND type IS NOT NULL GROUP BY type
"""

TOP_FRAUD_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_probability DESC, transaction_id DESC) AS INTEGER) AS alert_rank,
       transaction_id, type, amount, fraud_probability
FROM ({WORKING_SET_SQL}) w WHERE prediction = 1.0
ORDER BY alert_rank LIMIT 20
"""

PROBABILITY_SERIES_SQL = f"""
SELECT transaction_id, fraud_probability, prediction, amount, type
FROM ({WORKING_SET_SQL}) w ORDER BY transaction_id DESC LIMIT 500
"""

RAW_PREVIEW_SQL = "SELECT * FROM txn_scored ORDER BY transaction_id DESC LIMIT 100"

FLAGGED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, timestamp, type, amount, fraud_probability FROM {_DISTINCT_SCORED} d
WHERE prediction = 1.0
"""

FRAUD_KPIS_BY_STEP_SQL = f"""
SELECT step, count(*) AS transactions, count(*) FILTER (WHERE prediction = 1.0) AS flagged,
       CAST(round_even(coalesce(sum(TRY_CAST(amount AS DECIMAL(38,18))) FILTER (WHERE prediction = 1.0), 0), 2)
            AS DOUBLE) AS flagged_volume,
       count(*) FILTER (WHERE prediction = 1.0) * 100.0 / count(*) AS fraud_rate
FROM {_DISTINCT_SCORED} d GROUP BY step
"""

DAILY_ALERT_RATE_SQL = f"""
SELECT CAST(epoch_ms(timestamp * 1000) AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE prediction = 1.0) AS flagged,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS alert_rate,
       avg(fraud_probability) AS mean_probability
FROM {_DISTINCT_SCORED} d GROUP BY 1
"""

SCORED_VS_LABELS_SQL = f"""
WITH l AS (SELECT transaction_id, arg_max(isFraud, label_id) AS label FROM txn_labels
           WHERE transaction_id IS NOT NULL AND isFraud IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(epoch_ms(timestamp * 1000) AS DATE) AS day, count(*) AS transactions,
             count(label) AS labelled, count(label) FILTER (WHERE prediction = 1.0) AS flagged,
             count(*) FILTER (WHERE label = 1) AS fraud_rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS true_positives
      FROM {_DISTINCT_SCORED} d LEFT JOIN l USING (transaction_id) GROUP BY 1)
SELECT *, true_positives / nullif(flagged, 0) AS precision, true_positives / nullif(fraud_rows, 0) AS recall FROM c
"""

TOP_ALERTS_PER_TYPE_SQL = f"""
SELECT type, alert_rank, transaction_id, amount, fraud_probability FROM (
  SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY fraud_probability DESC, transaction_id DESC)
                    AS INTEGER) AS alert_rank, transaction_id, amount, fraud_probability
  FROM {_DISTINCT_SCORED} d WHERE prediction = 1.0 AND type IS NOT NULL) r
WHERE alert_rank <= 5
"""

SCORED_TABLE_VALIDATION_SQL = """
WITH g AS (
  SELECT transaction_id, count(*) AS n,
         count(*) FILTER (WHERE prediction IS DISTINCT FROM
                          (CASE WHEN fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END)) AS prediction_mismatch,
         count(*) FILTER (WHERE fraud_probability IS NULL OR isnan(fraud_probability)
                          OR fraud_probability < 0 OR fraud_probability > 1) AS probability_out_of_range,
         count(*) FILTER (WHERE type IS NULL) AS null_type
  FROM txn_scored GROUP BY transaction_id)
SELECT transaction_id, problem, occurrences FROM (
  SELECT transaction_id, 'prediction_mismatch' AS problem, prediction_mismatch AS occurrences FROM g
  UNION ALL SELECT transaction_id, 'probability_out_of_range', probability_out_of_range FROM g
  UNION ALL SELECT transaction_id, 'null_type', null_type FROM g
  UNION ALL SELECT transaction_id, 'repeated_row', CASE WHEN n > 1 THEN n ELSE 0 END FROM g) u
WHERE occurrences > 0
"""

PROBABILITY_HISTOGRAM_SQL = f"""
WITH b AS (
  SELECT least(CAST(floor(fraud_probability * 10) AS INTEGER), 9) AS bin, prediction
  FROM {_DISTINCT_SCORED} d
  WHERE NOT isnan(fraud_probability) AND fraud_probability >= 0 AND fraud_probability <= 1)
SELECT CAST(r.bin AS INTEGER) AS bin, r.bin / 10.0 AS bin_low, count(b.bin) AS rows,
       count(b.bin) FILTER (WHERE b.prediction = 1.0) AS flagged
FROM range(10) r(bin) LEFT JOIN b ON b.bin = r.bin GROUP BY r.bin
"""

REFRESH_DASHBOARD_SQL = f"""
WITH k AS ({DASHBOARD_KPIS_SQL}), w AS ({WORKING_SET_SQL})
SELECT 'kpis' AS report, 1 AS position, 'total_transactions' AS item, CAST(total_transactions AS DOUBLE) AS value FROM k
UNION ALL SELECT 'kpis', 2, 'fraud_detected', fraud_detected FROM k
UNION ALL SELECT 'kpis', 3, 'fraud_rate', fraud_rate FROM k
UNION ALL SELECT 'kpis', 4, 'fraud_volume', fraud_volume FROM k
UNION ALL SELECT 'type_distribution', row_number() OVER (ORDER BY count(*) DESC, type), type, count(*)
          FROM w WHERE type IS NOT NULL GROUP BY type
UNION ALL SELECT 'fraud_by_type', row_number() OVER (ORDER BY type), type, count(*)
          FROM w WHERE type IS NOT NULL AND prediction = 1.0 GROUP BY type
UNION ALL SELECT 'probability_series', row_number() OVER (ORDER BY transaction_id DESC) AS n, transaction_id, fraud_probability
          FROM w QUALIFY n <= 500
UNION ALL SELECT 'top_fraud_alerts', row_number() OVER (ORDER BY fraud_probability DESC, transaction_id DESC) AS n,
                 transaction_id, fraud_probability
          FROM w WHERE prediction = 1.0 QUALIFY n <= 20
UNION ALL SELECT 'raw_preview', row_number() OVER (ORDER BY transaction_id DESC) AS n, transaction_id, fraud_probability
          FROM w QUALIFY n <= 100
"""
