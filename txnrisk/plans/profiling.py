"""Profiles of the labelled transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import network_risk, profiles
from txnrisk.plans.messages import decoded_records
from txnrisk.plans.preparation import DEDUP_KEEP_FIRST_SQL, cleaned_table, raw_table
from txnrisk.schemas import MONEY_COLUMNS
from txnrisk.session import reliable_checkpoint
from txnrisk.sources.messages import valid_messages


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled fraud share per type as stored, uncleaned."""
    return profiles.fraud_rate_by_type(raw_table(spark, data_dir))


def balance_error_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and payee balance errors for every labelled row."""
    return profiles.balance_error_features(raw_table(spark, data_dir))


def balance_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-error counts and mean errors per type and label."""
    return profiles.balance_error_profile(raw_table(spark, data_dir))


def amount_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and median amount per type as stored."""
    return profiles.amount_stats_by_type(raw_table(spark, data_dir))


def approx_distinct_senders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct senders per type."""
    return profiles.approx_distinct_senders_by_type(raw_table(spark, data_dir))


def top_fraud_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 payees receiving the most labelled fraud in the cleaned table."""
    return profiles.top_fraud_payees(cleaned_table(spark, data_dir, ["nameDest", "isFraud"]))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 sending accounts with the busiest single hour in the cleaned table."""
    return profiles.sender_velocity(cleaned_table(spark, data_dir, ["nameOrig", "isFraud"]))


def payee_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 payees with the most distinct senders in the cleaned table."""
    return profiles.payee_fan_in(cleaned_table(spark, data_dir, ["nameDest", "nameOrig", "isFraud"]))


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every account of the cleaned table, spread from labelled fraud along payments."""
    return network_risk.account_risk(cleaned_table(spark, data_dir, ["nameOrig", "nameDest", "isFraud"]))


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned transaction, its sender's transactions and their amount in the 24 steps before."""
    return profiles.velocity_features(cleaned_table(spark, data_dir, ["nameOrig"]))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of accounts linked by fraudulent transactions of the cleaned table."""
    return profiles.fraud_rings(cleaned_table(spark, data_dir, ["nameOrig", "nameDest", "isFraud"]))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of live transactions has moved from the cleaned labelled data.

    Of each live transaction the first valid delivery counts.
    """
    balances = ["oldbalanceDest", "newbalanceDest"]
    labelled = cleaned_table(spark, data_dir, balances)
    valid = valid_messages(decoded_records(spark, data_dir, ["record_id"]))
    fields = ["type", "step", *MONEY_COLUMNS]
    live = valid.groupBy("transaction_id").agg(F.min_by(F.struct(*fields), "record_id").alias("m")).select("m.*")
    return profiles.feature_drift(reliable_checkpoint(labelled.select(*fields)), reliable_checkpoint(live))


FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM txn_raw WHERE type IS NOT NULL AND isFraud IS NOT NULL GROUP BY type
"""

BALANCE_ERROR_FEATURES_SQL = """
SELECT line_no, (newbalanceOrig + amount) - oldbalanceOrg AS errorBalanceOrig,
       (oldbalanceDest + amount) - newbalanceDest AS errorBalanceDest
FROM txn_raw
"""

BALANCE_ERROR_PROFILE_SQL = """
SELECT type, isFraud, count(*) AS rows,
       count(*) FILTER (WHERE (newbalanceOrig + amount) - oldbalanceOrg = 0) AS orig_zero,
       count(*) FILTER (WHERE (oldbalanceDest + amount) - newbalanceDest = 0) AS dest_zero,
       avg((newbalanceOrig + amount) - oldbalanceOrg) AS mean_error_orig,
       avg((oldbalanceDest + amount) - newbalanceDest) AS mean_error_dest
FROM txn_raw
WHERE type IS NOT NULL AND isFraud IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
  AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
  AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
  AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
GROUP BY type, isFraud
"""

AMOUNT_STATS_BY_TYPE_SQL = """
SELECT type, count(*) AS rows,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS amount_rows,
       min(amount) FILTER (WHERE NOT isnan(amount)) AS min_amount,
       max(amount) FILTER (WHERE NOT isnan(amount)) AS max_amount,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS mean_amount,
       quantile_disc(amount, 0.5) FILTER (WHERE NOT isnan(amount)) AS median_amount
FROM txn_raw WHERE type IS NOT NULL GROUP BY type
"""

CLEANED_CTE = """
WITH c AS (
  SELECT * FROM txn_raw
  WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND nameOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND nameDest IS NOT NULL
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
    AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
    AND isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY step, type, amount, oldbalanceOrg, newbalanceOrig ORDER BY line_no) = 1
)
"""

TOP_FRAUD_PAYEES_SQL = CLEANED_CTE + """, p AS (
  SELECT nameDest, count(*) FILTER (WHERE isFraud = 1) AS fraud_rows,
         CAST(round_even(coalesce(sum(TRY_CAST(amount AS DECIMAL(38,18))) FILTER (WHERE isFraud = 1), 0), 2) AS DOUBLE)
           AS fraud_amount,
         count(*) AS all_rows
  FROM c GROUP BY nameDest
)
SELECT CAST(row_number() OVER (ORDER BY fraud_rows DESC, fraud_amount DESC, nameDest ASC) AS INTEGER) AS payee_rank,
       nameDest, fraud_rows, fraud_amount, all_rows
FROM p WHERE fraud_rows >= 1
ORDER BY payee_rank LIMIT 20
"""

SENDER_VELOCITY_SQL = CLEANED_CTE + """,
h AS (SELECT nameOrig, step, count(*) AS n, sum(TRY_CAST(amount AS DECIMAL(38,18))) AS volume,
             count(*) FILTER (WHERE isFraud = 1) AS fraud
      FROM c GROUP BY nameOrig, step),
s AS (SELECT nameOrig, max(n) AS peak_hour_transactions, sum(n) AS transactions, count(*) AS active_steps,
             CAST(round_even(sum(volume), 2) AS DOUBLE) AS volume, sum(fraud) AS fraud_rows
      FROM h GROUP BY nameOrig)
SELECT CAST(row_number() OVER (ORDER BY peak_hour_transactions DESC, transactions DESC, nameOrig) AS INTEGER)
         AS sender_rank, nameOrig, peak_hour_transactions, CAST(transactions AS BIGINT) AS transactions,
       active_steps, volume, CAST(fraud_rows AS BIGINT) AS fraud_rows
FROM s ORDER BY sender_rank LIMIT 50
"""

PAYEE_FAN_IN_SQL = CLEANED_CTE + """,
pr AS (SELECT nameDest, nameOrig, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS fraud
       FROM c GROUP BY nameDest, nameOrig),
p AS (SELECT nameDest, count(*) AS senders, sum(n) AS transactions, sum(fraud) AS fraud_rows,
             count(*) FILTER (WHERE fraud > 0) AS fraud_senders
      FROM pr GROUP BY nameDest)
SELECT CAST(row_number() OVER (ORDER BY senders DESC, transactions DESC, nameDest) AS INTEGER) AS payee_rank,
       nameDest, senders, CAST(transactions AS BIGINT) AS transactions, CAST(fraud_rows AS BIGINT) AS fraud_rows,
       fraud_senders, fraud_rows / transactions AS fraud_share
FROM p ORDER BY payee_rank LIMIT 50
"""

VELOCITY_FEATURES_SQL = f"""
WITH c AS ({DEDUP_KEEP_FIRST_SQL}),
h AS (SELECT nameOrig, step, count(*) AS n, sum(TRY_CAST(amount AS DECIMAL(38, 12))) AS a FROM c GROUP BY ALL),
w AS (SELECT nameOrig, step, sum(n) OVER earlier AS n, sum(a) OVER earlier AS a FROM h
      WINDOW earlier AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT line_no, CAST(coalesce(n, 0) AS BIGINT) AS sender_count,
       coalesce(CAST(round_even(a, 2) AS DOUBLE), 0) AS sender_amount
FROM c JOIN w USING (nameOrig, step)
"""

FRAUD_RINGS_SQL = f"""
WITH RECURSIVE f AS (SELECT nameOrig, nameDest, amount FROM ({DEDUP_KEEP_FIRST_SQL}) d WHERE isFraud = 1),
e AS (SELECT nameOrig AS a, nameDest AS b FROM f UNION SELECT nameDest, nameOrig FROM f),
reach AS (SELECT a, a AS b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b),
m AS (SELECT a AS account, min(b) AS ring_id FROM reach GROUP BY a),
s AS (SELECT ring_id, count(*) AS ring_rows, CAST(round_even(sum(TRY_CAST(amount AS DECIMAL(38,18))), 2) AS DOUBLE) AS ring_amount
      FROM f JOIN m ON m.account = f.nameOrig GROUP BY ring_id)
SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_rows, ring_amount FROM m JOIN s USING (ring_id)
"""
