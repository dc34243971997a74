"""Streams that bring labelled fraud back to live payments.

Both jobs keep one row of state per transaction, however far apart its records
arrive, and write what each micro-batch changed under its batch id.  Of each
transaction the newest batch counts, so an alert can be corrected or withdrawn, and a
retried batch only replaces itself.  No watermark drops state, which therefore
grows with the transactions and belongs in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.money import cents, exact_sum, large_sum
from txnrisk.plans.preparation import cleaned_table
from txnrisk.session import reliable_checkpoint, run_folder
from txnrisk.sources.messages import decode_messages, text_field, valid_messages
from txnrisk.sources.sinks import read_batches, resolve_latest, write_batch
from txnrisk.sources.tables import stream_table
from txnrisk.streaming.runner import run_stream

WRONG_DECISIONS_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, timestamp, type, amount, prediction, fraud_probability FROM txn_scored),
l AS (SELECT * FROM txn_labels WHERE transaction_id IS NOT NULL AND isFraud IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY label_id DESC) = 1)
SELECT transaction_id, CASE WHEN isFraud = 1 THEN 'missed_fraud' ELSE 'false_alarm' END AS error,
       timestamp, type, amount, fraud_probability, label_id, labelled_at
FROM s JOIN l USING (transaction_id)
WHERE (prediction = 0 AND isFraud = 1) OR (prediction = 1 AND isFraud = 0)
"""


def fraud_by_hour(clean: DataFrame) -> DataFrame:
    """Labelled fraud received per payee and hourly step: rows and exact amount."""
    return clean.where(F.col("isFraud") == 1).groupBy("nameDest", "step").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum(F.col("amount")).alias("small"), large_sum(F.col("amount")).alias("large"))


def with_earlier_fraud(payments: DataFrame, known: DataFrame) -> DataFrame:
    """``payments`` with the rows and amount of ``known`` fraud that their payee received in earlier steps.

    Running totals need one row per payee and hour only, so a payee with a large
    part of all payments is no large group.
    """
    hours = payments.where("nameDest is not null").select("nameDest", "step").distinct()
    earlier = Window.partitionBy("nameDest").orderBy("step").rangeBetween(Window.unboundedPreceding, -1)
    totals = known.unionByName(hours, allowMissingColumns=True).groupBy("nameDest", "step").agg(
        *[F.sum(c).alias(c) for c in ("rows", "small", "large")])
    before = totals.select("nameDest", "step", F.sum("rows").over(earlier).alias("fraud_rows"), (
        cents(F.sum("small").over(earlier)) + F.coalesce(F.sum("large").over(earlier), F.lit(0.0))).alias("fraud_amount"))
    return payments.join(before.where("fraud_rows > 0"), ["nameDest", "step"], "left")


def screen_payments(records: DataFrame, known: DataFrame, target: str) -> DataFrame:
    """Alerts on a stream of topic records: payments to payees with earlier ``known`` fraud.

    The first valid delivery of a transaction counts (smallest record_id).  If it
    arrives after a later one, the alert follows it.  A restart with the same
    ``target`` resumes from the checkpointed state.
    """
    spark = records.sparkSession
    valid = valid_messages(decode_messages(records, keep=["record_id", "value"]))
    first = F.struct("record_id", text_field(F.col("value"), "nameDest").alias("nameDest"), "step", "amount")
    payments = valid.select("transaction_id", first.alias("first")).groupBy("transaction_id").agg(F.min("first").alias("first"))

    def screen(batch: DataFrame, batch_id: int) -> None:
        # Written once, as the screening reads the batch twice.
        write_batch(batch.select("transaction_id", "first.*"), f"{target}/payments", batch_id)
        changed = spark.read.parquet(f"{target}/payments/batch_id={batch_id}")
        write_batch(with_earlier_fraud(changed, known), f"{target}/alerts", batch_id)

    run_stream(payments, f"{target}/checkpoint", screen, output_mode="update")
    latest = resolve_latest(read_batches(spark, f"{target}/alerts"), ["transaction_id"])
    return latest.where("fraud_rows > 0").select(
        "record_id", "transaction_id", "nameDest", "step", "amount", "fraud_rows", "fraud_amount")


def screen_live_payments(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Live payments to accounts that had received labelled fraud in an earlier hour."""
    known = reliable_checkpoint(fraud_by_hour(cleaned_table(spark, data_dir, ["nameDest", "isFraud"])))
    return screen_payments(stream_table(spark, data_dir, "txn_messages"), known, output or run_folder(spark, "screen_live_payments"))


def wrong_decisions(scored: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """Scored transactions that their newest label contradicts, from two streams in any order.

    Labels without a transaction_id or isFraud are ignored.  A newer label changes or
    withdraws a report, an older one that arrives late changes nothing.  Transactions and
    labels wait for each other in the checkpointed state.
    """
    spark = scored.sparkSession
    decision = F.struct("timestamp", "type", "amount", "fraud_probability", "prediction")
    label = F.struct("label_id", "labelled_at", "isFraud")
    both = scored.select("transaction_id", decision.alias("decision")).unionByName(
        labels.where("isFraud is not null").select("transaction_id", label.alias("label")), allowMissingColumns=True)
    state = both.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.min("decision").alias("decision"), F.max("label").alias("label"))

    def report(batch: DataFrame, batch_id: int) -> None:
        judged = batch.where("decision is not null and label is not null").select("transaction_id", "decision.*", "label.*")
        write_batch(judged, f"{target}/judged", batch_id)

    run_stream(state, f"{target}/checkpoint", report, output_mode="update")
    latest = resolve_latest(read_batches(spark, f"{target}/judged"), ["transaction_id"])
    error = F.when((F.col("prediction") == 0.0) & (F.col("isFraud") == 1), "missed_fraud").when(
        (F.col("prediction") == 1.0) & (F.col("isFraud") == 0), "false_alarm")
    return latest.withColumn("error", error).where("error is not null").select(
        "transaction_id", "error", "timestamp", "type", "amount", "fraud_probability", "label_id", "labelled_at")


def stream_wrong_decisions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Missed fraud and false alarms of the live model, as labels arrive."""
    return wrong_decisions(stream_table(spark, data_dir, "txn_scored"), stream_table(spark, data_dir, "txn_labels"),
                           output or run_folder(spark, "stream_wrong_decisions"))
