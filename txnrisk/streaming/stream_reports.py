"""Stateful reports over the transaction topic stream.

One stream keeps a row of state per transaction: its first valid delivery (the
one with the smallest record_id) and the number of deliveries, however far
apart they arrive.  No watermark drops state or late records, so the state
grows with the transactions; it belongs in the RocksDB state store, which
``build_session`` selects.  Rejected records share one more row.

The stream runs in ``update`` mode: every micro-batch writes the rows it changed
under its batch id, and each transaction's row from the newest batch counts.
All reports are read from that table, and a retried batch only rewrites itself.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import score
from txnrisk.functions.money import exact_cents
from txnrisk.operators.model import load_model
from txnrisk.schemas import MESSAGE_COLUMNS
from txnrisk.session import run_folder
from txnrisk.sources import messages
from txnrisk.sources.sinks import read_batches, resolve_latest, write_batch
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.runner import run_stream

log = logging.getLogger(__name__)

#: Seconds from 1970 to either end of what a timestamp (64 bits of microseconds) can hold, less a day.
MOST_SECONDS = 2 ** 63 // 1_000_000 - 86_400


def deliveries(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Run the stream over txn_messages and return its table.

    One row per transaction: the fields of its first valid delivery, with
    record_id and broker_ts, and ``deliveries``.  The row with a null
    transaction_id counts the rejected records.  A restart with the same
    ``target`` resumes from the checkpointed state.
    """
    decoded = messages.decode_messages(stream_table(spark, data_dir, "txn_messages"), keep=["record_id", "broker_ts"])
    fields = ["record_id", "broker_ts", *[c for c in MESSAGE_COLUMNS if c != "transaction_id"]]
    state = decoded.groupBy("transaction_id").agg(F.min(F.struct(*fields)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    run_stream(state, f"{target}/checkpoint", lambda batch, batch_id: write_batch(batch, f"{target}/updates", batch_id),
               output_mode="update")
    latest = resolve_latest(read_batches(spark, f"{target}/updates"), ["transaction_id"])
    return latest.select("transaction_id", "first.*", "deliveries")


def _scored_transactions(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    model = load_model(read_table(spark, data_dir, "risk_models"))
    return score(deliveries(spark, data_dir, target).where("transaction_id is not null"), model)


def stream_dedup_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per transaction: its first valid record, broker time and delivery count."""
    found = deliveries(spark, data_dir, output or run_folder(spark, "stream_dedup_transactions"))
    return found.where("transaction_id is not null").select("transaction_id", "record_id", "broker_ts", "deliveries")


def stream_running_kpis(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running totals: records, valid and rejected records, transactions, flagged count and volume."""
    model = load_model(read_table(spark, data_dir, "risk_models"))
    found = score(deliveries(spark, data_dir, output or run_folder(spark, "stream_running_kpis")), model)
    valid = F.col("transaction_id").isNotNull()
    flagged = valid & (F.col("prediction") == 1.0)
    records = F.coalesce(F.sum("deliveries"), F.lit(0))
    rejected = F.coalesce(F.sum(F.when(~valid, F.col("deliveries"))), F.lit(0))
    return found.agg(records.alias("records"), (records - rejected).alias("valid_records"), rejected.alias("rejected_records"),
                     F.count_if(valid).alias("transactions"), F.count_if(flagged).alias("flagged"),
                     exact_cents(F.when(flagged, F.col("amount"))).alias("flagged_volume"))


def stream_type_mix(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Transactions and flagged transactions per type (first deliveries), with shares."""
    scored = _scored_transactions(spark, data_dir, output or run_folder(spark, "stream_type_mix"))
    per_type = scored.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("prediction") == 1.0).alias("flagged"))
    # One row per type: a global window over it is small.
    total = F.sum("transactions").over(Window.partitionBy(F.lit(0)))
    return per_type.select("type", "transactions", "flagged", (F.col("transactions") / total).alias("share"))


def send_hour(ts_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds time, or null if no timestamp can hold it."""
    shown = F.when(ts_seconds.between(-MOST_SECONDS, MOST_SECONDS), ts_seconds)
    return F.timestamp_seconds(shown - F.pmod(shown, F.lit(3600)))


def stream_hourly_flagged(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Scored and flagged first deliveries per UTC hour of send time.

    A transaction whose first delivery reached the broker more than an hour
    after its window ended is counted only in ``late_dropped``.  One whose hour
    no timestamp can hold has no window; their number is logged.
    """
    scored = _scored_transactions(spark, data_dir, output or run_folder(spark, "stream_hourly_flagged"))
    timed = scored.withColumn("window_start", send_hour(F.col("timestamp")))
    outside = timed.where("window_start is null").count()
    if outside:
        log.warning("%d transactions have a send time that no timestamp can hold", outside)
    late = F.col("broker_ts") > F.col("window_start") + F.expr("INTERVAL 2 HOURS")
    late = F.coalesce(late, F.lit(False))
    flagged = F.col("prediction") == 1.0
    return timed.where("window_start is not null").groupBy("window_start").agg(
        F.count_if(~late).alias("transactions"), F.count_if(~late & flagged).alias("flagged"),
        exact_cents(F.when(~late & flagged, F.col("amount"))).alias("flagged_volume"), F.count_if(late).alias("late_dropped"))
