"""Jobs over the transaction topic: decoding, producer quality and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import run_folder
from txnrisk.sources import messages
from txnrisk.sources.sinks import write_messages
from txnrisk.sources.tables import read_table

log = logging.getLogger(__name__)

#: Fields of a labelled row that go into a message (labels and row key stay behind).
PUBLISHED_FIELDS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                    "oldbalanceDest", "newbalanceDest"]


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def decoded_records(spark: SparkSession, data_dir: str, keep: list[str] = ("record_id", "broker_ts", "value")):
    return messages.decode_messages(topic(spark, data_dir), keep=list(keep))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record's nine typed fields, or the reason it cannot be scored."""
    return messages.decode_messages(topic(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be scored, per reason."""
    return messages.reject_reason_counts(messages.decode_messages(topic(spark, data_dir)))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent, null, wrong-kind and non-finite counts per message field."""
    return messages.message_field_profile(topic(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions carried by two or more valid records, with first and last record.

    One aggregation by transaction_id; ``distinct_values`` hashes each
    payload so the distinct count holds 16 bytes per copy, not the payload.
    """
    valid = messages.valid_messages(decoded_records(spark, data_dir))
    agg = valid.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        (F.max(F.unix_micros("broker_ts")) - F.min(F.unix_micros("broker_ts"))).alias("_span_us"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_values"))
    return agg.where(F.col("deliveries") >= 2).select(
        "transaction_id", "deliveries", "first_record_id", "last_record_id",
        (F.col("_span_us") / F.lit(1e6)).alias("delivery_span_seconds"), "distinct_values")


def message_lag_seconds() -> Column:
    """Broker arrival minus send time, in (fractional) seconds."""
    return F.unix_micros("broker_ts") / F.lit(1e6) - F.col("timestamp").cast("double")


def approx_message_lag_quantiles(spark: SparkSession, data_dir: str,
                                 qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                                 accuracy: int = 100000) -> DataFrame:
    """Rank-accurate quantile estimates of message lag over valid records."""
    valid = messages.valid_messages(decoded_records(spark, data_dir))
    est = valid.agg(F.percentile_approx(message_lag_seconds(), list(qs), accuracy).alias("_e"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                            F.col("_e").alias("lag_seconds"))))


def approx_distinct_transactions(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct transaction IDs, and the exact valid-record count."""
    valid = messages.valid_messages(decoded_records(spark, data_dir))
    return valid.agg(F.approx_count_distinct("transaction_id", rsd).cast("double").alias("estimate"),
                     F.count(F.lit(1)).alias("records"))


def publish_transaction_messages(spark: SparkSession, data_dir: str, sent_at: Column | None = None,
                                 output: str | None = None, topic_name: str | None = None,
                                 kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Turn every txn_raw row into an unlabelled JSON message and write it.

    Messages go to a Kafka topic when ``topic_name`` and ``kafka_options`` are
    given, otherwise to a folder (default: a new one under the shared
    checkpoint folder).  The written messages are returned with their
    line_no; publishing again gives new IDs.
    """
    raw = read_table(spark, data_dir, "txn_raw")
    encoded = messages.encode_messages(raw.select("line_no", *PUBLISHED_FIELDS), PUBLISHED_FIELDS, sent_at)
    out = encoded.select("line_no", "transaction_id", "timestamp", "value")
    target = output or run_folder(spark, "publish_transaction_messages")
    # Counting rows reads only the files' row counts, not the data.
    return write_messages(out, target, topic_name, kafka_options, expected=raw.count())


