"""Ingesting raw CSV uploads into the typed transaction table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.ordered import totals_before
from txnrisk.schemas import DEDUP_KEYS, TRANSACTION_COLUMNS
from txnrisk.session import reliable_checkpoint, run_folder
from txnrisk.sources import csv_uploads
from txnrisk.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

TYPED_COLUMNS = ["line_id", "file_name"] + [f.name for f in csv_uploads.TARGET_FIELDS] + ["reject_reason"]


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_uploads.parse_upload_lines(read_table(spark, data_dir, "txn_csv_lines"))


def ingest_csv_uploads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parse every upload line, write typed rows and a quarantine of rejects.

    One write puts accepted rows into ``<output>/uploads/table=typed`` and rejected lines
    (file, line number, text, reason) into ``<output>/uploads/table=quarantine``;
    ``output`` defaults to a new folder under the shared checkpoint folder.
    Returns one row per data line from the written tables, with
    ``reject_reason`` null for accepted rows.
    """
    target = output or run_folder(spark, "ingest_csv_uploads")
    table = F.when(F.col("reject_reason").isNull(), "typed").otherwise("quarantine")
    parsed = parsed_uploads(spark, data_dir).withColumn("table", table)
    parsed.write.mode("overwrite").partitionBy("table").parquet(f"{target}/uploads")
    return spark.read.schema(parsed.schema).parquet(f"{target}/uploads").select(*TYPED_COLUMNS)


def csv_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected upload lines per file and reason, for the data provider."""
    return csv_uploads.reject_summary(parsed_uploads(spark, data_dir))


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest type of every column of each CSV upload; a number column with text cells is spoilt."""
    return csv_uploads.upload_column_types(read_table(spark, data_dir, "txn_csv_lines"))


def merge_uploads_into_ledger(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append the uploaded transactions that txn_raw lacks, numbered on from its last line.

    A row is known if the table, or an earlier upload line, has its step, type,
    amount and sender balances; nulls are equal.  The enlarged table is written to
    ``<output>/txn_raw.parquet`` (``output`` can be the next run's data folder, but
    not this one's); the new rows are returned with their ``line_id``.
    """
    target = output or run_folder(spark, "merge_uploads_into_ledger")
    ledger = read_table(spark, data_dir, "txn_raw")
    accepted = reliable_checkpoint(parsed_uploads(spark, data_dir).where("reject_reason IS NULL").select(
        "line_id", *TRANSACTION_COLUMNS))
    # Only keys and row numbers are compared; grouping takes nulls as equal.
    keys = accepted.select("line_id", F.lit(False).alias("known"), *DEDUP_KEYS).unionByName(
        ledger.select(F.lit(None).cast("long").alias("line_id"), F.lit(True).alias("known"), *DEDUP_KEYS))
    first = keys.groupBy(*DEDUP_KEYS).agg(F.min("line_id").alias("line_id"), F.bool_or("known").alias("known"))
    new = accepted.join(first.where("NOT known").select("line_id"), "line_id", "left_semi")
    last = ledger.agg(F.max("line_no")).first()[0] or 0
    numbered = totals_before(new, [], ["line_id"], {"n": F.lit(1).cast("long")}).select(
        (F.col("n_before") + F.lit(last + 1)).alias("line_no"), "line_id", *TRANSACTION_COLUMNS)
    numbered.write.mode("overwrite").parquet(f"{target}/new_rows")
    added = spark.read.parquet(f"{target}/new_rows")
    ledger.unionByName(added.drop("line_id"), allowMissingColumns=True).write.mode("overwrite").parquet(table_path(target, "txn_raw"))
    return added
