"""Preparation of the labelled transaction table for training.

``prepare_training_set`` is the full job: profile, drop rows with missing
values, keep the first export of each transaction, undersample non-fraud to
60:40 with a seeded hash rule and write the training table (label last) as
CSV with a header.  The other jobs expose its steps one by one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators import cleaning, sampling
from txnrisk.schemas import RAW_COLUMNS, RAW_SCHEMA
from txnrisk.session import reliable_checkpoint, run_folder, shuffle_partitions_for
from txnrisk.sources.csv_files import CSV_OPTIONS, read_transactions_csv, write_csv
from txnrisk.sources.tables import read_table

log = logging.getLogger(__name__)

#: Column order of the training table: the label moves to the end.
TRAINING_COLUMNS = [c for c in RAW_COLUMNS if c != "isFraud"] + ["isFraud"]
TRAINING_SCHEMA = ", ".join(f"`{c}` {RAW_SCHEMA[c].dataType.simpleString()}" for c in TRAINING_COLUMNS)



def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw").select(*RAW_COLUMNS)


def cleaned_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """txn_raw without rows missing any value, first export per transaction kept.

    A job that needs few columns names them, so that no others are shuffled.
    """
    return cleaning.clean_transactions(raw_table(spark, data_dir), columns)


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced training rows (label last), computed without writing."""
    chosen = reliable_checkpoint(undersample_majority(spark, data_dir))
    return sampling.chosen_rows(raw_table(spark, data_dir), chosen).select(*TRAINING_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of txn_raw before cleaning."""
    return cleaning.table_shape(read_table(spark, data_dir, "txn_raw"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label of txn_raw, uncleaned."""
    return cleaning.class_distribution(raw_table(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per column of txn_raw."""
    return cleaning.null_counts(raw_table(spark, data_dir))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_raw rows with no missing value in any column."""
    return cleaning.drop_null_rows(raw_table(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """After null removal, the first row in file order per transaction key."""
    return cleaned_table(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each preparation step."""
    return cleaning.cleaning_audit(raw_table(spark, data_dir))


def balance_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives, available negatives and the 60:40 majority target."""
    return sampling.balance_target(cleaned_table(spark, data_dir, ["isFraud"]))


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no and label of every row kept by the seeded undersampling."""
    clean = cleaned_table(spark, data_dir, ["isFraud"]).select("line_no", "isFraud")
    return sampling.undersample_majority(clean)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared rows labelled 'train' or 'test' by salted hash of line_no."""
    return sampling.with_split(undersample_majority(spark, data_dir))


def profile(raw: DataFrame, label: str = "isFraud") -> dict:
    """Shape, class counts and null counts of a labelled table, in one scan."""
    y = F.col(label)
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(cleaning.complete_rows(raw)).alias("_complete"),
                     F.count_if(y == 0).alias("_class0"), F.count_if(y == 1).alias("_class1"),
                     F.count_if(y.isNotNull() & ~y.isin(0, 1)).alias("_class_other"),
                     *[F.count_if(cleaning.missing(raw, c)).alias(c) for c in raw.columns]).first()
    return {"rows": counts["_rows"], "columns": len(raw.columns), "column_names": list(raw.columns),
            "class_counts": {0: counts["_class0"], 1: counts["_class1"], "other": counts["_class_other"]},
            "null_counts": {c: counts[c] for c in raw.columns}, "after_nulls": counts["_complete"]}


def prepare_training_set(spark: SparkSession, data_dir: str, output: str | None = None,
                         report: bool = True) -> DataFrame:
    """Clean, deduplicate and rebalance txn_raw and write the training table.

    The table is written as CSV with a header (label last) to ``output``, by
    default a new folder under the shared checkpoint folder, and the written
    table is returned.  Fails, writing nothing, when there are fewer non-fraud
    rows than the balance target.
    """
    raw = raw_table(spark, data_dir)
    # Row numbers and labels of the cleaned table feed the report and the sampling: compute them once.
    clean = reliable_checkpoint(cleaned_table(spark, data_dir, ["isFraud"]).select("line_no", "isFraud"))
    if report:
        facts = profile(raw)
        log.info("labelled table: %d rows x %d columns %s", facts["rows"], facts["columns"], facts["column_names"])
        log.info("class counts: %s; null counts: %s", facts["class_counts"], facts["null_counts"])
        log.info("rows removed as duplicates: %d", facts["after_nulls"] - clean.count())
    chosen = reliable_checkpoint(sampling.undersample_majority(clean, materialize=False))
    prepared = sampling.chosen_rows(raw, chosen).select(*TRAINING_COLUMNS)
    target = output or run_folder(spark, "prepare_training_set")
    write_csv(prepared, target)
    return read_training_table(spark, target)


def prepare_csv_files(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Clean, rebalance and split labelled transactions straight from CSV files without a row key.

    The first copy of a transaction is that of the first file by name, and the
    first line in it.  Returns every cleaned row with its role: 'train', 'test' or
    'unused'.  A role follows from the row's values, so it doesn't depend on how lines
    are divided among files or tasks.  The used rows are written as the training table
    to ``output`` (default: a new folder under the shared checkpoint folder).
    """
    rows = read_transactions_csv(spark, files, T.StructType(RAW_SCHEMA.fields[1:]), position="_place")
    clean = cleaning.dedup_keep_first(cleaning.drop_null_rows(rows), order="_place").drop("_place")
    with shuffle_partitions_for(rows):
        keyed = reliable_checkpoint(clean.withColumn("_key", sampling.content_key(clean)))
    roles = sampling.with_roles(keyed, "_key").drop("_key")
    write_csv(roles.where("role <> 'unused'").select(*[c for c in TRAINING_COLUMNS if c in clean.columns]),
              output or run_folder(spark, "prepare_csv_files"))
    return roles.select(*[c for c in TRAINING_COLUMNS if c in clean.columns], "role")


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table written by ``prepare_training_set``."""
    return spark.read.options(**CSV_OPTIONS).schema(TRAINING_SCHEMA).csv(path)


# Reference SQL (DuckDB) over the table views, used as tests of the jobs above.

CLEAN_ROWS_SQL = """
SELECT * FROM txn_raw
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  AND nameOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
  AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND nameDest IS NOT NULL
  AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
  AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
  AND isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL AND line_no IS NOT NULL
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT * FROM ({CLEAN_ROWS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY step, type, amount, oldbalanceOrg, newbalanceOrig ORDER BY line_no) = 1
"""

BALANCE_TARGET_SQL = f"""
SELECT count(*) FILTER (WHERE isFraud = 1) AS positives,
       count(*) FILTER (WHERE isFraud = 0) AS available,
       (count(*) FILTER (WHERE isFraud = 1) * 60) // 40 AS majority_target,
       count(*) FILTER (WHERE isFraud = 0) >= (count(*) FILTER (WHERE isFraud = 1) * 60) // 40 AS enough
FROM ({DEDUP_KEEP_FIRST_SQL}) d
"""

PREPARED_ROWS_SQL = f"""
WITH d AS ({DEDUP_KEEP_FIRST_SQL}),
t AS (SELECT (count(*) FILTER (WHERE isFraud = 1) * 60) // 40 AS n FROM d),
neg AS (SELECT * FROM d WHERE isFraud = 0
        QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(line_no AS VARCHAR))) <= (SELECT n FROM t))
SELECT line_no, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFlaggedFraud, isFraud FROM d WHERE isFraud = 1
UNION ALL
SELECT line_no, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFlaggedFraud, isFraud FROM neg
"""

UNDERSAMPLE_MAJORITY_SQL = f"SELECT line_no, isFraud FROM ({PREPARED_ROWS_SQL}) p"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT line_no, isFraud,
       CASE WHEN md5('split:42:' || CAST(line_no AS VARCHAR)) < 'cccccccd' THEN 'train' ELSE 'test' END AS split
FROM ({PREPARED_ROWS_SQL}) p
"""

CLASS_DISTRIBUTION_SQL = "SELECT isFraud, count(*) AS rows FROM txn_raw WHERE isFraud IS NOT NULL GROUP BY isFraud"

TABLE_SHAPE_SQL = """
SELECT count(*) AS rows, 12 AS columns,
       ['line_no', 'step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest',
        'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud'] AS column_names
FROM txn_raw
"""

NULL_COUNTS_SQL = """
SELECT column_name, missing FROM (
  SELECT count(*) FILTER (WHERE line_no IS NULL) AS line_no,
         count(*) FILTER (WHERE step IS NULL) AS step,
         count(*) FILTER (WHERE type IS NULL) AS type,
         count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS amount,
         count(*) FILTER (WHERE nameOrig IS NULL) AS nameOrig,
         count(*) FILTER (WHERE oldbalanceOrg IS NULL OR isnan(oldbalanceOrg)) AS oldbalanceOrg,
         count(*) FILTER (WHERE newbalanceOrig IS NULL OR isnan(newbalanceOrig)) AS newbalanceOrig,
         count(*) FILTER (WHERE nameDest IS NULL) AS nameDest,
         count(*) FILTER (WHERE oldbalanceDest IS NULL OR isnan(oldbalanceDest)) AS oldbalanceDest,
         count(*) FILTER (WHERE newbalanceDest IS NULL OR isnan(newbalanceDest)) AS newbalanceDest,
         count(*) FILTER (WHERE isFraud IS NULL) AS isFraud,
         count(*) FILTER (WHERE isFlaggedFraud IS NULL) AS isFlaggedFraud
  FROM txn_raw) UNPIVOT (missing FOR column_name IN (line_no, step, type, amount, nameOrig, oldbalanceOrg,
       newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud))
"""

CLEANING_AUDIT_SQL = f"""
WITH d AS ({DEDUP_KEEP_FIRST_SQL}),
a AS (SELECT (SELECT count(*) FROM txn_raw) AS raw_rows,
             (SELECT count(*) FROM ({CLEAN_ROWS_SQL}) c) AS after_nulls,
             (SELECT count(*) FROM d) AS after_dedup,
             (SELECT count(*) FILTER (WHERE isFraud = 1) FROM d) AS positives,
             (SELECT count(*) FILTER (WHERE isFraud = 0) FROM d) AS negatives)
SELECT raw_rows, after_nulls, after_dedup, positives, negatives, (positives * 60) // 40 AS majority_target,
       CASE WHEN negatives >= (positives * 60) // 40 THEN positives + (positives * 60) // 40 END AS final_rows
FROM a
"""
