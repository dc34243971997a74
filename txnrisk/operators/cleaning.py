"""Profiling and cleaning of the labelled transaction table.

Cleaning runs in a fixed order: rows with a missing value anywhere are
removed, then repeated exports of one transaction are reduced to the first
copy in file order.  Both steps are single-pass Spark operations; the
deduplication is a hash aggregation whose partial (map-side) step collapses
hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schemas import DEDUP_KEYS


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def missing(df: DataFrame, column: str):
    """True when the value is null or, for a floating column, NaN."""
    c = F.col(column)
    if column in _double_columns(df):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_rows(df: DataFrame):
    """Condition: no column of the row is missing."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~missing(df, c)
    return cond


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows with a null in any column or NaN in any double column.

    A null in a column the model never reads still removes the row; empty
    strings are values.  Repeated rows stay.
    """
    return df.where(complete_rows(df))


def dedup_keep_first(df: DataFrame, keys: list[str] = DEDUP_KEYS, order: str = "line_no") -> DataFrame:
    """Keep, per equal ``keys``, the row with the smallest ``order`` value.

    Keys compare by value (0.0 equals -0.0, type case and spaces count); the
    kept row is returned unchanged, whatever its label or payee columns.
    """
    others = [c for c in df.columns if c != order]
    first = df.groupBy(*keys).agg(F.min(F.struct(order, *others)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in df.columns])


def clean_transactions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null removal over all columns, followed by keep-first deduplication.

    With ``columns`` only those, the row number and the deduplication keys are
    carried through the shuffle.
    """
    rows = drop_null_rows(raw)
    if columns is not None:
        rows = rows.select(*[c for c in raw.columns if c in {"line_no", *DEDUP_KEYS, *columns}])
    return dedup_keep_first(rows)


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in table order)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing), zeros included."""
    counts = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.select(F.expr(f"stack({len(df.columns)}, {stack}) as (column_name, missing)"))


def class_distribution(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows per non-null label value; repeated rows count each time."""
    return (df.where(F.col(label).isNotNull()).groupBy(label)
            .agg(F.count(F.lit(1)).alias("rows")))


def majority_target(positives: str, majority_num: int = 60, minority_den: int = 40):
    """floor(positives x 60 / 40) from a count column, in integer arithmetic."""
    return F.expr(f"(`{positives}` * {majority_num}) div {minority_den}").cast("long")


def cleaning_audit(raw: DataFrame, label: str = "isFraud", majority_num: int = 60,
                   minority_den: int = 40) -> DataFrame:
    """Rows before and after each preparation step, in one row.

    The raw-table figures and the cleaned-table figures come from two
    aggregations whose one-row results are combined by a union, not a join.
    """
    raw_side = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                       F.count_if(complete_rows(raw)).alias("after_nulls"))
    clean = clean_transactions(raw, [label])
    clean_side = clean.agg(F.count(F.lit(1)).alias("after_dedup"),
                           F.count_if(F.col(label) == 1).alias("positives"),
                           F.count_if(F.col(label) == 0).alias("negatives"))
    both = raw_side.unionByName(clean_side, allowMissingColumns=True)
    merged = both.agg(*[F.max(c).alias(c) for c in
                        ["raw_rows", "after_nulls", "after_dedup", "positives", "negatives"]])
    target = majority_target("positives", majority_num, minority_den)
    return merged.select(
        "raw_rows", "after_nulls", "after_dedup", "positives", "negatives",
        target.alias("majority_target"),
        F.when(F.col("negatives") >= target, F.col("positives") + target).cast("long").alias("final_rows"))
