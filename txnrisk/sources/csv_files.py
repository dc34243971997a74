"""Reading and writing transaction CSV files with a header.

Files are read with every column as text.  Cells spelled as a missing value
become null, so that they don't spoil a column's type, and the rest are cast to a
declared schema with ``try_cast``, by which a bad cell becomes null instead of
failing the job.  Without a schema one pass over the cells finds the types.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources.csv_uploads import NULL_TOKENS
from txnrisk.sources.type_inference import inferred_schema

#: CSV settings that keep text cells exactly as they are: line breaks and quotes
#: inside quoted cells, and empty text, which would otherwise come back as null.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "PERMISSIVE", "multiLine": "true", "escape": '"', "nullValue": "\x01null\x01"}


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same first line together.

    The first line's place is found before its text, so that no task has to sort lines.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("at"))
    places = lines.where("start = 0").groupBy("file").agg(F.min("at").alias("at"))
    first = lines.join(F.broadcast(places), ["file", "at"]).select("file", F.col("value").alias("header"))
    return [sorted(map(unquote, r["files"])) for r in
            first.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()]


def _cells(text: DataFrame, name: str, null_tokens: list[str]) -> Column:
    cell = F.col(f"`{name}`") if name in text.columns else F.lit(None).cast("string")
    return F.when(~cell.isin(*null_tokens), cell).alias(name)


def read_transactions_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                          null_tokens: list[str] = NULL_TOKENS, position: str | None = None) -> DataFrame:
    """Read CSV files with a header into ``schema`` (extra columns are ignored).

    Columns are matched by each file's own header, so files may order theirs
    differently; a column missing from a file is null.  Without ``schema`` all
    columns are read, each with the narrowest type that fits its cells in all files.
    ``position`` names a column to add that sorts rows by file name and then by line.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("row"))
    found = None
    for files in files_by_header(spark, path):
        text = spark.read.options(**CSV_OPTIONS).csv(files)
        names = schema.fieldNames() if schema else text.columns
        rows = text.select(*[_cells(text, c, null_tokens) for c in names], *[place.alias(p) for p in [position] if p])
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    if found is None:
        return spark.createDataFrame([], schema or T.StructType())
    schema = schema or inferred_schema(found.drop(*[p for p in [position] if p]))
    return found.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields], *[p for p in [position] if p])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
