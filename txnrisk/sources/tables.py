"""Reading the stored tables of a data folder, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Bytes of files that one trigger of a table's stream takes (100 GB).
TRIGGER_BYTES = 100_000_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (stored as ``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = TRIGGER_BYTES) -> DataFrame:
    """Read table ``name`` as a streaming source from its first record.

    The schema is taken from the stored table, so no inference runs per batch.
    A table stored as a folder of parts is streamed file by file as parts
    arrive; a table stored as a single file is picked out of the data folder
    with a file-name filter (a stream source watches folders).  A trigger takes
    files of about ``max_bytes_per_trigger`` at most, or a number of files if
    one is given, so that a backlog is worked off in steps.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
