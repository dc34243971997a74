"""Removing lines that many documents share.

Lines are compared by a 128-bit hash of their normalised text.  The documents
holding each line are counted by Spark; what a document loses follows from its
text alone, so the common lines of each distinct text are gathered once and
joined back to the documents.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table

#: White space that is stripped from both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"


def line_hash(line: str) -> bytes | None:
    """Hash of a line without surrounding white space and with A-Z lower-cased; None if nothing is left."""
    key = line.strip(BLANKS).encode()
    return xxhash.xxh3_128_digest(key.lower()) if key else None  # lower() of bytes changes A-Z alone


def _line_hashes(batches):
    """Every distinct line hash of each text."""
    for batch in batches:
        rows, found = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            own = set(map(line_hash, text.split("\n")))
            own.discard(None)
            found.extend(own)
            rows.extend([i] * len(own))
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("t1").take(at), batch.column("t2").take(at), pa.array(found, pa.binary())],
                                         names=["t1", "t2", "line"])


def _without_lines(text: pd.Series, drop: pd.Series) -> pd.DataFrame:
    kept, before, gone = [], [], []
    for value, hashes in zip(text, drop):
        lines = (value or "").split("\n")
        left = lines
        if hashes is not None and len(hashes):
            common = set(map(bytes, hashes))
            left = [x for x in lines if line_hash(x) not in common]
        kept.append("\n".join(left))
        before.append(len(lines))
        gone.append(len(lines) - len(left))
    return pd.DataFrame({"text": kept, "n_lines": before, "n_dropped": gone})


def drop_common_lines(docs: DataFrame, text: str = "text", min_documents: int = 10) -> DataFrame:
    """``docs`` without the lines found in at least ``min_documents`` of its rows.

    Lines are equal if they are so without white space at both ends and with A-Z
    lower-cased; blank ones always stay.  The remaining lines keep their order.
    Adds ``n_lines`` (before) and ``n_dropped``, in place of any such columns; all
    others stay as they are.  Every row counts as a document, repeated ones too.
    A null or empty text is one empty line, and comes back empty.
    """
    both = (F.xxhash64(text), F.xxhash64(F.lit(1), text))
    lines = docs.where(F.col(text).isNotNull()).select(both[0].alias("t1"), both[1].alias("t2"), F.col(text).alias("text")) \
        .mapInArrow(_line_hashes, "t1 long, t2 long, line binary")
    common = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("line")
    drops = lines.join(common, "line").groupBy("t1", "t2").agg(F.collect_set("line").alias("_drop"))
    rows = docs.select(F.struct("*").alias("_row"), both[0].alias("_1"), both[1].alias("_2"), F.col(text).alias("_text"))
    joined = rows.join(drops, (rows._1 == drops.t1) & (rows._2 == drops.t2), "left")
    without_lines = F.pandas_udf(_without_lines, "text string, n_lines long, n_dropped long")
    cut = joined.select("_row", without_lines("_text", "_drop").alias("_new"))
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped") or c == text]
    return cut.select(*[F.col("_new.text").alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in kept],
                      "_new.n_lines", "_new.n_dropped")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, those dropped as common to ten documents, and the SHA-256 of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
