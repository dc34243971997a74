"""Token counts of whole texts, without keeping their ids."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import PieceCounter, by_bytes, share_tokenizer, tokenizer_file, worker_encoder
from txnrisk.sources.tables import read_table


def _count(shared, batches):
    counter = worker_encoder(shared, PieceCounter)
    for batch in by_bytes(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("key"), size, pa.array(counter.counts(texts), pa.int64())],
                                         names=["key", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``key``, UTF-8 bytes, tokens and whether they exceed ``limit``, one row per input row.

    For a tokenizer that drops white space.  Texts are encoded in Arrow batches
    of similar size, very long ones in stretches cut at safe places; only the
    lengths leave the worker and nothing is shuffled.  A null text counts as
    empty (0 tokens); repeated rows and null keys are returned as they come;
    other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(partial(_count, share_tokenizer(docs.sparkSession, tokenizer)),
                              f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to budget training windows of 2,048 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
