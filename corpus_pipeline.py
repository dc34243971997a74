"""From raw documents to training sequences, one written stage after the other.

Toxic documents go first, then lines that many documents share, then all but one
of each group of near-duplicates.  What stays is sampled to the target mix and
packed into training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.line_dedup import drop_common_lines
from txnrisk.llm.mixing import mix_by_origin
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.simhash import without_near_duplicates
from txnrisk.llm.tokenizing import tokenizer_file
from txnrisk.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from txnrisk.session import run_folder
from txnrisk.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't hold toxic."""
    model = train_toxicity(*labelled_sample(docs, read_table(spark, data_dir, "labels"), F.lit(True)))
    return score_toxicity(docs, model, into="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten of them share; ``n_chars`` follows the text."""
    cut = drop_common_lines(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled so that large sources, languages and topics weigh less."""
    return mix_by_origin(docs).where("mix.sampled").drop("mix")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training windows of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", sample_mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
