"""Sampling documents so that sources, languages and topics reach target weights.

The tokens of each combination of categories are counted by Spark.  Iterative
proportional fitting then scales the combinations to one target after the other
until all hold, with no document drawn more than once, and every document is
drawn by its combination's probability.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import reliable_checkpoint, run_folder
from txnrisk.sources.tables import read_table

log = logging.getLogger(__name__)

#: Stands for values without a target of their own, and for null.
OTHER = "(other)"
#: Share of all tokens by which a target may be missed without a word.
GAP = 0.001
#: Most combinations of categories that are fitted in the driver.
DRIVER_CELLS = 100_000
#: Weights of categories, or a power: each category then weighs its tokens to that power.
Target = dict[str, float] | float


def rake(tokens: np.ndarray, cells: list[tuple], targets: list[Target], share: float,
         rounds: int = 500, tolerance: float = 1e-6) -> np.ndarray:
    """Probability of each cell so that ``share`` of all tokens is kept, split by ``targets``.

    ``cells[i]`` has a category for each of ``targets``.  Probabilities stay at or
    below 1; where that puts a target out of reach, its category is kept whole.
    """
    p = np.full(len(tokens), share)
    aims = []
    for k, target in enumerate(targets):
        group, names = pd.factorize(np.array([c[k] for c in cells], object))
        if isinstance(target, dict):
            weight = np.array([target.get(n, 0.0) for n in names], float)
        else:
            weight = np.bincount(group, tokens) ** target
        aims.append((group, weight / (weight.sum() or 1) * share * tokens.sum()))
    for _ in range(rounds):
        before = p
        for group, aim in aims:
            kept = np.bincount(group, p * tokens)
            factor = np.divide(aim, kept, out=np.ones_like(aim), where=kept > 0)
            p = np.minimum(1.0, p * factor[group])
        if np.abs(p - before).max(initial=0) < tolerance:
            break
    _report_gap(max((np.abs(np.bincount(group, p * tokens) - aim).max(initial=0) for group, aim in aims), default=0), tokens.sum())
    return p


def _report_gap(gap: float, total: float) -> None:
    if gap > GAP * total:
        log.warning("a target is missed by %.2g of all tokens", gap / total)


def rake_table(cells: DataFrame, targets: list[Target], share: float,
               rounds: int = 500, tolerance: float = 1e-6) -> DataFrame:
    """``rake`` for any number of cells: ``cells`` (_c0, _c1, ..., n) with their probability ``_p``.

    It takes the same steps, each as a Spark job.  Their results are written to two
    folders in turn: a checkpoint would keep the size that Spark estimated for the
    step's joins, which grows without bound from step to step.
    """
    spark = cells.sparkSession
    folder, step = run_folder(spark, "mixing"), 0
    total = cells.agg(F.sum("n")).first()[0] or 0
    aims = []
    for k, target in enumerate(targets):
        sums = cells.groupBy(f"_c{k}").agg(F.sum("n").alias("n"))
        if isinstance(target, dict):
            given = spark.createDataFrame([(v, float(w)) for v, w in target.items()], f"_c{k} string, weight double")
            weights = sums.join(given, f"_c{k}", "left").select(f"_c{k}", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        else:
            weights = sums.select(f"_c{k}", F.pow("n", F.lit(float(target))).alias("weight"))
        weights = reliable_checkpoint(weights)
        scale = share * total / (weights.agg(F.sum("weight")).first()[0] or 1)
        aims.append(weights.select(f"_c{k}", (F.col("weight") * scale).alias("aim")))
    fitted = cells.withColumn("_p", F.lit(float(share)))
    for _ in range(rounds):
        fitted = fitted.withColumn("_before", F.col("_p"))
        for k, aim in enumerate(aims):
            kept = fitted.groupBy(f"_c{k}").agg(F.sum(F.col("_p") * F.col("n")).alias("kept"))
            factors = kept.join(aim, f"_c{k}").select(
                f"_c{k}", F.when(F.col("kept") > 0, F.col("aim") / F.col("kept")).otherwise(1.0).alias("factor"))
            scaled = fitted.join(factors, f"_c{k}").withColumn(
                "_p", F.least(F.lit(1.0), F.col("_p") * F.col("factor"))).drop("factor")
            step = 1 - step
            scaled.write.mode("overwrite").parquet(f"{folder}/{step}")
            fitted = spark.read.schema(scaled.schema).parquet(f"{folder}/{step}")
        if fitted.agg(F.max(F.abs(F.col("_p") - F.col("_before")))).first()[0] < tolerance:
            break
    for k, aim in enumerate(aims):
        kept = fitted.groupBy(f"_c{k}").agg(F.sum(F.col("_p") * F.col("n")).alias("kept"))
        _report_gap(kept.join(aim, f"_c{k}").agg(F.max(F.abs(F.col("kept") - F.col("aim")))).first()[0] or 0, total)
    return fitted.drop("_before")


def mix_documents(docs: DataFrame, margins: dict[str, tuple[Column, Target]], tokens: Column, key: str = "doc_id",
                  text: str = "text", share: float = 0.8, driver_cells: int = DRIVER_CELLS) -> DataFrame:
    """``docs`` with a struct column ``mix``: its categories, ``tokens``, ``probability`` and ``sampled``.

    ``margins`` gives each margin's category and target.  Nulls, and categories
    that a table of weights lacks, count as one that is named ``(other)``.  About
    ``share`` of all tokens is sampled.  Up to ``driver_cells`` combinations of
    categories are fitted in the driver, which saves hundreds of small jobs; more
    are fitted by Spark, with the same result.  A row's draw is a hash of its key
    and text: it is the same in every run, and for repeated rows.  A column of
    ``docs`` named ``mix`` is replaced.  An empty table stays empty.
    """
    names, targets = list(margins), [target for _, target in margins.values()]
    categories = []
    for category, target in margins.values():
        value = category.cast("string")
        known = F.when(value.isin(list(target)), value) if isinstance(target, dict) else value
        categories.append(F.coalesce(known, F.lit(OTHER)))
    cell = [f"_c{i}" for i in range(len(names))]
    categories = [c.alias(name) for c, name in zip(categories, cell)]
    count = F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens")
    sums = reliable_checkpoint(docs.select(*categories, count).groupBy(*cell).agg(F.sum("_tokens").alias("n")))
    if sums.count() <= driver_cells:
        found = sums.collect()
        p = rake(np.array([r["n"] for r in found], float), [r[:-1] for r in found], targets, share)
        schema = ", ".join(f"{c} string" for c in cell) + ", _p double"
        fitted = F.broadcast(docs.sparkSession.createDataFrame([(*r[:-1], float(x)) for r, x in zip(found, p)], schema))
    else:
        fitted = rake_table(sums, targets, share).select(*cell, "_p")
    rows = docs.select(F.struct("*").alias("_row"), *categories, count, F.xxhash64(key, text).alias("_draw"))
    draw = (F.col("_draw") / F.lit(2.0 ** 64)) + 0.5
    return rows.join(fitted, cell).select(
        *[F.col("_row").getField(c).alias(c) for c in docs.columns if c.lower() != "mix"],
        F.struct(*[F.col(c).alias(n) for c, n in zip(cell, names)], F.col("_tokens").alias("tokens"),
                 F.col("_p").alias("probability"), (draw < F.col("_p")).alias("sampled")).alias("mix"))


def topic_by_form(text: Column) -> Column:
    """What a text mostly is, told by its marks: a table, contacts, a licence or prose."""
    return (F.when(text.contains(" | "), "table").when(text.contains("@"), "contacts")
            .when(text.contains("icense") | text.contains("opyright"), "licence").otherwise("prose"))


def mix_by_origin(docs: DataFrame, share: float = 0.8, power: float = 0.7,
                  driver_cells: int = DRIVER_CELLS) -> DataFrame:
    """``mix_documents`` by source, language and topic, with large categories weighed down.

    Every category weighs its tokens to the ``power``.  Tokens are taken as a
    quarter of the text's bytes.
    """
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_by_form(F.col("text"))}
    return mix_documents(docs, {name: (column, power) for name, column in margins.items()}, tokens, share=share,
                         driver_cells=driver_cells)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's categories, sampling probability and whether it is sampled for the training mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_by_origin(docs).select("doc_id", "mix.*")
