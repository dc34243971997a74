"""Nearest neighbours through low-dimensional stable projections.

Gaussian projections keep distances in proportion, up to a chi-square factor.
Each shard of the vectors is projected to a few dimensions and indexed by a
kd-tree.  A query visits the tree's leaves by projected distance and verifies
their vectors exactly, until a chi-square test shows that a nearer one left out
would be too unlikely.  Inner products are searched as distances by giving every
vector one more component that makes their lengths equal.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.vectors import comparable
from txnrisk.sources.tables import read_table

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
DIMENSIONS = 8
LEAF = 32
#: Most vectors, and most queries, that one task holds.
SHARD_ROWS = 20_000


def chi_square_below(x: float, dimensions: int = DIMENSIONS) -> float:
    """Probability that a chi-square variable of an even number of dimensions is below ``x``."""
    term = total = 1.0
    for i in range(1, dimensions // 2):
        term *= x / 2 / i
        total += term
    return 1 - np.exp(-x / 2) * total


class ProjectedTree:
    """A kd-tree over projections of a shard's vectors, whose leaves hold the vectors side by side."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = self.squares.max()
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
        level = np.sqrt(np.maximum(self.longest - self.squares, 0))
        points = np.column_stack((vectors, level)) @ self.axes
        leaves, todo = [], [np.lexsort((ids, *points.T))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            own = points[rows]
            axis = int(np.argmax(own.max(0) - own.min(0)))
            order = rows[np.argsort(own[:, axis], kind="stable")]
            todo += [order[:len(rows) // 2], order[len(rows) // 2:]]
        self.low = np.array([points[r].min(0) for r in leaves])
        self.high = np.array([points[r].max(0) for r in leaves])
        self.rows = np.full((len(leaves), LEAF), -1)
        for i, r in enumerate(leaves):
            self.rows[i, :len(r)] = r
        self.ids, self.vectors = ids, vectors

    def search(self, query: np.ndarray, own: int, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found besides ``own``; ties go to smaller ids."""
        at = np.append(query, 0.0) @ self.axes
        away = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        bound = np.einsum("ij,ij->i", away, away)
        order = np.argsort(bound)
        longest = self.longest + query @ query
        ids, scores = np.empty(0, self.ids.dtype), np.empty(0)
        done, take = 0, 8
        while done < len(order):
            rows = self.rows[order[done:done + take]].ravel()
            rows = rows[rows >= 0]
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate((ids, self.ids[rows]))
            scores = np.concatenate((scores, self.vectors[rows] @ query))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            done += take
            take *= 2
            if len(ids) == k and done < len(order):
                farthest = max(longest - 2 * scores[-1], 1e-9 * longest)
                if chi_square_below(bound[order[done]] / farthest) >= certainty:
                    break
        return ids, scores


def _search_cell(k: int, certainty: float, rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
    if asks.all() or not asks.any():
        return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
    tree = ProjectedTree(ids[~asks], vectors[~asks])
    found = [tree.search(q, own, k, certainty) for own, q in zip(ids[asks], vectors[asks])]
    count = [len(i) for i, _ in found]
    return pd.DataFrame({"query": np.repeat(rows["number"].to_numpy()[asks], count), "query_id": np.repeat(ids[asks], count),
                         "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found])})


def _each(n: int) -> Column:
    """A row for every number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def nearest_vectors(vectors: DataFrame, asks: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                    certainty: float = 0.99, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asks`` holds.

    Returns query_id, rank (from 1), vec_id and score.  ``certainty`` is the
    probability that a nearer vector would have been met before a search stops.
    Rows whose vector is null, zero or not finite, or whose key is null, take no
    part; vectors of different lengths aren't compared.  A query's own key is
    no candidate; other repeated rows are candidates each.  If several rows with
    one key ask, each gets its own ``k`` neighbours, ranked from 1.  With fewer
    than ``k`` candidates all are returned.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(asks, F.lit(False)).alias("asks")).where(comparable(F.col("vector")) & F.col("id").isNotNull())
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, ceil(total / shard_rows)), max(1, ceil(asking / shard_rows))
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    length = F.size("vector").alias("length")
    # Every block of queries meets every shard in a task of its own; both are of bounded size.
    data = rows.select("id", "number", "vector", F.lit(False).alias("asks"), length, (F.col("number") % shards).alias("shard"),
                       _each(blocks).alias("block"))
    queries = rows.where("asks").select("id", "number", "vector", "asks", length, _each(shards).alias("shard"),
                                        (F.col("number") % blocks).alias("block"))
    found = data.unionByName(queries).groupBy("length", "shard", "block").applyInPandas(
        lambda rows: _search_cell(k, certainty, rows), "query long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
