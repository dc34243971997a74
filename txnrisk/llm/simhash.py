"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within the radius of each other are found by trees in which a
node's children are keyed by their Hamming distance to it: by the triangle
inequality a search follows only edges within the radius of its own distance.
One tree over everything would neither fit a machine nor prune much, so the
fingerprints are dealt to shards by pairs of bit blocks.  With two blocks more
than the radius, fingerprints within it agree on two whole blocks at least, and
so meet in a shard.  Each shard's tree stays in the task that its fingerprints
are sent to.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import merge_roots
from txnrisk.operators.components import connected_components
from txnrisk.session import reliable_checkpoint
from txnrisk.sources.tables import read_table

SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
#: (fingerprint, node) pairs of a tree search held in memory at once.
FRONTIER = 1 << 21


def fingerprint(text: bytes, words: int = 4) -> int:
    """64-bit SimHash of UTF-8 text over shingles of ``words`` words.

    Words are separated by ASCII white space and lower-cased in A-Z.  A bit is set
    if it is set in over half the shingles' hashes.  A text of fewer words is one
    shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    width = min(words, len(tokens))
    starts = [0, *(ends[:len(tokens) - width] + 1).tolist()]
    hash_of = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    ends = ends[width - 1:].tolist()
    for k in range(0, len(ends), CHUNK):
        hashes = np.array([hash_of(joined[i:j], SEED) for i, j in zip(starts[k:k + CHUNK], ends[k:k + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


def _fingerprints(words: int, batches):
    for batch in batches:
        found = np.array([fingerprint(t or b"", words) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], names=["key", "fp"])


class BkForest:
    """BK-trees over several shards at once, kept in arrays.

    ``fps`` are distinct within a shard; ``shard`` numbers are ascending.
    """

    def __init__(self, fps: np.ndarray, shard: np.ndarray):
        n = len(fps)
        self.fps = fps
        self.root = np.searchsorted(shard, shard)
        at, item = self.root.copy(), np.arange(n)
        edges = []
        item = item[at != item]
        while len(item):
            # All items sink one level: to the child of their node at their distance, whose first item becomes it.
            node = at[item]
            edge = node * 65 + np.bitwise_count(fps[item] ^ fps[node])
            edge, first, group = np.unique(edge, return_index=True, return_inverse=True)
            child = item[first]
            edges.append((edge, child))
            at[item] = child[group]
            item = item[at[item] != item]
        edge, child = (np.concatenate(x) for x in zip(*edges)) if edges else (np.empty(0, np.int64),) * 2
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def search(self, queries: np.ndarray, radius: int):
        """Yield arrays (query, item) of items within ``radius`` of each query in its shard."""
        query, node = queries, self.root[queries]
        while len(query):
            apart = np.bitwise_count(self.fps[query] ^ self.fps[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(apart + radius, 64), "right")
            count = high - low
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), self.child[np.repeat(low, count) + step]


def shard_links(shard: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected within a shard, one for each but the first."""
    forest = BkForest(fps, shard)
    sizes = np.bincount(forest.root, minlength=len(fps))[forest.root]
    root = np.arange(len(fps))
    for queries in np.split(np.arange(len(fps)), np.flatnonzero(np.diff(np.cumsum(sizes) // FRONTIER)) + 1):
        for a, b in forest.search(queries, radius):
            root = merge_roots(root, a, b)
    other = np.flatnonzero(root != np.arange(len(fps)))
    return fps[other], fps[root[other]]


def _search_shards(radius: int, batches):
    """Rows come sorted by shard; the last shard of a batch waits for the rest of it."""
    def links(shard, fps):
        full = np.concatenate(([False], shard[1:] == shard[:-1]))
        full[:-1] |= full[1:]
        a, b = shard_links(shard[full], fps[full].view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    held: list[tuple] = []
    for batch in batches:
        shard, fps = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(shard):
            continue
        cut = np.searchsorted(shard, shard[-1])
        if cut or held and held[-1][0][-1] != shard[0]:
            held.append((shard[:cut], fps[:cut]))
            yield links(*(np.concatenate(x) for x in zip(*held)))
            held = []
        held.append((shard[cut:], fps[cut:]))
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def bit_blocks(count: int) -> list[tuple[int, int]]:
    """(first bit, bits) of ``count`` blocks that make up 64 bits."""
    bounds = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp: long) within ``radius`` bits, step by step."""
    fp = F.col("fp")
    keys = []
    for i, ((a, n), (b, m)) in enumerate(combinations(bit_blocks(radius + 2), 2)):
        block = [F.shiftrightunsigned(fp, at).bitwiseAND(F.lit((1 << bits) - 1)) for at, bits in ((a, n), (b, m))]
        keys.append(F.shiftleft(block[0], m).bitwiseOR(block[1]).bitwiseOR(F.lit(i << (n + m)).cast("long"))
                    if n + m < 48 else F.xxhash64(F.lit(i), *block))
    shards = fingerprints.select(F.explode(F.array(*keys)).alias("shard"), "fp")
    return (shards.repartition("shard").sortWithinPartitions("shard", "fp")
            .mapInArrow(partial(_search_shards, radius), "a long, b long"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                   radius: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Columns: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key reachable by links between fingerprints that differ in at most
    ``radius`` bits.  Exact copies share a fingerprint and are searched once.  A
    null text counts as empty; empty texts have fingerprint 0 and form a group
    like any other.  Null keys are never the smallest: a group of nothing else
    has a null id.  Repeated rows are returned each; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    prints = reliable_checkpoint(rows.mapInArrow(partial(_fingerprints, words), f"key {kind}, fp long"))
    distinct = reliable_checkpoint(prints.groupBy("fp").agg(F.min("key").alias("least")))
    roots = connected_components(near_links(distinct.select("fp"), radius))
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                            radius: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest ``key`` of each near-duplicate group, unchanged.

    One row of a group stays even if its rows repeat or lack a key.  ``docs`` is
    read twice and must come in the same order each time, as a written table does.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("_at"))
    keyed = rows.select(F.struct(F.col("_row").getField(key).alias("key"), "_at").alias("_key"),
                        F.col("_row").getField(text).alias("_text"))
    groups = simhash_groups(keyed, "_key", "_text", words, radius)
    first = groups.where(F.col("_key._at") == F.col("component_id._at")).select("_key._at")
    return rows.join(first, "_at", "left_semi").select("_row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints differ in at most four bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
