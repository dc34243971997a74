"""Near-duplicate embeddings through navigable small-world graphs.

Equal vectors are searched once.  The others are dealt to shards of bounded size,
each with a hierarchical graph: a search descends from few nodes with long links
to all of them, keeping a beam of the best met.  Every vector queries every
shard of its label, a block of queries in each task.  The beam is widened until a
sample compared with a full scan shows that no more than a set share of the links
left to the beam is missed.  A vector with more links than its beam holds is compared with its whole
shard.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import merge_roots
from txnrisk.llm.vectors import comparable
from txnrisk.operators.components import connected_components
from txnrisk.session import reliable_checkpoint
from txnrisk.sources.tables import read_table

#: Vectors of one shard's graph, and about the most vectors that query it in one task.
SHARD_ROWS, QUERY_ROWS = 8_000, 200_000
#: Links of a node in upper layers; the lowest has twice as many.
NEIGHBOURS = 12
#: Least beam; wide enough for most near-duplicate groups.
BEAM = 48
#: Links that an audit looks for, if the shard has as many, and the share of them to find.
AUDITED, RECALL = 1000, 0.995
#: Vectors that an audit draws at once.
DRAWN = 256
#: Nodes inserted, or queries searched, at once.
BLOCK = 1024


class SmallWorld:
    """A hierarchical graph over unit vectors, built and searched in blocks."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.exact = vectors
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        level = np.minimum(-np.log(1 - rng.random(n)) / np.log(NEIGHBOURS), 8).astype(int)
        self.order = np.lexsort((rng.random(n), -level))  # nodes of upper layers come first in every layer
        sizes = [int((level >= i).sum()) for i in range(level.max(initial=0) + 1)]
        self.layers: list[np.ndarray] = []  # from the top; a row of neighbours for each node, -1 for none
        for depth, size in zip(range(len(sizes) - 1, -1, -1), reversed(sizes)):
            self._build(size, NEIGHBOURS * (1 if depth else 2))

    def _build(self, size: int, degree: int) -> None:
        """Add a layer over the first ``size`` nodes, each block linked to the nodes before it and its own."""
        links = np.full((len(self.vectors), degree), -1, np.int64)
        done = 0
        while done < size:
            block = self.order[done:min(size, done + min(BLOCK, max(done, 256)))]
            inside = self.vectors[block] @ self.vectors[block].T
            np.fill_diagonal(inside, -2)
            near = np.argsort(-inside, axis=1)[:, :degree]
            ids, sims = block[near], np.take_along_axis(inside, near, 1)
            if done:
                old, old_sims = self._walk(links, self.vectors[block], self._enter(self.vectors[block], self.layers), BEAM)
                ids, sims = np.hstack((ids, old)), np.hstack((sims, old_sims))
            ids[sims <= -2] = -1
            links[block] = chosen = self._spread(ids, sims, degree)
            # Links run both ways: every node met chooses anew among its neighbours and those that chose it.
            source, target = np.repeat(block, degree), chosen.ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            few = place < degree
            extra = np.full((len(nodes), degree), -1, np.int64)
            extra[np.repeat(np.arange(len(nodes)), count)[few], place[few]] = source[few]
            extra[(extra[:, :, None] == links[nodes][:, None, :]).any(2)] = -1
            for k in range(0, len(nodes), BLOCK):
                own = nodes[k:k + BLOCK]
                ids = np.hstack((links[own], extra[k:k + BLOCK]))
                sims = np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[own])
                sims[ids < 0] = -2
                links[own] = self._spread(ids, sims, degree)
            done += len(block)
        self.layers.append(links)

    def _spread(self, ids: np.ndarray, sims: np.ndarray, degree: int) -> np.ndarray:
        """Up to ``degree`` neighbours of each row, passing over those nearer to one chosen before than to the row.

        Places left are filled with the nearest of those passed over.
        """
        order = np.argsort(-sims, axis=1)[:, :2 * degree]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        real = ids >= 0
        kept = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            kept[:, j] = real[:, j] & ~((between[:, j] > sims[:, j, None]) & kept).any(1)
        rank = np.argsort(np.where(kept, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :degree]
        out = np.full((len(ids), degree), -1, np.int64)
        out[:, :rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def _enter(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """The node at which each query enters the layer below ``layers``."""
        at = np.full(len(queries), self.order[0])
        for links in layers:
            at = self._walk(links, queries, at, 4)[0][:, 0]
        return at

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        """Ids and similarities of the ``beam`` best nodes met, best first; -1 and -2 where there are fewer."""
        q, n = len(queries), len(links)
        ids, sims = np.full((q, beam), -1, np.int64), np.full((q, beam), -2, np.float32)
        ids[:, 0], sims[:, 0] = start, np.einsum("ij,ij->i", queries, self.vectors[start])
        open_ = ids >= 0
        seen = np.full(q * n, -1, np.int32)
        seen[np.arange(q) * n + start] = 0
        active = np.arange(q)
        while len(active):
            # Each query follows the links of its four best open nodes.
            rank = np.argsort(~open_[active], axis=1, kind="stable")[:, :4]
            follow = np.take_along_axis(open_[active], rank, 1)
            row, place = np.repeat(active, follow.sum(1)), rank[follow]
            open_[row, place] = False
            met = links[ids[row, place]]
            flat = (row[:, None] * n + met)[met >= 0]
            flat = flat[seen[flat] < 0]
            seen[flat] = place = np.arange(len(flat), dtype=np.int32)
            flat = flat[seen[flat] == place]  # a node met through several others counts once
            row, node = flat // n, flat % n
            found = np.einsum("ij,ij->i", queries[row], self.vectors[node])
            good = found > sims[row, -1]
            row, node, found = row[good], node[good], found[good]
            rows, first, count = np.unique(row, return_index=True, return_counts=True)
            if len(rows):
                place = np.arange(len(row)) - np.repeat(first, count)
                index = np.repeat(np.arange(len(rows)), count)
                new_ids, new_sims = np.full((len(rows), count.max()), -1), np.full((len(rows), count.max()), -2, np.float32)
                new_ids[index, place], new_sims[index, place] = node, found
                all_ids, all_sims = np.hstack((ids[rows], new_ids)), np.hstack((sims[rows], new_sims))
                all_open = np.hstack((open_[rows], new_ids >= 0))
                best = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
                ids[rows], sims[rows], open_[rows] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_sims, all_open))
            active = active[open_[active].any(1)]
        return ids, sims

    def _by_beam(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, node) of the links found by the graph, and which queries have too many for their beam; theirs are left out."""
        near = queries.astype(np.float32)
        ids, sims = self._walk(self.layers[-1], near, self._enter(near, self.layers[:-1]), beam)
        full = sims[:, -1] >= least - 1e-5
        row, place = np.nonzero((sims >= least - 1e-5) & ~full[:, None])
        node = ids[row, place]
        exact = np.einsum("ij,ij->i", queries[row], self.exact[node]) >= least
        return row[exact], node[exact], full

    def links(self, queries: np.ndarray, least: float, beam: int):
        """(query, node) of all pairs found with a cosine of ``least`` or more, each verified in double precision.

        Where nothing in a query's beam lies below ``least``, links may have found no
        place in it, so the query is compared with every node.
        """
        n = len(self.exact)
        step = max(1, BLOCK * SHARD_ROWS // max(n, SHARD_ROWS))
        for k in range(0, len(queries), step):
            own = np.arange(k, min(k + step, len(queries)))
            if 4 * beam < n:
                row, node, full = self._by_beam(queries[own], least, beam)
                yield own[row], node
                own = own[full]
            row, node = np.nonzero(queries[own] @ self.exact.T >= least)
            yield own[row], node

    def audited_beam(self, least: float) -> int:
        """The least beam, doubled from ``BEAM``, that finds enough of a sample's links."""
        beam = BEAM
        while 4 * beam < len(self.exact) and not self._finds_enough(least, beam):
            beam *= 2
        return beam

    def _finds_enough(self, least: float, beam: int) -> bool:
        """Whether ``beam`` finds its share of the links to other vectors that are left to it.

        Vectors are drawn until they have ``AUDITED`` such links or none is left.
        Those with too many links for the beam don't count, as they are compared
        with every node.
        """
        there = found = 0
        order = np.random.default_rng(7).permutation(len(self.exact))
        for k in range(0, len(order), DRAWN):
            own = order[k:k + DRAWN]
            linked = self.exact[own] @ self.exact.T >= least
            linked[np.arange(len(own)), own] = False
            count = linked.sum(1)
            own, count = own[count > 0], count[count > 0]
            if not len(own):
                continue
            row, node, full = self._by_beam(self.exact[own], least, beam)
            there += int(count[~full].sum())
            found += int((node != own[row]).sum())
            if there >= AUDITED:
                break
        return found >= RECALL * there


def _unit(batch_column) -> np.ndarray:
    flat = batch_column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(batch_column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers don't fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class _Shard:
    """Members of a shard come first, then a block of their label's vectors as queries."""

    def __init__(self, least: float):
        self.least, self.members, self.graph = least, [], None

    def add(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        self.members.append((ids, copies, vectors))

    def query(self, ids: np.ndarray, vectors: np.ndarray):
        if self.graph is None and not self.members:
            return ids, np.zeros(len(ids), np.int64), ids
        if self.graph is None:
            self.ids, self.copies, own = (np.concatenate(x) for x in zip(*self.members))
            self.graph, self.members = SmallWorld(own), []
            self.beam = self.graph.audited_beam(self.least)
            self.root = np.arange(len(self.ids))
        count, one = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        for row, node in self.graph.links(vectors, self.least, self.beam):
            other = self.ids[node] != ids[row]
            row, node = row[other], node[other]
            np.add.at(count, row, self.copies[node])
            # A query joins all that it links: each to the first.
            new = one[row] < 0
            one[row[new]] = node[new]
            self.root = merge_roots(self.root, one[row], node)
        linked = one >= 0
        return ids, count, np.where(linked, self.ids[one], ids)

    def rest(self):
        """Links within the shard that its queries have shown."""
        own = np.flatnonzero(self.root != np.arange(len(self.root))) if self.graph else np.empty(0, np.int64)
        return (self.ids[own], np.zeros(len(own), np.int64), self.ids[self.root[own]]) if len(own) else None


def _search_shards(least: float, batches):
    def out(found):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["a", "links", "b"])

    now, shard = None, None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("label", "length", "shard", "block", "asks"))))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for i, j in zip(cuts, cuts[1:]):
            if i == j:
                continue
            part = batch.slice(i, j - i)
            if keys[i][:4] != now:
                if shard and (rest := shard.rest()):
                    yield out(rest)
                now, shard = keys[i][:4], _Shard(least)
            ids, vectors = part.column("id").to_numpy(), _unit(part.column("vector"))
            if keys[i][4]:
                yield out(shard.query(ids, vectors))
            else:
                shard.add(ids, part.column("copies").to_numpy(), vectors)
    if shard and (rest := shard.rest()):
        yield out(rest)


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                       least: float = 0.93, shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least ``least``.

    Columns: ``key``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest key reachable by links) and ``kept`` (it is its own).  Rows whose
    vector is null, zero or not finite, or whose label or key is null, link with
    nothing and are kept; vectors of different lengths aren't compared.  Repeated
    rows are copies of each other.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    able = comparable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    equal = [F.when(able, x) for x in (F.col("label"), F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))]
    rows = rows.select("id", "vector", *[c.alias(n) for c, n in zip(equal, ("label", "h1", "h2"))])
    same = reliable_checkpoint(rows.where("h1 is not null").groupBy("label", "h1", "h2").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    # Within a label, a copy's first row may stand in another class too if keys repeat; classes are numbered anew.
    same = reliable_checkpoint(same.withColumn("id", F.monotonically_increasing_id()))

    # A shard's graph is built anew for every block of queries, so that no task grows with its label.
    count = F.count(F.lit(1))
    sizes = same.groupBy("label").agg(F.ceil(count / shard_rows).cast("int").alias("shards"),
                                      F.ceil(count / query_rows).cast("int").alias("blocks"))
    dealt = same.join(sizes, "label")
    shard, block = F.pmod(F.hash("id"), "shards"), F.pmod(F.xxhash64("id"), "blocks").cast("int")
    each_shard, each_block = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("shards", "blocks"))
    carried = ["id", "label", "copies", "vector", F.size("vector").alias("length")]
    members = dealt.select(*carried, shard.alias("shard"), each_block.alias("block"), F.lit(False).alias("asks"))
    queries = dealt.select(*carried, each_shard.alias("shard"), block.alias("block"), F.lit(True).alias("asks"))
    place = ["label", "length", "shard", "block"]
    found = reliable_checkpoint(members.unionByName(queries).repartition(*place).sortWithinPartitions(*place, "asks")
                                .mapInArrow(partial(_search_shards, least), "a long, links long, b long"))
    roots = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    grouped = same.join(links, same.id == links.a, "left").join(roots, same.id == roots.node, "left").select(
        "label", "h1", "h2", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("root"))
    least_id = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least_id, "root").select("label", "h1", "h2", "n_links", "component_id")
    out = rows.select("id", "label", "h1", "h2").join(named, ["label", "h1", "h2"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
