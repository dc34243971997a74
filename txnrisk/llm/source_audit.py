"""Auditing how far the sources of a language differ in their words.

The table of sources by terms is mostly empty, so it is walked as a k2-tree: a
quadtree whose nodes say whether a quadrant holds any count.  Two sources are
compared by descending into the same columns of both.  Where both are empty, every
term has the same price, which is multiplied by the columns; the other leaves are
priced term by term.  Large tables are cut into tiles, one task for each.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import by_bytes
from txnrisk.session import reliable_checkpoint
from txnrisk.sources.tables import read_table

#: A-Z in lower case; every other ASCII character but a-z ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Terms a task counts before it hands them on (about 150 MB).
MAX_TERMS = 500_000
#: Bytes of a text whose terms are listed at once.
STRETCH = 4_000_000
#: About so many sources and terms make a tile.
TILE_SOURCES, TILE_TERMS = 64, 4096
#: Columns of a leaf of the tree.
LEAF = 16
#: Leaves priced at once.
LEAVES_AT_ONCE = 100_000
#: Shares of a term are whole billionths.
SCALE = 1_000_000_000


def _term_lists(text: str):
    """Terms of a text in stretches that end between terms."""
    data = text.encode().translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + STRETCH)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(batches):
    """(lang, source, term, n, docs) with partial counts of each group."""
    counts, held = defaultdict(Counter), defaultdict(Counter)

    def done():
        for (lang, source), terms in counts.items():
            docs = held[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array(list(terms.values()), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        held.clear()

    for batch in by_bytes(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            own = set()
            for terms in _term_lists(text):
                counts[lang, source].update(terms)
                own.update(terms)
            held[lang, source].update(own)
        if sum(map(len, counts.values())) > MAX_TERMS:
            yield from done()
    yield from done()


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, n, lang_n) of the terms found in ``min_documents`` of a language's rows."""
    partial = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves the counts of a source and those of its language.
    counts = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("df")) \
        .where(F.col("df") >= min_documents).drop("df")


def share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exactly; null if a language has no terms."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * ({n} + 2)) div nullif({total} + 2 * terms, 0)")


def price(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q)), exactly."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


class CountTree:
    """Which quadrants of a table of shares hold counts, from single cells of ``LEAF`` columns up to the root."""

    def __init__(self, held: np.ndarray):
        rows, columns = held.shape
        self.rows = rows
        depth = max(rows - 1, -(-columns // LEAF) - 1, 0).bit_length()
        leaves = np.zeros((1 << depth, LEAF << depth), bool)
        leaves[:rows, :columns] = held
        self.levels = [leaves.reshape(1 << depth, 1 << depth, LEAF).any(2)]
        while len(self.levels[0]) > 1:
            half = len(self.levels[0]) // 2
            self.levels.insert(0, self.levels[0].reshape(half, 2, half, 2).any((1, 3)))

    def joint(self):
        """Walk all pairs of rows at once.

        Returns how many columns lie in quadrants empty for both rows of a pair, as a
        table of pairs, and the (row, row, leaf) where one of both holds a count.
        """
        a = b = c = np.zeros(1, np.int64)
        empty = np.zeros((1, 1), np.int64)
        for depth, held in enumerate(self.levels):
            if depth:
                a, b, c = ((2 * x[:, None] + step).ravel() for x, step in zip((a, b, c), _CHILDREN))
                empty = empty.repeat(2, 0).repeat(2, 1)
                wanted = (a <= b) & (b << len(self.levels) - 1 - depth < self.rows)  # the other half mirrors it
                a, b, c = a[wanted], b[wanted], c[wanted]
            some = held[a, c] | held[b, c]
            np.add.at(empty, (a[~some], b[~some]), LEAF << (len(self.levels) - 1 - depth))
            a, b, c = a[some], b[some], c[some]
        return empty, a, b, c


_CHILDREN = np.array(np.meshgrid([0, 1], [0, 1], [0, 1])).reshape(3, 8)


def _compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Summed prices of a tile's terms for all pairs of its sources; rows without a term give the shares of unseen terms."""
    names = tile.loc[tile["term"].isna()].drop_duplicates("source")
    cells = tile.loc[tile["term"].notna()]
    column, terms = pd.factorize(cells["term"])
    # Terms of many sources first, so that the empty cells lie together.
    order = np.argsort(np.argsort(-np.bincount(column, minlength=len(terms)), kind="stable"), kind="stable")
    row, column = pd.Index(names["source"]).get_indexer(cells["source"]), order[column]
    held = np.zeros((len(names), len(terms)), bool)
    held[row, column] = True
    tree = CountTree(held)
    width = LEAF * len(tree.levels[-1])
    unseen = names["share"].to_numpy(np.int64)
    shares = np.repeat(unseen[:, None], width, 1)
    shares[row, column] = cells["share"].to_numpy(np.int64)
    empty, a, b, c = tree.joint()
    total = np.zeros((len(names), len(names)), np.int64)
    blocks = shares.reshape(len(names), -1, LEAF)
    a, b, c = a[a != b], b[a != b], c[a != b]
    for k in range(0, len(a), LEAVES_AT_ONCE):
        i, j, leaf = (x[k:k + LEAVES_AT_ONCE] for x in (a, b, c))
        p, q = blocks[i, leaf], blocks[j, leaf]
        np.add.at(total, (i, j), ((p - q) ** 2 // (p + q)).sum(1))
    i, j = np.triu_indices(len(names), 1)
    both = (unseen[i] - unseen[j]) ** 2 // (unseen[i] + unseen[j])
    value = total[i, j] + (empty[i, j] - (width - len(terms))) * both  # columns beyond the last term are no terms
    name, block = names["source"].to_numpy(), names["block"].to_numpy()
    first, last = tile["first"].iloc[0], tile["last"].iloc[0]
    here = (np.minimum(block[i], block[j]) == first) & (np.maximum(block[i], block[j]) == last)
    return pd.DataFrame({"lang": tile["lang"].iloc[0], "a": name[i], "b": name[j], "value": value, "priced": len(terms)})[here]


def _priced_pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value, priced): summed prices and number of the terms that tiles hold, both ways round."""
    others = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    columns = ["lang", "source", "block", "term", "share", "tile", "other"]
    placed = cells.withColumn("tile", F.expr("pmod(xxhash64(term), tiles)")).select(*columns[:-1], others)
    headers = groups.where("terms > 0").withColumn("tile", F.explode(F.expr("sequence(0L, tiles - 1)"))) \
        .select("lang", "source", "block", F.lit(None).cast("string").alias("term"), F.col("unseen").alias("share"), "tile", others)
    tiles = placed.unionByName(headers).select(
        "*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("last")).drop("other")
    found = tiles.groupBy("lang", "first", "last", "tile").applyInPandas(
        _compare_tile, "lang string, a string, b string, value long, priced long")
    sums = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("priced").alias("priced"))
    return sums.toDF("lang", "source", "item", "value", "priced").unionByName(sums.toDF("lang", "item", "source", "value", "priced"))


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_documents: int = 10, top: int = 10) -> DataFrame:
    """How far each source of a language lies from the others, and its most telling terms.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased; each
    language keeps those found in ``min_documents`` of its rows.  A source's share p
    of a term is 1 + floor(10^9 (n + 2) / (N + 2 V)), with n of its N kept terms and V
    different ones in the language.  Columns: ``lang``, ``source``, ``part``, ``item``,
    ``value``, ``rank``.  Part 'pair' ranks all other sources by the sum of
    floor((p - q)^2 / (p + q)) over all kept terms; part 'term' gives the ``top`` terms
    that a source uses more than its language does.  Ties go to the smaller item.
    Null texts, languages and sources count as empty ones, repeated rows as rows;
    a language without kept terms has distances of 0; other columns are ignored.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = reliable_checkpoint(term_counts(rows, min_documents))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = rows.select("lang", "source").distinct()
    groups = sizes.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0) \
        .join(sizes.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")), "lang")
    groups = reliable_checkpoint(groups.select(
        "*", share("0", "total").alias("unseen"), F.ceil(F.col("terms") / TILE_TERMS).alias("tiles"),
        F.ceil(F.col("sources") / TILE_SOURCES).alias("blocks")).withColumn("block", F.expr("pmod(xxhash64(source), blocks)")))
    cells = counts.join(groups, ["lang", "source"]).select("*", share("n", "total").alias("share"), share("lang_n", "lang_total").alias("lang_share"))

    own = cells.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                   price("share", "lang_share").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("unseen").alias("item_unseen"))
    pairs = groups.join(other, "lang").where("source <> item").join(_priced_pairs(cells, groups), ["lang", "source", "item"], "left")
    rest = (F.col("terms") - F.coalesce("priced", F.lit(0))) * price("unseen", "item_unseen")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item",
                         F.coalesce(F.coalesce("value", F.lit(0)) + rest, F.lit(0)).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the document sources of each language, and the ten most telling terms of each."""
    return source_divergence(read_table(spark, data_dir, "documents"))
