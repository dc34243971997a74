"""Removing passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash, and Spark finds the
first document holding each.  Most windows occur in one text, so they are first
sifted by anchors: the smallest hash of a few words inside a window.  Equal windows
have equal anchors, so a window whose anchor no other text has needs no counting.
Of equal texts only the first is compared with others; its copies repeat it whole.
Windows that an earlier place holds merge into the longest intervals to remove.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import by_bytes
from txnrisk.sources.tables import read_table

#: Words of a window.
WINDOW = 20
#: Words of an anchor: few enough that a window has several, enough that they seldom repeat by chance.
ANCHOR = 8
#: Odd multiplier of the rolling hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Word hashes a worker remembers before it starts afresh (about 100 MB).
MAX_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_word_hashes = _WordHashes()


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive word hashes, modulo 2^64."""
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    inverse = np.cumprod(np.full(len(words), INVERSE, np.uint64))
    return (sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1]


class _Windows:
    """Windows of a batch of texts: ``row``, ``hash`` and ``anchor`` of each, and the place of its first word."""

    def __init__(self, texts: list[str | None], size: int):
        self.words = [(t or "").encode().split() for t in texts]  # bytes are split at ASCII white space alone
        lengths = np.fromiter(map(len, self.words), np.int64, len(texts))
        self.ends = np.cumsum(lengths)
        if len(_word_hashes) > MAX_WORDS:
            _word_hashes.clear()
        hashes = np.fromiter(map(_word_hashes.__getitem__, chain.from_iterable(self.words)), np.uint64, int(lengths.sum()))
        rows = np.repeat(np.arange(len(texts)), lengths)
        n = len(hashes) - size + 1
        if n < 1:
            self.start = self.row = np.zeros(0, np.int64)
            self.hash = self.anchor = np.zeros(0, np.uint64)
            return
        few = min(ANCHOR, size)
        parts = rolling_hashes(hashes, few)
        anchors = parts[:n].copy()
        for k in range(1, size - few + 1):
            np.minimum(anchors, parts[k:k + n], out=anchors)
        self.start = np.flatnonzero(rows[:n] == rows[size - 1:])  # not across two texts
        self.row = rows[self.start]
        self.hash = rolling_hashes(hashes, size)[self.start]
        self.anchor = anchors[self.start]

    def own(self, values: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Hashes that differ between rows even if ``values`` agree."""
        return values + (self.row if rows is None else rows).astype(np.uint64) * np.uint64(INVERSE)

    def changes(self) -> np.ndarray:
        """Windows whose anchor isn't that of the window before."""
        new = np.ones(len(self.row), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.row[1:] != self.row[:-1])
        return new


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists as hashes, and the row of each."""
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(len(column)), lengths)


def _repeatable(windows: _Windows, batch: pa.RecordBatch) -> np.ndarray:
    """Which windows have an anchor that another text has, too."""
    return ~np.isin(windows.anchor, _flat(batch.column("lone"))[0])


def _anchors(size: int, batches):
    for batch in by_bytes(batches):
        windows = _Windows(batch.column("text").to_pylist(), size)
        new = windows.changes()
        yield pa.RecordBatch.from_arrays([batch.column("t").take(pa.array(windows.row[new])), pa.array(windows.anchor[new].view(np.int64))],
                                         names=["t", "hash"])


def _candidates(size: int, batches):
    for batch in by_bytes(batches):
        windows = _Windows(batch.column("text").to_pylist(), size)
        some = _repeatable(windows, batch)
        at = pa.array(windows.row[some])
        yield pa.RecordBatch.from_arrays([batch.column("key").take(at), batch.column("t").take(at), pa.array(windows.hash[some].view(np.int64))],
                                         names=["key", "t", "hash"])


def _cut(size: int, batches):
    for batch in by_bytes(batches):
        windows = _Windows(batch.column("text").to_pylist(), size)
        mine = windows.own(windows.hash)
        again = np.ones(len(mine), bool)
        again[np.unique(mine, return_index=True)[1]] = False
        first, rows = _flat(batch.column("first"))
        again |= _repeatable(windows, batch) & ~np.isin(mine, windows.own(first, rows))
        again |= batch.column("copied").to_numpy(zero_copy_only=False)[windows.row]
        edge = np.zeros(int(windows.ends[-1]) + 1, np.int64)
        np.add.at(edge, windows.start[again], 1)
        np.subtract.at(edge, windows.start[again] + size, 1)
        covered = np.cumsum(edge)[:-1] > 0
        texts, spans = [], []
        for words, end in zip(windows.words, windows.ends.tolist()):
            gone = covered[end - len(words):end]
            sides = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist() if gone.any() else []
            spans.append([{"start": a, "end": b} for a, b in zip(sides[::2], sides[1::2])])
            texts.append(b" ".join(compress(words, (~gone).tolist()) if sides else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array([len(w) for w in windows.words], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["key", "text", "n_words", "removed"])


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Texts without the words of any ``size`` consecutive ones that also start at an earlier place.

    Earlier is a smaller ``key``, or the same row further left.  Columns: ``key``,
    ``text`` (the words kept, joined by a space), ``n_words`` before, and
    ``removed``, the longest intervals (start, end) of removed words, ends excluded.
    Windows are judged on the texts as given.  A null or blank text has no words.
    Rows without a key come first; of different texts with one key, the one with the
    smaller hash; rows that repeat key and text count as one document, and come back
    each.  Other columns are ignored.
    """
    # Two hashes tell texts apart; the first alone finds what belongs to a text.
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("t"), F.xxhash64(F.lit(1), text).alias("u"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def with_lists(left: DataFrame, found: DataFrame, column: str, name: str) -> DataFrame:
        """``left`` with the list of what was found for each text."""
        return left.join(found.groupBy("t").agg(F.collect_list(column).alias(name)), "t", "left")

    lone = rows.select("t", "text").mapInArrow(partial(_anchors, size), "t long, hash long").groupBy("hash").agg(
        F.min("t").alias("t"), F.max("t").alias("last")).where("t = last")
    copies = rows.groupBy("t", "u").agg(F.min(F.struct("key")).alias("k")).select("t", F.struct("u", "k.key").alias("owner"))
    owner = F.filter("owners", lambda o: o["u"] == F.col("u"))[0]["key"]
    sifted = with_lists(with_lists(rows, lone, "hash", "lone"), copies, "owner", "owners").select(
        "key", "t", "text", "lone", (~owner.eqNullSafe(F.col("key"))).alias("copied"))
    first = sifted.where("NOT copied").select("key", "t", "text", "lone").mapInArrow(
        partial(_candidates, size), f"key {kind}, t long, hash long").groupBy("hash").agg(F.min(F.struct("key", "t")).alias("f")).select("f.t", "hash")
    cut = with_lists(sifted, first, "hash", "first").mapInArrow(
        partial(_cut, size), f"key {kind}, text string, n_words long, removed array<struct<start: long, end: long>>")
    return cut.withColumnRenamed("key", key).withColumnRenamed("text", text)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those removed as repeated passages of 20 words, and the SHA-256 of what stays."""
    cut = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
