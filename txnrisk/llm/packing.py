"""Packing documents into training windows by the sum-of-squares rule.

Each task packs the documents it reads, so nothing is shuffled.  Whole windows
are cut from long documents; what is left of a document goes to the open window
whose choice keeps the sum of squared counts of partly filled windows smallest.
That sum needs only the number of open windows at each fill level.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import ByteLevelEncoder, by_bytes, share_tokenizer, tokenizer_file, worker_encoder
from txnrisk.sources.tables import read_table

#: Open windows a task holds before it closes them by cutting documents.
MAX_OPEN = 512
#: Sequence ids of a task start at its number times this.
IDS_PER_TASK = 1 << 40


class WindowPacker:
    """Packs documents, given as bytes of 32-bit ids, into windows of ``size`` ids.

    ``rows`` gathers finished pieces as (key, start, length, crc32 of the ids,
    ids of the document, window, offset in the window).
    """

    def __init__(self, size: int, first_window: int = 0, max_open: int = MAX_OPEN):
        self.size, self.window, self.max_open = size, first_window, max_open
        self.levels = np.zeros(size + 1, np.int64)  # open windows by fill; a full one isn't open
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.n_open = 0
        self.rows: list[tuple] = []

    def add(self, key, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while total - start >= self.size:
            self._close([(key, start, ids[4 * start:4 * (start + self.size)], total)])
            start += self.size
        if start < total:
            self._place((key, start, ids[4 * start:], total), total - start)

    def _place(self, piece: tuple, n: int) -> None:
        """Put a piece of ``n`` ids where the sum of squares grows least; ties go to the fullest window."""
        level = self._choose(n)
        window = self.open[level].pop() if level else []
        window.append(piece)
        if level:
            self.levels[level] -= 1
            self.n_open -= 1
        if level + n == self.size:
            self._close(window)
            return
        self.open[level + n].append(window)
        self.levels[level + n] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            self.settle()

    def _choose(self, n: int) -> int:
        count = self.levels
        here, there = count[1:self.size - n + 1], count[n + 1:]
        change = 2 * (there - here) + 2
        change[-1:] -= 1  # filling a window up adds no square
        change[here == 0] = np.iinfo(np.int64).max
        best = len(change) - 1 - int(np.argmin(change[::-1])) if len(change) else -1
        return best + 1 if best >= 0 and change[best] <= 2 * count[n] + 1 else 0

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((key, start, n, zlib.crc32(ids), total, self.window, offset))
            offset += n
        self.window += 1

    def settle(self, last: bool = False) -> None:
        """Fill the fuller half of the open windows up by cutting documents; with ``last`` all of them.

        What remains stays open, or with ``last`` goes to windows whose lengths
        are powers of two, which need no padding.
        """
        pieces, stay = [], 0 if last else self.n_open // 2
        for level in sorted(self.open, reverse=True):
            while self.open[level] and self.n_open > stay:
                pieces.extend(self.open[level].pop())
                self.levels[level] -= 1
                self.n_open -= 1
        left = sum(len(p[2]) // 4 for p in pieces)
        window, room = [], self._next_size(left, last)
        for key, start, ids, total in pieces:
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                window.append((key, start, part, total))
                n = len(part) // 4
                start, room, left = start + n, room - n, left - n
                if not room:
                    self._close(window)
                    window, room = [], self._next_size(left, last)
        if window:
            fill = sum(len(p[2]) // 4 for p in window)
            self.open[fill].append(window)
            self.levels[fill] += 1
            self.n_open += 1

    def _next_size(self, left: int, last: bool) -> int:
        return 1 << (left.bit_length() - 1) if last and 0 < left < self.size else self.size


def _pack(shared, size: int, end_id: int, kind: pa.DataType, batches):
    encoder = worker_encoder(shared, ByteLevelEncoder)
    packer = WindowPacker(size, TaskContext.get().partitionId() * IDS_PER_TASK)

    def done():
        columns = list(zip(*packer.rows)) or [[]] * 7
        packer.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *[pa.int64()] * 6])],
                                          names=["key", *PIECE_COLUMNS])

    for batch in by_bytes(batches):
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            ids = encoder.ids(text or "")
            ids.append(end_id)
            packer.add(key, np.frombuffer(ids, np.uint32).astype("<u4", copy=False).tobytes())
        yield done()
    packer.settle(last=True)
    yield done()


PIECE_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pieces of documents and their places in windows of at most ``size`` tokens.

    A document's ids are those of its whole text followed by ``end_id``; each lies
    in exactly one piece.  Columns: ``key``, ``start`` (the document's ids before
    the piece), ``length``, ``ids_crc32`` (of the piece's little-endian 32-bit
    ids), ``doc_tokens``, ``sequence_id``, ``offset``.  Only the last windows of a
    task can be short, and their lengths are powers of two.  A null text counts as
    empty and is packed as its end id alone; repeated rows are packed each;
    an empty table gives no rows; other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    field = rows.schema["key"].dataType
    packed = rows.mapInArrow(partial(_pack, share_tokenizer(docs.sparkSession, tokenizer), size, end_id, to_arrow_type(field)),
                             f"key {field.simpleString()}, " + ", ".join(f"{c} long" for c in PIECE_COLUMNS))
    return packed.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training windows of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
