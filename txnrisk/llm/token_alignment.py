"""Aligning the tokens of two tokenizers over the same texts.

Texts are cut at single spaces, which no token of either side spans, and each
distinct piece of a chunk of texts is aligned once: an as-of join gives the token
of the other side that covers each token's first byte, and both directions
together give all overlaps.  Spark counts how often two ids are linked in the
corpus; each chunk then gets the counts of its own pairs back.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import ByteLevelEncoder, by_bytes, share_tokenizer, tokenizer_file, worker_encoder
from txnrisk.session import run_folder
from txnrisk.sources.tables import read_table

#: A chunk holds about so many bytes of text.
CHUNK_BYTES = 8_000_000
#: Distinct pieces are aligned in groups of about so many characters, since aligning takes some hundred bytes for each.
GROUP_CHARS = 250_000
#: A single space between two characters that are no spaces.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: Chunk numbers of a task start at its number times this.
CHUNKS_PER_TASK = 1 << 32
#: What ends an id in the text of an alignment: more of its side, its side, its group.
ENDS = [",", "|", ";"]


class PieceEncoder:
    """Ids of a vocabulary of word pieces with byte fallback, given as a ``sentencepiece`` model."""

    def __init__(self, definition: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces of this vocabulary span several words")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]


def _tokens(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
    """Tokens of all pieces one after the other, with the bytes where each starts and ends."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    end = np.cumsum(sizes[flat])
    return pd.DataFrame({"piece": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "start": end - sizes[flat],
                         "end": end, "id": flat, "at": np.arange(len(flat))})


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, which of the others holds its first byte."""
    return pd.merge_asof(tokens[["start", "piece"]], others[["start", "piece", "at"]], on="start", by="piece")["at"].to_numpy(np.int64)


def align_pieces(pieces: list[str], encoder: ByteLevelEncoder, other: PieceEncoder) -> dict:
    """Both tokenizers' tokens of each piece, taken with a space before it, and how they overlap.

    ``fits`` tells whether both sides spell the piece; others have no tokens.
    """
    a_ids = [encoder.ids(" " + p, special=False) for p in pieces]
    b_ids = other.model.encode(pieces, num_threads=1)
    fits = np.fromiter((b"".join(map(other.bytes.__getitem__, ids)) == (" " + p).encode() for ids, p in zip(b_ids, pieces)), bool, len(pieces))
    a = _tokens([x if ok else [] for x, ok in zip(a_ids, fits)], encoder.sizes)
    b = _tokens([x if ok else [] for x, ok in zip(b_ids, fits)], np.array([len(x) for x in other.bytes]))
    links = np.unique(np.concatenate([a["at"] * len(b) + _covering(a, b), _covering(b, a) * len(b) + b["at"]]))
    a_link, b_link = np.divmod(links, max(len(b), 1))

    ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    side = np.repeat([0, 1], [len(a), len(b)])
    part = 2 * np.searchsorted(ends, np.concatenate([a["start"], b["start"]]), "right") + side
    order = np.argsort(part, kind="stable")
    part, side, ids = part[order], side[order], np.concatenate([a["id"], b["id"]])[order]
    last = np.append(part[1:] != part[:-1], True)[:len(part)]
    written = _id_texts(max(len(encoder.sizes), len(other.bytes))).take(pa.array(len(ENDS) * ids + last * (1 + side)))
    n_a, n_b = (np.bincount(x["piece"], minlength=len(pieces)) for x in (a, b))
    return {"fits": fits, "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(a["piece"].to_numpy()[np.searchsorted(a["end"], ends)], minlength=len(pieces)),
            "n_links": np.bincount(a["piece"].to_numpy()[a_link], minlength=len(pieces)),
            "links": (a["id"].to_numpy()[a_link] << 32) + b["id"].to_numpy()[b_link],
            "groups": _joined(written, n_a + n_b)}


def align_in_groups(pieces: list[str], encoder: ByteLevelEncoder, other: PieceEncoder) -> dict:
    """``align_pieces`` of any number of pieces, in little memory."""
    group = np.cumsum([len(p) + 1 for p in pieces]) // GROUP_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(pieces)]
    found = [align_pieces(pieces[i:j], encoder, other) for i, j in pairwise(cuts)]
    return {c: (pa.concat_arrays if c == "groups" else np.concatenate)([f[c] for f in found]) for c in found[0]}


_written_ids: list[pa.Array] = []


def _id_texts(size: int) -> pa.Array:
    """Decimal ids, each with every one of ``ENDS``."""
    if not _written_ids or len(_written_ids[0]) < size * len(ENDS):
        _written_ids[:] = [pa.array([f"{i}{end}" for i in range(size) for end in ENDS])]
    return _written_ids[0]


def _joined(texts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Texts joined in runs of the given lengths, sharing their bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    runs = at[np.concatenate([[0], np.cumsum(lengths)])]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(runs.tobytes()), data or pa.py_buffer(b"")])


def _packed(**columns) -> bytes:
    """Columns of one length as compressed bytes."""
    batch = pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact sums of consecutive runs of the given lengths."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]


class _Chunk:
    """Texts gathered until they are aligned together."""

    def __init__(self):
        self.keys, self.lengths, self.order = [], [], []
        self.index = defaultdict(count().__next__)
        self.bytes = 0

    def add(self, keys: pa.Array, texts: list[str | None]) -> None:
        self.keys.append(keys)
        for text in texts:
            pieces = CUT.split(text) if text else []
            self.lengths.append(len(pieces))
            self.order.append(np.fromiter(map(self.index.__getitem__, pieces), np.int32, len(pieces)))
            self.bytes += len(text or "")

    def aligned(self, number: int, encoder: ByteLevelEncoder, other: PieceEncoder) -> pa.RecordBatch:
        found = align_in_groups(list(self.index), encoder, other)
        lengths, order = np.array(self.lengths), np.concatenate(self.order)
        whole = _sums(~found["fits"][order], lengths) == 0
        order = order[np.repeat(whole, lengths)]
        times = np.repeat(np.bincount(order, minlength=len(self.index)), found["n_links"])
        pairs, link = np.unique(found["links"], return_inverse=True)
        linked = np.zeros(len(pairs), np.int64)
        np.add.at(linked, link, times)
        row = {"chunk": [number], "texts": [_packed(key=pa.concat_arrays(self.keys), length=np.where(whole, lengths, 0))],
               "order": [_packed(piece=order)], "links": [_packed(pair=link.astype(np.int32))],
               "pieces": [_packed(**{c: found[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups")})],
               "pairs": pa.array([pairs], pa.list_(pa.int64())), "linked": pa.array([linked], pa.list_(pa.int64()))}
        return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in row.values()], names=list(row))


def _align(shared, other, batches):
    encoders = worker_encoder(shared, ByteLevelEncoder), worker_encoder(other, PieceEncoder)
    numbers = count(TaskContext.get().partitionId() * CHUNKS_PER_TASK)
    chunk = _Chunk()
    for batch in by_bytes(batches):
        chunk.add(batch.column("key"), batch.column("text").to_pylist())
        if chunk.bytes >= CHUNK_BYTES:
            yield chunk.aligned(next(numbers), *encoders)
            chunk = _Chunk()
    if chunk.keys:
        yield chunk.aligned(next(numbers), *encoders)


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _count_links(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """One row per text of a chunk, from its pieces and the corpus-wide counts of its pairs."""
    texts, order, links, pieces = (_unpacked(chunk.column(c)[0]) for c in ("texts", "order", "links", "pieces"))
    link, at = links.column("pair").to_numpy(), known.column("pos").to_numpy()
    of_piece = {c: pieces.column(c).to_numpy() for c in COUNTS[:4]}
    for name, field in (("n_best", "best"), ("count_sum", "total")):
        values = np.zeros(len(at), np.int64)
        values[at] = known.column(field).to_numpy()
        of_piece[name] = _sums(values[link], of_piece["n_links"])
    place, lengths = order.column("piece").to_numpy(), texts.column("length").to_numpy()
    groups = _joined(pieces.column("groups").take(order.column("piece")), lengths)
    written = [pa.array([g[:-1] for g in groups[k:k + 1000].to_pylist()], pa.string()) for k in range(0, len(lengths), 1000)]
    return pa.table({"key": texts.column("key"), **{c: _sums(of_piece[c][place], lengths) for c in COUNTS}, "groups": pa.chunked_array(written)})


def align_tokenizers(docs: DataFrame, tokenizer: str, other: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each text, taken with a space before it.

    ``tokenizer`` is a byte-level vocabulary, ``other`` one of word pieces; strings of
    special tokens are plain text.  Columns: ``key``; ``n_a`` and ``n_b``, the tokens;
    ``n_groups``, into which the places cut the text where tokens of both sides end;
    ``n_links``, pairs of overlapping tokens; ``n_best``, links whose two ids are linked
    as often in all texts as any pair with the same second id; ``count_sum``, how often
    the linked ids are linked in all texts, added up; and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``.  A null or empty text, or one that a tokenizer can't spell,
    has no tokens: counts of 0 and an empty ``groups``.  Rows that repeat come back
    each and count each; null keys stay; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    folder = run_folder(spark, "token_alignment")
    rows.mapInArrow(partial(_align, share_tokenizer(spark, tokenizer), share_tokenizer(spark, other)),
                    "chunk long, texts binary, `order` binary, links binary, pieces binary, pairs array<long>, linked array<long>") \
        .write.parquet(folder)
    chunks = spark.read.parquet(folder)
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "linked"))).select("chunk", "pos", F.col("col.pairs").alias("pair"), "col.linked")
    totals = held.groupBy("pair").agg(F.sum("linked").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))  # a vocabulary bounds a partition
    totals = totals.withColumn("best", F.col("total") == most)
    known = held.join(totals, "pair").select(F.col("chunk").alias("of"), "pos", "total", "best")
    kind = rows.schema["key"].dataType.simpleString()
    counted = chunks.drop("pairs", "linked").groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(
        _count_links, f"key {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string")
    return counted.withColumnRenamed("key", key)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how its byte-level and word-piece tokens overlap, with the SHA-256 of the groups."""
    found = align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", *COUNTS, digest.alias("groups_sha256"))
