"""Exact tokenization of whole texts in Arrow batches."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Distinct pieces a worker remembers before it starts afresh (about 60 MB).
MAX_PIECES = 400_000
#: Longer texts are encoded in stretches of about this many characters.
STRETCH_CHARS = 1_000_000
#: White space of so many characters is more than the cutting expression takes at once.
LONG_SPACE = re.compile(r"\s{100000}")
#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 2_000_000
#: How byte-level vocabularies cut a text before merging bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_encoders: dict[tuple, object] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's definition (a few MB, whatever the data) to all executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast((path, f.read()))


def worker_encoder(shared: Broadcast, kind: Callable):
    """The worker's ``kind`` of encoder for a shared tokenizer, kept from task to task."""
    path, definition = shared.value
    if (path, kind) not in _encoders:
        _encoders[path, kind] = kind(definition)
    return _encoders[path, kind]


def stretches(text: str, size: int = STRETCH_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces between non-spaces, which no token spans.

    What has no such place stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut >= 0 and (text[cut + 1:cut + 2].isspace() or cut + 1 == len(text) or text[cut - 1].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class PieceCounter:
    """Counts tokens for vocabularies that drop white space.

    A text's count is the sum over its space-separated pieces.  Natural text
    repeats most of them, so each distinct piece is encoded once, in batches.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            if len(text) > STRETCH_CHARS:
                out.append(sum(sum(self._group([part])) for part in stretches(text)))
            else:
                out.append(None)
        rest = iter(self._group([t for t in texts if len(t) <= STRETCH_CHARS]))
        return [next(rest) if n is None else n for n in out]

    def _group(self, texts: list[str]) -> list[int]:
        split = [t.split(" ") for t in texts]
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for k in range(0, len(new), 10_000):
            some = new[k:k + 10_000]
            self.known.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in split]


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary, given as a ``tokenizers`` definition."""

    def __init__(self, definition: bytes):
        import tiktoken

        self.definition = definition
        made = json.loads(definition)
        if made["pre_tokenizer"]["type"] != "ByteLevel" or made["normalizer"] or made["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a plain byte-level vocabulary")
        # Such files write a byte as its character if that is visible, else as one of those from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in visible}
        byte |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)}.difference(visible)))}
        special = {t["content"]: t["id"] for t in made["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in made["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        #: Bytes of each id's token.
        self.sizes = np.zeros(self.encoding.n_vocab, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def ids(self, text: str, special: bool = True) -> array:
        """Ids of the whole text; the vocabulary's special strings in it give their own ids if ``special``."""
        encode = partial(self.encoding.encode, allowed_special="all") if special else self.encoding.encode_ordinary
        if len(text) <= STRETCH_CHARS:
            return array("I", self._slowly(text, special) if _has_long_space(text) else encode(text))
        return array("I", chain.from_iterable(self._slowly(s, special) if _has_long_space(s) else encode(s) for s in stretches(text)))

    def _slowly(self, text: str, special: bool) -> list[int]:
        """Ids by the vocabulary's own library, which takes white space of any length."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.encode_special_tokens = not special
        return tokenizer.encode(text, add_special_tokens=False).ids


def _has_long_space(text: str) -> bool:
    return len(text) >= 100_000 and LONG_SPACE.search(text) is not None


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text",
             group_bytes: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Deal Arrow batches anew into slices with similar bytes of text, in order."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > group_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < len(sizes):
            yield batch.slice(start)
