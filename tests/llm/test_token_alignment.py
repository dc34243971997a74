"""Token alignment against comparing the byte ranges of all tokens."""

import tracemalloc
from bisect import bisect_right
from collections import Counter

import pyarrow as pa

from txnrisk.llm import token_alignment
from txnrisk.llm.token_alignment import align_tokenizers, document_token_alignment
from txnrisk.llm.tokenizing import ByteLevelEncoder, tokenizer_file
from txnrisk.sources.tables import read_table

FILES = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, each encoded whole."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = second.encode(text or "")
        spelt = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        if not text or b"".join(spelt) != whole:
            found.append(([], [], ""))
            continue
        # Offsets count characters; a token that ends inside one ends in the middle of its bytes.
        made = first.encode(" " + text, add_special_tokens=False)
        visible = {c: b for b, c in _byte_letters().items()}
        a, at = [], 0
        for i, token in zip(made.ids, made.tokens):
            size = len(bytes(visible[c] for c in token))
            a.append((at, at + size, i))
            at += size
        assert at == len(whole)
        b, at = [], 0
        for i, part in zip(ids, spelt):
            b.append((at, at + len(part), i))
            at += len(part)
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        of = lambda side, k: ",".join(str(i) for s, _, i in side if bisect_right(ends, s) == k)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]] if len(a) < 3000 else None
        found.append((a, b, ";".join(f"{of(a, k)}|{of(b, k)}" for k in range(len(ends))) if len(a) < 3000 else None, links))
    counts = Counter(p for f in found if f[0] for p in f[3])
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if not f[0] else
            (len(f[0]), len(f[1]), f[2].count(";") + 1, len(f[3]), sum(counts[p] == best[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[2])
            for f in found]


def _byte_letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


ODD = [None, "", " ", "  ", "\n\n", "a", "a  b", " a \n b ", "Ünï  côde \U0001f600 <|endoftext|> x", "<s> [INST] </s>", "a▁b", "it's 3.5\x1c\x85 x",
       "é" * 50, "same same same", "same same same", " x　y z", "ﬁne", "日本語 の テキスト", "x" * 300, "tab\tand <0x41>"]


def check(docs_of, texts, parts):
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs_of(texts).repartition(parts), *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts)


def test_groups_and_links_match_all_byte_ranges(docs_of, spark, sf001):
    texts = ODD + [r["text"] for r in read_table(spark, sf001, "documents").where("length(text) < 2000").orderBy("doc_id").limit(150).collect()]
    check(docs_of, texts, 3)
    check(docs_of, [None, ""], 1)
    assert align_tokenizers(docs_of([]), *FILES).collect() == []
    repeated = align_tokenizers(docs_of(["a b", "a b", "c"], ids=[None, None, 1]), *FILES).collect()
    assert sorted((r["n_a"], r["count_sum"]) for r in repeated) == [(1, 1), (2, 4), (2, 4)]


def test_very_long_white_space(docs_of):
    got = align_tokenizers(docs_of(["a" + " " * 1_200_000 + "b", "\n" * 300_000]), *FILES).orderBy("doc_id").collect()
    assert all(r["n_a"] > 0 and r["n_groups"] > 0 for r in got)


def test_stored_documents(spark, sf001):
    found = document_token_alignment(spark, sf001).collect()
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, sf001, "documents").collect()}
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    assert all((r["groups_sha256"] == "") == (r["n_a"] == 0) and r["n_links"] >= max(r["n_a"], r["n_b"]) >= r["n_groups"] for r in found)


def test_many_distinct_words_are_aligned_in_little_memory():
    """Made-up words, none of which repeats."""
    encoders = [kind(open(path, "rb").read()) for kind, path in zip((ByteLevelEncoder, token_alignment.PieceEncoder), FILES)]
    chunk = token_alignment._Chunk()
    chunk.add(pa.array([1]), [" ".join(f"w{i * 7919:x}" for i in range(100_000))])
    chunk.aligned(0, *encoders)
    tracemalloc.start()
    try:
        chunk.aligned(0, *encoders)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1000 * 100_000
