"""Removing repeated passages, against comparing all windows in order."""

import hashlib
import random
import re

from txnrisk.llm.passage_dedup import documents_without_repeated_passages, drop_repeated_passages
from txnrisk.sources.tables import read_table


def plain_cut(rows, size):
    """(key, words, kept words) of (key, text) rows, which are to be in order."""
    seen, out = set(), []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out.append((key, words, [w for w, g in zip(words, gone) if not g]))
    return out


def passages():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 60, 300)]
    texts = []
    for i in range(60):
        parts = [w for _ in range(4) for w in rng.choice([rng.choice(shared), [word() for _ in range(15)]])]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    copy = texts[7].split()
    copy[30] = "changed"
    return texts + ["same " * 45, "same " * 20, "a b " * 30, " ".join(copy), texts[3], texts[3] + " x", None, "", " \n", "few words"]


def test_words_kept_match_all_windows_in_order(docs_of):
    texts = passages()
    for size in (20, 5):
        got = {r["doc_id"]: r for r in drop_repeated_passages(docs_of(texts).repartition(7), size=size).collect()}
        assert len(got) == len(texts)
        for key, words, kept in plain_cut(enumerate(texts), size):
            row = got[key]
            assert (row["n_words"], row["text"]) == (len(words), " ".join(kept))
            spans = [(s["start"], s["end"]) for s in row["removed"]]
            assert sum(b - a for a, b in spans) == len(words) - len(kept)
            assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_repeated_rows_and_missing_keys(docs_of):
    long = " ".join(map(str, range(30)))
    got = drop_repeated_passages(docs_of([long, long, long, long + " x"], ids=[4, 4, None, 5])).collect()
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in got) == [(0, long), (4, ""), (4, ""), (5, "x")]
    got = drop_repeated_passages(docs_of([long, long, long + " x"], ids=[4, 4, 5])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == [(4, long), (4, long), (5, "x")]
    # Different texts with one key, and copies of each under later keys.
    other = long.replace("29", "x")
    got = drop_repeated_passages(docs_of([long, other, long, other], ids=[4, 4, 5, 6])).collect()
    assert sorted((r["doc_id"], len(r["text"].split())) for r in got) == [(4, 1), (4, 30), (5, 0), (6, 0)]
    assert drop_repeated_passages(docs_of([])).collect() == []


def test_stored_documents(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, sf001, "documents").orderBy("doc_id").collect()]
    want = {k: (len(w), len(w) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()) for k, w, kept in plain_cut(rows, 20)}
    got = {r[0]: tuple(r[1:]) for r in documents_without_repeated_passages(spark, sf001).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 0
