"""The source audit against exact counting in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from txnrisk.llm import source_audit
from txnrisk.llm.source_audit import CountTree, document_source_audit, source_divergence
from txnrisk.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_documents=10, top=10):
    """(lang, source, part, item, value, rank) for (lang, source, text) rows."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        price = lambda a, b: (a - b) ** 2 // (a + b)
        by_rank = lambda found: sorted(found, key=lambda x: (-x[1], x[0].encode()))
        for s in groups:
            if s is None:
                continue
            pairs = [(o, sum(price(p[s][t], p[o][t]) for t in kept)) for o in groups if o not in (s, None)]
            terms = [(t, price(p[s][t], p[None][t])) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            out |= {(lang, s, "pair", i, v, r) for r, (i, v) in enumerate(by_rank(pairs), 1)}
            out |= {(lang, s, "term", i, v, r) for r, (i, v) in enumerate(by_rank(terms)[:top], 1)}
    return out


def made_rows():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgÉß") for _ in range(3)) for _ in range(300)]
    rows = []
    for i in range(900):
        source = f"s{min(int(rng.expovariate(0.15)), 25)}"
        text = rng.choice([" ", "\n", "-", "1"]).join(rng.choices(words[int(source[1:]) % 7 * 20:], k=rng.randint(0, 40)))
        rows.append((rng.choice(["en", "de", None]), source, text.title() if i % 3 else text))
    return rows + [("fr", "a", "one two"), ("fr", "b", None), ("fr", None, ""), ("it", "alone", None), (None, "only empty", "12 3")]


def audited(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as rank", "'x' as item", "2 as term")
    found = [tuple(r) for r in source_divergence(docs.repartition(5), **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_distances_and_terms_are_exact(spark, monkeypatch):
    rows = made_rows()
    assert audited(spark, rows) == plain_audit(rows)
    # Many small tiles of few sources, with terms that some tiles lack.
    monkeypatch.setattr(source_audit, "TILE_SOURCES", 5)
    monkeypatch.setattr(source_audit, "TILE_TERMS", 20)
    assert audited(spark, rows, min_documents=2, top=3) == plain_audit(rows, 2, 3)
    assert audited(spark, []) == set()


def test_the_tree_splits_columns_into_empty_and_held():
    rng = np.random.default_rng(4)
    held = rng.random((11, 150)) < 0.01
    tree = CountTree(held)
    empty, a, b, c = tree.joint()
    width = 16 * len(tree.levels[-1])
    wide = np.zeros((11, width), bool)
    wide[:, :150] = held
    leaves = {(i, j, k) for i, j, k in zip(a.tolist(), b.tolist(), c.tolist())}
    for i in range(11):
        for j in range(i, 11):
            some = {k for k in range(width // 16) if (wide[i] | wide[j])[16 * k:16 * k + 16].any()}
            assert {k for x, y, k in leaves if (x, y) == (i, j)} == some
            assert empty[i, j] == width - 16 * len(some)


def test_stored_documents(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("lang", "source", "text").collect()]
    assert {tuple(r) for r in document_source_audit(spark, sf001).collect()} == plain_audit(rows)
