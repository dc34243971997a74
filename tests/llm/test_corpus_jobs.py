"""The jobs over stored documents, and the pipeline's stages, against plain versions."""

import hashlib
import re
import zlib
from collections import Counter

import corpus_pipeline
from txnrisk.llm.line_dedup import documents_without_common_lines
from txnrisk.llm.secret_scan import BASE_KINDS, RULES, document_secrets
from txnrisk.llm.toxicity import document_toxicity
from txnrisk.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def stored(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}


def without_common_lines(texts, least=10):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    held = Counter(k for t in texts for k in {key(x) for x in t.split("\n")} if k)
    return [[x for x in t.split("\n") if held[key(x)] < least] for t in texts]


def test_common_lines_of_stored_documents(spark, sf001):
    docs = stored(spark, sf001)
    want = {i: (t.count("\n") + 1, t.count("\n") + 1 - len(kept), sha("\n".join(kept)))
            for (i, t), kept in zip(docs.items(), without_common_lines(docs.values()))}
    assert {r[0]: tuple(r)[1:] for r in documents_without_common_lines(spark, sf001).collect()} == want
    assert any(n for _, n, _ in want.values())


def test_secrets_of_stored_documents(spark, sf001):
    found = {r["doc_id"]: r for r in document_secrets(spark, sf001).collect()}
    docs = stored(spark, sf001)
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        spans = sorted((m.start(), k, m.end(), rule.kind) for k, rule in enumerate(RULES)
                       for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.min_chars)
        written = lambda some: ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in some)
        base = [s for s in spans if s[3] in BASE_KINDS]
        assert (found[i]["spans"], found[i]["base_sha256"]) == (written(spans), sha(written(base)))
        assert [found[i][f"n_{k}"] for k in BASE_KINDS] == [sum(s[3] == k for s in base) for k in BASE_KINDS]


def test_a_fifth_of_the_documents_is_held_out(spark, sf001):
    rows = document_toxicity(spark, sf001).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in stored(spark, sf001)}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, sf001, "labels").collect()}
    kept = corpus_pipeline.drop_toxic(spark, docs, sf001)
    left = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns
    judged = [(i in left, labels[i]) for i in stored(spark, sf001) if labels.get(i) is not None]
    assert sum(stays == (toxic == 0) for stays, toxic in judged) >= 0.95 * len(judged)

    cut = corpus_pipeline.drop_shared_lines(spark, docs, sf001)
    assert cut.columns == docs.columns
    assert all(r["n_chars"] == len(r["text"]) for r in cut.collect())
    mixed = corpus_pipeline.sample_mix(spark, docs, sf001)
    assert mixed.columns == docs.columns and 0 < mixed.count() < docs.count()
    assert {r["doc_id"] for r in corpus_pipeline.pack(spark, docs, sf001).select("doc_id").collect()} == stored(spark, sf001).keys()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0
