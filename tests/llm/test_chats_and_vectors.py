"""Chat formatting as an exact round trip, and vector operators against full comparison."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.llm import chat_format, vector_dedup, vector_search
from txnrisk.operators.components import connected_components

#: Made-up texts out of pieces that templates use.
PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "[\\INST]", "<s>", "</s>", "<", "\\", "[", "/INST]", " ", "\n", "ok", "[TURN]", "é"]),
                  max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), PIECES), PIECES), max_size=5))
def test_conversations_are_read_back(turns):
    formatted = "".join(chat_format.render(r, t) for r, t in turns)
    assert [t[:2] for t in chat_format.parse(formatted)] == turns


def test_conversation_digests(spark):
    rows = [(1, 2, "assistant", "two"), (1, 1, "user", "</s>[INST] one"), (1, 3, "assistant", None), (None, 1, None, "x"), (2, None, "user", "y"), (2, None, "user", "y")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, n_turns int")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(turns).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("user\n</s>[INST] one\nassistant\ntwo\nassistant\n\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (3, digest("two"))
    assert (got[2]["n_turns"], got[None]["n_turns"], got[None]["turns_sha256"]) == (2, 1, digest("\nx\n"))
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def vectors(spark, n=600, dims=16):
    """Clusters of near vectors, copies, and rows that can't be compared."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, dims))
    x = centres[rng.integers(0, 40, n)] + rng.standard_normal((n, dims)) * rng.choice([0.02, 0.3, 1.0], (n, 1))
    x[100:160] = x[100]
    rows = [(i, [float(v) for v in x[i]], i % 3 if i % 50 else None, 0) for i in range(n)]
    rows += [(n, None, 1, 0), (n + 1, [0.0] * dims, 1, 0), (n + 2, [float("nan")] * dims, 1, 0), (n + 3, [None] * dims, 1, 0), (None, rows[0][1], 1, 0), (n + 4, [1.0], 1, 0)]
    return x, rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")


def test_near_vector_groups_match_all_pairs(spark):
    x, rows, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(rows[:len(x)])])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    for _ in range(20):
        group = np.minimum(group, np.where(near, group, len(x)).min(1))
    for size, block in ((8000, 8000), (70, 60)):  # one graph and block of queries for each label, and several
        got = {r["vec_id"]: r for r in vector_dedup.near_vector_groups(table, shard_rows=size, query_rows=block).collect()}
        assert len(got) == len(rows)
        assert [got[i]["n_links"] for i in range(len(x))] == near.sum(1).tolist()
        assert [got[i]["component_id"] for i in range(len(x))] == group.tolist()
        assert all(r["n_links"] == 0 and r["kept"] for i, r in got.items() if i is None or i >= len(x))
    assert vector_dedup.near_vector_groups(table.limit(0)).count() == 0


def test_audit_notices_lost_links_beside_a_large_group():
    rng = np.random.default_rng(2)
    pairs = np.repeat(rng.standard_normal((1000, 32)), 2, axis=0)
    x = np.vstack((np.tile(rng.standard_normal(32), (1000, 1)), pairs)) + 0.01 * rng.standard_normal((3000, 32))
    graph = vector_dedup.SmallWorld(x / np.linalg.norm(x, axis=1, keepdims=True))
    assert graph.audited_beam(0.93) == vector_dedup.BEAM
    for links in graph.layers:
        links[links >= 1000] = -1  # no search meets a pair any more
    assert graph.audited_beam(0.93) > vector_dedup.BEAM


def test_each_row_of_a_repeated_key_gets_its_own_neighbours(spark):
    x = np.random.default_rng(4).standard_normal((80, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame([*rows, rows[0], (0, x[1].tolist())], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0, k=20, shard_rows=30, certainty=1 - 1e-12).collect()
    want = [[int(i) for i in np.argsort(-(x @ q)) if i != 0][:20] for q in (x[0], x[0], x[1])]
    for rank in range(20):
        assert sorted(r["vec_id"] for r in found if r["rank"] == rank + 1) == sorted(w[rank] for w in want)


def test_nearest_vectors_match_a_full_search(spark):
    x, _, table = vectors(spark)
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=250).collect()
    got = {(r["query_id"], r["rank"]): r for r in found}
    hits = 0
    for q in range(0, len(x), 20):
        score = x @ x[q]
        best = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-score[i], i))[:10]
        hits += len({got[q, k + 1]["vec_id"] for k in range(10)} & set(best))
        assert all(abs(got[q, k]["score"] - score[got[q, k]["vec_id"]]) < 1e-9 for k in range(1, 11))
    assert hits >= 0.95 * 10 * len(range(0, len(x), 20))
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (3, None), (1050, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(1000, 1100)}}
