"""Account risk, payment screening and wrong decisions, against plain Python."""

import json
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from txnrisk.operators import network_risk
from txnrisk.operators.network_risk import account_risk
from txnrisk.plans.messages import decoded_records
from txnrisk.plans.preparation import cleaned_table
from txnrisk.sources.messages import text_field, valid_messages
from txnrisk.sources.tables import read_table
from txnrisk.streaming import fraud_feedback


def solved_risk(rows):
    """The same risks from one system of equations."""
    names = sorted({n for a, b, _ in rows for n in (a, b)})
    at = {n: i for i, n in enumerate(names)}
    links, fraud = np.zeros((len(names), len(names))), np.zeros(len(names))
    for a, b, f in rows:
        for x, y in {(at[a], at[b]), (at[b], at[a])}:
            links[x, y] += 1
            fraud[x] += f
    if not fraud.sum():
        return dict.fromkeys(names, 0.0)
    found = np.linalg.solve(np.eye(len(names)) - 0.5 * links / links.sum(0), 0.5 * fraud / fraud.sum())
    return dict(zip(names, found))


def test_account_risk_of_made_up_payments(spark):
    rng = random.Random(4)
    busy = [("hub", f"p{i % 60}", int(i == 7)) for i in range(200)]
    rows = busy + [(f"p{rng.randrange(90)}", f"p{rng.randrange(90)}", int(rng.random() < 0.05)) for _ in range(60)]
    rows += [("self", "self", 1), ("self", "p3", 0), ("far", "away", 0), ("É", "e", 0)]
    table = spark.createDataFrame(rows, "nameOrig string, nameDest string, isFraud int")
    got = {r["account"]: r for r in account_risk(table).collect()}
    want = solved_risk(rows)
    assert got.keys() == want.keys()
    assert all(got[a]["risk"] == pytest.approx(w, rel=1e-6, abs=1e-12) for a, w in want.items())
    assert sum(r["risk"] for r in got.values()) == pytest.approx(1)
    assert got["far"]["risk"] == got["É"]["risk"] == 0
    assert (got["self"]["all_rows"], got["self"]["fraud_rows"], got["hub"]["all_rows"]) == (2, 1, 200)
    clean = account_risk(table.withColumn("isFraud", F.lit(0)))
    assert clean.agg(F.max("risk")).first()[0] == 0 and account_risk(table.limit(0)).count() == 0


def test_account_risk_over_several_blocks_stores_few_steps(spark, monkeypatch):
    """Made-up payments; a step that stored its risks, or shuffled all payments again, would cost as much as the whole table."""
    rng = random.Random(5)
    rows = [(f"p{rng.randrange(80)}", f"p{rng.randrange(80)}", int(rng.random() < 0.05)) for _ in range(150)]
    rows += [("hub", f"p{i}", i % 2) for i in range(60)] + [(f"q{i}", "hub", 0) for i in range(60)] + [("hub", "hub", 1)]
    stored, store = [], network_risk.reliable_checkpoint
    monkeypatch.setattr(network_risk, "reliable_checkpoint", lambda df: stored.append(store(df)) or stored[-1])
    monkeypatch.setattr(network_risk, "BLOCK_ROWS", 70, raising=False)
    got = {r["account"]: r for r in account_risk(spark.createDataFrame(rows, "nameOrig string, nameDest string, isFraud int")).collect()}
    want = solved_risk(rows)
    assert got.keys() == want.keys() and (got["hub"]["all_rows"], got["hub"]["fraud_rows"]) == (121, 31)
    assert all(got[a]["risk"] == pytest.approx(w, rel=1e-6, abs=1e-12) for a, w in want.items())
    assert len(stored) < 8


def test_text_field(spark):
    texts = ['{"a": "x", "nameDest": "C1"}', '{"nameDest": 5}', '{"nameDest": null}', '{"a": NaN}', '{"nameDest": "", "b": NaN}',
             '{"namedest": "C1"}', '{"nameDest": {"nameDest": "C1"}}', '{"nameDest": "2024-01-01"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
    got = rows.select("i", text_field(F.col("value").cast("binary"), "nameDest").alias("name")).orderBy("i").collect()
    assert [r["name"] for r in got] == ["C1", None, None, None, "", None, None, "2024-01-01"]


def test_screening_matches_a_plain_loop(spark, sf001):
    fraud = defaultdict(list)
    for r in cleaned_table(spark, sf001).where("isFraud = 1").collect():
        fraud[r["nameDest"]].append((r["step"], Fraction(r["amount"])))
    first = {}
    values = {r["record_id"]: r["value"] for r in read_table(spark, sf001, "txn_messages").collect()}
    for r in valid_messages(decoded_records(spark, sf001)).orderBy("record_id").collect():
        first.setdefault(r["transaction_id"], r)
    want = {}
    for r in first.values():
        payee = json.loads(bytes(values[r["record_id"]])).get("nameDest")
        hits = [a for step, a in fraud.get(payee, ()) if step < r["step"]] if isinstance(payee, str) else []
        if hits:
            want[r["record_id"]] = (r["transaction_id"], payee, r["step"], r["amount"], len(hits), float(round(sum(hits), 2)))
    got = {r[0]: tuple(r)[1:] for r in fraud_feedback.screen_live_payments(spark, sf001).collect()}
    assert got == want and want


def test_wrong_decisions_of_stored_transactions(spark, sf001):
    assert_same(fraud_feedback.stream_wrong_decisions(spark, sf001), fraud_feedback.WRONG_DECISIONS_SQL, sf001)


def parts_of(spark, rows, schema, folder):
    """A stream that brings the given rows one part at a time, in order."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{i}")
    return lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


SCORED = "transaction_id string, timestamp long, step int, type string, amount double, prediction double, fraud_probability double"
LABELS = "label_id long, transaction_id string, isFraud int, labelled_at timestamp"


def test_labels_correct_and_withdraw_reports(spark, scratch):
    """Made-up decisions: a is a false alarm in the end, b is withdrawn, c's label comes first, d has none."""
    decision = lambda name, flagged: (name, 5, 1, None, 2.5, float(flagged), 0.25)
    scored = parts_of(spark, [[decision("a", 1), decision("b", 0), decision("d", 1)], [decision("a", 1), decision("c", 0)]],
                      SCORED, f"{scratch}/scored")
    labels = parts_of(spark, [[(4, "a", 0, None), (1, "b", 1, None), (2, "c", 1, None)],
                              [(3, "a", 1, None), (5, "b", 0, None), (6, None, 1, None), (7, "c", None, None), (8, "x", 1, None)]],
                      LABELS, f"{scratch}/labels")
    target = f"{scratch}/out"
    found = lambda: {(r["transaction_id"], r["error"], r["label_id"]) for r in
                     fraud_feedback.wrong_decisions(scored(), labels(), target).collect()}
    assert found() == {("a", "false_alarm", 4), ("c", "missed_fraud", 2)}
    spark.createDataFrame([(9, "d", 0, None), (10, "a", 1, None)], LABELS).write.parquet(f"{scratch}/labels/2")
    assert found() == {("c", "missed_fraud", 2), ("d", "false_alarm", 9)}  # after a restart
