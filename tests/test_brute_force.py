"""Jobs without reference SQL, checked row by row against plain-Python versions."""

import collections
import hashlib
import json
import math

import numpy as np
import pyarrow.parquet as pq

from reference_parsers import decode_message, parse_uploads
from txnrisk.operators import model as model_ops
from txnrisk.plans import messages as message_jobs
from txnrisk.plans import training, uploads
from txnrisk.plans.preparation import PREPARED_ROWS_SQL
from compare import duck

NUMERIC = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def _features(row, labels):
    x = [float(row[c]) for c in NUMERIC]
    x += [(row["newbalanceOrig"] + row["amount"]) - row["oldbalanceOrg"],
          (row["oldbalanceDest"] + row["amount"]) - row["newbalanceDest"]]
    return x + [1.0 if row["type"] == t else 0.0 for t in labels]


def _probability(row, model):
    z = model.intercept
    for c, x in zip(model.coefficients, _features(row, model.type_labels)):
        z += c * x
    return 1.0 / (1.0 + math.exp(-z)) if z > -700 else 0.0


def test_feature_vectors(spark, sf001):
    model = model_ops.load_model(spark.read.parquet(f"{sf001}/risk_models.parquet"))
    raw = {r["line_no"]: r for r in pq.read_table(f"{sf001}/txn_raw.parquet").to_pylist()}
    got = {r["line_no"]: r["features"] for r in training.assemble_feature_vectors(spark, sf001).collect()}
    want = {k: _features(r, model.type_labels) for k, r in raw.items()
            if all(r[c] is not None and not math.isnan(r[c]) for c in NUMERIC)}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k]


def test_holdout_scores_and_preview(spark, sf001):
    model = model_ops.load_model(spark.read.parquet(f"{sf001}/risk_models.parquet"))
    prepared = duck(sf001).execute(PREPARED_ROWS_SQL).df().to_dict("records")
    held = {r["line_no"]: r for r in prepared
            if hashlib.md5(f"split:42:{r['line_no']}".encode()).hexdigest() >= "cccccccd"}
    got = {r["line_no"]: r for r in training.score_holdout_split(spark, sf001).collect()}
    assert set(got) == set(held)
    for k, r in held.items():
        p = _probability(r, model)
        assert np.isclose(got[k]["fraud_probability"], p, rtol=1e-12, atol=1e-15)
        assert got[k]["label"] == float(r["isFraud"])
        assert got[k]["prediction"] == (1.0 if got[k]["fraud_probability"] > model.threshold else 0.0)
    preview = [r["line_no"] for r in training.holdout_prediction_preview(spark, sf001).collect()]
    assert sorted(preview) == sorted(held)[:10]


def test_message_field_profile(spark, odd):
    rows = pq.read_table(f"{odd}/txn_messages.parquet", columns=["value"]).to_pylist()
    kinds = {"step": "int", "timestamp": "int", "type": "str", "transaction_id": "str",
             "amount": "num", "oldbalanceOrg": "num", "newbalanceOrig": "num", "oldbalanceDest": "num",
             "newbalanceDest": "num"}
    want = {f: [0, 0, 0, 0] for f in kinds}
    for r in rows:
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        for f, kind in kinds.items():
            if f not in obj:
                want[f][0] += 1
            elif obj[f] is None:
                want[f][1] += 1
            else:
                v = obj[f]
                is_int = isinstance(v, int) and not isinstance(v, bool)
                ok = {"int": is_int, "str": isinstance(v, str),
                      "num": is_int or isinstance(v, float)}[kind]
                if not ok:
                    want[f][2] += 1
                elif kind == "num" and not math.isfinite(float(v)):
                    want[f][3] += 1
    got = {r["field"]: [r["absent"], r["json_null"], r["wrong_type"], r["not_finite"]]
           for r in message_jobs.message_field_profile(spark, odd).collect()}
    assert got == want


def test_duplicate_deliveries_exact(spark, odd):
    rows = pq.read_table(f"{odd}/txn_messages.parquet", columns=["record_id", "broker_ts", "value"]).to_pylist()
    groups = collections.defaultdict(list)
    for r in rows:
        reason, fields = decode_message(r["value"])
        if reason is None:
            groups[fields[-1]].append(r)
    want = {}
    for tid, rs in groups.items():
        if len(rs) >= 2:
            ts = [r["broker_ts"].timestamp() for r in rs]
            want[tid] = (len(rs), min(r["record_id"] for r in rs), max(r["record_id"] for r in rs),
                         round(max(ts) - min(ts), 6), len({bytes(r["value"]) for r in rs}))
    got = {r["transaction_id"]: (r["deliveries"], r["first_record_id"], r["last_record_id"],
                                 round(r["delivery_span_seconds"], 6), r["distinct_values"])
           for r in message_jobs.duplicate_deliveries(spark, odd).collect()}
    assert got == want


def test_csv_reject_summary_exact(spark, odd):
    rows = pq.read_table(f"{odd}/txn_csv_lines.parquet").to_pylist()
    line_no = {r["line_id"]: (r["file_name"], r["line_no"]) for r in rows}
    want = collections.defaultdict(list)
    for line_id, (reason, _) in parse_uploads(rows).items():
        if reason:
            f, n = line_no[line_id]
            want[(f, reason)].append(n)
    want = {k: (len(v), min(v), max(v)) for k, v in want.items()}
    got = {(r["file_name"], r["reject_reason"]): (r["lines"], r["first_line_no"], r["last_line_no"])
           for r in uploads.csv_reject_summary(spark, odd).collect()}
    assert got == want
