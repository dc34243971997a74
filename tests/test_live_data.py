"""Jobs that bring live traffic, uploads and late labels back to the model, against plain Python."""

import json
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.features import NUMERIC_FEATURES
from txnrisk.operators.calibration import calibrate
from txnrisk.operators.model import load_model, read_models
from txnrisk.plans import profiling, reporting, training, uploads
from txnrisk.plans.messages import decoded_records
from txnrisk.plans.preparation import cleaned_table
from txnrisk.schemas import DEDUP_KEYS
from txnrisk.sources.messages import decode_messages, valid_messages


def test_calibration_is_the_closest_rising_function(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 40, 600) / 40
    labels = (rng.random(600) < scores ** 2).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"fraud_probability": scores, "label": labels})).union(
        spark.createDataFrame([(float("nan"), 1)], "p double, l int"))
    got = calibrate(rows.repartition(7)).orderBy("min_score").toPandas()
    levels = sorted(set(scores))
    n = np.array([(scores == s).sum() for s in levels])
    y = np.array([labels[scores == s].sum() for s in levels])
    # The closest rising function at i: the greatest, over starts up to i, of the least share from there to an end past i.
    want = [max(min(y[a:b + 1].sum() / n[a:b + 1].sum() for b in range(i, len(n))) for a in range(i + 1)) for i in range(len(n))]
    for s, w in zip(levels, want):
        row = got[(got.min_score <= s) & (got.max_score >= s)]
        assert len(row) == 1 and row.calibrated_probability.iloc[0] == pytest.approx(w)
    assert got.transactions.sum() == 600 and got.calibrated_probability.is_monotonic_increasing and got.calibrated_probability.is_unique
    assert calibrate(rows.limit(0)).count() == 0


def test_live_calibration_covers_labelled_transactions(spark, sf001):
    got = reporting.calibrate_live_scores(spark, sf001).orderBy("min_score").toPandas()
    daily = reporting.scored_vs_labels_join(spark, sf001).agg(F.sum("labelled"), F.sum("fraud_rows")).first()
    assert (got.transactions.sum(), got.fraud_rows.sum()) == tuple(daily)
    assert (got.max_score[:-1].to_numpy() < got.min_score[1:].to_numpy()).all()


def test_feature_drift(spark, sf001):
    got = {r["feature"]: r for r in profiling.feature_drift(spark, sf001).collect()}
    valid = valid_messages(decoded_records(spark, sf001)).drop("value", "broker_ts").toPandas()
    sides = [cleaned_table(spark, sf001).toPandas(), valid.sort_values("record_id").drop_duplicates("transaction_id")]
    for s in sides:
        s["errorBalanceOrig"] = s.newbalanceOrig + s.amount - s.oldbalanceOrg
        s["errorBalanceDest"] = s.oldbalanceDest + s.amount - s.newbalanceDest
    assert set(got) == {*NUMERIC_FEATURES, "type"}
    for f in NUMERIC_FEATURES:
        a, b = (np.sort(s[f].to_numpy(float)) for s in sides)
        at = np.concatenate((a, b))
        want = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert got[f]["distance"] == pytest.approx(want), f
    a, b = (s["type"].fillna("(null)").value_counts(normalize=True) for s in sides)
    assert got["type"]["distance"] == pytest.approx(a.sub(b, fill_value=0).abs().sum() / 2)
    assert (got["type"]["labelled_rows"], got["type"]["live_rows"]) == tuple(map(len, sides))


def test_merge_adds_each_new_upload_once(spark, odd, scratch):
    got = uploads.merge_uploads_into_ledger(spark, odd, output=scratch).orderBy("line_no").collect()
    ledger = spark.read.parquet(f"{odd}/txn_raw.parquet")
    seen = {tuple("nan" if v != v else v for v in r) for r in ledger.select(*DEDUP_KEYS).collect()}
    want = []
    for r in uploads.parsed_uploads(spark, odd).where("reject_reason IS NULL").orderBy("line_id").collect():
        key = tuple(r[c] for c in DEDUP_KEYS)
        if key not in seen:
            seen.add(key)
            want.append(r["line_id"])
    assert want and [r["line_id"] for r in got] == want
    last = ledger.agg(F.max("line_no")).first()[0]
    assert [r["line_no"] for r in got] == list(range(last + 1, last + 1 + len(want)))
    assert spark.read.parquet(f"{scratch}/txn_raw.parquet").count() == ledger.count() + len(want)
    spark.read.parquet(f"{odd}/txn_csv_lines.parquet").write.parquet(f"{scratch}/txn_csv_lines.parquet")
    assert uploads.merge_uploads_into_ledger(spark, scratch).count() == 0


def test_tuning_ranks_settings_and_saves_the_best(spark, sf001, scratch):
    got = training.tune_regularisation(spark, sf001, scratch).collect()
    best = [r for r in got if r["best"]]
    assert len(got) == 6 and len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in got)
    saved = load_model(read_models(spark, scratch))
    assert (saved.reg_param, saved.elastic_net_param) == (best[0]["reg_param"], best[0]["elastic_net_param"])
    # One fold's AUC is near what another implementation of the ranking measure gives for all held-out rows.
    held = training.score_holdout(training.sampling.held_out_rows(training.prepared_rows(spark, sf001)), saved).toPandas()
    ranks = held.fraud_probability.rank()
    fraud = held.label == 1
    auc = (ranks[fraud].sum() - fraud.sum() * (fraud.sum() + 1) / 2) / (fraud.sum() * (~fraud).sum())
    assert best[0]["mean_auc"] == pytest.approx(auc, abs=0.05)
