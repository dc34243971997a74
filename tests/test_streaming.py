"""Streaming jobs: bounded replay and restart, scoring, upsert sink and stateful reports.

Each stream's final result is compared with the same computation done in batch.
"""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.features import score
from txnrisk.functions.money import cents, exact_sum
from txnrisk.operators.model import load_model
from txnrisk.plans import messages as message_jobs
from txnrisk.sources import messages
from txnrisk.streaming import  stream_reports


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_dedup_equals_batch(spark, sf001):
    got = stream_reports.stream_dedup_transactions(spark, sf001)
    valid = messages.valid_messages(message_jobs.decoded_records(spark, sf001))
    want = valid.groupBy("transaction_id").agg(
        F.min(F.struct("record_id", "broker_ts")).alias("f"), F.count(F.lit(1)).alias("deliveries")
    ).select("transaction_id", "f.record_id", "f.broker_ts", "deliveries")
    _same(got, want)


def _first_scored(spark, data_dir):
    model = load_model(spark.read.parquet(f"{data_dir}/risk_models.parquet"))
    valid = messages.valid_messages(message_jobs.decoded_records(spark, data_dir))
    first = valid.groupBy("transaction_id").agg(F.min_by(F.struct(*valid.columns), "record_id").alias("r")).select("r.*")
    return score(first, model)


def test_running_kpis_equal_batch(spark, sf001):
    got = stream_reports.stream_running_kpis(spark, sf001).first()
    decoded = message_jobs.decoded_records(spark, sf001)
    firsts = _first_scored(spark, sf001)
    flagged = F.col("prediction") == 1.0
    want = firsts.agg(F.count(F.lit(1)).alias("t"), F.count_if(flagged).alias("f"),
                      cents(exact_sum(F.when(flagged, F.col("amount")))).alias("v")).first()
    assert got["records"] == decoded.count()
    assert got["valid_records"] == messages.valid_messages(decoded).count()
    assert got["rejected_records"] == messages.rejected_messages(decoded).count()
    assert (got["transactions"], got["flagged"], got["flagged_volume"]) == (want["t"], want["f"], want["v"])


def test_type_mix_equals_batch(spark, sf001):
    got = {r["type"]: (r["transactions"], r["flagged"], r["share"]) for r in stream_reports.stream_type_mix(spark, sf001).collect()}
    pdf = _first_scored(spark, sf001).toPandas()
    pdf = pdf[pdf["type"].notna()]
    total = len(pdf)
    for t, part in pdf.groupby("type"):
        assert got[t][:2] == (len(part), int((part["prediction"] == 1.0).sum()))
        assert got[t][2] == pytest.approx(len(part) / total)
    assert len(got) == pdf["type"].nunique()


def test_hourly_flagged_equals_batch(spark, sf001):
    got = stream_reports.stream_hourly_flagged(spark, sf001).toPandas()
    pdf = _first_scored(spark, sf001).toPandas()
    start = pd.to_datetime((pdf["timestamp"] // 3600) * 3600, unit="s")
    broker = pd.to_datetime(pdf["broker_ts"]).dt.tz_localize(None) if pdf["broker_ts"].dt.tz is None \
        else pd.to_datetime(pdf["broker_ts"]).dt.tz_convert("UTC").dt.tz_localize(None)
    late = broker > start + pd.Timedelta(hours=2)
    pdf = pdf.assign(window_start=start, late=late, flag=(pdf["prediction"] == 1.0))
    want = pdf.groupby("window_start").apply(lambda g: pd.Series({
        "transactions": int((~g["late"]).sum()), "flagged": int((~g["late"] & g["flag"]).sum()),
        "late_dropped": int(g["late"].sum())}), include_groups=False)
    got = got.assign(window_start=pd.to_datetime(got["window_start"]).dt.tz_localize(None)
                     if getattr(got["window_start"].dt, "tz", None) is None
                     else got["window_start"].dt.tz_convert("UTC").dt.tz_localize(None)).set_index("window_start")
    assert len(got) == len(want)
    joined = want.join(got, rsuffix="_got")
    for c in ["transactions", "flagged", "late_dropped"]:
        assert (joined[c] == joined[f"{c}_got"]).all(), c
