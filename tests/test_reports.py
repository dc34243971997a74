"""Report edge cases: empty input, ties, working-set cut, text formatting, estimates."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txnrisk.operators import reports
from txnrisk.plans import messages as message_jobs
from txnrisk.plans import profiling, reporting
from txnrisk.schemas import SCORED_SCHEMA


def _scored(spark, rows):
    return spark.createDataFrame(rows, SCORED_SCHEMA)


def test_empty_input_gives_zeros(spark):
    empty = _scored(spark, [])
    k = reports.dashboard_kpis(empty).first()
    assert (k["total_transactions"], k["fraud_detected"], k["fraud_rate"], k["fraud_volume"]) == (0, 0, 0.0, 0.0)
    t = reports.fraud_kpis_total(empty).first()
    assert (t["transactions"], t["flagged"], t["fraud_rate"], t["flagged_volume"], t["mean_probability"]) == (0, 0, 0.0, 0.0, 0.0)
    assert reports.fraud_by_type(empty).count() == 0


def test_has_rows(spark):
    assert not reports.has_rows(_scored(spark, []))
    assert reports.has_rows(_scored(spark, [("a", 0, 1, "T", 1.0, 0.0, 0.1)]))


def test_no_flagged_rows(spark):
    rows = [(f"id{i}", 0, 1, "PAYMENT", 10.0, 0.0, 0.1) for i in range(5)]
    k = reports.dashboard_kpis(_scored(spark, rows)).first()
    assert (k["total_transactions"], k["fraud_detected"], k["fraud_volume"]) == (5, 0, 0.0)


def test_working_set_drops_smallest_id(spark):
    rows = [(f"{i:05d}", 10_000 - i, 1, "PAYMENT", 1.0, 0.0, 0.1) for i in range(5001)]
    ids = {r["transaction_id"] for r in reports.working_set(_scored(spark, rows)).collect()}
    assert len(ids) == 5000 and "00000" not in ids


def test_top_alerts_ties_break_by_greater_id(spark):
    rows = [(f"id{i:02d}", 0, 1, "TRANSFER", 1.0, 1.0, 0.9) for i in range(25)]
    got = [r["transaction_id"] for r in reports.top_fraud_alerts(_scored(spark, rows)).orderBy("alert_rank").collect()]
    assert got == [f"id{i:02d}" for i in range(24, 4, -1)]


def test_null_type_left_out_of_groups_but_counted(spark):
    rows = [("a", 0, 1, None, 5.0, 1.0, 0.9), ("b", 0, 1, "CASH_OUT", 7.0, 1.0, 0.8)]
    df = _scored(spark, rows)
    assert reports.dashboard_kpis(df).first()["total_transactions"] == 2
    assert [(r["type"], r["count"]) for r in reports.fraud_by_type(df).collect()] == [("CASH_OUT", 1)]
    assert [r["transaction_type"] for r in reports.type_distribution(df).collect()] == ["CASH_OUT"]


def test_volume_rounds_half_even_on_exact_value(spark):
    rows = [("a", 0, 1, "T", 1234567.125, 1.0, 0.9), ("b", 0, 1, "T", 2.675, 1.0, 0.9)]
    k = reports.dashboard_kpis(_scored(spark, rows[:1])).first()
    assert k["fraud_volume"] == 1234567.12
    assert reports.dashboard_kpis(_scored(spark, rows[1:])).first()["fraud_volume"] == 2.67
    as_of = F.lit(dt.datetime(2026, 3, 1, 17, 5, 9)).cast("timestamp")
    text = reports.format_kpi_text(reports.dashboard_kpis(_scored(spark, rows[:1] * 1)), as_of).first()
    assert text["fraud_volume"] == "$1,234,567.12" and text["last_update"] == "17:05:09"
    many = _scored(spark, [(f"x{i}", 0, 1, "T", 1.0, 1.0, 0.9) for i in range(12345)])
    assert reports.format_kpi_text(reports.dashboard_kpis(many)).first()["all_transactions"] == "12,345"


def test_histogram_has_ten_bins(spark):
    rows = [("a", 0, 1, "T", 1.0, 1.0, 1.0), ("b", 0, 1, "T", 1.0, 0.0, 0.0), ("c", 0, 1, "T", 1.0, 0.0, float("nan")),
            ("c", 0, 1, "T", 1.0, 0.0, float("nan"))]
    got = {r["bin"]: (r["rows"], r["flagged"]) for r in reports.probability_histogram(_scored(spark, rows)).collect()}
    assert len(got) == 10 and got[9] == (1, 1) and got[0] == (1, 0) and sum(v[0] for v in got.values()) == 2


def _rank_ok(values, q, estimate, slack=0.001):
    n = len(values)
    return (values <= estimate).sum() >= (q - slack) * n and (values < estimate).sum() <= (q + slack) * n


def test_quantile_estimates_within_rank_error(spark, sf001):
    probs = pq.read_table(f"{sf001}/txn_scored.parquet", columns=["fraud_probability"]).column(0).to_numpy()
    for r in reporting.approx_probability_quantiles(spark, sf001).collect():
        assert _rank_ok(probs, r["q"], r["probability"])
    lags = message_jobs.messages.valid_messages(message_jobs.decoded_records(spark, sf001)).select(
        message_jobs.message_lag_seconds().alias("lag")).toPandas()["lag"].to_numpy()
    got = message_jobs.approx_message_lag_quantiles(spark, sf001).collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert _rank_ok(lags, r["q"], r["lag_seconds"])


def test_distinct_estimates_within_tolerance(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet").where("type IS NOT NULL AND nameOrig IS NOT NULL")
    exact = {r["type"]: r["n"] for r in raw.groupBy("type").agg(F.countDistinct("nameOrig").alias("n")).collect()}
    for r in profiling.approx_distinct_senders_by_type(spark, sf001).collect():
        assert abs(r["senders"] - exact[r["type"]]) <= 0.05 * exact[r["type"]]
    valid = message_jobs.messages.valid_messages(message_jobs.decoded_records(spark, sf001))
    n = valid.select("transaction_id").distinct().count()
    est = message_jobs.approx_distinct_transactions(spark, sf001).first()
    assert abs(est["estimate"] - n) <= 0.02 * n and est["records"] == valid.count()


def test_duplicate_deliveries_match_grouping(spark, sf001):
    got = message_jobs.duplicate_deliveries(spark, sf001).toPandas()
    valid = message_jobs.messages.valid_messages(message_jobs.decoded_records(spark, sf001)).toPandas()
    counts = valid.groupby("transaction_id").size()
    assert set(got["transaction_id"]) == set(counts[counts >= 2].index)
    assert (got["deliveries"] >= 2).all() and (got["distinct_values"] >= 1).all()
    assert np.all(got["last_record_id"] > got["first_record_id"])


def test_refresh_writes_every_report_from_one_snapshot(spark, sf001, scratch):
    scored = spark.read.parquet(f"{sf001}/txn_scored.parquet")
    written = reporting.refresh_reports(scored, scratch)
    assert set(written) >= {"dashboard_kpis", "type_distribution", "fraud_by_type", "top_fraud_alerts"}
    kpis = spark.read.parquet(written["dashboard_kpis"]).first()
    assert kpis["total_transactions"] == 5000
    by_type = spark.read.parquet(written["fraud_by_type"]).agg(F.sum("count")).first()[0]
    flagged_with_type = spark.read.parquet(written["raw_preview"]).count()
    assert by_type <= kpis["fraud_detected"] and flagged_with_type == 100


def test_csv_files_read_with_declared_schema(spark, scratch):
    # Made-up CSV file with null spellings, an extra column and a missing one.
    from txnrisk.schemas import RAW_SCHEMA
    from txnrisk.sources.csv_files import read_transactions_csv
    path = f"{scratch}/upload.csv"
    with open(path, "w") as fh:
        fh.write("step,type,amount,nameOrig,channel\n")
        fh.write("1, PAYMENT ,12.5,C1,app\n2,NA,NULL,C2,web\n3,TRANSFER,abc,C3,app\n")
    rows = read_transactions_csv(spark, path, RAW_SCHEMA).orderBy("step").collect()
    assert [r["type"] for r in rows] == [" PAYMENT ", None, "TRANSFER"]
    assert [r["amount"] for r in rows] == [12.5, None, None]
    assert all(r["isFraud"] is None for r in rows) and "channel" not in rows[0].asDict()
