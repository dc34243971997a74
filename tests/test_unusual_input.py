"""Input that is rare but valid: late and oversized values, trailing text, line breaks in cells."""

import json
import os

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.money import exact_cents
from txnrisk.plans.preparation import table_shape
from txnrisk.sources import messages
from txnrisk.schemas import RAW_SCHEMA
from txnrisk.sources.csv_files import CSV_OPTIONS, read_transactions_csv, write_csv
from txnrisk.streaming import stream_reports

DAY = 86_400
START = 1_772_323_200  # 2026-03-01


def record(record_id, transaction, sent, **fields):
    """A made-up topic record, with the broker's time a minute after ``sent`` if that is a plausible time."""
    body = {"step": 1, "type": "TRANSFER", "amount": 10.5, "nameOrig": "C1", "oldbalanceOrg": 10.5, "newbalanceOrig": 0.0,
            "nameDest": "C2", "oldbalanceDest": 0.0, "newbalanceDest": 0.0, "timestamp": sent, "transaction_id": transaction}
    return record_id, 0, record_id, (sent if sent < 4e9 else START) + 60, bytearray(json.dumps(body | fields).encode())


def write_topic(spark, folder, rows, part):
    table = spark.createDataFrame(rows, "record_id long, topic_partition int, record_offset long, at long, value binary")
    table.withColumn("broker_ts", F.timestamp_seconds("at")).drop("at").coalesce(1).write.mode("append").parquet(f"{folder}/txn_messages.parquet")


@pytest.fixture()
def topic(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/risk_models.parquet").write.parquet(f"{scratch}/risk_models.parquet")
    return scratch


def test_stream_reports_count_every_delivery(spark, topic):
    write_topic(spark, topic, [record(5, "a", START + 30 * DAY), record(6, "b", START * 1000), record(7, "c", 2 ** 62),
                               record(8, "a", START + 29 * DAY)], 0)
    state = f"{topic}/state"
    assert stream_reports.stream_dedup_transactions(spark, topic, state).count() == 3
    # A resumed run meets a much older transaction, and an earlier record of a known one.
    write_topic(spark, topic, [record(9, "d", START), record(3, "a", START, type="DEBIT")], 1)
    got = {r["transaction_id"]: (r["record_id"], r["deliveries"]) for r in stream_reports.stream_dedup_transactions(spark, topic, state).collect()}
    assert got == {"a": (3, 3), "b": (6, 1), "c": (7, 1), "d": (9, 1)}
    kpis = stream_reports.stream_running_kpis(spark, topic, state).first()
    assert (kpis["records"], kpis["valid_records"], kpis["rejected_records"], kpis["transactions"]) == (6, 6, 0, 4)
    mix = {r["type"]: r["transactions"] for r in stream_reports.stream_type_mix(spark, topic, state).collect()}
    assert mix == {"DEBIT": 1, "TRANSFER": 3}
    hours = stream_reports.stream_hourly_flagged(spark, topic, state)
    assert hours.agg(F.sum(F.col("transactions") + F.col("late_dropped"))).first()[0] == 3  # no timestamp holds 2**62


@pytest.mark.parametrize("text, reason", [("%s", None), ("%s ", None), ("%s garbage", "bad_json"), ("%s%s", "bad_json"), ("%s}", "bad_json"),
                                          ("%s]", "bad_json"), ("%s,%s", "bad_json"), ("[%s]", "bad_json"), ("1", "bad_json"), ("null", "bad_json")])
def test_a_payload_is_one_json_object(spark, text, reason):
    body = record(1, "a", START)[-1].decode()
    value = text.replace("%s", body).encode()
    rows = spark.createDataFrame([(1, bytearray(value))], "record_id long, value binary")
    assert messages.decode_messages(rows).first()["reject_reason"] == reason


def test_money_sums_keep_large_and_small_amounts(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "x double").agg(exact_cents(F.col("x"))).first()[0]
    assert total(1e19, 5.0) == 1e19 + 5 and total(1e19, 2e25, 5.0) == pytest.approx(2.000001e25)
    assert total(2.675, 0.0) == 2.67 and total(*[0.1] * 10) == 1.0 and total(float("nan"), 1.0) == 1.0
    assert total(3_000_000_000_000.123, -3_000_000_000_000.0) == 0.12
    assert total() == 0.0


def test_csv_text_survives_being_read_back(spark, scratch):
    rows = [(1, 'a "quoted", cell'), (2, "line\nbreak"), (3, ""), (4, None), (5, "back\\slash\\"), (6, " spaced "), (7, "NA")]
    table = spark.createDataFrame(rows, "i int, text string")
    write_csv(table, f"{scratch}/csv")
    got = spark.read.options(**CSV_OPTIONS).schema(table.schema).csv(f"{scratch}/csv")
    assert sorted(map(tuple, got.collect())) == rows


def test_table_shape_counts_stored_columns(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/txn_raw.parquet").withColumn("channel", F.lit("web"))
    raw.write.parquet(f"{scratch}/txn_raw.parquet")
    shape = table_shape(spark, scratch).first()
    assert (shape["columns"], shape["column_names"][-1]) == (13, "channel")


def test_csv_files_with_different_column_orders(spark, scratch):
    # Made-up files of one folder.
    folder = f"{scratch}/two uploads"
    os.mkdir(folder)
    for name, text in [("a 1.csv", "step,type,amount\n1,DEBIT,2.5\n"), ("b.csv", "amount,channel,type,step\n7,app,TRANSFER,3\n"),
                       ("c.csv", "step,type,amount\n4,DEBIT,9\n")]:
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    rows = read_transactions_csv(spark, folder, RAW_SCHEMA).select("step", "type", "amount").collect()
    assert sorted(map(tuple, rows)) == [(1, "DEBIT", 2.5), (3, "TRANSFER", 7.0), (4, "DEBIT", 9.0)]
