"""Message decoding and CSV upload parsing, checked against plain-Python parsers."""

import json
import math

import pyarrow.parquet as pq
import pytest

from reference_parsers import COLUMNS, MONEY, decode_message, parse_uploads
from txnrisk.plans import messages as message_jobs
from txnrisk.plans import uploads
from txnrisk.sources import csv_uploads, messages


def _decoded_fields(row):
    return (row["step"], row["type"], *[row[f] for f in MONEY], row["timestamp"], row["transaction_id"])


def _check_decode(spark, records):
    got = messages.decode_messages(spark.createDataFrame(records, "record_id bigint, value binary")).collect()
    assert len(got) == len(records)
    for g in got:
        value = dict(records)[g["record_id"]]
        reason, fields = decode_message(value)
        assert g["reject_reason"] == reason, (value, g)
        if reason is None:
            assert _decoded_fields(g) == fields, (value, g)
            signs = [math.copysign(1.0, x) for x in _decoded_fields(g)[2:7]]
            assert signs == [math.copysign(1.0, x) for x in fields[2:7]], (value, g)
        else:
            assert all(g[c] is None for c in ("step", "amount", "transaction_id"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_records_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/txn_messages.parquet", columns=["record_id", "value"]).to_pylist()
    _check_decode(spark, [(r["record_id"], r["value"]) for r in rows])


def test_odd_payloads(spark):
    # Made-up payloads covering each decoding rule.
    good = {"step": 3, "type": "PAYMENT", "amount": 10.5, "oldbalanceOrg": 100.0, "newbalanceOrig": 89.5,
            "oldbalanceDest": 0.0, "newbalanceDest": 0.0, "timestamp": 1772323289, "transaction_id": "t-1"}

    def msg(**changes):
        d = {**good, **changes}
        return json.dumps({k: v for k, v in d.items() if v is not ...}).encode()

    payloads = [
        msg(), msg(step=12.0), msg(amount="5"), msg(type=None), msg(type=7), msg(transaction_id=5),
        msg(step=2**31), msg(timestamp=2**63), msg(step=...), msg(amount=None),
        json.dumps({("Amount" if k == "amount" else k): v for k, v in good.items()}).encode(),
        msg(channel="app", memo="x" * 5000), msg(step=True),
        b'{"step": 1, "type": "X", "amount": NaN, "oldbalanceOrg": 1, "newbalanceOrig": 1, "oldbalanceDest": 1,'
        b' "newbalanceDest": 1, "timestamp": 5, "transaction_id": "a"}',
        b'{"step": 1, "amount": -Infinity, "oldbalanceOrg": 1, "newbalanceOrig": 1, "oldbalanceDest": 1,'
        b' "newbalanceDest": 1, "timestamp": 5, "transaction_id": "a"}',
        # Text after the object, some of it closing an array that the object might be put into.
        *[msg() + more for more in (b" \n", b" junk", b"{}", b",{}]", b",{}] junk", b",null]", b"]", b',{"step": -7}]', b",[1", b'],[{"step": 1}')],
        msg()[:40], b"[1, 2]", b'"text"', b"null", b"", None, b'{"step": 1\xff\xfe}', b"   ",
        msg(amount=1e300), msg(amount=12345678901234567890.5), msg(step=-4), msg(amount=-0.0),
        msg(newbalanceDest=0.0), msg(oldbalanceOrg=-0),
    ]
    _check_decode(spark, list(enumerate(payloads)))


def test_reject_reason_counts(spark, sf001):
    rows = pq.read_table(f"{sf001}/txn_messages.parquet", columns=["value"]).to_pylist()
    want = {}
    for r in rows:
        reason, _ = decode_message(r["value"])
        if reason:
            want[reason] = want.get(reason, 0) + 1
    got = {r["reject_reason"]: r["records"] for r in message_jobs.reject_reason_counts(spark, sf001).collect()}
    assert got == want


def test_field_profile_has_every_field(spark, sf001):
    rows = pq.read_table(f"{sf001}/txn_messages.parquet", columns=["value"]).to_pylist()
    absent = {f: 0 for f in ["step", "type", "amount", "timestamp", "transaction_id"]}
    for r in rows:
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            for f in absent:
                absent[f] += f not in obj
    got = {r["field"]: r for r in message_jobs.message_field_profile(spark, sf001).collect()}
    assert len(got) == 9
    assert {f: got[f]["absent"] for f in absent} == absent


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upload_lines_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/txn_csv_lines.parquet").to_pylist()
    want = parse_uploads(rows)
    got = csv_uploads.parse_upload_lines(spark.read.parquet(f"{data_dir}/txn_csv_lines.parquet")).collect()
    assert len(got) == len(want)
    for g in got:
        values = None if g["reject_reason"] else tuple(g[c] for c, _ in COLUMNS)
        assert want[g["line_id"]] == (g["reject_reason"], values)


def test_odd_upload_lines(spark):
    # Made-up upload files exercising the header and cell rules.
    header = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"
    lines = [
        ("a.csv", 1, "﻿" + header + "\r"),
        ("a.csv", 2, '1,"CASH,OUT",10.5,C1,1e3,0,"M""1",NA,N/A,0\r'),
        ("a.csv", 3, header),
        ("a.csv", 4, ""),
        ("a.csv", 5, "2,PAYMENT,1,234.5,C1,0,0,M1,0,0,0"),
        ("a.csv", 6, "3,PAYMENT,12x,C1,0,0,M1,0,0,0"),
        ("a.csv", 7, "4, PAYMENT ,.5,C1,-0.0,0,M1,null,None,1"),
        ("a.csv", 8, "5,PAYMENT,5,C1,0,0"),
        ("b.csv", 1, "nameDest,step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,oldbalanceDest,"
                     "newbalanceDest,isFraud,isFlaggedFraud,channel"),
        ("b.csv", 2, 'M9,7,TRANSFER,5E2,C2,500,0,0,0,1,,app'),
        ("b.csv", 3, 'M9,7.0,TRANSFER,5,C2,500,0,0,0,1,0,app'),
        ("b.csv", 4, '"' + "q" * 20000 + '",8,DEBIT,5,C2,500,0,0,0,0,0,web'),
        ("c.csv", 1, "step,type,nameDest"),
        ("c.csv", 2, '1,"CASH"OUT,"a""b"c"d'),
        ("c.csv", 3, '2,PAYMENT,"M1,M2'),
        ("c.csv", 4, '"0\r",PAYMENT,M1'),
    ]
    rows = [{"line_id": i, "file_name": f, "line_no": n, "line": t} for i, (f, n, t) in enumerate(lines)]
    df = spark.createDataFrame([(r["line_id"], r["file_name"], r["line_no"], r["line"]) for r in rows],
                               "line_id bigint, file_name string, line_no int, line string")
    want = parse_uploads(rows)
    got = {g["line_id"]: g for g in csv_uploads.parse_upload_lines(df).collect()}
    assert set(got) == set(want) == {1, 4, 5, 6, 7, 9, 10, 11, 13, 14, 15}
    for line_id, (reason, values) in want.items():
        g = got[line_id]
        assert g["reject_reason"] == reason
        if reason is None:
            assert tuple(g[c] for c, _ in COLUMNS) == values
    assert (got[13]["type"], got[13]["nameDest"]) == ("CASHOUT", 'a"bc"d')
    assert got[14]["nameDest"] == "M1,M2" and got[15]["reject_reason"] == "bad_value"
    assert got[4]["line"] == lines[4][2] and got[1]["line"] is None
    assert got[1]["type"] == "CASH,OUT" and got[1]["nameDest"] == 'M"1' and got[1]["oldbalanceDest"] is None


def test_ingest_writes_typed_and_quarantine(spark, sf001, scratch):
    result = uploads.ingest_csv_uploads(spark, sf001, output=scratch)
    typed = spark.read.parquet(f"{scratch}/uploads/table=typed")
    quarantine = spark.read.parquet(f"{scratch}/uploads/table=quarantine")
    assert result.count() == typed.count() + quarantine.count()
    assert set(quarantine.columns) >= {"line_id", "file_name", "line_no", "reject_reason"}
    assert quarantine.where("reject_reason IS NULL").count() == 0
    summary = {(r["file_name"], r["reject_reason"]): r["lines"] for r in uploads.csv_reject_summary(spark, sf001).collect()}
    assert sum(summary.values()) == quarantine.count()


def test_the_first_invalid_message_can_stop_the_job(spark, sf001):
    rows = pq.read_table(f"{sf001}/txn_messages.parquet", columns=["record_id", "value"]).to_pylist()
    valid = [(r["record_id"], r["value"]) for r in rows if decode_message(r["value"])[0] is None][:50]
    strict = lambda records: messages.decode_messages(spark.createDataFrame(records, "record_id bigint, value binary"), on_invalid="error")
    assert strict(valid).where("reject_reason IS NULL").count() == 50
    with pytest.raises(Exception, match="invalid message 77 bad_json"):
        strict([*valid, (77, b"{")]).collect()
    with pytest.raises(Exception, match="invalid message 78 empty"):
        messages.valid_messages(strict([*valid, (78, None)])).select("amount").collect()
