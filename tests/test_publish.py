"""Publishing labelled rows as messages: exact round trip, no labels, fresh IDs."""

import json
import math
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txnrisk.plans import messages as message_jobs

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
FIELDS = message_jobs.PUBLISHED_FIELDS


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b and type(a) is type(b) or (a is None and b is None)


def test_round_trip_is_exact(spark, odd, scratch):
    out = message_jobs.publish_transaction_messages(spark, odd, sent_at=F.lit(1772323289), output=scratch)
    raw = {r["line_no"]: r for r in pq.read_table(f"{odd}/txn_raw.parquet").to_pylist()}
    rows = out.collect()
    assert len(rows) == len(raw)
    ids = set()
    for r in rows:
        obj = json.loads(r["value"])
        assert set(obj) == set(FIELDS) | {"timestamp", "transaction_id"}
        src = raw[r["line_no"]]
        for f in FIELDS:
            assert _same(obj[f], src[f]), (f, obj[f], src[f])
        assert obj["timestamp"] == r["timestamp"] == 1772323289
        assert obj["transaction_id"] == r["transaction_id"] and UUID4.match(r["transaction_id"])
        ids.add(r["transaction_id"])
    assert len(ids) == len(rows)


def test_publishing_again_gives_new_ids(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    first = {r["line_no"]: r["transaction_id"] for r in
             message_jobs.publish_transaction_messages(spark, data, output=f"{scratch}/a").collect()}
    second = {r["line_no"]: r["transaction_id"] for r in
              message_jobs.publish_transaction_messages(spark, data, output=f"{scratch}/b").collect()}
    assert set(first) == set(second) and not set(first.values()) & set(second.values())
