"""Cleaning order, keep-first deduplication, exact undersampling and the split."""

import hashlib

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import cleaning, sampling
from txnrisk.schemas import RAW_SCHEMA


def _rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _row(line_no, step=1, kind="PAYMENT", amount=10.0, fraud=0, name_dest="M1", new_dest=0.0):
    return (line_no, step, kind, amount, "C1", 100.0, 90.0, name_dest, 0.0, new_dest, fraud, 0)


def test_null_in_unused_column_and_nan_amount_drop_row(spark):
    df = _rows(spark, [_row(1), _row(2, name_dest=None), _row(3, amount=float("nan")), _row(4, name_dest="")])
    assert sorted(r["line_no"] for r in cleaning.drop_null_rows(df).collect()) == [1, 4]


def test_dedup_keeps_smallest_line_whatever_label(spark):
    df = _rows(spark, [_row(7, fraud=1, new_dest=5.0), _row(3, fraud=0), _row(9, step=2), _row(5, amount=-0.0),
                       _row(6, amount=0.0)])
    kept = {r["line_no"]: r for r in cleaning.dedup_keep_first(df).collect()}
    assert set(kept) == {3, 9, 5}
    assert kept[3]["isFraud"] == 0


def test_dedup_independent_of_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    a = cleaning.clean_transactions(raw)
    b = cleaning.clean_transactions(raw.repartition(13, "nameOrig"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_undersample_exact_target(spark):
    rows = [_row(i, step=i, fraud=1) for i in range(1, 4)] + [_row(i, step=i) for i in range(10, 20)]
    out = sampling.undersample_majority(_rows(spark, rows))
    negatives = sorted(r["line_no"] for r in out.where("isFraud = 0").collect())
    by_hash = sorted(range(10, 20), key=lambda k: hashlib.md5(f"42:{k}".encode()).hexdigest())
    assert out.where("isFraud = 1").count() == 3
    assert negatives == sorted(by_hash[:4])


def test_undersample_fails_when_too_few_negatives(spark):
    rows = [_row(i, step=i, fraud=1) for i in range(1, 5)] + [_row(i, step=i) for i in range(10, 15)]
    with pytest.raises(sampling.NotEnoughRowsError):
        sampling.undersample_majority(_rows(spark, rows))


def test_undersample_matches_global_sort_and_ignores_partitioning(spark, sf001):
    clean = cleaning.clean_transactions(spark.read.parquet(f"{sf001}/txn_raw.parquet")).cache()
    target = clean.where("isFraud = 1").count() * 60 // 40
    want = sorted(r["line_no"] for r in clean.where("isFraud = 0")
                  .orderBy(F.md5(F.concat(F.lit("42:"), F.col("line_no").cast("string")))).limit(target).collect())
    for frame in (clean, clean.repartition(7)):
        got = sorted(r["line_no"] for r in sampling.undersample_majority(frame)
                     .where("isFraud = 0").collect())
        assert got == want


def test_split_rule_is_salted_md5(spark):
    df = spark.range(1, 2000).withColumnRenamed("id", "line_no")
    got = {r["line_no"]: r["split"] for r in sampling.with_split(df).collect()}
    for k, split in got.items():
        digest = hashlib.md5(f"split:42:{k}".encode()).hexdigest()
        assert split == ("train" if digest < "cccccccd" else "test")
    share = sum(s == "train" for s in got.values()) / len(got)
    assert 0.75 < share < 0.85


def test_cleaning_audit_law(spark, sf001):
    a = cleaning.cleaning_audit(spark.read.parquet(f"{sf001}/txn_raw.parquet")).first()
    assert a["raw_rows"] >= a["after_nulls"] >= a["after_dedup"] == a["positives"] + a["negatives"]
    assert a["majority_target"] == a["positives"] * 3 // 2


def test_smallest_by_hash_at_any_cut(spark, monkeypatch):
    # Short prefixes, so that rows at the cut still share them on a small input.
    monkeypatch.setattr(sampling, "PREFIX_DIGITS", 1)
    df = spark.range(0, 3000).withColumnRenamed("id", "k").withColumn(
        "h", F.md5(F.concat(F.lit("42:"), F.col("k").cast("string"))))
    want = sorted(range(3000), key=lambda k: hashlib.md5(f"42:{k}".encode()).hexdigest())
    for n in (0, 1, 7, 188, 1500, 3000):
        got = sorted(r["k"] for r in sampling.smallest_by_hash(df, "h", "k", n).collect())
        assert got == sorted(want[:n]), n
    with pytest.raises(sampling.NotEnoughRowsError):
        sampling.smallest_by_hash(df, "h", "k", 3001).collect()
