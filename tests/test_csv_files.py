"""CSV files without declared types or row keys."""

import csv
import re

import pyarrow.parquet as pq
import pytest

from reference_parsers import NULL_TOKENS
from txnrisk.operators import sampling
from txnrisk.plans import preparation, uploads
from txnrisk.sources.csv_files import files_by_header, read_transactions_csv, write_csv


def plain_type(cells):
    """(type, cells, text cells) of a column's non-null texts."""
    place = 0
    for c in cells:
        if re.fullmatch(r"[+-]?[0-9]+", c) and -2**63 <= int(c) < 2**63:
            place = max(place, 0 if -2**31 <= int(c) < 2**31 else 1)
        else:
            place = max(place, 2 if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", c) else 3)
    text = sum(plain_type([c])[0] == "string" for c in cells) if len(cells) > 1 else int(place == 3)
    return ["int", "bigint", "double", "string"][place] if cells else "string", len(cells), text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upload_types(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = {}
    for r in pq.read_table(f"{data_dir}/txn_csv_lines.parquet").to_pylist():
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"].removesuffix("\r")))
    want = {}
    for name, lines in files.items():
        header_no, header = min(lines)
        header = header.removeprefix("﻿")
        names = next(csv.reader([header]))
        rows = [next(csv.reader([t])) for n, t in lines if n != header_no and t and t.removeprefix("﻿") != header]
        rows = [r for r in rows if len(r) == len(names)]
        for i, column in enumerate(names):
            want[name, i + 1] = (column, *plain_type([r[i] for r in rows if r[i] not in NULL_TOKENS]))
    got = {(r[0], r[1]): tuple(r)[2:] for r in uploads.infer_upload_types(spark, data_dir).collect()}
    assert got == want


def test_types_are_found_over_all_files_without_null_spellings(spark, scratch):
    for name, text in {"a": "n,x,big,t,none\n1,NA,5,a b,\n-2,3.5,N/A,7,NULL\n", "b": "x,n,big,new\n7,nan,9999999999,1e5\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    found = read_transactions_csv(spark, scratch)
    assert dict(found.dtypes) == {"n": "int", "x": "double", "big": "bigint", "t": "string", "none": "string", "new": "double"}
    assert {(r["n"], r["x"], r["big"], r["t"]) for r in found.collect()} == {(1, None, 5, "a b"), (-2, 3.5, None, "7"), (None, 7.0, 9999999999, None)}


def test_the_first_line_of_the_first_file_wins(spark, scratch):
    rows = [(i % 40, i) for i in range(4000)]
    for k in range(4):
        with open(f"{scratch}/part-{k}.csv", "w") as f:
            f.write("step,amount\n" + "".join(f"{s},{i}\n" for s, i in rows[1000 * k:1000 * k + 1000]))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")  # several files in a task
    try:
        placed = read_transactions_csv(spark, scratch, position="_place")
        assert [r["amount"] for r in placed.repartition(3).orderBy("_place").collect()] == list(range(4000))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_roles_do_not_depend_on_how_lines_are_divided(spark, sf001, scratch):
    raw = preparation.raw_table(spark, sf001).orderBy("line_no")
    found = []
    for parts in (1, 6):
        files = f"{scratch}/{parts}"
        write_csv(raw.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no").drop("line_no"), files)
        found.append({tuple(r) for r in preparation.prepare_csv_files(spark, files, f"{scratch}/out{parts}").collect()})
    assert found[0] == found[1]
    # Empty texts and those that spell a missing value are null in files alone.
    clean = raw.replace(NULL_TOKENS_OF_TEXT, None, ["type", "nameOrig", "nameDest"])
    want = preparation.cleaning.clean_transactions(clean).collect()
    assert {r[:-1] for r in found[0]} == {tuple(r[c] for c in preparation.TRAINING_COLUMNS if c != "line_no") for r in want}
    roles = {}
    for r in found[0]:
        roles.setdefault(r[-1], []).append(r[-2])
    fraud = sum(r["isFraud"] == 1 for r in want)
    used = roles["train"] + roles["test"]
    assert used.count(1) == fraud and used.count(0) == fraud * 3 // 2
    assert 0.7 < len(roles["train"]) / len(used) < 0.9
    written = read_transactions_csv(spark, f"{scratch}/out6")
    assert written.count() == len(used) and written.columns[-1] == "isFraud"


NULL_TOKENS_OF_TEXT = sorted(NULL_TOKENS)


def test_more_files_are_cleaned_in_more_partitions(spark, scratch, monkeypatch):
    """A fixed number would make each partition, and its task's memory, grow with the files.  Made-up transactions, a third of them fraud."""
    write_csv(spark.range(0, 12000, 1, 6).selectExpr(
        "int(id) AS step", "'PAYMENT' AS type", "double(id) AS amount", "concat('C', id) AS nameOrig", "2D AS oldbalanceOrg", "1D AS newbalanceOrig",
        "'M1' AS nameDest", "0D AS oldbalanceDest", "0D AS newbalanceDest", "int(id % 3 = 0) AS isFraud", "0 AS isFlaggedFraud"), scratch)
    checkpoint, parts = preparation.reliable_checkpoint, []
    monkeypatch.setattr(preparation, "reliable_checkpoint", lambda df: (parts.append(df.rdd.getNumPartitions()), checkpoint(df))[1])
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.maxPartitionBytes": "50k"}  # less than a file, so that each task reads one
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        preparation.prepare_csv_files(spark, scratch, f"{scratch}/out")
        assert parts == [24] and spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_finding_headers_sorts_no_lines(spark, scratch, monkeypatch):
    for name, text in {"a": "n,x\n1,2\n", "b": "x,n\n0,0\n", "c": "n,x\n0,0\n", "d": ""}.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    frame, plans = type(spark.range(1)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), collect(df))[1])
    found = [[f[-5:] for f in files] for files in files_by_header(spark, scratch)]
    assert found == [["a.csv", "c.csv"], ["b.csv"]]
    assert len(plans) == 1 and "Aggregate" in plans[0] and "SortAggregate" not in plans[0]


def test_row_keys_are_unique_and_follow_from_values(spark):
    rows = [(1, 0.0, "a"), (1, -0.0, "a"), (1, float("nan"), None), (1, None, None), *[(2, 1.5, "hot")] * 50]
    df = spark.createDataFrame(rows, "step int, amount double, type string")
    keys = [sorted((r["row_key"], str(tuple(r)[:3])) for r in sampling.with_row_keys(d).collect()) for d in (df.coalesce(1), df.repartition(9))]
    assert keys[0] == keys[1] and len({k for k, _ in keys[0]}) == len(rows)
    assert sorted(x for _, x in keys[0]) == sorted(map(str, rows))
