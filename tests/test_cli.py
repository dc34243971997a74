"""The command line runs a named job and writes its result."""

import os

import pytest

from txnrisk import cli


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "kpis")
    assert cli.main(["fraud_kpis_total", f"{data_root}/sf0.001", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["transactions"] > 0
