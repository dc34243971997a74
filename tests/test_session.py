"""The shared working folder: taken from the session, one new folder per run."""

from txnrisk.session import checkpoint_root, reliable_checkpoint, run_folder


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    saved = reliable_checkpoint(df)
    assert sorted(r["x"] for r in saved.collect()) == list(range(0, 20, 2))
    assert "LogicalRDD" in saved._jdf.queryExecution().optimizedPlan().toString()
