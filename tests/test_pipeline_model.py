"""The model saved as one Spark ML pipeline."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txnrisk.functions.features import score
from txnrisk.operators import model as model_ops
from txnrisk.operators import pipeline_model as pipelines
from txnrisk.operators import sampling
from txnrisk.plans import training
from txnrisk.plans.preparation import prepared_rows
from txnrisk.sources.tables import read_table


def probabilities(df):
    return {r["line_no"]: (r["fraud_probability"], r["prediction"]) for r in df.select("line_no", "fraud_probability", "prediction").collect()}


def test_saved_pipeline_scores_raw_rows_like_the_parameters(spark, sf001, scratch):
    raw = read_table(spark, sf001, "txn_raw").withColumn("type", F.when(F.col("line_no") % 7 == 0, F.lit("it's \\ new")).otherwise(F.col("type")))
    for row in model_ops.load_models(read_table(spark, sf001, "risk_models")):
        model = type(row)(**{**row.__dict__, "feature_names": [n.replace("type=DEBIT", "type=it's \\ new") for n in row.feature_names]})
        pipelines.save_pipeline(model, scratch)  # over the one before
        got, want = probabilities(PipelineModel.load(f"{scratch}/pipeline").transform(raw)), probabilities(score(raw, model))
        assert got.keys() == want.keys() and all(repr(got[k]) == repr(want[k]) for k in want)


def test_fitted_pipeline_equals_the_stepwise_fit(spark, sf001):
    train = sampling.training_rows(prepared_rows(spark, sf001)).cache()
    fitted = pipelines.fit_pipeline(train)
    got = pipelines.pipeline_parameters(fitted, version=3)
    _, want = model_ops.fit_logistic(train, model_ops.type_labels(train))
    assert (got.model_version, got.type_labels, got.feature_names, got.threshold) == (3, want.type_labels, want.feature_names, 0.5)
    assert np.allclose(got.coefficients, want.coefficients, rtol=1e-3, atol=1e-9) and np.isclose(got.intercept, want.intercept, rtol=1e-3)
    unseen = train.limit(50).withColumn("type", F.when(F.col("line_no") % 2 == 0, "UNSEEN")).withColumn("isFraud", F.lit(0))
    theirs = {r["line_no"]: r["probability"][1] for r in fitted.transform(unseen).collect()}
    ours = probabilities(score(unseen, got))
    assert all(np.isclose(theirs[k], ours[k][0]) for k in theirs)


def test_the_best_version_is_promoted(spark, sf001, scratch):
    found = {r["model_version"]: r for r in training.promote_best_model(spark, sf001, scratch).collect()}
    saved = {m.model_version: m for m in model_ops.load_models(read_table(spark, sf001, "risk_models"))}
    assert set(found) == {*saved, max(saved) + 1}
    held = sampling.held_out_rows(prepared_rows(spark, sf001)).cache()
    for version, model in saved.items():
        rows = score(held, model).collect()
        bad, good = ([r["fraud_probability"] for r in rows if r["isFraud"] == x] for x in (1, 0))
        auc = np.mean([(a > b) + (a == b) / 2 for a in bad for b in good])
        assert np.isclose(found[version]["auc"], auc, rtol=1e-9)
    best = max(found, key=lambda v: (found[v]["auc"], v))
    assert [v for v in found if found[v]["promoted"]] == [best]
    raw = read_table(spark, sf001, "txn_raw")
    streamed = spark.read.option("basePath", f"{scratch}/scored").parquet(f"{scratch}/scored/batch_id=*")
    want = probabilities(pipelines.load_pipeline(scratch).transform(raw))
    got = probabilities(streamed)
    assert got.keys() == want.keys() and all(repr(got[k]) == repr(want[k]) for k in want)
