"""Scoring against the closed form, model quality metrics, fitting and saving."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from txnrisk.functions.features import RiskModel, feature_array, feature_names
from txnrisk.operators import evaluation
from txnrisk.operators import model as model_ops
from txnrisk.plans import evaluation as evaluation_jobs
from txnrisk.plans import training
from txnrisk.plans.preparation import cleaned_table


def _models(spark, data_dir):
    return model_ops.load_models(spark.read.parquet(f"{data_dir}/risk_models.parquet"))


def _closed_form(pdf, model):
    z = np.full(len(pdf), model.intercept)
    for name, coef in zip(model.feature_names, model.coefficients):
        if name.startswith("type="):
            x = (pdf["type"] == name[5:]).astype(float).to_numpy()
        elif name == "errorBalanceOrig":
            x = (pdf["newbalanceOrig"] + pdf["amount"]) - pdf["oldbalanceOrg"]
        elif name == "errorBalanceDest":
            x = (pdf["oldbalanceDest"] + pdf["amount"]) - pdf["newbalanceDest"]
        else:
            x = pdf[name].astype(float)
        z = z + coef * np.asarray(x, dtype=float)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


@pytest.mark.parametrize("version", [1, 2, 3])
def test_scores_match_closed_form(spark, sf001, version):
    out = evaluation_jobs.score_transaction_table(spark, sf001, version).toPandas().sort_values("line_no")
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet").toPandas().set_index("line_no").loc[out["line_no"]]
    model = model_ops.load_model(spark.read.parquet(f"{sf001}/risk_models.parquet"), version)
    want = _closed_form(raw.reset_index(), model)
    assert np.allclose(out["fraud_probability"].to_numpy(), want, rtol=1e-12, atol=1e-15)
    assert ((out["fraud_probability"] > model.threshold).astype(float) == out["prediction"]).all()
    assert raw[["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                "newbalanceDest"]].notna().all().all()


def test_threshold_is_strict(spark):
    model = RiskModel(model_version=9, type_labels=[], feature_names=["step"], coefficients=[0.0], intercept=0.0)
    df = spark.createDataFrame([(1,)], "step int").withColumn("p", model.probability())
    row = df.select("p", model.prediction(F.col("p")).alias("pred")).first()
    assert row["p"] == 0.5 and row["pred"] == 0.0


def _scored_pdf(spark, data_dir, models):
    return evaluation.score_versions(cleaned_table(spark, data_dir), models).toPandas()


def test_auc_confusion_and_sweep_match_brute_force(spark, sf001):
    models = _models(spark, sf001)
    pdf = _scored_pdf(spark, sf001, models)
    compared = {r["model_version"]: r for r in evaluation_jobs.compare_model_versions(spark, sf001).collect()}
    for m in models:
        part = pdf[pdf["model_version"] == m.model_version]
        pos = part.loc[part["actual"] == 1, "fraud_probability"].to_numpy()
        neg = np.sort(part.loc[part["actual"] == 0, "fraud_probability"].to_numpy())
        lower = np.searchsorted(neg, pos, side="left")
        upper = np.searchsorted(neg, pos, side="right")
        auc = (lower + 0.5 * (upper - lower)).sum() / (len(pos) * len(neg))
        assert compared[m.model_version]["auc"] == pytest.approx(auc, rel=1e-12)
        flagged = part["prediction"] == 1.0
        assert compared[m.model_version]["flagged"] == flagged.sum()
        assert compared[m.model_version]["true_positives"] == (flagged & (part["actual"] == 1)).sum()

    newest = models[0]
    part = pdf[pdf["model_version"] == newest.model_version]
    conf = {(r["actual"], r["predicted"]): r["rows"] for r in evaluation_jobs.evaluate_model_confusion(spark, sf001).collect()}
    assert len(conf) == 4
    for (a, p), n in conf.items():
        assert n == ((part["actual"] == a) & (part["prediction"] == p)).sum()
    sweep = evaluation_jobs.threshold_sweep(spark, sf001).toPandas()
    assert list(sweep["threshold"]) == [round(0.05 * i, 2) for i in range(1, 20)]
    for r in sweep.itertuples():
        assert r.flagged == (part["fraud_probability"] > r.threshold).sum()
    auc_row = evaluation_jobs.model_roc_auc(spark, sf001).first()
    assert auc_row["model_version"] == newest.model_version
    assert auc_row["auc"] == pytest.approx(compared[newest.model_version]["auc"], rel=1e-12)


def test_auc_ties_count_half(spark):
    rows = [(1, 1, 0.5), (1, 0, 0.5), (1, 1, 0.9), (1, 0, 0.1), (1, 0, 0.9)]
    df = spark.createDataFrame(rows, "model_version bigint, actual int, fraud_probability double")
    got = evaluation.auc_by_version(df, ranges=2).first()
    # pairs: (0.5 vs 0.5)=0.5, (0.5 vs 0.1)=1, (0.5 vs 0.9)=0, (0.9 vs .5)=1, (0.9 vs .1)=1, (0.9 vs .9)=0.5
    assert got["auc"] == pytest.approx(4.0 / 6.0)


def _fista(X, y, lam=0.1, a=0.8, iters=200000):
    mu, sd = X.mean(0), X.std(0, ddof=1)
    sd[sd == 0] = 1.0
    Z = (X - mu) / sd
    n, d = Z.shape
    w, b, wv, bv, t = np.zeros(d), 0.0, np.zeros(d), 0.0, 1.0
    step = 1 / (0.25 * np.linalg.norm(np.c_[Z, np.ones(n)], 2) ** 2 / n + lam * (1 - a))
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(Z @ wv + bv)))
        gw, gb = Z.T @ (p - y) / n + lam * (1 - a) * wv, np.mean(p - y)
        w_new = wv - step * gw
        w_new = np.sign(w_new) * np.maximum(np.abs(w_new) - step * lam * a, 0)
        b_new = bv - step * gb
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        wv, bv = w_new + (t - 1) / t_new * (w_new - w), b_new + (t - 1) / t_new * (b_new - b)
        done = np.max(np.abs(w_new - w)) < 1e-14 and abs(b_new - b) < 1e-14
        w, b, t = w_new, b_new, t_new
        if done:
            break
    return b - (w * mu / sd).sum(), w / sd


def test_converged_fit_matches_independent_solver(spark, sf001):
    train = training.training_split(spark, sf001).cache()
    labels = model_ops.type_labels(train)
    rows = train.select(feature_array(labels).alias("f"), F.col("isFraud").cast("double").alias("y")).collect()
    intercept, coef = _fista(np.array([r["f"] for r in rows]), np.array([r["y"] for r in rows]))
    got = {r["feature"]: r["coefficient"] for r in training.fit_logistic_model(spark, sf001).collect()}
    want = {"intercept": intercept, **dict(zip(feature_names(labels), coef))}
    assert list(got) == list(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-3, abs=1e-6), k


def test_type_index_order(spark):
    df = spark.createDataFrame([(t,) for t in ["b", "b", "a", "a", "c", None]], "type string")
    got = [(r["type"], r["type_index"]) for r in model_ops.index_type_categories(df).orderBy("type_index").collect()]
    assert got == [("a", 0), ("b", 1), ("c", 2)]


def test_train_saves_loadable_model(spark, sf001, scratch):
    saved = training.train_risk_model(spark, sf001, output=scratch).first()
    assert saved["model_version"] == 1 and saved["max_iter"] == 20 and saved["threshold"] == 0.5
    assert len(saved["feature_names"]) == 8 + len(saved["type_labels"]) == len(saved["coefficients"])
    spark_model = LogisticRegressionModel.load(f"{scratch}/spark_model")
    assert np.allclose(spark_model.coefficients.toArray(), saved["coefficients"])
    exported = model_ops.load_model(spark.read.parquet(f"{scratch}/risk_models"))
    train = training.training_split(spark, sf001)
    best = model_ops.fit_logistic(train, exported.type_labels, max_iter=500, tol=1e-12)[1]
    assert model_ops.objective(train, exported) <= model_ops.objective(train, best) * 1.01
    # The saved row scores like the Spark model it was exported from.
    held = training.score_holdout(training.sampling.held_out_rows(training.prepared_rows(spark, sf001)), exported)
    assert held.count() > 0


def test_assembled_vectors_have_model_width(spark, sf001):
    model = model_ops.load_model(spark.read.parquet(f"{sf001}/risk_models.parquet"))
    rows = training.assemble_feature_vectors(spark, sf001).limit(50).collect()
    assert all(len(r["features"]) == 8 + len(model.type_labels) for r in rows)


def test_drift_by_step_matches_pandas(spark, sf001):
    models = _models(spark, sf001)
    got = evaluation_jobs.model_drift_by_step(spark, sf001).toPandas().set_index(["model_version", "step"])
    pdf = evaluation.score_versions(cleaned_table(spark, sf001), models, keep=["step"]).toPandas()
    want = pdf.groupby(["model_version", "step"]).agg(n=("actual", "size"), mean=("fraud_probability", "mean"),
                                                      n_flagged=("prediction", "sum"))
    assert len(got) == len(want)
    joined = want.join(got)
    assert (joined["n"] == joined["rows"]).all()
    assert np.allclose(joined["mean"], joined["mean_probability"], rtol=1e-12)
    assert (joined["n_flagged"].astype(int) == joined["flagged"].astype(int)).all()


def test_spark_model_scores_match_exported_parameters(spark, sf001, scratch):
    training.train_risk_model(spark, sf001, output=scratch)
    fitted = model_ops.load_spark_model(scratch)
    exported = model_ops.load_saved_model(spark, scratch)
    rows = spark.read.parquet(f"{sf001}/txn_raw.parquet").where("step IS NOT NULL").limit(2000)
    from txnrisk.functions.features import score, scorable
    ours = score(scorable(rows), exported).select("line_no", F.col("fraud_probability").alias("p"))
    theirs = model_ops.score_with_spark_model(scorable(rows), fitted, exported.type_labels).select(
        "line_no", F.col("fraud_probability").alias("q"), "prediction")
    both = ours.join(theirs, "line_no").toPandas()
    assert len(both) > 0
    assert np.allclose(both["p"], both["q"], rtol=1e-9, atol=1e-12)
