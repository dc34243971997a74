"""Jobs compared with their reference SQL (run in DuckDB) on the sf0.01 and odd tables."""

import pytest

from compare import assert_same
from txnrisk.plans import preparation, profiling, reporting, training

CASES = [
    (preparation.table_shape, preparation.TABLE_SHAPE_SQL),
    (preparation.class_distribution, preparation.CLASS_DISTRIBUTION_SQL),
    (preparation.null_counts, preparation.NULL_COUNTS_SQL),
    (preparation.drop_null_rows, preparation.CLEAN_ROWS_SQL),
    (preparation.dedup_keep_first, preparation.DEDUP_KEEP_FIRST_SQL),
    (preparation.cleaning_audit, preparation.CLEANING_AUDIT_SQL),
    (preparation.balance_target, preparation.BALANCE_TARGET_SQL),
    (preparation.undersample_majority, preparation.UNDERSAMPLE_MAJORITY_SQL),
    (preparation.train_test_split, preparation.TRAIN_TEST_SPLIT_SQL),
    (preparation.prepared_rows, preparation.PREPARED_ROWS_SQL),
    (training.index_type_categories, training.INDEX_TYPE_CATEGORIES_SQL),
    (profiling.fraud_rate_by_type, profiling.FRAUD_RATE_BY_TYPE_SQL),
    (profiling.balance_error_features, profiling.BALANCE_ERROR_FEATURES_SQL),
    (profiling.balance_error_profile, profiling.BALANCE_ERROR_PROFILE_SQL),
    (profiling.amount_stats_by_type, profiling.AMOUNT_STATS_BY_TYPE_SQL),
    (profiling.top_fraud_payees, profiling.TOP_FRAUD_PAYEES_SQL),
    (profiling.sender_velocity, profiling.SENDER_VELOCITY_SQL),
    (profiling.payee_fan_in, profiling.PAYEE_FAN_IN_SQL),
    (profiling.velocity_features, profiling.VELOCITY_FEATURES_SQL),
    (profiling.fraud_rings, profiling.FRAUD_RINGS_SQL),
    (reporting.working_set, reporting.WORKING_SET_SQL),
    (reporting.refresh_dashboard, reporting.REFRESH_DASHBOARD_SQL),
    (reporting.dashboard_kpis, reporting.DASHBOARD_KPIS_SQL),
    (reporting.fraud_kpis_total, reporting.FRAUD_KPIS_TOTAL_SQL),
    (reporting.type_distribution, reporting.TYPE_DISTRIBUTION_SQL),
    (reporting.fraud_by_type, reporting.FRAUD_BY_TYPE_SQL),
    (reporting.top_fraud_alerts, reporting.TOP_FRAUD_ALERTS_SQL),
    (reporting.probability_series, reporting.PROBABILITY_SERIES_SQL),
    (reporting.raw_preview, reporting.RAW_PREVIEW_SQL),
    (reporting.flagged_transactions, reporting.FLAGGED_TRANSACTIONS_SQL),
    (reporting.fraud_kpis_by_step, reporting.FRAUD_KPIS_BY_STEP_SQL),
    (reporting.daily_alert_rate, reporting.DAILY_ALERT_RATE_SQL),
    (reporting.scored_vs_labels_join, reporting.SCORED_VS_LABELS_SQL),
    (reporting.top_alerts_per_type, reporting.TOP_ALERTS_PER_TYPE_SQL),
    (reporting.probability_histogram, reporting.PROBABILITY_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_scored_table_validation(spark, sf001, scratch):
    problems = reporting.scored_table_validation(spark, sf001, quarantine=scratch)
    assert_same(problems, reporting.SCORED_TABLE_VALIDATION_SQL, sf001)
    rows = spark.read.parquet(f"{scratch}/rows")
    ids = {r["transaction_id"] for r in problems.select("transaction_id").distinct().collect()}
    assert rows.count() == len(ids) == rows.select("transaction_id").distinct().count()
    assert {r["transaction_id"] for r in rows.collect()} == ids


def test_prepare_training_set_writes_csv(spark, sf001, scratch):
    out = f"{scratch}/training"
    assert_same(preparation.prepare_training_set(spark, sf001, output=out, report=False),
                preparation.PREPARED_ROWS_SQL, sf001)
    header = spark.read.text(out).where("value LIKE 'line_no,%'").first()["value"]
    assert header.endswith(",isFlaggedFraud,isFraud")
