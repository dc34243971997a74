"""Command line: run one named job over a data folder.

    python -m txnrisk <job> <data_folder> [--output FOLDER] [--show N]
    spark-submit --py-files txnrisk.zip txnrisk/cli.py <job> <data_folder> ...

Without ``--output`` the result is printed (``--show`` rows); with it the
result is written there as Parquet.  ``--save-to`` sets where a job keeps what
it makes (a trained model, a stream's state and tables), and ``--models`` the
training folder whose model the stream scorer loads.  ``--list`` prints the job
names.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from txnrisk.plans import evaluation, messages, preparation, profiling, reporting, training, uploads
from txnrisk.session import build_session
from txnrisk.streaming import fraud_feedback, live_dashboard, replay, scoring_stream, stream_reports

JOBS = {
    fn.__name__: fn for fn in [
        uploads.ingest_csv_uploads, uploads.csv_reject_summary, uploads.infer_upload_types, uploads.merge_uploads_into_ledger,
        preparation.prepare_training_set, preparation.table_shape, preparation.class_distribution,
        preparation.null_counts, preparation.drop_null_rows, preparation.dedup_keep_first,
        preparation.cleaning_audit, preparation.balance_target, preparation.undersample_majority,
        preparation.train_test_split, preparation.prepare_csv_files,
        training.train_risk_model, training.index_type_categories, training.assemble_feature_vectors,
        training.fit_logistic_model, training.score_holdout_split, training.holdout_prediction_preview,
        training.tune_regularisation, training.promote_best_model,
        evaluation.score_transaction_table, evaluation.evaluate_model_confusion, evaluation.model_roc_auc,
        evaluation.threshold_sweep, evaluation.compare_model_versions, evaluation.model_drift_by_step,
        messages.publish_transaction_messages, messages.decode_messages, messages.reject_reason_counts,
        messages.message_field_profile, messages.duplicate_deliveries, messages.approx_message_lag_quantiles,
        messages.approx_distinct_transactions,
        scoring_stream.score_message_stream, scoring_stream.upsert_scored_sink, replay.replay_table_as_stream,
        stream_reports.stream_dedup_transactions, stream_reports.stream_running_kpis,
        stream_reports.stream_hourly_flagged, stream_reports.stream_type_mix, live_dashboard.live_dashboard,
        scoring_stream.retrain_and_score_stream, scoring_stream.recover_rejected_messages,
        reporting.working_set, reporting.dashboard_kpis, reporting.fraud_kpis_total, reporting.type_distribution,
        reporting.fraud_by_type, reporting.top_fraud_alerts, reporting.probability_series, reporting.raw_preview,
        reporting.format_kpi_text, reporting.flagged_transactions, reporting.fraud_kpis_by_step,
        reporting.daily_alert_rate, reporting.top_alerts_per_type, reporting.scored_table_validation,
        reporting.scored_vs_labels_join, reporting.probability_histogram, reporting.approx_probability_quantiles,
        reporting.refresh_dashboard, reporting.calibrate_live_scores,
        profiling.fraud_rate_by_type, profiling.balance_error_features, profiling.balance_error_profile,
        profiling.amount_stats_by_type, profiling.approx_distinct_senders_by_type, profiling.top_fraud_payees,
        profiling.sender_velocity, profiling.payee_fan_in, profiling.velocity_features,
        profiling.fraud_rings, profiling.feature_drift, profiling.account_risk,
        fraud_feedback.screen_live_payments, fraud_feedback.stream_wrong_decisions,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--save-to", help="folder for what the job itself saves, such as a model")
    parser.add_argument("--models", help="folder of a training run whose model is to be used")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    options = {name: value for name, value in (("output", args.save_to), ("models", args.models)) if value}
    unknown = set(options) - set(inspect.signature(JOBS[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no use for " + ", ".join("--save-to" if n == "output" else "--models" for n in sorted(unknown)))
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"txnrisk-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
