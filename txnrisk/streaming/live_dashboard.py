"""Dashboard reports that follow the scored stream.

The reports depend on the 5,000 greatest transaction IDs alone, and the greatest of
a whole are among the greatest of its parts.  So each micro-batch is merged into the
working set that the batch before it left, and the scored table is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import reports
from txnrisk.operators.model import load_model
from txnrisk.plans.reporting import write_reports
from txnrisk.session import run_folder
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.scoring_stream import score_stream

#: Decides between scored rows with one transaction ID.
TIES = ["record_id"]


def report_updater(output: str):
    """Handler of scored micro-batches that keeps the reports under ``<output>/reports`` current.

    Batch n reads the working set that batch n - 1 left and writes its own beside it,
    over that of batch n - 2.  A repeated batch so starts from the same state, and the
    state stays as small as two working sets.
    """
    def update(scored: DataFrame, batch_id: int) -> None:
        rows = scored.select(*reports.SCORED_COLUMNS, *TIES)
        if batch_id:
            rows = rows.unionByName(scored.sparkSession.read.schema(rows.schema).parquet(f"{output}/working_set/{(batch_id - 1) % 2}"))
        state = f"{output}/working_set/{batch_id % 2}"
        reports.working_set(rows, ties=TIES).write.mode("overwrite").parquet(state)
        built = reports.dashboard_reports(scored.sparkSession.read.schema(rows.schema).parquet(state), ties=TIES)
        table = reports.dashboard_table(built, TIES)
        write_reports({name: df.drop(*TIES) for name, df in built.items()} | {"dashboard": table}, f"{output}/reports")
    return update


def live_dashboard(spark: SparkSession, data_dir: str, output: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the message topic as a stream and update all dashboard reports with every batch.

    Scored rows, rejects, the reports' state and the reports themselves lie under
    ``output`` (default: a new folder under the shared checkpoint folder), where a
    later run goes on.  Returns the reports as one table of report, position, item
    and value.  Of scored rows with one transaction ID the earlier record comes first.
    """
    target = output or run_folder(spark, "live_dashboard")
    model = load_model(read_table(spark, data_dir, "risk_models"))
    score_stream(stream_table(spark, data_dir, "txn_messages", max_files_per_trigger), model, target, then=report_updater(target))
    return spark.read.parquet(f"{target}/reports/dashboard")
