"""Monitoring reports over the scored-transaction table.

Dashboard reports read the *working set*: the 5,000 rows with the greatest
transaction IDs (a top-k, planned as ``TakeOrderedAndProject``, so no task
holds more than k rows per partition).  Note that IDs are random UUIDs, so the
working set is a sample, not the latest rows.  The ``*_total`` and per-step
reports instead read the whole table with retried copies removed.

Every count over no rows is 0 rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.money import clock_text, dollars, flagged_volume, thousands
from txnrisk.schemas import SCORED_COLUMNS

WORKING_SET_SIZE = 5000


def flagged() -> Column:
    return F.col("prediction") == F.lit(1.0)


def has_rows(df: DataFrame) -> bool:
    """Whether a report input has any row (reads at most one row)."""
    return not df.isEmpty()


def working_set(scored: DataFrame, size: int = WORKING_SET_SIZE, ties: list[str] = ()) -> DataFrame:
    """The ``size`` rows with the greatest transaction_id, repeats kept.

    Here and below, columns named in ``ties`` decide between equal IDs, the smallest
    first, and stay in the result.
    """
    return scored.select(*SCORED_COLUMNS, *ties).orderBy(F.desc("transaction_id"), *ties).limit(size)


def distinct_transactions(scored: DataFrame) -> DataFrame:
    """One row per transaction_id.

    The sink rewrites a retried batch as exact copies, so distinct rows are
    distinct transactions.  ``distinct`` plans as a hash aggregation with a
    map-side step and no aggregation buffers, so a transaction written many
    times is collapsed before the shuffle (``scored_table_validation``
    reports copies that differ).
    """
    return scored.distinct()


def _rate(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), F.lit(0.0))


def dashboard_kpis(rows: DataFrame) -> DataFrame:
    """Transactions, flagged transactions, flagged rate (%) and flagged volume."""
    agg = rows.agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.count_if(flagged()).alias("fraud_detected"),
                   flagged_volume(F.col("amount"), flagged()).alias("fraud_volume"))
    return agg.select("total_transactions", "fraud_detected",
                      _rate(F.col("fraud_detected"), F.col("total_transactions")).alias("fraud_rate"),
                      "fraud_volume")


def fraud_kpis_total(scored: DataFrame) -> DataFrame:
    """Headline figures over every distinct transaction of the table."""
    agg = distinct_transactions(scored).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(flagged()).alias("flagged"),
        flagged_volume(F.col("amount"), flagged()).alias("flagged_volume"),
        F.coalesce(F.avg("fraud_probability"), F.lit(0.0)).alias("mean_probability"))
    return agg.select("transactions", "flagged", _rate(F.col("flagged"), F.col("transactions")).alias("fraud_rate"),
                      "flagged_volume", "mean_probability")


def fraud_kpis_by_step(scored: DataFrame) -> DataFrame:
    """Transactions, flagged count, flagged volume and rate per hourly step."""
    agg = distinct_transactions(scored).groupBy("step").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(flagged()).alias("flagged"),
        flagged_volume(F.col("amount"), flagged()).alias("flagged_volume"))
    return agg.select("step", "transactions", "flagged", "flagged_volume",
                      _rate(F.col("flagged"), F.col("transactions")).alias("fraud_rate"))


def type_distribution(rows: DataFrame) -> DataFrame:
    """Rows per non-null type with each type's share of the counted rows."""
    counts = rows.where(F.col("type").isNotNull()).groupBy(F.col("type").alias("transaction_type")) \
        .agg(F.count(F.lit(1)).alias("count"))
    # The grouped result has one row per type, so a global window over it is small.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select("transaction_type", "count", (F.col("count") / total).alias("share"))


def fraud_by_type(rows: DataFrame) -> DataFrame:
    """Flagged rows per non-null type; types with none are absent."""
    return (rows.where(flagged() & F.col("type").isNotNull()).groupBy("type")
            .agg(F.count(F.lit(1)).alias("count")))


def top_fraud_alerts(rows: DataFrame, k: int = 20, ties: list[str] = ()) -> DataFrame:
    """The k flagged rows with the highest probability, ties by greater ID."""
    order = [F.col("fraud_probability").desc(), F.col("transaction_id").desc(), *ties]
    top = rows.where(flagged()).orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one window is cheap.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int")
    return top.select(rank.alias("alert_rank"), "transaction_id", "type", "amount", "fraud_probability", *ties)


def probability_series(rows: DataFrame, k: int = 500, ties: list[str] = ()) -> DataFrame:
    """The k greatest-ID rows with probability, prediction, amount and type."""
    return (rows.orderBy(F.desc("transaction_id"), *ties).limit(k)
            .select("transaction_id", "fraud_probability", "prediction", "amount", "type", *ties))


def raw_preview(scored: DataFrame, k: int = 100, ties: list[str] = ()) -> DataFrame:
    """The first k rows in working-set order (greatest IDs first)."""
    return working_set(scored, k, ties)


def format_kpi_text(kpis: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Headline figures as display text; ``as_of`` defaults to the job clock."""
    clock = as_of if as_of is not None else F.current_timestamp()
    return kpis.select(thousands(F.col("total_transactions")).alias("all_transactions"),
                       thousands(F.col("fraud_detected")).alias("fraud_detected"),
                       dollars(F.col("fraud_volume")).alias("fraud_volume"),
                       clock_text(clock).alias("last_update"))


def flagged_transactions(scored: DataFrame) -> DataFrame:
    """Every flagged transaction of the whole table, once each."""
    return (distinct_transactions(scored.where(flagged()))
            .select("transaction_id", "timestamp", "type", "amount", "fraud_probability"))


def daily_alert_rate(scored: DataFrame) -> DataFrame:
    """Alerts and mean probability per UTC day of send time."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    agg = distinct_transactions(scored).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(flagged()).alias("flagged"),
        F.avg("fraud_probability").alias("mean_probability"))
    return agg.select("day", "transactions", "flagged",
                      (F.col("flagged") / F.col("transactions")).alias("alert_rate"), "mean_probability")


def newest_labels(labels: DataFrame) -> DataFrame:
    """Each transaction's newest label (greatest ``label_id``) that isn't null."""
    return labels.where(F.col("transaction_id").isNotNull() & F.col("isFraud").isNotNull()).groupBy("transaction_id").agg(
        F.max_by("isFraud", "label_id").alias("label"))


def live_precision(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision and recall of the live model per UTC day, from the labels that have arrived.

    Transactions without a label count neither way.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    rows = distinct_transactions(scored).select("transaction_id", day.alias("day"), flagged().alias("hit")).join(
        newest_labels(labels), "transaction_id", "left")
    known, fraud = F.col("label").isNotNull(), F.col("label") == 1
    counts = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(known).alias("labelled"), F.count_if(known & F.col("hit")).alias("flagged"),
        F.count_if(fraud).alias("fraud_rows"), F.count_if(fraud & F.col("hit")).alias("true_positives"))
    return counts.select("*", F.try_divide("true_positives", "flagged").alias("precision"),
                         F.try_divide("true_positives", "fraud_rows").alias("recall"))


#: Reports of the dashboard in one table: item column, value column and order; a row number follows the order.
DASHBOARD_ITEMS = {
    "type_distribution": ("transaction_type", "count", "value DESC, item"),
    "fraud_by_type": ("type", "count", "item"),
    "probability_series": ("transaction_id", "fraud_probability", "item DESC"),
    "top_fraud_alerts": ("transaction_id", "fraud_probability", "value DESC, item DESC"),
    "raw_preview": ("transaction_id", "fraud_probability", "item DESC"),
}
KPIS = ["total_transactions", "fraud_detected", "fraud_rate", "fraud_volume"]


def dashboard_reports(snapshot: DataFrame, as_of: Column | None = None, ties: list[str] = ()) -> dict[str, DataFrame]:
    """Every dashboard report of one working set, by name."""
    kpis = dashboard_kpis(snapshot)
    return {"dashboard_kpis": kpis, "format_kpi_text": format_kpi_text(kpis, as_of),
            "type_distribution": type_distribution(snapshot), "fraud_by_type": fraud_by_type(snapshot),
            "top_fraud_alerts": top_fraud_alerts(snapshot, ties=ties), "probability_series": probability_series(snapshot, ties=ties),
            "raw_preview": raw_preview(snapshot, ties=ties)}


def dashboard_table(reports: dict[str, DataFrame], ties: list[str] = ()) -> DataFrame:
    """All dashboard reports as rows (report, position, item, value).

    ``reports`` has the headline figures as ``dashboard_kpis`` and the reports of
    ``DASHBOARD_ITEMS``, none of which is longer than the working set.
    """
    stack = ", ".join(f"{i + 1}, '{k}', CAST({k} AS double)" for i, k in enumerate(KPIS))
    out = reports["dashboard_kpis"].select(F.lit("kpis").alias("report"), F.expr(f"stack({len(KPIS)}, {stack}) AS (position, item, value)"))
    for name, (item, value, order) in DASHBOARD_ITEMS.items():
        own = [c for c in ties if c in reports[name].columns]
        rows = reports[name].select(F.lit(name).alias("report"), F.col(item).alias("item"), F.col(value).cast("double").alias("value"), *own)
        position = F.expr(f"row_number() OVER (PARTITION BY report ORDER BY {', '.join([order, *own])})")
        out = out.unionByName(rows.select("report", position.alias("position"), "item", "value"))
    return out


def top_alerts_per_type(scored: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-probability flagged transactions of each type.

    The rank filter becomes a ``WindowGroupLimit`` that trims each partition
    to k rows per type before the shuffle, so a dominant type costs no more
    than a rare one.
    """
    rows = distinct_transactions(scored.where(flagged() & F.col("type").isNotNull()))
    w = Window.partitionBy("type").orderBy(F.col("fraud_probability").desc(), F.col("transaction_id").desc())
    ranked = rows.withColumn("alert_rank", F.row_number().over(w))
    return ranked.where(F.col("alert_rank") <= k).select(
        "type", F.col("alert_rank").cast("int").alias("alert_rank"), "transaction_id", "amount", "fraud_probability")


PROBLEMS = ["prediction_mismatch", "probability_out_of_range", "null_type", "repeated_row"]


def row_problems(threshold: float = 0.5) -> dict[str, Column]:
    """Per-row rule checks of the scored table (the repeat check needs counts)."""
    p = F.col("fraud_probability")
    expected = F.when(p > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    return {
        "prediction_mismatch": ~F.col("prediction").eqNullSafe(expected),
        "probability_out_of_range": p.isNull() | F.isnan(p) | (p < 0) | (p > 1),
        "null_type": F.col("type").isNull(),
    }


def validation_groups(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per transaction_id: its rows, the count of each problem and one copy of the row.

    One aggregation by transaction_id serves both the problem list and the
    quarantine, so the table is shuffled once and never joined to itself.
    """
    checks = row_problems(threshold)
    others = [c for c in SCORED_COLUMNS if c != "transaction_id"]
    agg = scored.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(n) for n, c in checks.items()],
        F.first(F.struct(*others)).alias("_row"))
    return agg.withColumn("repeated_row", F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(F.lit(0)))


def scored_table_validation(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per (transaction_id, problem) with the rows showing it.

    A transaction written more than once shows 'repeated_row' on all its rows.
    """
    return problem_list(validation_groups(scored, threshold))


def with_problems(groups: DataFrame) -> DataFrame:
    """The transactions that show any problem."""
    return groups.where(F.greatest(*PROBLEMS) > 0)


def problem_list(groups: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in PROBLEMS)
    long = groups.select("transaction_id", F.expr(f"stack({len(PROBLEMS)}, {stack}) as (problem, occurrences)"))
    return long.where(F.col("occurrences") > 0).withColumn("occurrences", F.col("occurrences").cast("long"))


def quarantine_rows(groups: DataFrame) -> DataFrame:
    """One copy of each scored row with a problem, with its copies and problem names."""
    found = F.filter(F.array(*[F.when(F.col(n) > 0, F.lit(n)) for n in PROBLEMS]), lambda x: x.isNotNull())
    bad = groups.withColumn("problems", found).where(F.size("problems") > 0)
    others = [c for c in SCORED_COLUMNS if c != "transaction_id"]
    return bad.select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in others],
                      F.col("_rows").alias("copies"), "problems")


def probability_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Distinct transactions and flagged ones in equal probability bins.

    Probability 1.0 falls in the last bin; NaN and values outside [0, 1] are
    left out.  Empty bins appear with zeros.
    """
    p = F.col("fraud_probability")
    valid = distinct_transactions(scored).where(p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1))
    binned = valid.withColumn("bin", F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"), F.count_if(flagged()).alias("flagged"))
    spark = scored.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left")
    return out.select("bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"))


def approx_probability_quantiles(scored: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99, 0.999),
                                 accuracy: int = 100000) -> DataFrame:
    """Rank-accurate quantile estimates of the fraud probability (all rows)."""
    est = scored.agg(F.percentile_approx("fraud_probability", list(qs), accuracy).alias("_e"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                            F.col("_e").alias("probability"))))
