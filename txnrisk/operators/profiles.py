"""Profiles of the labelled transaction table that guide features and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import NUMERIC_FEATURES, error_balance_dest, error_balance_orig, feature_expr
from txnrisk.functions.money import cents, exact_cents, exact_sum, large_sum
from txnrisk.operators.components import connected_components
from txnrisk.operators.ordered import totals_before
from txnrisk.schemas import MONEY_COLUMNS


def _present(col: str):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def fraud_rate_by_type(raw: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud rate per type exactly as stored."""
    rows = raw.where(F.col("type").isNotNull() & F.col("isFraud").isNotNull())
    agg = rows.groupBy("type").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_if(F.col("isFraud") == 1).alias("fraud_rows"))
    return agg.withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))


def amount_stats_by_type(raw: DataFrame, ranges: int | None = None) -> DataFrame:
    """Count, min, max, mean and exact lower median of amounts per type.

    The median is the smallest amount with at least half the type's amounts
    at or below it.  It is found without gathering a type's amounts in one
    place: amounts are counted per distinct value, running counts come from
    ``totals_before``, and the first value whose running count reaches half is
    kept by an ordinary aggregation.
    """
    typed = raw.where(F.col("type").isNotNull())
    stats = typed.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_present("amount")).alias("amount_rows"),
        F.min(F.when(_present("amount"), F.col("amount"))).alias("min_amount"),
        F.max(F.when(_present("amount"), F.col("amount"))).alias("max_amount"),
        F.avg(F.when(_present("amount"), F.col("amount"))).alias("mean_amount"))

    values = typed.where(_present("amount")).groupBy("type", "amount").agg(F.count(F.lit(1)).alias("n"))
    running = totals_before(values, ["type"], ["amount"], {"n": F.col("n")}, ranges)
    totals = stats.select("type", "amount_rows")
    medians = (running.join(totals, "type")
               .where((F.col("n_before") + F.col("n")) * 2 >= F.col("amount_rows"))
               .groupBy("type").agg(F.min("amount").alias("median_amount")))
    return stats.join(medians, "type", "left").select(
        "type", "rows", "amount_rows", "min_amount", "max_amount", "mean_amount", "median_amount")


def approx_distinct_senders_by_type(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct senders per type."""
    rows = raw.where(F.col("type").isNotNull() & F.col("nameOrig").isNotNull())
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("nameOrig", rsd).cast("double").alias("senders"))


def balance_error_features(raw: DataFrame) -> DataFrame:
    """The two balance errors for every row, uncleaned."""
    return raw.select("line_no", error_balance_orig().alias("errorBalanceOrig"),
                      error_balance_dest().alias("errorBalanceDest"))


def balance_error_profile(raw: DataFrame) -> DataFrame:
    """How often each balance error is exactly zero, and its mean, per type and label."""
    cond = F.col("type").isNotNull() & F.col("isFraud").isNotNull()
    for c in MONEY_COLUMNS:
        cond = cond & _present(c)
    rows = raw.where(cond).withColumns({"_eo": error_balance_orig(), "_ed": error_balance_dest()})
    return rows.groupBy("type", "isFraud").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_eo") == 0).alias("orig_zero"),
        F.count_if(F.col("_ed") == 0).alias("dest_zero"),
        F.avg("_eo").alias("mean_error_orig"),
        F.avg("_ed").alias("mean_error_dest"))


def top_fraud_payees(clean: DataFrame, k: int = 20) -> DataFrame:
    """Payees ranked by labelled fraud received, with their total traffic.

    One aggregation per payee (partial aggregation absorbs a very busy
    merchant), then a top-k over payees with at least one fraud row.
    """
    fraud = F.col("isFraud") == 1
    agg = clean.groupBy("nameDest").agg(
        F.count_if(fraud).alias("fraud_rows"),
        exact_cents(F.when(fraud, F.col("amount"))).alias("fraud_amount"),
        F.count(F.lit(1)).alias("all_rows"))
    order = [F.col("fraud_rows").desc(), F.col("fraud_amount").desc(), F.col("nameDest").asc()]
    top = agg.where(F.col("fraud_rows") >= 1).orderBy(*order).limit(k)
    # At most k rows remain, so one window ranks them.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int")
    return top.select(rank.alias("payee_rank"), "nameDest", "fraud_rows", "fraud_amount", "all_rows")


def sender_velocity(clean: DataFrame, k: int = 50) -> DataFrame:
    """Senders ranked by their busiest hour: peak transactions in one step.

    Two aggregations (per sender and step, then per sender), each with a
    map-side step, so a very busy account is collapsed before each shuffle.
    Ties go by total transactions, then by account name.
    """
    per_hour = clean.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("volume"),
        large_sum(F.col("amount")).alias("large"),
        F.count_if(F.col("isFraud") == 1).alias("fraud"))
    per_sender = per_hour.groupBy("nameOrig").agg(
        F.max("n").alias("peak_hour_transactions"), F.sum("n").alias("transactions"),
        F.count(F.lit(1)).alias("active_steps"), (cents(F.sum("volume")) + F.sum("large")).alias("volume"),
        F.sum("fraud").alias("fraud_rows"))
    order = [F.col("peak_hour_transactions").desc(), F.col("transactions").desc(), F.col("nameOrig").asc()]
    top = per_sender.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int")
    return top.select(rank.alias("sender_rank"), "nameOrig", "peak_hour_transactions", "transactions",
                      "active_steps", "volume", F.col("fraud_rows").cast("long").alias("fraud_rows"))


def payee_fan_in(clean: DataFrame, k: int = 50) -> DataFrame:
    """Payees ranked by distinct senders, with traffic and labelled fraud.

    Exact distinct counts come from grouping by (payee, sender) first; a
    merchant paid by a large share of all senders is still spread over tasks
    by the sender key before the second aggregation.
    """
    pairs = clean.groupBy("nameDest", "nameOrig").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("isFraud") == 1).alias("fraud"))
    per_payee = pairs.groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("senders"), F.sum("n").alias("transactions"),
        F.sum("fraud").cast("long").alias("fraud_rows"),
        F.count_if(F.col("fraud") > 0).alias("fraud_senders"))
    order = [F.col("senders").desc(), F.col("transactions").desc(), F.col("nameDest").asc()]
    top = per_payee.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int")
    return top.select(rank.alias("payee_rank"), "nameDest", "senders", "transactions", "fraud_rows",
                      "fraud_senders", (F.col("fraud_rows") / F.col("transactions")).alias("fraud_share"))


def velocity_features(clean: DataFrame, steps: int = 24) -> DataFrame:
    """Per row, its sender's number and amount of transactions in the ``steps`` hours before.

    Transactions are first summed by sender and hour, so the window over a
    sender holds one row for each of its hours, however busy it is.  Rows of
    the same hour count as simultaneous.
    """
    per_hour = clean.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("volume"), large_sum(F.col("amount")).alias("large"))
    earlier = Window.partitionBy("nameOrig").orderBy("step").rangeBetween(-steps, -1)
    before = per_hour.select("nameOrig", "step", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("sender_count"),
                             (cents(F.sum("volume").over(earlier)) + F.coalesce(F.sum("large").over(earlier), F.lit(0.0)))
                             .alias("sender_amount"))
    return clean.select("line_no", "nameOrig", "step").join(before, ["nameOrig", "step"]).select(
        "line_no", "sender_count", "sender_amount")


def fraud_rings(clean: DataFrame) -> DataFrame:
    """Accounts joined by chains of fraudulent transactions, with their ring's size, rows and amount.

    A ring is named for its smallest account.  An account that only pays itself is
    a ring of its own.
    """
    fraud = clean.where(F.col("isFraud") == 1).select("nameOrig", "nameDest", "amount")
    roots = connected_components(fraud.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b")))
    accounts = fraud.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    members = accounts.join(roots, F.col("account") == F.col("node"), "left").select(
        "account", F.coalesce("root", "account").alias("ring_id"))
    # Rows and amounts are summed per sender first, so a busy one is a single row of the join.
    sent = fraud.groupBy(F.col("nameOrig").alias("account")).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum(F.col("amount")).alias("small"), large_sum(F.col("amount")).alias("large"))
    rings = members.join(sent, "account", "left").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_accounts"), F.sum("rows").alias("ring_rows"),
        (cents(F.sum("small")) + F.sum("large")).alias("ring_amount"))
    return members.join(rings, "ring_id").select("account", "ring_id", "ring_accounts", "ring_rows", "ring_amount")


def feature_drift(labelled: DataFrame, live: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per model feature, how far its distribution differs between two tables, from 0 to 1.

    For numbers it is the largest difference between the shares of rows at or
    below any value, for ``type`` half the sum of differences between the types'
    shares.  It is null if a table is empty.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("feature"), (feature_expr(n) + F.lit(0.0)).alias("value")) for n in NUMERIC_FEATURES]
        return rows.select(F.inline(F.array(*pairs))).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))

    sizes = [labelled.count(), live.count()]
    a, b = (F.lit(float(max(n, 1))) for n in sizes)
    counts = values(labelled, "a").unionByName(values(live, "b"), allowMissingColumns=True).groupBy("feature", "value").agg(
        F.coalesce(F.sum("a"), F.lit(0)).alias("a"), F.coalesce(F.sum("b"), F.lit(0)).alias("b"))
    running = totals_before(counts, ["feature"], ["value"], {"a": F.col("a"), "b": F.col("b")}, ranges)
    numbers = running.groupBy("feature").agg(
        F.max(F.abs((F.col("a_before") + F.col("a")) / a - (F.col("b_before") + F.col("b")) / b)).alias("distance"))
    types = labelled.select("type", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        live.select("type", F.lit(0).alias("a"), F.lit(1).alias("b"))).groupBy("type").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    types = types.agg((F.sum(F.abs(F.col("a") / a - F.col("b") / b)) / 2).alias("distance"))
    found = numbers.unionByName(types.select(F.lit("type").alias("feature"), "distance"))
    features = labelled.sparkSession.createDataFrame([(n,) for n in [*NUMERIC_FEATURES, "type"]], "feature string")
    return features.join(found, "feature", "left").select(
        "feature", *[F.lit(n).cast("long").alias(c) for n, c in zip(sizes, ["labelled_rows", "live_rows"])],
        F.when(F.lit(all(sizes)), F.col("distance")).alias("distance"))
