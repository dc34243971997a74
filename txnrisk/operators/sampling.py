"""Class rebalancing and the train/held-out split.

Both rules hash the row key with a fixed salt, so the result does not depend
on partitioning, row order or the number of executors, and a retried task
recomputes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.hashing import UNDERSAMPLE_SALT, is_training_row, salted_md5
from txnrisk.operators.cleaning import dedup_keep_first, drop_null_rows, majority_target
from txnrisk.session import reliable_checkpoint


class NotEnoughRowsError(ValueError):
    """Raised when there are fewer majority rows than the balance target."""


def balance_target(clean: DataFrame, label: str = "isFraud", majority_num: int = 60,
                   minority_den: int = 40) -> DataFrame:
    """Positives, available negatives and the negatives to keep for 60:40."""
    counts = clean.agg(F.count_if(F.col(label) == 1).alias("positives"),
                       F.count_if(F.col(label) == 0).alias("available"))
    target = majority_target("positives", majority_num, minority_den)
    return counts.select("positives", "available", target.alias("majority_target"),
                         (F.col("available") >= target).alias("enough"))


#: Hex digits of the hash by which rows are counted at each level (65,536 prefixes).
PREFIX_DIGITS = 4
#: Levels counted before the rows that share the whole prefix are ranked: one in 2^32.
LEVELS = 2


def smallest_by_hash(rows: DataFrame, hash_col: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest (hash, key), exactly, without a global sort.

    Hashes are uniform, so counting rows per hash prefix (an aggregation to at
    most 65,536 small rows) shows which prefixes lie wholly below the cut: those
    rows are kept as they are.  The prefix at the cut is counted by its next
    digits, and the few rows at the cut that still share a prefix are ranked.
    Each level is one scan; nothing large is shuffled or reaches the driver.
    """
    if n <= 0:
        return rows.limit(0)
    h = F.col(hash_col)
    below, at_cut = F.lit(False), F.lit(True)
    left = n
    for level in range(1, LEVELS + 1):
        part = F.substring(h, 1, level * PREFIX_DIGITS)
        counts = rows.where(at_cut).groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).orderBy("p").collect()
        cut = None
        for r in counts:
            if r["n"] >= left:
                cut = r["p"]
                break
            left -= r["n"]
        if cut is None:
            raise NotEnoughRowsError(f"{left} of {n} rows are missing")
        below, at_cut = part < F.lit(cut), part == F.lit(cut)
    order = Window.partitionBy(F.lit(0)).orderBy(h, F.col(key))
    ranked = rows.where(at_cut).withColumn("_rank", F.row_number().over(order))
    return rows.where(below).unionByName(ranked.where(F.col("_rank") <= left).drop("_rank"))


def undersample_majority(clean: DataFrame, key: str = "line_no", label: str = "isFraud",
                         majority_num: int = 60, minority_den: int = 40, salt: str = UNDERSAMPLE_SALT,
                         materialize: bool = True) -> DataFrame:
    """Keep every positive and exactly the target number of negatives.

    The kept negatives are those with the smallest md5 of salt + key, chosen
    by ``smallest_by_hash`` (hash-prefix counts, no global sort).  Raises
    ``NotEnoughRowsError`` when the negatives run short.  With
    ``materialize`` the cleaned rows, which every pass reads, are checkpointed
    once in the shared checkpoint folder (``spark.checkpoint.dir``).
    """
    if materialize:
        clean = reliable_checkpoint(clean)
    row = balance_target(clean, label, majority_num, minority_den).first()
    if not row["enough"]:
        raise NotEnoughRowsError(
            f"{row['available']} non-fraud rows left, {row['majority_target']} needed")
    target = int(row["majority_target"])
    positives = clean.where(F.col(label) == 1)
    negatives = clean.where(F.col(label) == 0).withColumn("_h", salted_md5(F.col(key), salt))
    kept = smallest_by_hash(negatives, "_h", key, target).drop("_h")
    return positives.unionByName(kept)


def chosen_rows(raw: DataFrame, chosen: DataFrame, key: str = "line_no", label: str = "isFraud",
                salt: str = UNDERSAMPLE_SALT) -> DataFrame:
    """The full rows of ``raw`` that ``undersample_majority`` chose (``chosen``: key and label).

    The chosen majority rows have the smallest hashes, so label and hash leave
    little more than the rows wanted before anything is shuffled.
    """
    last = chosen.where(F.col(label) == 0).agg(F.max(salted_md5(F.col(key), salt))).first()[0]
    maybe = raw.where((F.col(label) == 1) | (salted_md5(F.col(key), salt) <= F.lit(last or "")))
    # Copies of a chosen row can share its key.
    return dedup_keep_first(drop_null_rows(maybe.join(chosen.select(key, label), [key, label], "left_semi")
                                           .select(*raw.columns)))


def content_key(df: DataFrame) -> Column:
    """A hash of all of a row's values, for tables without a row key."""
    return F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}))


def with_row_keys(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Rows with a unique key that follows from their values alone.

    Equal rows are counted and numbered, so however often one repeats, nothing
    large meets in one task.
    """
    same = df.groupBy(content_key(df).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*df.columns)).alias("_row"))
    each = same.select("_hash", "_row", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_i"))
    return each.select("_row.*", F.concat_ws(":", "_hash", "_i").alias(name))


def with_roles(clean: DataFrame, key: str, label: str = "isFraud") -> DataFrame:
    """Add ``role``: 'train' or 'test' for the rows that ``undersample_majority`` chooses, else 'unused'."""
    chosen = undersample_majority(clean.select(key, label), key=key, label=label, materialize=False)
    last = chosen.where(F.col(label) == 0).agg(F.max(salted_md5(F.col(key), UNDERSAMPLE_SALT))).first()[0]
    used = (F.col(label) == 1) | ((F.col(label) == 0) & (salted_md5(F.col(key), UNDERSAMPLE_SALT) <= F.lit(last or "")))
    return clean.withColumn("role", F.when(used & is_training_row(F.col(key)), "train").when(used, "test").otherwise("unused"))


def with_split(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Add ``split``: 'train' for about 80% of keys by salted md5, else 'test'."""
    return df.withColumn("split", F.when(is_training_row(F.col(key)), F.lit("train")).otherwise(F.lit("test")))


def training_rows(df: DataFrame, key: str = "line_no") -> DataFrame:
    return df.where(is_training_row(F.col(key)))


def held_out_rows(df: DataFrame, key: str = "line_no") -> DataFrame:
    return df.where(~is_training_row(F.col(key)))
