"""What fraud frequency a score stands for, learned from labels that have arrived."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "min_score double, max_score double, transactions long, fraud_rows long"


def pool_violators(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks, given in score order, until their fraud shares rise strictly.

    Only the blocks that stay apart are held.  Shares are compared as whole numbers.
    """
    kept: list[list] = []
    for batch in batches:
        for low, high, n, fraud in batch.itertuples(index=False, name=None):
            block = [low, high, int(n), int(fraud)]
            while kept and kept[-1][3] * block[2] >= block[3] * kept[-1][2]:
                last = kept.pop()
                block = [last[0], block[1], last[2] + block[2], last[3] + block[3]]
            kept.append(block)
    yield pd.DataFrame(kept, columns=["min_score", "max_score", "transactions", "fraud_rows"])


def calibrate(scored: DataFrame, score: str = "fraud_probability", label: str = "label") -> DataFrame:
    """The non-decreasing function of ``score`` closest to ``label`` (0 or 1) in squares, as steps.

    Rows are counted per distinct score and dealt to ranges of scores; each range
    is pooled by itself.  What remains of a range are blocks with different, rising
    shares, far fewer than its rows, and one task pools them to the final steps.
    NaN scores are left out.  No rows give no steps.
    """
    rows = scored.where(F.col(score).isNotNull() & ~F.isnan(score))
    counts = rows.groupBy((F.col(score) + F.lit(0.0)).alias("min_score")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col(label) == 1).alias("fraud_rows"))
    counts = counts.select("min_score", F.col("min_score").alias("max_score"), "transactions", "fraud_rows")
    pooled = counts.repartitionByRange("min_score").sortWithinPartitions("min_score").mapInPandas(pool_violators, BLOCK)
    steps = pooled.repartition(1).sortWithinPartitions("min_score").mapInPandas(pool_violators, BLOCK)
    return steps.withColumn("calibrated_probability", F.col("fraud_rows") / F.col("transactions"))
