"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The optimizer pushes filters below projections by copying the projected
    expression into the filter condition.  For an expensive value read by many
    conditions (a parsed payload, split CSV cells) that repeats the work for
    every reference.  Producing the value through a one-element generator
    keeps later filters above it, so it is computed once.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
