"""Finding the narrowest type that fits the cells of a text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: Types from narrow to wide; each holds all values of those before it.
TYPES = ["int", "bigint", "double", "string"]


def cell_type(cell: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type of a cell's text; null for a null cell."""
    whole = cell.rlike(WHOLE)
    return (F.when(cell.isNull(), F.lit(None)).when(whole & cell.try_cast("int").isNotNull(), 0)
            .when(whole & cell.try_cast("bigint").isNotNull(), 1).when(cell.rlike(DECIMAL), 2).otherwise(3))


def type_name(place: Column) -> Column:
    """Name of a place in ``TYPES``; text if there was nothing to go by."""
    return F.coalesce(F.get(F.array(*map(F.lit, TYPES)), place), F.lit("string"))


def inferred_schema(text: DataFrame) -> T.StructType:
    """The narrowest type of each column of a table of texts, found in one pass."""
    if not text.columns:
        return T.StructType()
    found = text.agg(*[type_name(F.max(cell_type(F.col(f"`{c}`")))).alias(str(i)) for i, c in enumerate(text.columns)]).first()
    return T.StructType([T.StructField(c, T._parse_datatype_string(found[i])) for i, c in enumerate(text.columns)])
