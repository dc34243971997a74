"""Parsing raw CSV uploads stored one physical line per row.

Uploads come from many providers and disagree on details: byte-order marks,
carriage returns, column order, extra or missing columns, quoting and null
spellings.  Each line is parsed against its own file's header, by column
name, with a declared target schema (no type inference).  Lines that cannot
be typed are kept with a reason so they can be quarantined and reported.

Rules:

* the header is a file's line with the smallest ``line_no``, less a leading
  byte-order mark; every line loses one trailing carriage return;
* empty lines and repeats of the header are skipped;
* fields split on commas outside double quotes; a field that begins with a quote
  loses it and the closing one, ``""`` between them stands for one quote, and text
  after the closing quote stays; an unclosed quote reaches to the end of the line;
* cells equal to one of ``NULL_TOKENS`` are null;
* ``field_count`` rejects a line whose field count differs from its
  header's; ``bad_value`` rejects a line with a non-null cell that does not
  fit its column's type (whole numbers for integer columns, decimal or
  exponent notation for money columns).

The only shuffle is the one that pairs every line with its file's header,
a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.columns import with_computed
from txnrisk.schemas import RAW_SCHEMA
from txnrisk.sources.type_inference import DECIMAL, WHOLE, cell_type, type_name

#: Cell texts read as missing values.
NULL_TOKENS = ["", "NA", "NULL", "nan", "NaN", "null", "N/A", "None"]

#: Target columns of a typed upload row (the labelled table without line_no).
TARGET_FIELDS = RAW_SCHEMA.fields[1:]

BOM = "﻿"
# Possessive quantifiers: no backtracking stack, however long a quoted cell is.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
#: What stands between a field's quotes, and after them.
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)(?:"(.*))?\z'

REJECT_REASONS = ["field_count", "bad_value"]


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BOM}", "")


def split_fields(text: Column) -> Column:
    """Raw fields of one CSV line (quotes still on), honouring quoted commas."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)


def _unquoted(cell: Column) -> Column:
    inner = F.replace(F.regexp_extract(cell, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), F.concat(inner, F.regexp_extract(cell, _QUOTED, 2))).otherwise(cell)


def unquote(cell: Column) -> Column:
    value = _unquoted(cell)
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def _typed(cell: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, bad) for one cell text."""
    if isinstance(dtype, T.IntegerType):
        value = F.when(cell.rlike(WHOLE), cell.try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(cell.rlike(DECIMAL), cell.try_cast("double"))
    else:
        return cell, F.lit(False)
    return value, cell.isNotNull() & value.isNull()


def _file_headers(text: DataFrame) -> DataFrame:
    """Each file's header line and its number."""
    return (text.groupBy("file_name")
            .agg(F.min_by("_text", "line_no").alias("_header"), F.min("line_no").alias("_header_no"))
            .select("file_name", "_header_no", _strip_bom(F.col("_header")).alias("_header")))


def _line_text(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "file_name", "line_no", _strip_cr(F.col("line")).alias("_text"))


def split_upload_lines(lines: DataFrame) -> DataFrame:
    """Each data line with its cells (``_cells``) and those of its file's header (``_names``)."""
    text = _line_text(lines)
    paired = text.join(_file_headers(text), "file_name")
    data = paired.where((F.col("line_no") != F.col("_header_no"))
                        & (F.col("_text") != F.lit(""))
                        & (_strip_bom(F.col("_text")) != F.col("_header")))
    data = with_computed(data.select("line_id", "file_name", "line_no", "_header", "_text"), "_split", F.struct(
        F.transform(split_fields(F.col("_header")), unquote).alias("names"),
        F.transform(split_fields(F.col("_text")), unquote).alias("cells")))
    return data.select("line_id", "file_name", "line_no", "_text", F.col("_split.names").alias("_names"),
                       F.col("_split.cells").alias("_cells"))


def upload_column_types(lines: DataFrame) -> DataFrame:
    """The narrowest type of every column of each file, with its cells and those that are no numbers.

    Lines whose field count differs from their header's are left out.  A column
    without cells is text.
    """
    columns = _file_headers(_line_text(lines)).select(
        "file_name", F.posexplode(F.transform(split_fields(F.col("_header")), _unquoted)).alias("pos", "column_name"))
    cells = split_upload_lines(lines).where(F.size("_cells") == F.size("_names")).select("file_name", F.posexplode("_cells").alias("pos", "cell"))
    types = cells.select("file_name", "pos", cell_type(F.col("cell")).alias("type"))
    found = types.groupBy("file_name", "pos").agg(F.max("type").alias("type"), F.count("type").alias("cells"),
                                                  F.count_if(F.col("type") == 3).alias("text_cells"))
    return columns.join(found, ["file_name", "pos"], "left").select(
        "file_name", (F.col("pos") + 1).alias("column_position"), "column_name", type_name(F.col("type")).alias("inferred_type"),
        F.coalesce("cells", F.lit(0)).alias("cells"), F.coalesce("text_cells", F.lit(0)).alias("text_cells"))


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """One row per data line: typed columns, or nulls and a reject reason.

    Input columns: ``line_id``, ``file_name``, ``line_no``, ``line``.  Output:
    ``line_id``, ``file_name``, ``line_no``, the eleven transaction columns,
    ``reject_reason`` and, for rejected lines, the ``line`` itself.
    """
    data = split_upload_lines(lines)

    # Stage the cell texts, then type them, so each step stays small enough
    # for whole-stage code generation.
    cells = data.select(
        "line_id", "file_name", "line_no", "_text",
        (F.size("_cells") != F.size("_names")).alias("_bad_count"),
        *[F.when(F.array_position(F.col("_names"), F.lit(f.name)) > 0,
                 F.try_element_at(F.col("_cells"), F.array_position(F.col("_names"), F.lit(f.name)).cast("int")))
          .alias(f"_c_{f.name}") for f in TARGET_FIELDS])
    values, bad = {}, F.lit(False)
    for field in TARGET_FIELDS:
        value, is_bad = _typed(F.col(f"_c_{field.name}"), field.dataType)
        values[field.name] = value
        bad = bad | is_bad
    typed = cells.select("line_id", "file_name", "line_no", "_text", "_bad_count", F.struct(*[
        values[f.name].cast(f.dataType).alias(f.name) for f in TARGET_FIELDS]).alias("_v"), bad.alias("_bad_value"))
    reason = (F.when(F.col("_bad_count"), F.lit("field_count"))
              .when(F.col("_bad_value"), F.lit("bad_value")))
    parsed = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parsed.select("line_id", "file_name", "line_no",
                         *[F.when(ok, F.col(f"_v.{f.name}")).alias(f.name) for f in TARGET_FIELDS],
                         "reject_reason", F.when(~ok, F.col("_text")).alias("line"))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with their first and last line numbers."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("file_name", "reject_reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("line_no").cast("int").alias("first_line_no"),
                 F.max("line_no").cast("int").alias("last_line_no")))
