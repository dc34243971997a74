"""Transaction messages: decoding topic records and encoding rows as messages.

Decoding stays inside the JVM.  The payload is parsed once by ``from_json``
into a struct of ``variant`` fields, which keeps each field's JSON kind
(integer, decimal, double, string, null), so the checks below are plain
column expressions:

=================  ==========================================================
``empty``          value is null or has zero bytes
``bad_encoding``   value is not valid UTF-8
``bad_json``       not exactly one JSON object (bare NaN/Infinity allowed)
``missing_field``  a required field is absent or JSON null (names are exact)
``bad_type``       step/timestamp not an in-range JSON integer; a money field
                   not a JSON number; transaction_id not a string
``not_finite``     a money field is NaN or infinite
=================  ==========================================================

The first failing check is the record's ``reject_reason``.  ``type`` is
optional: it is kept when it is a JSON string and is null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import with_computed
from txnrisk.schemas import MESSAGE_COLUMNS, MONEY_COLUMNS

REJECT_REASONS = ["empty", "bad_encoding", "bad_json", "missing_field", "bad_type", "not_finite"]

REQUIRED_FIELDS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                   "timestamp", "transaction_id"]

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = ", ".join(f"`{c}` variant" for c in MESSAGE_COLUMNS) + f", `{_CORRUPT}` string"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _is_integer(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS)


def _is_number(kind: Column) -> Column:
    return _is_integer(kind) | kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE")


def _may_hold_negative_zero(text: Column) -> Column:
    """Whether a payload has a '-0' number after a colon (cheap substring tests)."""
    return (F.instr(text, ": -0") > 0) | (F.instr(text, ":-0") > 0)


def _money_value(field: Column, kind: Column, text: Column, negative_zero: Column, name: str) -> Column:
    """A money field as a double.

    Decimal-looking numbers are kept as exact decimals by the parser, which
    loses the sign of a negative zero; for a zero in a payload that may hold
    one, the field's own number text is read back so that -0.0 stays -0.0.
    """
    value = F.try_variant_get(field, "$", "double")
    zero_decimal = negative_zero & kind.startswith("DECIMAL") & (value == F.lit(0.0))
    raw = F.get_json_object(text, f"$.{name}").try_cast("double")
    return F.when(zero_decimal, F.coalesce(raw, value)).otherwise(value)


def parse_payload(value: Column) -> Column:
    """The payload as text parsed into a struct of variants, or null if it isn't exactly one JSON object.

    The parser stops at the end of an object and overlooks what follows.  So the
    payload is parsed as the first of two array elements, and the second must come
    back as written.  It holds the payload's hash, so no payload can close the array
    with a second element of its own.
    """
    mark = F.xxhash64(value)
    both = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit(',{"step":'), mark.cast("string"), F.lit("}]")),
                       f"array<struct<{_PARSE_SCHEMA.replace('` ', '`: ')}>>", _PARSE_OPTIONS)
    # The lambda's argument is the parsed array, which is thereby parsed once.
    return F.get(F.transform(F.array(both), lambda found: F.when(
        (F.size(found) == 2) & (F.try_variant_get(F.get(found, F.lit(1))["step"], "$", "bigint") == mark),
        F.get(found, F.lit(0)))), F.lit(0))


def text_field(value: Column, name: str) -> Column:
    """A further field of a valid message, if it is a JSON string; else null."""
    parsed = F.from_json(value.cast("string"), f"struct<`{name}`: variant>", {"allowNonNumericNumbers": "true"})
    field = F.transform(F.array(parsed[name]), lambda found: F.when(
        F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string")))
    return F.get(field, F.lit(0))


def field_kinds(parsed: str = "_msg") -> dict[str, Column]:
    return {c: F.schema_of_variant(F.col(f"{parsed}.{c}")) for c in MESSAGE_COLUMNS}


def decode_messages(records: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                    on_invalid: str = "reject") -> DataFrame:
    """Decode each record into the nine typed message fields or a reject reason.

    ``keep`` lists record columns carried through (default: ``record_id`` if
    present).  Rejected records have null fields; with ``on_invalid="error"`` the
    first of them stops the job instead, which names the record and the reason.
    """
    if on_invalid not in ("reject", "error"):
        raise ValueError(f"on_invalid is 'reject' or 'error', not {on_invalid!r}")
    if keep is None:
        keep = [c for c in ("record_id",) if c in records.columns]
    staged = records.select(*keep, F.col(value_col).alias("_value"))
    text = F.col("_value").cast("string")
    staged = with_computed(staged, "_parsed", F.struct(
        F.when(F.is_valid_utf8(text), parse_payload(F.col("_value"))).alias("msg"),
        _may_hold_negative_zero(text).alias("negative_zero")))
    staged = staged.select(*keep, "_value", F.col("_parsed.msg").alias("_msg"),
                           F.col("_parsed.negative_zero").alias("_negative_zero"))
    kinds = field_kinds()

    empty = F.col("_value").isNull() | (F.length(F.col("_value")) == 0)
    bad_encoding = ~F.is_valid_utf8(F.col("_value").cast("string"))
    bad_json = F.col("_msg").isNull() | F.col(f"_msg.{_CORRUPT}").isNotNull()
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(f"_msg.{c}").isNull() | F.is_variant_null(F.col(f"_msg.{c}"))
    step_int = _is_integer(kinds["step"]) & F.try_variant_get(F.col("_msg.step"), "$", "int").isNotNull()
    bad_type = ~step_int | ~_is_integer(kinds["timestamp"]) | (kinds["transaction_id"] != F.lit("STRING"))
    for c in MONEY_COLUMNS:
        bad_type = bad_type | ~_is_number(kinds[c])
    money = {c: _money_value(F.col(f"_msg.{c}"), kinds[c], F.col("_value").cast("string"),
                             F.col("_negative_zero"), c)
             for c in MONEY_COLUMNS}
    not_finite = F.lit(False)
    for c in MONEY_COLUMNS:
        not_finite = not_finite | F.isnan(money[c]) | (F.abs(money[c]) == F.lit(float("inf")))

    reason = (F.when(empty, F.lit("empty"))
              .when(bad_encoding, F.lit("bad_encoding"))
              .when(bad_json, F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad_type, F.lit("bad_type"))
              .when(not_finite, F.lit("not_finite")))
    if on_invalid == "error":
        named = F.concat_ws(" ", F.lit("invalid message"), *[F.col(c).cast("string") for c in keep if c == "record_id"], reason)
        reason = F.when(reason.isNotNull(), F.raise_error(named)).otherwise(F.lit(None).cast("string"))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    fields = {
        "step": F.when(ok, F.try_variant_get(F.col("_msg.step"), "$", "int")),
        "type": F.when(ok & (kinds["type"] == F.lit("STRING")), F.try_variant_get(F.col("_msg.type"), "$", "string")),
        **{c: F.when(ok, money[c]) for c in MONEY_COLUMNS},
        "timestamp": F.when(ok, F.try_variant_get(F.col("_msg.timestamp"), "$", "bigint")),
        "transaction_id": F.when(ok, F.try_variant_get(F.col("_msg.transaction_id"), "$", "string")),
    }
    return staged.select(*keep, *[fields[c].alias(c) for c in MESSAGE_COLUMNS], "reject_reason")


def valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull())


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull())


def reject_reason_counts(decoded: DataFrame) -> DataFrame:
    """Records per reject reason (reasons that occur only)."""
    return (rejected_messages(decoded).groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("records")))


FIELD_KIND_RULES = {
    "step": "integer", "timestamp": "integer", "type": "string", "transaction_id": "string",
    **{c: "number" for c in MONEY_COLUMNS},
}


def message_field_profile(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Per field: absent, JSON null, wrong JSON kind and not finite, over decodable records.

    A record is decodable when its value is UTF-8 text of one JSON object.
    All nine fields appear, with zeros.
    """
    value = F.col(value_col)
    staged = with_computed(records.select(value.alias("_value")), "_msg",
                           F.when(F.is_valid_utf8(F.col("_value").cast("string")), parse_payload(F.col("_value"))))
    decodable = staged.where(F.col("_msg").isNotNull() & F.col(f"_msg.{_CORRUPT}").isNull())
    kinds = field_kinds()
    aggs = []
    for c in MESSAGE_COLUMNS:
        f = F.col(f"_msg.{c}")
        kind = kinds[c]
        rule = FIELD_KIND_RULES[c]
        right = (_is_integer(kind) if rule == "integer" else _is_number(kind) if rule == "number"
                 else kind == F.lit("STRING"))
        present = f.isNotNull() & ~F.is_variant_null(f)
        aggs += [F.count_if(f.isNull()).alias(f"{c}__absent"),
                 F.count_if(f.isNotNull() & F.is_variant_null(f)).alias(f"{c}__json_null"),
                 F.count_if(present & ~right).alias(f"{c}__wrong_type")]
        if rule == "number":
            d = F.try_variant_get(f, "$", "double")
            aggs.append(F.count_if(present & (kind == F.lit("DOUBLE")) & (F.isnan(d) | (F.abs(d) == F.lit(float("inf")))))
                        .alias(f"{c}__not_finite"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__not_finite"))
    wide = decodable.agg(*aggs)
    body = ", ".join(f"'{c}', `{c}__absent`, `{c}__json_null`, `{c}__wrong_type`, `{c}__not_finite`"
                     for c in MESSAGE_COLUMNS)
    return wide.select(F.expr(
        f"stack({len(MESSAGE_COLUMNS)}, {body}) as (field, absent, json_null, wrong_type, not_finite)"))


def encode_messages(rows: DataFrame, fields: list[str], sent_at: Column | None = None,
                    id_col: Column | None = None) -> DataFrame:
    """Encode rows as unlabelled JSON messages with a send time and a fresh ID.

    ``fields`` are written under their own names (null as JSON null, NaN as
    the bare token NaN), followed by ``timestamp`` (whole epoch seconds,
    default the job clock) and ``transaction_id`` (default a random UUID v4).
    """
    stamp = sent_at if sent_at is not None else F.unix_timestamp()
    ident = id_col if id_col is not None else F.expr("uuid()")
    with_meta = rows.withColumn("timestamp", stamp.cast("long")).withColumn("transaction_id", ident)
    payload = F.to_json(F.struct(*fields, "timestamp", "transaction_id"), {"ignoreNullFields": "false"})
    numeric = [f.name for f in rows.schema.fields if f.name in fields and f.dataType.typeName() in ("double", "float")]
    if numeric:
        # JSON has no NaN; messages carry it (and infinities) as bare tokens, not quoted text.
        names = "|".join(numeric)
        payload = F.regexp_replace(payload, f'([{{,]"(?:{names})"):"(NaN|Infinity|-Infinity)"', "$1:$2")
    return with_meta.withColumn("value", payload)
