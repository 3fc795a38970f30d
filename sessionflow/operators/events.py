"""Event-level operators: typing, session filtering and line quality.

They map rows to rows (or filter them) and never shuffle, so they compose
with any source, batch or streaming, and Catalyst prunes whatever columns a
later step does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.parsing import (
    empty_to_null,
    is_malformed_decimal,
    is_malformed_integer,
    is_malformed_time,
    parse_integer,
    parse_price,
)
from sessionflow.schemas import EVENT_FIELDS, EVENT_SCHEMA, INTEGER_FIELDS, SESSION_KEY, TEXT_FIELDS


def _field_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def select_event_fields(lines: DataFrame) -> DataFrame:
    """The seven event fields of lines read as text, picked by name.

    Extra columns are dropped; a missing field becomes a NULL column.
    """
    return lines.select(*[_field_or_null(lines, f).cast("string").alias(f) for f in EVENT_FIELDS])


def malformed_fields(lines: DataFrame) -> Column:
    """Names of the number fields that cannot be parsed, joined by ',' (NULL if none)."""
    flags = [
        F.when(is_malformed_integer(_field_or_null(lines, "product_id")), F.lit("product_id")),
        F.when(is_malformed_integer(_field_or_null(lines, "user_id")), F.lit("user_id")),
        F.when(is_malformed_decimal(_field_or_null(lines, "price")), F.lit("price")),
    ]
    joined = F.concat_ws(",", *flags)
    return F.when(joined != "", joined)


def normalize_events(lines: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from lines read as text, after any kept columns.

    Text fields keep their value, with empty text as NULL; ids become BIGINT
    when they are base-10 integers, else NULL; price becomes DOUBLE, with an
    empty or missing price as 0.0 and a malformed one as NULL.  With
    ``strict=True`` the first malformed number fails the job instead, as the
    original line-by-line loader did.
    """
    if strict:
        bad = malformed_fields(lines)
        failure = F.raise_error(F.concat(F.lit("malformed event fields: "), bad)).cast("boolean")
        lines = lines.where(F.when(bad.isNotNull(), failure).otherwise(F.lit(True)))
    typed = {}
    for f in TEXT_FIELDS:
        typed[f] = empty_to_null(_field_or_null(lines, f).cast("string"))
    for f in INTEGER_FIELDS:
        typed[f] = parse_integer(_field_or_null(lines, f).cast("string"))
    typed["price"] = parse_price(_field_or_null(lines, "price").cast("string"))
    return lines.select(*keep, *[typed[f].cast(EVENT_SCHEMA[f].dataType).alias(f) for f in EVENT_FIELDS])


def quarantine_malformed(lines: DataFrame) -> DataFrame:
    """Lines whose number fields cannot be parsed, with the names of the bad fields."""
    return lines.withColumn("bad_fields", malformed_fields(lines)).where(F.col("bad_fields").isNotNull())


def valid_sessions(events: DataFrame, key: str = SESSION_KEY) -> DataFrame:
    """Rows that carry a session key: NULL and empty keys go, nothing is trimmed."""
    k = F.col(key)
    return events.where(k.isNotNull() & (k != ""))


def flatten_payload(decoded: DataFrame, column: str = "payload") -> DataFrame:
    """The fields of a decoded struct column as top-level columns, metadata dropped."""
    return decoded.select(f"{column}.*")


# Rules each event field's text must follow; fields without a rule never fail.
_FIELD_RULES = {
    "event_time": is_malformed_time,
    "product_id": is_malformed_integer,
    "user_id": is_malformed_integer,
    "price": is_malformed_decimal,
}


def field_quality(lines: DataFrame) -> DataFrame:
    """Per event field: how many lines hold NULL, empty text or malformed text.

    One pass over the lines computes all counts; the result has one row per
    field of the event schema.
    """
    aggs = []
    for f in EVENT_FIELDS:
        c = _field_or_null(lines, f).cast("string")
        rule = _FIELD_RULES.get(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__null"),
            F.count_if(c == "").alias(f"{f}__empty"),
            (F.count_if(rule(c)) if rule else F.lit(0).cast("bigint")).alias(f"{f}__malformed"),
        ]
    wide = lines.agg(*aggs)
    rows = ", ".join(f"'{f}', `{f}__null`, `{f}__empty`, `{f}__malformed`" for f in EVENT_FIELDS)
    return wide.select(
        F.expr(f"stack({len(EVENT_FIELDS)}, {rows}) as (field, null_rows, empty_rows, malformed_rows)")
    )
