"""JSON message bodies for events.

`encode_events` is the producer side: one UTF-8 JSON object per event, null
fields kept.  `decode_payload` is the consumer side: it parses a body once
against the event schema.  A field of the wrong JSON type becomes NULL while
the other fields survive (a number sent for a text field gives its digits); a body that is NULL, empty, not UTF-8, not JSON or
not a JSON object becomes an all-NULL event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.schemas import EVENT_FIELDS, EVENT_SCHEMA, TEXT_FIELDS

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_NOT_A_NUMBER = "NaN|INF|Infinity"
# A body is parsed as the first of two elements of an array; the second marks the end.
_END = "_end"
_WITH_END = T.ArrayType(T.StructType([*EVENT_SCHEMA.fields, T.StructField(_END, T.IntegerType())]))

# Reasons a message body cannot be decoded.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"


def encode_events(events: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One binary JSON body per event, with the seven event fields as keys, after any kept columns.

    NULL is written as JSON null, ids as integers, price as a number (NaN and
    Infinity as the strings Spark's JSON reader turns back into doubles).
    """
    body = F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(*keep, body.cast("binary").alias(column))


def _text(value: Column) -> Column:
    return value.cast("string")


def parse_payload(value: Column) -> Column:
    """The body and an end mark as an array of structs; a field of the wrong type is NULL.

    Spark reads one JSON value and ignores what follows it.  Between brackets
    and before the mark, text after the object, or a second object, shows.
    """
    text = F.concat(F.lit("["), _text(value), F.lit(f',{{"{_END}":1}}]'))
    return F.from_json(text, _WITH_END, _PARSE_OPTIONS)


def payload_status(value: Column, parsed: Column) -> Column:
    """NULL when the body is one complete JSON object, else the reason it is not.

    A bare NaN or Infinity is no JSON, but the parse that reads the strings
    "NaN" and "Infinity" as prices takes it.  Bodies with such a word must
    also have keys for Spark's strict key reader.
    """
    text = _text(value)
    is_object = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
    is_object &= ~text.rlike(_NOT_A_NUMBER) | F.json_object_keys(text).isNotNull()
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(F.length(value) == 0, F.lit(REASON_EMPTY))
        .when(~F.is_valid_utf8(_text(value)), F.lit(REASON_MALFORMED))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(REASON_MALFORMED))
    )


def _token_is_not_text(text: Column, field: str) -> Column:
    """True when the field's JSON value is a boolean, object or array."""
    as_bool = F.from_json(text, T.StructType([T.StructField(field, T.BooleanType())]))[field]
    as_map = F.from_json(text, T.StructType([T.StructField(field, T.MapType(T.StringType(), T.StringType()))]))[field]
    as_list = F.from_json(text, T.StructType([T.StructField(field, T.ArrayType(T.StringType()))]))[field]
    return as_bool.isNotNull() | as_map.isNotNull() | as_list.isNotNull()


def _text_field(text: Column, parsed: Column, field: str) -> Column:
    """A text field: JSON strings as they are, numbers as their digits, other types NULL.

    Spark's reader gives the JSON text of any value for a text field.  Only a
    value that reads like a boolean, object or array is parsed again to tell
    whether the sender wrote it as a string; other values need no second parse.
    """
    raw = parsed[field]
    looks_typed = raw.isin("true", "false") | raw.startswith("{") | raw.startswith("[")
    return F.when(~looks_typed, raw).when(~_token_is_not_text(text, field), raw)


def decode_payload(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven typed event fields of each message, after any kept columns.

    One output row per input row; undecodable bodies give seven NULLs.
    """
    value = F.col(column)
    parsed = parse_payload(value)
    staged = df.select(*keep, value.alias("_value"), parsed.alias("_payload"))
    # Decided in a step of its own: within the event it would be worked out again for every field.
    staged = staged.withColumn("_ok", payload_status(F.col("_value"), F.col("_payload")).isNull())
    text = _text(F.col("_value"))
    body = F.get("_payload", F.lit(0))
    fields = {f: _text_field(text, body, f) if f in TEXT_FIELDS else body[f] for f in EVENT_FIELDS}
    event = F.struct(*[F.when(F.col("_ok"), fields[f]).alias(f) for f in EVENT_FIELDS])
    # The fields leave through a one-row generator: Spark does not push a
    # filter on generated columns below the generator, so a later filter on,
    # say, the session key cannot copy the JSON parse into itself and parse
    # each body again.
    return staged.select(*keep, F.inline(F.array(event)))


def undecodable(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages whose body is not a JSON object, with the reason."""
    value = F.col(column)
    reason = payload_status(value, parse_payload(value))
    return df.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())
