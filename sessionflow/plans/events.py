"""Event-level jobs over a data folder: typing, checks and the JSON codec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.codec import decode_payload, encode_events, undecodable
from sessionflow.functions.parsing import event_seconds
from sessionflow.operators import events as ev
from sessionflow.plans.inputs import EVENT_MESSAGES, EVENT_ROWS, table
from sessionflow.plans.sql_common import DECODED_MESSAGES, TYPED_EVENT_ROWS, ZONES, timed
from sessionflow.schemas import EVENT_FIELDS


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the event lines: integer ids, double price, empty price as 0.0."""
    return ev.normalize_events(table(spark, data_dir, EVENT_ROWS))


def filter_valid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines that carry a session key, all columns unchanged."""
    return ev.valid_sessions(table(spark, data_dir, EVENT_ROWS))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event time text with its epoch seconds (NULL when not a valid time)."""
    times = table(spark, data_dir, EVENT_ROWS).select("event_time").where(F.col("event_time").isNotNull()).distinct()
    return times.select("event_time", event_seconds("event_time").alias("event_seconds"))


def event_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty and malformed counts per event field, in one pass over the lines."""
    return ev.field_quality(table(spark, data_dir, EVENT_ROWS))


def quarantine_malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines with unparsable number fields and the names of those fields."""
    return ev.quarantine_malformed(table(spark, data_dir, EVENT_ROWS))


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message body per typed event line."""
    return encode_events(ev.normalize_events(table(spark, data_dir, EVENT_ROWS)))


def decode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event fields of every message, with its partition and offset."""
    return decode_payload(table(spark, data_dir, EVENT_MESSAGES), keep=("partition", "offset"))


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's bodies parsed into one struct column, then expanded into the event fields."""
    messages = table(spark, data_dir, EVENT_MESSAGES)
    payload = decode_payload(messages).select(F.struct(*EVENT_FIELDS).alias("payload"))
    return ev.flatten_payload(payload, "payload")


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose body is not a JSON object, with the reason."""
    return undecodable(table(spark, data_dir, EVENT_MESSAGES), keep=("partition", "offset"))


# What the jobs above compute, restated in SQL over the input tables.

NORMALIZE_EVENTS_SQL = f"WITH {TYPED_EVENT_ROWS}\nSELECT * FROM typed"

FILTER_VALID_SESSIONS_SQL = "SELECT * FROM event_rows WHERE user_session IS NOT NULL AND user_session <> ''"

PARSE_EVENT_TIME_SQL = f"""WITH {ZONES},
t AS (SELECT DISTINCT event_time FROM event_rows WHERE event_time IS NOT NULL),
{timed('t')}
SELECT event_time, secs AS event_seconds FROM timed"""

_INT_RULE = r"regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim({c}, E' \t\n\r\f\v') AS BIGINT) IS NOT NULL"
_DEC_RULE = r"regexp_full_match({c}, '(?i)\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)\s*')"


def _quality_row(field: str, rule: str | None) -> str:
    bad = f"count(*) FILTER (WHERE {field} <> '' AND NOT ({rule.format(c=field)}))" if rule else "CAST(0 AS BIGINT)"
    return (
        f"SELECT '{field}' AS field, count(*) FILTER (WHERE {field} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {field} = '') AS empty_rows, {bad} AS malformed_rows FROM event_rows"
    )


EVENT_FIELD_QUALITY_SQL = f"""WITH {ZONES},
{timed('event_rows', 'timed_rows')}
SELECT 'event_time' AS field, count(*) FILTER (WHERE event_time IS NULL) AS null_rows,
       count(*) FILTER (WHERE event_time = '') AS empty_rows,
       count(*) FILTER (WHERE event_time <> '' AND secs IS NULL) AS malformed_rows
FROM timed_rows
UNION ALL {_quality_row('event_type', None)}
UNION ALL {_quality_row('product_id', _INT_RULE)}
UNION ALL {_quality_row('category_id', None)}
UNION ALL {_quality_row('user_id', _INT_RULE)}
UNION ALL {_quality_row('user_session', None)}
UNION ALL {_quality_row('price', _DEC_RULE)}"""

QUARANTINE_MALFORMED_EVENTS_SQL = f"""WITH flagged AS (
  SELECT *,
    concat_ws(',',
      CASE WHEN product_id <> '' AND NOT ({_INT_RULE.format(c='product_id')}) THEN 'product_id' END,
      CASE WHEN user_id <> '' AND NOT ({_INT_RULE.format(c='user_id')}) THEN 'user_id' END,
      CASE WHEN price <> '' AND NOT ({_DEC_RULE.format(c='price')}) THEN 'price' END) AS bad_fields
  FROM event_rows)
SELECT * FROM flagged WHERE bad_fields <> ''"""

DECODE_EVENTS_JSON_SQL = f"""WITH {DECODED_MESSAGES}
SELECT "partition", "offset", event_time, event_type, product_id, category_id, user_id, user_session, price
FROM decoded"""

UNDECODABLE_MESSAGES_SQL = """WITH bodies AS (
  SELECT "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
  FROM event_messages)
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' ELSE 'malformed' END AS reason
FROM bodies
WHERE value IS NULL OR octet_length(value) = 0 OR txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'"""

FLATTEN_PAYLOAD_SQL = f"""WITH {DECODED_MESSAGES}
SELECT event_time, event_type, product_id, category_id, user_id, user_session, price FROM decoded"""
