"""SQL fragments (DuckDB dialect) that state what the jobs compute.

The jobs themselves are DataFrame plans; these fragments restate the same
rules as plain SQL over the input tables, registered as views under their
table names, so that the jobs can be checked against an independent engine.
"""

from __future__ import annotations

# Typed event lines: the rules of `normalize_events`.
TYPED_EVENT_ROWS = r"""
typed AS (
  SELECT
    nullif(event_time, '') AS event_time,
    nullif(event_type, '') AS event_type,
    CASE WHEN regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(product_id, E' \t\n\r\f\v') AS BIGINT) END AS product_id,
    nullif(category_id, '') AS category_id,
    CASE WHEN regexp_full_match(user_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(user_id, E' \t\n\r\f\v') AS BIGINT) END AS user_id,
    nullif(user_session, '') AS user_session,
    CASE WHEN price IS NULL OR price = '' THEN 0.0
         WHEN regexp_full_match(price, '(?i)\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)\s*')
         THEN TRY_CAST(trim(price, E' \t\n\r\f\v') AS DOUBLE) END AS price
  FROM event_rows
)"""

# Valid time zone names, for reading event times in their own zone.
ZONES = """
zones AS (SELECT name AS zone FROM pg_timezone_names())"""


def timed(source: str, name: str = "timed") -> str:
    """CTE adding `secs` (epoch seconds of a valid event time, else NULL) to `source`."""
    return f"""
{name} AS (
  SELECT s.*,
         CAST(epoch(timezone(z.zone, try_strptime(substr(s.event_time, 1, 19), '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS secs
  FROM {source} s
  LEFT JOIN zones z
    ON regexp_full_match(s.event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [^ ]+')
   AND z.zone = substr(s.event_time, 21)
)"""


def _text_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j ->> '$.{name}' "
        f"WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(j, '$.{name}') AS VARCHAR) END AS {name}"
    )


def _integer_field(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.{name}' AS BIGINT) END AS {name}"


# Raw events decoded from the topic: one row per message, seven NULLs when
# the body is not a JSON object.  Keeps partition, offset and timestamp.
DECODED_MESSAGES = f"""
bodies AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
  FROM event_messages
),
objects AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM bodies
),
decoded AS (
  SELECT "partition", "offset", "timestamp",
    {_text_field('event_time')},
    {_text_field('event_type')},
    {_integer_field('product_id')},
    {_text_field('category_id')},
    {_integer_field('user_id')},
    {_text_field('user_session')},
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.price' AS DOUBLE) END AS price
  FROM objects
)"""


def session_features_sql(source: str) -> str:
    """SELECT of the session features over a CTE `source` of typed events with `secs`."""
    return f"""
SELECT user_session,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       CASE WHEN isnan(sum(price)) THEN 0.0 ELSE coalesce(sum(price), 0.0) END AS total_session_value,
       coalesce(max(secs) - min(secs), 0) AS session_duration_seconds,
       CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS label
FROM {source}
WHERE user_session IS NOT NULL AND user_session <> ''
GROUP BY user_session"""


# 0..99 bucket of the key-hash split with seed 42.
SPLIT_BUCKET = "(CAST(('0x' || substr(md5('42:' || user_session), 1, 8)) AS BIGINT) % 100)"
