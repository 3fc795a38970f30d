"""Feature jobs: the session feature table and its parts, and its rebuild and refresh."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.codec import decode_payload
from sessionflow.operators import features as feat
from sessionflow.operators.events import normalize_events, valid_sessions
from sessionflow.operators.quality import show_preview
from sessionflow.operators.sessions import gap_sessions as gap_sessions_of
from sessionflow.plans.inputs import EVENT_MESSAGES, EVENT_ROWS, table
from sessionflow.plans.sql_common import DECODED_MESSAGES, TYPED_EVENT_ROWS, ZONES, session_features_sql, timed
from sessionflow.schemas import SESSION_KEY
from sessionflow.session import fresh_dir, input_bytes
from sessionflow.sources.files import (
    DEFAULT_FORMAT,
    append_table,
    delete_path,
    list_names,
    move_files,
    path_exists,
    read_event_csv,
    read_table,
    replace_table,
)
from sessionflow.sources.versions import create_once


def typed_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All event lines of a data folder, typed."""
    return normalize_events(table(spark, data_dir, EVENT_ROWS))


def keyed_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event lines that carry a session key.

    The key test runs on the stored text, before typing, so that Parquet
    skips the rejected rows at the scan; typing only turns an empty key into
    NULL, so the result is the same as filtering the typed rows.
    """
    return normalize_events(valid_sessions(table(spark, data_dir, EVENT_ROWS)))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per session key of the event lines."""
    return feat.session_features(keyed_event_rows(spark, data_dir))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and cart additions per session key of the event lines."""
    return feat.session_event_counts(keyed_event_rows(spark, data_dir))


def session_total_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price per session key, over events of every type."""
    return feat.session_total_value(keyed_event_rows(spark, data_dir))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest minus earliest valid event time per session key, in seconds."""
    return feat.session_duration_seconds(keyed_event_rows(spark, data_dir))


def session_purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for a session key with a purchase event, else 0."""
    return feat.session_purchase_label(keyed_event_rows(spark, data_dir))


def pre_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features over the events before each session's first purchase."""
    return feat.pre_purchase_features(keyed_event_rows(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user split at 30-minute gaps, with their metrics."""
    return gap_sessions_of(typed_event_rows(spark, data_dir))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw events of a data folder's topic, read as a batch: one row per message."""
    return decode_payload(table(spark, data_dir, EVENT_MESSAGES))


def build_features_table(
    spark: SparkSession, events: DataFrame, features_path: str, fmt: str = DEFAULT_FORMAT, preview_rows: int = 5
) -> DataFrame:
    """Rebuild the feature table from raw events, replace it, and show a preview.

    The whole table is replaced in one step, so sessions no longer in the
    events vanish and readers never find it missing or half written.
    The written table is read back for the preview and returned.
    """
    replace_table(feat.session_features(events), features_path, fmt)
    written = read_table(spark, features_path, fmt)
    if preview_rows:
        show_preview(written, preview_rows)
    return written


def build_session_features(spark: SparkSession, data_dir: str, features_path: str | None = None) -> DataFrame:
    """The feature job: raw events (the decoded topic) to a replaced feature table."""
    path = features_path or fresh_dir(spark, data_dir, "features_prepared")
    return build_features_table(spark, decoded_messages(spark, data_dir), path)


def backfill_features_from_csv(
    spark: SparkSession, csv_paths: str | Sequence[str], features_path: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Rebuild the feature table straight from event CSV files, read by header name."""
    events = normalize_events(valid_sessions(read_event_csv(spark, csv_paths)))
    return build_features_table(spark, events, features_path, fmt, preview_rows=0)


def load_csv_events(
    spark: SparkSession, csv_paths: str | Sequence[str], events_path: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Append typed event lines of CSV files to the raw events table, returning the appended rows.

    Loading the same files twice appends them twice: the raw table is a log.
    """
    batch = normalize_events(read_event_csv(spark, csv_paths))
    append_table(batch, events_path, fmt)
    return batch


BUCKET = "_bucket"
# State buckets are chosen when the state is first built: one per this many
# bytes of raw events, at most MAX_STATE_BUCKETS.
BYTES_PER_BUCKET = 1 << 30
MAX_STATE_BUCKETS = 4096


def choose_buckets(spark: SparkSession, events_path: str) -> int:
    """Bucket count for a new feature state, from the size of the raw events table."""
    size = input_bytes(spark, events_path)
    return max(1, min(MAX_STATE_BUCKETS, -(-size // BYTES_PER_BUCKET)))


def _bucketed(partials: DataFrame, buckets: int) -> DataFrame:
    number = F.pmod(F.xxhash64(SESSION_KEY), F.lit(int(buckets))).cast("int")
    return partials.withColumn("buckets", F.lit(int(buckets))).withColumn(BUCKET, number)


def _write_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets that `df` holds and leave the others; writing the same again changes nothing."""
    df.write.mode("overwrite").partitionBy(BUCKET).option("partitionOverwriteMode", "dynamic").parquet(path)


def state_path_of(features_path: str) -> str:
    """Where the mergeable per-session state of a refreshed feature table lives."""
    return f"{features_path.rstrip('/')}__state"


def refreshes_path_of(features_path: str) -> str:
    """Where a refreshed feature table keeps the ledger of its arrivals."""
    return f"{features_path.rstrip('/')}__refreshes"


#: Steps of a refresh that write, in order.  From `decide` on, a refresh that broke off is finished by the next.
REFRESH_STEPS = ("stage events", "stage state", "decide", "append events", "write state", "write features", "finish")


def refresh_features(
    spark: SparkSession,
    events_path: str,
    features_path: str,
    arrival: DataFrame,
    arrival_id: str | None = None,
    buckets: int | None = None,
    on_step: Callable[[str], None] = lambda step: None,
) -> DataFrame:
    """Merge a new arrival of raw events into the feature table; safe to repeat after a failure.

    The arrival is appended to the raw events table.  Beside the feature
    table lies its mergeable per-session state, both stored in `buckets`
    folders by a hash of the session key.  The arrival is reduced to its own
    per-session state and merged into the buckets it touches (a full outer
    join on the key); only those buckets of the state and feature tables are
    rewritten, and the result equals a full rebuild.  The bucket count is
    fixed when the state is first built: `buckets`, or one per gigabyte of
    raw events.  A first refresh builds the state from the whole raw events
    table and the arrival.

    A ledger beside the table makes each arrival count once.  The new events
    and the merged buckets are staged there first.  A refresh that breaks off
    before both are complete has changed nothing; one that breaks off later is
    finished from the staged files by the next call, whose steps can all be
    repeated.  A call with the `arrival_id` of a finished refresh adds
    nothing; without an id, every call counts as a new arrival.  `on_step` is
    called with the name of each step that is done (see `REFRESH_STEPS`).
    One refresh of a table may run at a time.  All tables are Parquet.
    """
    ledger = refreshes_path_of(features_path)
    for entry in _open_refreshes(spark, ledger):
        _finish_refresh(spark, entry, events_path, features_path, on_step)
    name = hashlib.sha256((arrival_id or uuid.uuid4().hex).encode()).hexdigest()[:32]
    if not path_exists(spark, f"{ledger}/finished/{name}"):
        entry = f"{ledger}/staged/{name}-{uuid.uuid4().hex[:8]}"
        arrival.write.parquet(f"{entry}/events")
        on_step("stage events")
        _stage_state(spark, entry, events_path, state_path_of(features_path), buckets)
        on_step("stage state")
        create_once(spark, f"{ledger}/decided/{entry.rsplit('/', 1)[1]}")
        on_step("decide")
        _finish_refresh(spark, entry, events_path, features_path, on_step)
        delete_path(spark, entry)
    return read_table(spark, features_path).drop(BUCKET)


def _open_refreshes(spark: SparkSession, ledger: str) -> list[str]:
    """Staged refreshes that were decided but not finished: one at most, as each call ends them first."""
    finished = set(list_names(spark, f"{ledger}/finished"))
    decided = list_names(spark, f"{ledger}/decided")
    return [f"{ledger}/staged/{entry}" for entry in decided if entry.split("-")[0] not in finished]


def _stage_state(spark: SparkSession, entry: str, events_path: str, state_path: str, buckets: int | None) -> None:
    """Stage the state of the buckets that the staged events touch, as it will be with them."""
    arrival = spark.read.parquet(f"{entry}/events")
    if path_exists(spark, state_path):
        # The bucket count goes with every row, so the state needs no file beside it.
        state = spark.read.parquet(state_path)
        known = state.select("buckets").first()
        count = known["buckets"] if known else buckets or 1
        incoming = _bucketed(feat.session_partials(arrival), count)
        # At most one value per bucket: the folders this arrival touches, found without grouping its sessions.
        keys = feat.valid_sessions(arrival).select(SESSION_KEY)
        touched = [r[0] for r in _bucketed(keys, count).select(BUCKET).distinct().collect()]
        current = state.where(F.col(BUCKET).isin(touched))
    else:
        if path_exists(spark, events_path):
            buckets = buckets or choose_buckets(spark, events_path)
            arrival = read_table(spark, events_path).unionByName(arrival)
        incoming = _bucketed(feat.session_partials(arrival), buckets or choose_buckets(spark, f"{entry}/events"))
        current = incoming.limit(0)
    merged = feat.merge_partials(current, incoming, keep=("buckets", BUCKET))
    merged.write.partitionBy(BUCKET).parquet(f"{entry}/state")


def _finish_refresh(
    spark: SparkSession, entry: str, events_path: str, features_path: str, on_step: Callable[[str], None]
) -> None:
    """Bring a decided refresh into the tables; each step may have been done before, wholly or in part."""
    ledger, name = refreshes_path_of(features_path), entry.rsplit("/", 1)[1]
    move_files(spark, f"{entry}/events", events_path, prefix=f"{name}-")
    on_step("append events")
    if any(n.startswith(f"{BUCKET}=") for n in list_names(spark, f"{entry}/state")):
        state = spark.read.parquet(f"{entry}/state")
        _write_buckets(state, state_path_of(features_path))
        on_step("write state")
        _write_buckets(feat.features_from_partials(state, (BUCKET,)), features_path)
        on_step("write features")
    create_once(spark, f"{ledger}/finished/{name.split('-')[0]}")
    on_step("finish")


# What the jobs above compute, restated in SQL over the input tables.

TIMED_ROWS = f"WITH {TYPED_EVENT_ROWS},\n{ZONES},\n{timed('typed')}"

SESSION_FEATURES_SQL = TIMED_ROWS + session_features_sql("timed")

_FEATURES_CTE = f"{TIMED_ROWS},\nf AS ({session_features_sql('timed')})\n"

SESSION_EVENT_COUNTS_SQL = _FEATURES_CTE + "SELECT user_session, view_count, cart_count FROM f"

SESSION_TOTAL_VALUE_SQL = _FEATURES_CTE + "SELECT user_session, total_session_value FROM f"

SESSION_DURATION_SQL = _FEATURES_CTE + "SELECT user_session, session_duration_seconds FROM f"

SESSION_PURCHASE_LABEL_SQL = _FEATURES_CTE + "SELECT user_session, label FROM f"

PRE_PURCHASE_FEATURES_SQL = f"""{TIMED_ROWS},
v AS (SELECT * FROM timed WHERE user_session IS NOT NULL AND user_session <> ''),
s AS (
  SELECT user_session,
         min(secs) FILTER (WHERE event_type = 'purchase' AND secs IS NOT NULL) AS first_buy,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS session_label
  FROM v GROUP BY user_session),
k AS (
  SELECT v.*, s.session_label FROM v JOIN s USING (user_session)
  WHERE v.secs IS NOT NULL AND (s.first_buy IS NULL OR v.secs < s.first_buy))
SELECT user_session,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       CASE WHEN isnan(sum(price)) THEN 0.0 ELSE coalesce(sum(price), 0.0) END AS total_session_value,
       coalesce(max(secs) - min(secs), 0) AS session_duration_seconds,
       CAST(max(session_label) AS INTEGER) AS label
FROM k GROUP BY user_session"""


def gap_sessions_sql(source: str) -> str:
    """Gap sessions over a CTE `source` of typed events with `secs`."""
    return f"""
t AS (SELECT user_id, event_type, price, secs FROM {source} WHERE user_id IS NOT NULL AND secs IS NOT NULL),
g AS (
  SELECT *, CASE WHEN secs - lag(secs) OVER (PARTITION BY user_id ORDER BY secs) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM t),
n AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY secs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g)
SELECT user_id,
       make_timestamp(min(secs) * 1000000) AS session_start,
       make_timestamp(max(secs) * 1000000) AS session_end,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       CASE WHEN isnan(sum(price)) THEN 0.0 ELSE coalesce(sum(price), 0.0) END AS total_value,
       CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS label
FROM n GROUP BY user_id, sid"""


GAP_SESSIONS_SQL = f"{TIMED_ROWS},{gap_sessions_sql('timed')}"

TIMED_MESSAGES = f"WITH {DECODED_MESSAGES},\n{ZONES},\n{timed('decoded')}"

BUILD_SESSION_FEATURES_SQL = TIMED_MESSAGES + session_features_sql("timed")

GAP_SESSIONS_OF_MESSAGES_SQL = f"{TIMED_MESSAGES},{gap_sessions_sql('timed')}"
