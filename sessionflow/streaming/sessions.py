"""Inactivity-gap sessions from the event stream, emitted once closed.

The stream's event-time watermark trails the latest event time by
`watermark`; a session is emitted, once and in append mode, when its end
(last event plus the gap) falls behind the watermark.  Events later than
the watermark would be dropped by Spark, so the delay must cover the
stream's lateness.  Open sessions live in the checkpoint's state store,
so a restart resumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.operators.sessions import GAP_SECONDS, finish_gap_sessions, timed_user_events
from sessionflow.schemas import CART, PURCHASE, VIEW
from sessionflow.sources.files import DEFAULT_FORMAT
from sessionflow.streaming.ingest import start_append

WATERMARK = "3 days"


def gap_session_stream(events: DataFrame, gap_seconds: int = GAP_SECONDS, watermark: str = WATERMARK) -> DataFrame:
    """Closed gap sessions of a stream of typed events."""
    timed = timed_user_events(events).withWatermark("_ts", watermark)
    et = F.col("event_type")
    agg = timed.groupBy("user_id", F.session_window("_ts", f"{int(gap_seconds)} seconds").alias("_session")).agg(
        F.min("_ts").alias("session_start"),
        F.max("_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == F.lit(VIEW)).alias("view_count"),
        F.count_if(et == F.lit(CART)).alias("cart_count"),
        F.sum("price").alias("total_value"),
        F.max(F.when(et == F.lit(PURCHASE), F.lit(1)).otherwise(F.lit(0))).alias("label"),
    )
    return finish_gap_sessions(agg)


def start_gap_sessions(
    events: DataFrame,
    path: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    watermark: str = WATERMARK,
    fmt: str = DEFAULT_FORMAT,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each gap session to the table at `path` once it closes."""
    return start_append(gap_session_stream(events, gap_seconds, watermark), path, checkpoint, fmt, trigger)
