"""Inactivity-gap sessions per user, as an alternative to the supplied key.

A session is a maximal run of a user's events in which each event comes at
most `gap_seconds` after the previous one (an event exactly one gap later
still joins).

Skew: one crawler user can own a large share of all events, so no step may
gather a user's events in one task.  The batch plan is exact and splits every
user's timeline:

1. Events are reduced to one partial row per (user, event second), in a
   shuffle keyed on both.
2. Each user's timeline is cut into fixed chunks (one day by default).  Inside
   a (user, chunk) group, at most one row per second, an event starts a
   session when the gap to the previous event exceeds the limit.  For the
   first event of a chunk, the previous event is the last one of the user's
   previous chunk, taken from a per-(user, chunk) table with one row per
   chunk.
3. Each event's session start is the latest start at or before it in its
   chunk or, failing that, the latest start of the user's earlier chunks,
   carried over the same small per-chunk table.
4. Metrics are aggregated per (user, session start), partially on the map
   side, so a session spanning weeks is never gathered in one task.

The streaming plan uses Spark's `session_window` with a watermark instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.parsing import event_instant
from sessionflow.schemas import CART, PURCHASE, VIEW

GAP_SECONDS = 1800


def timed_user_events(events: DataFrame) -> DataFrame:
    """Typed events with a user and a valid time, the time as a timestamp `_ts`."""
    return events.select(
        "user_id", "event_type", "price", event_instant("event_time").alias("_ts")
    ).where(F.col("user_id").isNotNull() & F.col("_ts").isNotNull())


def per_second_partials(timed: DataFrame) -> DataFrame:
    """One row per (user, event second) with mergeable partial metrics."""
    et = F.col("event_type")
    return timed.groupBy("user_id", "_ts").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(et == F.lit(VIEW)).alias("_views"),
        F.count_if(et == F.lit(CART)).alias("_carts"),
        F.sum("price").alias("_value"),
        F.max(F.when(et == F.lit(PURCHASE), F.lit(1)).otherwise(F.lit(0))).alias("_label"),
    )


CHUNK_SECONDS = 86400


def merge_partials_into_sessions(
    partials: DataFrame, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Gap sessions from per-second partial rows, split by user and time chunk."""
    gap = F.lit(int(gap_seconds))
    rows = partials.withColumn("_sec", F.unix_seconds("_ts")).withColumn(
        "_chunk", F.floor(F.col("_sec") / F.lit(int(chunk_seconds)))
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    # One row per (user, chunk): bounded by the user's time span over the chunk width.
    chunks = rows.groupBy("user_id", "_chunk").agg(F.max("_sec").alias("_last")).select(
        "user_id", "_chunk", F.lag("_last").over(by_chunk).alias("_prev_last")
    )
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy("_sec")
    prev = F.lag("_sec").over(in_chunk)
    starts = rows.join(chunks, ["user_id", "_chunk"]).withColumn(
        "_start",
        F.when(
            prev.isNull(),
            F.col("_prev_last").isNull() | (F.col("_sec") - F.col("_prev_last") > gap),
        ).otherwise(F.col("_sec") - prev > gap),
    )
    local = starts.withColumn(
        "_local_start",
        F.max(F.when(F.col("_start"), F.col("_sec"))).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    carried = (
        local.groupBy("user_id", "_chunk")
        .agg(F.max(F.when(F.col("_start"), F.col("_sec"))).alias("_chunk_start"))
        .select(
            "user_id",
            "_chunk",
            F.last("_chunk_start", ignorenulls=True)
            .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
    )
    labelled = local.join(carried, ["user_id", "_chunk"]).withColumn(
        "_session", F.coalesce("_local_start", "_carried")
    )
    agg = labelled.groupBy("user_id", "_session").agg(
        F.min("_ts").alias("session_start"),
        F.max("_ts").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_views").alias("view_count"),
        F.sum("_carts").alias("cart_count"),
        F.sum("_value").alias("total_value"),
        F.max("_label").alias("label"),
    )
    return finish_gap_sessions(agg)


def finish_gap_sessions(agg: DataFrame) -> DataFrame:
    """Output columns of gap sessions, with a NaN or missing total as 0."""
    return agg.select(
        "user_id",
        "session_start",
        "session_end",
        F.col("events").cast("bigint").alias("events"),
        F.col("view_count").cast("bigint").alias("view_count"),
        F.col("cart_count").cast("bigint").alias("cart_count"),
        F.coalesce(F.nanvl("total_value", F.lit(None).cast("double")), F.lit(0.0)).alias("total_value"),
        F.col("label").cast("int").alias("label"),
    )


def gap_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Sessions per user split by inactivity gaps, with their metrics.

    Uses typed events with a user id and a valid time; the session key text
    is ignored.  Repeated events count each time.  The chunk width only
    changes how the work is split, never the result.
    """
    return merge_partials_into_sessions(per_second_partials(timed_user_events(events)), gap_seconds, chunk_seconds)
