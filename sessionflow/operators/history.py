"""What a user did before each of their sessions.

A crawler can own a large share of all events, so no task gathers a user's
events.  They are first reduced to one row per user and second.  Running
totals are then taken within a user's days, at most one row per second, and
over the days before, one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.activity import DAY, no_nan, purchase_value
from sessionflow.operators.events import valid_sessions
from sessionflow.operators.features import event_count
from sessionflow.schemas import CART, PURCHASE, SESSION_KEY, VIEW

TOTALS = ("earlier_sessions", "earlier_views", "earlier_carts", "earlier_purchases", "earlier_spend")


def user_history(events: DataFrame) -> DataFrame:
    """Per user and session: the user's sessions, events and spend strictly before the session's first event.

    Typed events without a user, a session or a valid time are left out;
    repeated events count each time.  A session that still runs counts with
    its earlier events.  Nothing at or after a session's start changes its row.
    """
    timed = valid_sessions(events).select(
        "user_id", SESSION_KEY, "event_type", "price", event_seconds("event_time").alias("_second")
    )
    timed = timed.where("user_id IS NOT NULL AND _second IS NOT NULL")
    starts = timed.groupBy("user_id", SESSION_KEY).agg(F.min("_second").alias("_second"))
    seconds = (
        timed.groupBy("user_id", "_second")
        .agg(
            event_count(VIEW).alias("earlier_views"),
            event_count(CART).alias("earlier_carts"),
            event_count(PURCHASE).alias("earlier_purchases"),
            purchase_value().alias("earlier_spend"),
        )
        .join(starts.groupBy("user_id", "_second").agg(F.count(F.lit(1)).alias("earlier_sessions")), ["user_id", "_second"], "left")
        .withColumn("_day", F.floor(F.col("_second") / DAY))
    )
    to_previous = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy("user_id", "_day").orderBy("_second").rowsBetween(*to_previous)
    over_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(*to_previous)
    days = seconds.groupBy("user_id", "_day").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("_second").alias("_last"))
    days = days.select(
        "user_id", "_day", *[F.sum(c).over(over_days).alias(f"_{c}") for c in TOTALS], F.max("_last").over(over_days).alias("_last")
    )
    running = seconds.select(
        "user_id",
        "_day",
        "_second",
        F.col("earlier_sessions").isNotNull().alias("_starts"),
        *[F.sum(c).over(in_day).alias(c) for c in TOTALS],
        F.max("_second").over(in_day).alias("_previous"),
    ).where("_starts")
    totals = running.join(days, ["user_id", "_day"]).select(
        "user_id",
        "_second",
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in TOTALS],
        (F.col("_second") - F.coalesce("_previous", "_last")).alias("seconds_since_last_event"),
    )
    return starts.join(totals, ["user_id", "_second"]).select(
        "user_id",
        SESSION_KEY,
        F.timestamp_seconds("_second").alias("session_start"),
        *TOTALS[:-1],
        no_nan(F.col("earlier_spend")).alias("earlier_spend"),
        "seconds_since_last_event",
    )
