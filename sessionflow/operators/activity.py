"""What shoppers do per category, and how their sessions look while they last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.events import valid_sessions
from sessionflow.operators.features import event_count, purchase_label, session_value
from sessionflow.schemas import CART, PURCHASE, SESSION_KEY, VIEW

DAY = 86_400


def no_nan(total: Column) -> Column:
    """A sum with 0 in place of NULL and NaN."""
    return F.coalesce(F.nanvl(total, F.lit(None).cast("double")), F.lit(0.0))


def purchase_value() -> Column:
    """Sum of the prices of purchase events."""
    return F.sum(F.when(F.col("event_type") == PURCHASE, F.col("price")))


def category_funnel(events: DataFrame) -> DataFrame:
    """Per category: sessions that view, add to cart and buy, and the revenue.

    Each stage counts its own sessions, so a session may buy without a cart
    event.  Events without a category form one row of their own.  Sessions are
    first reduced to one row per category, so no category or session gathers
    its events in one task.
    """
    has = lambda kind: F.max((F.coalesce("event_type", F.lit("")) == kind).cast("int"))
    per_session = (
        valid_sessions(events)
        .groupBy("category_id", SESSION_KEY)
        .agg(has(VIEW).alias("views"), has(CART).alias("carts"), has(PURCHASE).alias("buys"), purchase_value().alias("value"))
    )
    return per_session.groupBy("category_id").agg(
        F.sum("views").alias("view_sessions"),
        F.sum("carts").alias("cart_sessions"),
        F.sum("buys").alias("purchase_sessions"),
        no_nan(F.sum("value")).alias("revenue"),
    )


def live_training_examples(events: DataFrame) -> DataFrame:
    """Each session's running features at every instant before its first purchase.

    A model that scores sessions in progress sees them at such moments, so it
    should learn from them.  The label says whether the session ever buys.

    Events are reduced to one row per session and second.  Running totals are
    taken within a session's day and start from the totals of its earlier
    days, so the longest session is ordered day by day, not in one task.
    """
    valid = valid_sessions(events).select(SESSION_KEY, "event_type", "price", event_seconds("event_time").alias("at"))
    instants = (
        valid.groupBy(SESSION_KEY, F.floor(F.col("at") / DAY).alias("day"), "at")
        .agg(
            event_count(VIEW).alias("views"),
            event_count(CART).alias("carts"),
            session_value().alias("value"),
            purchase_label().alias("bought"),
        )
    )
    session = Window.partitionBy("session")
    earlier = session.orderBy("in_day").rowsBetween(Window.unboundedPreceding, -1)
    # one row per session and day; events without a valid time are a day of their own and only count for the label
    before = lambda c: F.coalesce(F.sum(F.when(F.col("in_day").isNotNull(), F.col(c))).over(earlier), F.lit(0))
    days = (
        instants.groupBy(F.col(SESSION_KEY).alias("session"), F.col("day").alias("in_day"))
        .agg(
            F.sum("views").alias("day_views"),
            F.sum("carts").alias("day_carts"),
            F.sum("value").alias("day_value"),
            F.min("at").alias("day_first"),
            F.min(F.when(F.col("bought") == 1, F.col("at"))).alias("day_purchase"),
            F.max("bought").alias("day_bought"),
        )
        .select(
            "session",
            "in_day",
            before("day_views").alias("views_before"),
            before("day_carts").alias("carts_before"),
            before("day_value").alias("value_before"),
            F.min("day_first").over(session).alias("first"),
            F.min("day_purchase").over(session).alias("purchase"),
            F.max("day_bought").over(session).alias("label"),
        )
    )
    upto = Window.partitionBy(SESSION_KEY, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = instants.join(days, (F.col(SESSION_KEY) == F.col("session")) & (F.col("day") == F.col("in_day")))
    return joined.where(F.col("purchase").isNull() | (F.col("at") < F.col("purchase"))).select(
        SESSION_KEY,
        F.timestamp_seconds("at").alias("as_of"),
        (F.col("views_before") + F.sum("views").over(upto)).alias("view_count"),
        (F.col("carts_before") + F.sum("carts").over(upto)).alias("cart_count"),
        no_nan(F.col("value_before") + F.coalesce(F.sum("value").over(upto), F.lit(0.0))).alias("total_session_value"),
        (F.col("at") - F.col("first")).alias("session_duration_seconds"),
        "label",
    )
