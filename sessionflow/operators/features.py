"""Session features: one row per session key, built in one aggregation.

All aggregates are decomposable (counts, sums, min, max), so Spark computes
them partially on the map side before the single shuffle on the session key.
A session key that holds a large share of all events is therefore reduced to
one partial row per map task before it is shuffled, and never gathers its
events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.events import valid_sessions
from sessionflow.schemas import CART, FEATURE_SCHEMA, PURCHASE, SESSION_KEY, VIEW


def event_count(kind: str) -> Column:
    """Events whose type is exactly `kind`; case and spaces matter."""
    return F.count_if(F.col("event_type") == F.lit(kind))


def session_value() -> Column:
    """Sum of the prices of all events, of every type; NULL prices are skipped."""
    return F.sum("price")


def session_duration(seconds: Column | None = None) -> Column:
    """Latest minus earliest valid event time, in seconds."""
    s = event_seconds("event_time") if seconds is None else seconds
    return F.max(s) - F.min(s)


def purchase_label() -> Column:
    """1 when some event is exactly a purchase, else 0."""
    return F.max(F.when(F.col("event_type") == F.lit(PURCHASE), F.lit(1)).otherwise(F.lit(0)))


def fill_missing(features: DataFrame) -> DataFrame:
    """Replace NULL and NaN in the numeric feature columns with 0.

    A session with no valid time has no duration, and one NaN price makes the
    whole sum NaN; both become 0, as the feature table has no missing values.
    """
    out = []
    for field in FEATURE_SCHEMA.fields:
        name = field.name
        if name not in features.columns:
            continue
        c = F.col(name)
        if name == SESSION_KEY:
            out.append(c)
        elif name == "total_session_value":
            out.append(F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0)).alias(name))
        else:
            out.append(F.coalesce(c, F.lit(0)).cast(field.dataType).alias(name))
    extra = [F.col(c) for c in features.columns if c not in FEATURE_SCHEMA.fieldNames()]
    return features.select(*out, *extra)


def _feature_aggregates(seconds: Column) -> list[Column]:
    return [
        event_count(VIEW).alias("view_count"),
        event_count(CART).alias("cart_count"),
        session_value().alias("total_session_value"),
        session_duration(seconds).alias("session_duration_seconds"),
        purchase_label().alias("label"),
    ]


def session_features(events: DataFrame) -> DataFrame:
    """The feature table of typed events: views, carts, value, duration and label.

    Rows without a session key are dropped first; the rest are grouped by
    the exact key text.  The result does not depend on row order,
    partitioning or the session time zone.
    """
    valid = valid_sessions(events).select(
        SESSION_KEY, "event_type", "price", event_seconds("event_time").alias("_seconds")
    )
    agg = valid.groupBy(SESSION_KEY).agg(*_feature_aggregates(F.col("_seconds")))
    return fill_missing(agg)


# Mergeable per-session state: the features before the fill, with the
# earliest and latest valid time kept apart so that durations can be merged.
PARTIAL_COLUMNS = ("view_count", "cart_count", "price_sum", "first_seconds", "last_seconds", "label")


def session_partials(events: DataFrame) -> DataFrame:
    """Per-session state from which the features follow, and which merges.

    The price sum keeps NULL (no price) and NaN (some price was NaN) as they
    are, so that merging two states gives the state of all their events.
    """
    valid = valid_sessions(events).select(
        SESSION_KEY, "event_type", "price", event_seconds("event_time").alias("_seconds")
    )
    return valid.groupBy(SESSION_KEY).agg(
        event_count(VIEW).alias("view_count"),
        event_count(CART).alias("cart_count"),
        session_value().alias("price_sum"),
        F.min("_seconds").alias("first_seconds"),
        F.max("_seconds").alias("last_seconds"),
        purchase_label().alias("label"),
    )


def merge_partials(current: DataFrame, arrival: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The state of each session over the events of both inputs (a full outer join on the key).

    Both inputs have at most one row per session, so no key is ever heavy.
    """
    a, b = current.alias("a"), arrival.alias("b")

    def both(c: str) -> tuple[Column, Column]:
        return F.col(f"a.{c}"), F.col(f"b.{c}")

    (av, bv), (ac, bc), (ap, bp) = both("view_count"), both("cart_count"), both("price_sum")
    (af, bf), (al, bl), (ab, bb) = both("first_seconds"), both("last_seconds"), both("label")
    return a.join(b, F.col(f"a.{SESSION_KEY}") == F.col(f"b.{SESSION_KEY}"), "full_outer").select(
        F.coalesce(F.col(f"a.{SESSION_KEY}"), F.col(f"b.{SESSION_KEY}")).alias(SESSION_KEY),
        (F.coalesce(av, F.lit(0)) + F.coalesce(bv, F.lit(0))).alias("view_count"),
        (F.coalesce(ac, F.lit(0)) + F.coalesce(bc, F.lit(0))).alias("cart_count"),
        F.coalesce(ap + bp, ap, bp).alias("price_sum"),
        F.least(af, bf).alias("first_seconds"),
        F.greatest(al, bl).alias("last_seconds"),
        F.greatest(ab, bb).alias("label"),
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keep],
    )


def merge_partial_log(log: DataFrame) -> DataFrame:
    """The state of each session over all rows of a log that holds any number of them per session."""
    return log.groupBy(SESSION_KEY).agg(
        *[F.sum(c).alias(c) for c in ("view_count", "cart_count", "price_sum")],
        F.min("first_seconds").alias("first_seconds"),
        F.max("last_seconds").alias("last_seconds"),
        F.max("label").alias("label"),
    )


def features_from_partials(partials: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of per-session state, filled as the feature table requires."""
    return fill_missing(
        partials.select(
            SESSION_KEY,
            "view_count",
            "cart_count",
            F.col("price_sum").alias("total_session_value"),
            (F.col("last_seconds") - F.col("first_seconds")).alias("session_duration_seconds"),
            "label",
            *keep,
        )
    )


def session_event_counts(events: DataFrame) -> DataFrame:
    """View and cart counts per session key."""
    return valid_sessions(events).groupBy(SESSION_KEY).agg(
        event_count(VIEW).alias("view_count"), event_count(CART).alias("cart_count")
    )


def session_total_value(events: DataFrame) -> DataFrame:
    """Total price per session key, 0 when there is none or a price is NaN."""
    agg = valid_sessions(events).groupBy(SESSION_KEY).agg(session_value().alias("total_session_value"))
    return fill_missing(agg)


def session_duration_seconds(events: DataFrame) -> DataFrame:
    """Session length in seconds per session key, 0 with fewer than two valid times."""
    agg = valid_sessions(events).groupBy(SESSION_KEY).agg(
        session_duration().alias("session_duration_seconds")
    )
    return fill_missing(agg)


def session_purchase_label(events: DataFrame) -> DataFrame:
    """Purchase label per session key."""
    return valid_sessions(events).groupBy(SESSION_KEY).agg(purchase_label().alias("label"))


def pre_purchase_features(events: DataFrame) -> DataFrame:
    """Session features over the events before each session's first purchase.

    The label still says whether the session holds a purchase, but no feature
    sees the purchase itself or anything after it, so a model trained on this
    table cannot read the label off its inputs.

    Plan: timed events are first reduced to one partial row per (session,
    second), so a session holding a large share of all events is spread over
    all tasks and then shrinks to at most one row per second of its span.  A
    per-session aggregate finds the first timed purchase and the label; it is
    joined to the partial rows on the session key, and the kept rows are
    aggregated on the same key, reusing the join's partitioning.
    """
    valid = valid_sessions(events).select(
        SESSION_KEY, "event_type", "price", event_seconds("event_time").alias("_seconds")
    )
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    per_session = valid.groupBy(SESSION_KEY).agg(
        F.min(F.when(is_purchase, F.col("_seconds"))).alias("_first_purchase"),
        purchase_label().alias("_label"),
    )
    per_second = (
        valid.where(F.col("_seconds").isNotNull())
        .groupBy(SESSION_KEY, "_seconds")
        .agg(
            event_count(VIEW).alias("_views"),
            event_count(CART).alias("_carts"),
            session_value().alias("_value"),
        )
    )
    kept = per_second.join(per_session, SESSION_KEY).where(
        F.col("_first_purchase").isNull() | (F.col("_seconds") < F.col("_first_purchase"))
    )
    agg = kept.groupBy(SESSION_KEY).agg(
        F.sum("_views").alias("view_count"),
        F.sum("_carts").alias("cart_count"),
        F.sum("_value").alias("total_session_value"),
        session_duration(F.col("_seconds")).alias("session_duration_seconds"),
        F.max("_label").alias("label"),
    )
    return fill_missing(agg)


def touched_sessions(arrival: DataFrame) -> DataFrame:
    """Distinct session keys present in a new arrival of events."""
    return valid_sessions(arrival).select(SESSION_KEY).distinct()


def merge_features(current: DataFrame, events: DataFrame, arrival: DataFrame) -> DataFrame:
    """The feature table after a new arrival of events.

    `events` must already hold the arrival.  Sessions the arrival touches are
    rebuilt over all their events; other rows of `current` stay; new sessions
    are added.  The result equals a full rebuild from `events`.
    """
    touched = touched_sessions(arrival)
    rebuilt = session_features(events.join(touched, SESSION_KEY, "left_semi"))
    kept = current.join(touched, SESSION_KEY, "left_anti")
    return kept.select(*FEATURE_SCHEMA.fieldNames()).unionByName(rebuilt.select(*FEATURE_SCHEMA.fieldNames()))
