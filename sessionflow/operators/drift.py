"""How far scoring requests have moved from the table a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.metrics import ordered_counts
from sessionflow.schemas import FEATURE_COLUMNS


def _values(df: DataFrame, features: Sequence[str], *keep: Column) -> DataFrame:
    """One row per input row and feature: the kept columns, feature and value (NULL in place of NaN)."""
    known = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    pairs = [F.struct(F.lit(c).alias("feature"), known(c).alias("value")) for c in features]
    return df.select(*keep, F.inline(F.array(*pairs)))


def drift_report(requests: DataFrame, table: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per UTC day of received_at and feature: requests, missing values and distance.

    The distance is the largest difference between the shares of request and
    table values up to any number (the Kolmogorov-Smirnov statistic).  Both
    sides are reduced to counts per value and ordered in ranges, so neither a
    busy day nor the table is ordered in one task.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    asked = _values(requests, features, day.alias("request_date"))
    learned = _values(table, features)
    totals = asked.groupBy("request_date", "feature").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("value").isNull()).alias("missing")
    )
    sizes = learned.groupBy(F.col("feature").alias("of_feature")).agg(F.count("value").alias("size"))

    by_day = F.concat_ws("/", "request_date", "feature").alias("name")
    day_counts = asked.where("value is not null").groupBy(by_day, F.col("value").alias("score"))
    day_counts = ordered_counts(day_counts.agg(F.lit(0).alias("p"), F.count(F.lit(1)).alias("n")), 8).select(
        F.split_part("name", F.lit("/"), F.lit(1)).cast("date").alias("on_date"),
        F.split_part("name", F.lit("/"), F.lit(2)).alias("name"),
        "score",
        F.col("n").alias("day_at"),
        F.col("neg_below").alias("day_below"),
    )
    both = asked.select("feature", "value", F.lit(0).alias("own")).unionAll(learned.select("*", F.lit(1)))
    counts = both.where("value is not null").groupBy(F.col("feature").alias("name"), F.col("value").alias("score"))
    counts = ordered_counts(counts.agg(F.lit(0).alias("p"), F.sum("own").alias("n")), 64)

    # the shares differ most at a request's value or just below one
    apart = lambda a, b: F.abs(a / (F.col("requests") - F.col("missing")) - b / F.col("size"))
    below = apart(F.col("day_below"), F.col("neg_below"))
    upto = apart(F.col("day_below") + F.col("day_at"), F.col("neg_below") + F.col("n"))
    points = day_counts.join(counts, ["name", "score"])
    return (
        totals.join(points, (F.col("request_date") == F.col("on_date")) & (F.col("feature") == F.col("name")), "left")
        .join(F.broadcast(sizes), F.col("feature") == F.col("of_feature"), "left")  # one row per feature
        .groupBy("request_date", "feature", "requests", "missing")
        .agg(F.max(F.when(F.col("size") > 0, F.greatest(below, upto))).alias("distance"))
    )
