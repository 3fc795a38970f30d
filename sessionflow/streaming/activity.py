"""An hourly table of shop activity, kept up to date from the event stream.

Exact numbers of sessions and users cannot be added up from batch to batch.
Each micro-batch therefore writes the counts of every (hour, session, user)
that it saw to its own folder, which a replay after a failure overwrites.
Reading the table merges them, late and repeated events included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.activity import no_nan, purchase_value
from sessionflow.operators.features import event_count
from sessionflow.schemas import CART, PURCHASE, SESSION_KEY, VIEW
from sessionflow.streaming.ingest import AVAILABLE_NOW

COUNTS = {"view_count": VIEW, "cart_count": CART, "purchase_count": PURCHASE}


def start_hourly_activity(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the activity counts at `path` from a stream of decoded events."""

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(event_seconds("event_time") / 3600).alias("hour")
        counts = batch.select(hour, "event_type", "price", SESSION_KEY, "user_id").where("hour is not null")
        counts = counts.groupBy("hour", SESSION_KEY, "user_id").agg(
            F.count(F.lit(1)).alias("events"),
            *[event_count(kind).alias(name) for name, kind in COUNTS.items()],
            purchase_value().alias("revenue"),
        )
        counts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_hourly_activity(spark: SparkSession, path: str) -> DataFrame:
    """One row per UTC hour with events: counts by type, revenue, and exact numbers of sessions and users."""
    counts = spark.read.parquet(path)
    sums = counts.groupBy("hour").agg(
        *[F.sum(c).alias(c) for c in ("events", *COUNTS)],
        no_nan(F.sum("revenue")).alias("revenue"),
        F.count_distinct(F.when(F.col(SESSION_KEY) != "", F.col(SESSION_KEY))).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )
    return sums.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *sums.columns[1:])
