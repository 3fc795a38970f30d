"""The session feature table, maintained continuously from the event stream.

A streaming aggregation keeps one state row per session key (in the
checkpoint's state store; RocksDB is the provider to use for large state)
and, in update mode, emits the full current aggregates of the sessions each
micro-batch touched.  No watermark is used: late and repeated events all
count, as in the batch rebuild.

The table is kept as a change log: micro-batch N writes the updated rows to
its own folder ``batch_id=N``, overwriting it if the batch is replayed after
a failure, so a replay never duplicates or loses rows.  Reading the table
takes the newest row per key, which is one aggregation on the key.  The cost
of a micro-batch is the size of its updates, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.events import valid_sessions
from sessionflow.operators.features import (
    event_count,
    fill_missing,
    purchase_label,
    session_duration,
    session_value,
)
from sessionflow.schemas import CART, FEATURE_SCHEMA, SESSION_KEY, VIEW
from sessionflow.sources.files import read_table, replace_table
from sessionflow.streaming.ingest import AVAILABLE_NOW

BATCH_COLUMN = "batch_id"


def feature_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregation of the session features (before the NULL/NaN fill)."""
    valid = valid_sessions(events).select(
        SESSION_KEY, "event_type", "price", event_seconds("event_time").alias("_seconds")
    )
    return valid.groupBy(SESSION_KEY).agg(
        event_count(VIEW).alias("view_count"),
        event_count(CART).alias("cart_count"),
        session_value().alias("total_session_value"),
        session_duration(F.col("_seconds")).alias("session_duration_seconds"),
        purchase_label().alias("label"),
    )


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = fill_missing(batch).select(*FEATURE_SCHEMA.fieldNames())
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")

    return write


def start_feature_stream(
    events: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start maintaining the feature change log at `changes_path` from an event stream."""
    return (
        feature_updates(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(changes_path))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_feature_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current feature table: the newest row of each session in the change log."""
    changes = spark.read.parquet(changes_path)
    cols = [c for c in FEATURE_SCHEMA.fieldNames() if c != SESSION_KEY]
    latest = changes.groupBy(SESSION_KEY).agg(
        F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(SESSION_KEY, *[F.col(f"_row.{c}").alias(c) for c in cols])


def compact_feature_changes(spark: SparkSession, changes_path: str, features_path: str) -> DataFrame:
    """Write the current feature table from the change log as a plain snapshot table.

    Run it periodically: readers can then read the snapshot, a table with one
    row per session, instead of resolving the whole log.  It is one
    aggregation on the session key, and the stream keeps running meanwhile.
    """
    replace_table(read_feature_changes(spark, changes_path), features_path)
    return read_table(spark, features_path)
