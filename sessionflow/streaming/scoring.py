"""Scoring as data arrives: request streams and live sessions.

Requests are scored by a stream: the model is loaded once when the query
starts and applied to every micro-batch as a JVM expression.  To pick up a
new model version, restart the query; its checkpoint makes the restart resume
without scoring a row twice.

Live sessions are scored when they are read.  The stream only keeps a log of
what each micro-batch adds to each session, in a form that merges.  It holds
no state and has no watermark, so an event counts however late it comes, and
the scores do not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.parsing import event_seconds
from sessionflow.operators.features import features_from_partials, merge_partial_log, session_partials
from sessionflow.operators.model import class_one, score_requests
from sessionflow.schemas import FEATURE_COLUMNS, LABEL, SESSION_KEY
from sessionflow.sources.files import DEFAULT_FORMAT
from sessionflow.streaming.ingest import AVAILABLE_NOW, start_append

BATCH_COLUMN = "batch_id"


def start_request_scoring(
    model: PipelineModel,
    requests: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = DEFAULT_FORMAT,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append request_id, accepted and predicted_purchase for each arriving request."""
    return start_append(score_requests(model, requests), path, checkpoint, fmt, trigger)


#: A session is in progress until so long after its last event.
INACTIVITY_SECONDS = 1800
ARRIVED = "arrived"


def start_live_sessions(
    events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, after: Callable[[], None] | None = None
) -> StreamingQuery:
    """Start logging at `path` what arriving events add to their sessions.

    `events` are decoded messages with their `timestamp`.  A micro-batch
    writes one row per session it touched, to a folder of its own that a
    replay after a failure overwrites, and then calls `after`.  Events without
    a session or a valid time are left out, as in the features the model
    learns from.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.agg(F.max("timestamp")).first()[0]
        timed = batch.where(event_seconds("event_time").isNotNull())
        rows = session_partials(timed).withColumn(ARRIVED, F.lit(arrived).cast("timestamp"))
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")
        if after:
            after()

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def open_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Features of the sessions in progress when the newest message arrived, over all their events.

    In progress are sessions without a purchase whose last event is at most
    30 minutes old.  Their keys come from the log's recent rows alone, and
    only the rows with these keys are merged.
    """
    log = spark.read.parquet(path)
    now = log.agg(F.unix_seconds(F.max(ARRIVED))).first()[0]
    recent = log.where(F.col("last_seconds") >= F.lit(now) - INACTIVITY_SECONDS).select(SESSION_KEY).distinct()
    merged = merge_partial_log(log.join(recent, SESSION_KEY, "left_semi"))
    return features_from_partials(merged.where(F.col(LABEL) == 0), keep=("last_seconds",)).drop(LABEL)


def score_open_sessions(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Each open session with its running features, purchase probability and predicted class."""
    typed = sessions.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in FEATURE_COLUMNS])
    inputs = typed.select(
        SESSION_KEY, "last_seconds", F.struct(*FEATURE_COLUMNS).alias("_shown"), *[F.col(f"_{c}").alias(c) for c in FEATURE_COLUMNS]
    )
    return model.transform(inputs).select(
        SESSION_KEY,
        "_shown.*",
        F.timestamp_seconds("last_seconds").alias("last_event"),
        class_one("probability").alias("purchase_probability"),
        F.col("prediction").cast("int").alias("predicted_purchase"),
    )
