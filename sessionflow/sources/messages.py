"""The event topic: reading and publishing JSON messages.

A topic is either Kafka (``source="kafka"``, options as Spark's Kafka
connector takes them) or a folder of Parquet files whose rows carry at least
the message `value` column (``source="files"``).  The file form is how a topic
is replayed or archived, and what the tests run; the Kafka connector is not
on this repository's class path, so that form is passed through untested.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA = "kafka"
FILES = "files"


def _file_message_schema(spark: SparkSession, path: str):
    """Schema of a file topic, read from its files (Parquet keeps it)."""
    return spark.read.parquet(path).schema


def read_messages(
    spark: SparkSession,
    path_or_topic: str,
    source: str = FILES,
    streaming: bool = False,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Messages of a topic, as a batch or as a stream.

    A stream starts at `starting_offsets` on its first run only; later runs
    resume from the offsets stored in the query's checkpoint.  `options` go
    to the reader unchanged, for example ``{"kafka.bootstrap.servers": ...}``
    or ``{"maxOffsetsPerTrigger": ...}`` for Kafka.
    """
    options = dict(options or {})
    if source == KAFKA:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", path_or_topic).option("startingOffsets", starting_offsets)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if source != FILES:
        raise ValueError(f"unknown message source {source!r}")
    if not streaming:
        return spark.read.options(**options).parquet(path_or_topic)
    reader = spark.readStream.schema(_file_message_schema(spark, path_or_topic)).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path_or_topic)


def as_messages(bodies: DataFrame, topic: str) -> DataFrame:
    """Message rows for publishing: the `key` if `bodies` has one, else none, the body as `value`, the topic name."""
    key = F.col("key") if "key" in bodies.columns else F.lit(None)
    return bodies.select(
        key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic")
    )


def publish_messages(
    bodies: DataFrame, path_or_topic: str, sink: str = FILES, options: Mapping[str, str] | None = None
) -> None:
    """Publish one message per row of `bodies`: a binary `value` column and, to key the messages, a `key`."""
    options = dict(options or {})
    if sink == KAFKA:
        writer = as_messages(bodies, path_or_topic).drop("topic").write.format("kafka").option("topic", path_or_topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if sink != FILES:
        raise ValueError(f"unknown message sink {sink!r}")
    topic = path_or_topic.rstrip("/").rsplit("/", 1)[-1]
    options = {"compression": "zstd"} | options  # bodies repeat their field names
    as_messages(bodies, topic).write.mode("append").options(**options).parquet(path_or_topic)

