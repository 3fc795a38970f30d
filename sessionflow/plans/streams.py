"""Streaming jobs over a data folder and over event files.

Each job runs its query with an ``availableNow`` trigger (read what is there,
then stop) and returns the resulting table.  Deployed continuously, the same
queries take a processing-time trigger instead; nothing else changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.codec import decode_payload, encode_events
from sessionflow.operators.identity import keyed_messages
from sessionflow.operators.events import normalize_events
from sessionflow.plans.inputs import EVENT_MESSAGES, EVENT_ROWS, SCORING_REQUESTS, message_stream, table, table_stream
from sessionflow.plans.sql_common import DECODED_MESSAGES
from sessionflow.plans.training import live_model_root, model_root
from sessionflow.session import fresh_dir, state_partitions, state_partitions_for, table_path
from sessionflow.sources.files import path_exists, read_event_csv, read_table
from sessionflow.sources.messages import FILES, publish_messages, read_messages
from sessionflow.sources.models import load_model
from sessionflow.streaming.features import read_feature_changes, start_feature_stream
from sessionflow.streaming.ingest import run_until_idle, start_append, start_ingest, start_ingest_once
from sessionflow.streaming.scoring import open_sessions, score_open_sessions, start_live_sessions, start_request_scoring


def ingest_topic(
    spark: SparkSession,
    topic: str,
    events_path: str,
    checkpoint: str,
    source: str = FILES,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One ingest run: every message not yet committed lands in the events table once.

    The first run starts at the earliest message; a run with the same
    checkpoint resumes after the last committed batch.  Returns the table.
    """
    messages = read_messages(spark, topic, source=source, streaming=True, options=options)
    run_until_idle(start_ingest(messages, events_path, checkpoint))
    return read_table(spark, events_path)


def message_stream_source(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The topic read as a stream from its earliest message and landed unchanged by the append sink."""
    base = root or fresh_dir(spark, data_dir, "messages")
    run_until_idle(start_append(message_stream(spark, data_dir), f"{base}/messages", f"{base}/_checkpoints/messages"))
    return read_table(spark, f"{base}/messages")


def message_sink(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Publish every typed event line as one unkeyed JSON message; return the topic's messages."""
    target = topic or fresh_dir(spark, data_dir, "topic")
    publish_messages(encode_events(normalize_events(table(spark, data_dir, EVENT_ROWS))), target)
    return read_table(spark, target)


def ingest_event_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the data folder's event topic into a raw events table, with a checkpoint."""
    base = root or fresh_dir(spark, data_dir, "ingest")
    run_until_idle(start_ingest(message_stream(spark, data_dir), f"{base}/events_raw", f"{base}/_checkpoints/events_raw"))
    return read_table(spark, f"{base}/events_raw")


def stream_session_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the feature table from the event stream, then read its current rows.

    The query is started twice with the same checkpoint; the second start
    finds nothing new and changes nothing.
    """
    base = root or fresh_dir(spark, data_dir, "stream_features")
    changes, checkpoint = f"{base}/features_changes", f"{base}/_checkpoints/features"
    parts = state_partitions_for(spark, table_path(data_dir, EVENT_MESSAGES))
    for _ in range(2):
        events = decode_payload(message_stream(spark, data_dir))
        with state_partitions(spark, parts):
            query = start_feature_stream(events, changes, checkpoint)
        run_until_idle(query)
    return read_feature_changes(spark, changes)


def score_request_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score the request table read as a stream, with a stop and a restart.

    The model is loaded once per start; the checkpoint makes the restart
    resume without scoring a request twice.
    """
    base = root or fresh_dir(spark, data_dir, "stream_scores")
    models = model_root(spark, data_dir)
    out, checkpoint = f"{base}/scores", f"{base}/_checkpoints/scores"
    for _ in range(2):
        model = load_model(spark, models)
        run_until_idle(start_request_scoring(model, table_stream(spark, data_dir, SCORING_REQUESTS), out, checkpoint))
    return read_table(spark, out)


def live_session_scoring(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score the sessions in progress when the topic's newest message arrived.

    The model is the latest one trained on pre-purchase features, whose
    inputs, like a live session's, do not contain the purchase.  Late events
    count, however the stream was cut into batches.
    """
    base = root or fresh_dir(spark, data_dir, "live_scores")
    # Started twice with one checkpoint: the restart resumes and adds nothing.
    for _ in range(2):
        events = decode_payload(message_stream(spark, data_dir), keep=("timestamp",))
        run_until_idle(start_live_sessions(events, f"{base}/sessions", f"{base}/_checkpoints/live"))
    model = load_model(spark, live_model_root(spark, data_dir))
    return score_open_sessions(model, open_sessions(spark, f"{base}/sessions"))


def publish_csv_events(
    spark: SparkSession,
    csv_paths: str | Sequence[str],
    topic: str,
    sink: str = FILES,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish each line of event CSV files as one unkeyed JSON message; return the bodies.

    The lines are read by header name and typed before encoding.
    """
    lines = read_event_csv(spark, csv_paths)
    bodies = encode_events(normalize_events(lines))
    before = read_table(spark, topic).count() if sink == FILES and path_exists(spark, topic) else 0
    publish_messages(bodies, topic, sink, options)
    if sink != FILES:
        return bodies
    published = read_table(spark, topic)
    sent, expected = published.count() - before, lines.count()
    if sent != expected:
        raise RuntimeError(f"published {sent} messages for {expected} lines")
    return published.select("value")


def keyed_csv_messages(spark: SparkSession, csv_paths: str | Sequence[str]) -> DataFrame:
    """One message per line of event CSV files, with a key that is the same each time the files are published."""
    lines = read_event_csv(spark, csv_paths).withColumn("file", F.input_file_name())
    return keyed_messages(lines, "file")


def ingest_topic_once(spark: SparkSession, topic: str, events_path: str, checkpoint: str, parts: int | None = None) -> DataFrame:
    """One ingest run that skips messages whose key landed before; `parts` sizes its state on the first run."""
    messages = read_messages(spark, topic, streaming=True)
    with state_partitions(spark, parts):
        query = start_ingest_once(messages, events_path, checkpoint)
    run_until_idle(query)
    return read_table(spark, events_path)


def replay_csv_to_events_raw(spark: SparkSession, csv_paths: str | Sequence[str], root: str) -> DataFrame:
    """The whole ingest path: CSV lines to messages on a topic, then the stream into events_raw."""
    topic = f"{root}/topic"
    publish_csv_events(spark, csv_paths, topic)
    return ingest_topic(spark, topic, f"{root}/events_raw", f"{root}/_checkpoints/events_raw")


# What the jobs above compute, restated in SQL over the input tables.

INGESTED_EVENTS_SQL = f"""WITH {DECODED_MESSAGES}
SELECT event_time, event_type, product_id, category_id, user_id, user_session, price FROM decoded"""

MESSAGE_STREAM_SOURCE_SQL = "SELECT * FROM event_messages"
