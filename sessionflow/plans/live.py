"""The live path: raw events, session features and scores of open sessions, kept from one topic.

The tables lie under one folder:

* ``events_raw``: every message as an event
* ``features_changes``: the feature table's change log (see `read_feature_changes`)
* ``sessions``: what each batch added to its sessions
* ``scores``: the sessions in progress with their scores, replaced after every batch
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.codec import decode_payload
from sessionflow.session import state_partitions
from sessionflow.sources.files import replace_table
from sessionflow.sources.messages import FILES, read_messages
from sessionflow.streaming.features import start_feature_stream
from sessionflow.streaming.ingest import start_ingest
from sessionflow.streaming.scoring import open_sessions, score_open_sessions, start_live_sessions


def start_live_flow(
    spark: SparkSession,
    topic: str,
    root: str,
    model: PipelineModel,
    trigger: dict | None = None,
    source: str = FILES,
    options: Mapping[str, str] | None = None,
    parts: int | None = None,
) -> list[StreamingQuery]:
    """Start the three streams of the live path; each resumes from its own checkpoint.

    Messages need a `timestamp`.  `parts` is the number of state partitions
    of the feature table, fixed when it is first started.
    """

    def messages():
        return read_messages(spark, topic, source, streaming=True, options=options)

    def score() -> None:
        replace_table(score_open_sessions(model, open_sessions(spark, f"{root}/sessions")), f"{root}/scores")

    ingest = start_ingest(messages(), f"{root}/events_raw", f"{root}/_checkpoints/events_raw", trigger=trigger)
    with state_partitions(spark, parts):
        features = start_feature_stream(
            decode_payload(messages()), f"{root}/features_changes", f"{root}/_checkpoints/features", trigger
        )
    events = decode_payload(messages(), keep=("timestamp",))
    sessions = start_live_sessions(events, f"{root}/sessions", f"{root}/_checkpoints/sessions", trigger, after=score)
    return [ingest, features, sessions]
