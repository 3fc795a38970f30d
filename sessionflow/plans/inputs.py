"""Named input tables of a data folder, as batches or streams.

A data folder holds one Parquet table per name: ``event_rows`` (event file
lines as text), ``event_messages`` (the event topic as a message source
delivers it), ``scoring_requests`` and ``prepared_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.session import table_path
from sessionflow.sources.files import read_table
from sessionflow.sources.messages import read_messages

EVENT_ROWS = "event_rows"
EVENT_MESSAGES = "event_messages"
SCORING_REQUESTS = "scoring_requests"
PREPARED_FEATURES = "prepared_features"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder, read as a batch."""
    return read_table(spark, table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A path pattern that a file stream accepts for one table.

    A file stream lists a folder or a pattern; a table stored as a single
    file is matched through a one-character class on its last letter.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


# Files per micro-batch of a file stream: a first run over a large backlog
# is read in several bounded batches instead of one (an availableNow run
# still reads everything).
FILES_PER_TRIGGER = 1000


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The event topic of a data folder as a stream, from its earliest message."""
    return read_messages(
        spark, stream_glob(data_dir, EVENT_MESSAGES), streaming=True, max_files_per_trigger=max_files_per_trigger
    )


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Any table of a data folder read as a file stream."""
    schema = table(spark, data_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(stream_glob(data_dir, name))
    )
