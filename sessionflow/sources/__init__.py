"""Sources and sinks: CSV files, tables, the event topic and model versions."""

from sessionflow.sources.files import (
    append_table,
    overwrite_table,
    read_csv_lines,
    read_event_csv,
    read_table,
    replace_table,
    write_csv,
)
from sessionflow.sources.messages import publish_messages, read_messages

__all__ = [
    "append_table",
    "overwrite_table",
    "publish_messages",
    "read_csv_lines",
    "read_event_csv",
    "read_messages",
    "read_table",
    "replace_table",
    "write_csv",
]
