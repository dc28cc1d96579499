"""Sinks: table replacement, completion markers, outboxes and brokers."""

from hourbook.sinks.tables import (
    append_outbox,
    marker_object_name,
    marker_path,
    overwrite_table,
    write_success_marker,
)

__all__ = [
    "append_outbox",
    "marker_object_name",
    "marker_path",
    "overwrite_table",
    "write_success_marker",
]
