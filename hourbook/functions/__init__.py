"""Built-in column expressions used by the operators and sources."""
from hourbook.functions.dates import is_iso_calendar_date
from hourbook.functions.keys import normalize_key
from hourbook.functions.messages import (
    encode_utf8,
    format_message,
    is_success_marker,
    marker_table_name,
    object_uri,
)

__all__ = [
    "encode_utf8",
    "format_message",
    "is_iso_calendar_date",
    "is_success_marker",
    "marker_table_name",
    "normalize_key",
    "object_uri",
]
