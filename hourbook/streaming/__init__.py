"""Structured Streaming jobs: notifications from events, and the live roll-up."""

from hourbook.streaming.notifications import (
    event_log_messages,
    notification_messages,
    read_outbox,
    start_event_log_stream,
    start_event_text_stream,
    start_notification_stream,
)
from hourbook.streaming.rollup import start_streaming_rollup

__all__ = [
    "event_log_messages",
    "notification_messages",
    "read_outbox",
    "start_event_log_stream",
    "start_event_text_stream",
    "start_notification_stream",
    "start_streaming_rollup",
]
