"""Structured Streaming jobs that turn storage events into messages.

Each job reads its source with a fixed schema, applies the stateless
notification rule and appends to a Parquet outbox.  The checkpoint makes
restarts exact: the file sink commits each micro-batch once in its
``_spark_metadata`` log, so a stopped and restarted query neither loses nor
repeats a message, and readers of the outbox see committed batches only.
A non-qualifying or unreadable event is filtered out, never an error.

``trigger`` is either ``{"availableNow": True}`` (drain what is there, then
stop: backfills, tests, scheduled runs) or ``{"processingTime": "30 seconds"}``
for an always-on query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbook.operators.events import notifications
from hourbook.schemas import (
    EVENT_LOG_LINE_SCHEMA,
    MESSAGE_TEMPLATE,
    NOTIFICATION_SCHEMA,
    STORAGE_EVENT_SCHEMA,
)
from hourbook.session import path_exists
from hourbook.sources.event_log import parse_event_lines, stream_event_text
from hourbook.sources.tables import stream_parquet

DRAIN = {"availableNow": True}


def _start_append(
    messages: DataFrame,
    outbox_path: str,
    checkpoint_path: str,
    trigger: dict | None,
    name: str | None,
) -> StreamingQuery:
    writer = (
        messages.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or DRAIN))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(outbox_path)


def notification_messages(
    events: DataFrame,
    bucket: str,
    template: str = MESSAGE_TEMPLATE,
    unique: bool = False,
) -> DataFrame:
    """The messages a stream of storage events calls for.

    With ``unique``, a redelivery of an event id already emitted gives no
    further message.  The id filter keeps one state entry per
    qualifying id in the checkpointed state store, sharded by id across
    partitions, with no watermark: a late original is still announced.
    """
    if not unique:
        return notifications(events, bucket, template)
    return notifications(events, bucket, template).dropDuplicates(["id"])


def start_notification_stream(
    spark: SparkSession,
    events_path: str,
    outbox_path: str,
    checkpoint_path: str,
    bucket: str,
    template: str = MESSAGE_TEMPLATE,
    unique: bool = False,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Stream stored events (Parquet, nested ``data``) into the outbox."""
    events = stream_parquet(spark, events_path, STORAGE_EVENT_SCHEMA, max_files_per_trigger)
    messages = notification_messages(events, bucket, template, unique)
    return _start_append(messages, outbox_path, checkpoint_path, trigger, name)


def event_log_messages(lines: DataFrame, bucket: str, template: str = MESSAGE_TEMPLATE) -> DataFrame:
    """Raw JSON event-log lines to messages, keyed by their log offset."""
    events = parse_event_lines(lines)
    return notifications(events, bucket, template, keep=("log_offset",))


def start_event_log_stream(
    spark: SparkSession,
    log_path: str,
    outbox_path: str,
    checkpoint_path: str,
    bucket: str,
    template: str = MESSAGE_TEMPLATE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Stream an event log of JSON text lines (Parquet ``log_offset, value``) into the outbox."""
    lines = stream_parquet(spark, log_path, EVENT_LOG_LINE_SCHEMA, max_files_per_trigger)
    messages = event_log_messages(lines, bucket, template)
    return _start_append(messages, outbox_path, checkpoint_path, trigger, name)


def start_event_text_stream(
    spark: SparkSession,
    log_path: str,
    outbox_path: str,
    checkpoint_path: str,
    bucket: str,
    template: str = MESSAGE_TEMPLATE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Stream a folder of JSON-lines event files into the outbox."""
    events = stream_event_text(spark, log_path, max_files_per_trigger)
    messages = notifications(events, bucket, template)
    return _start_append(messages, outbox_path, checkpoint_path, trigger, name)


def read_outbox(spark: SparkSession, outbox_path: str, schema=NOTIFICATION_SCHEMA) -> DataFrame:
    """Committed messages of an outbox (only batches its log has committed).

    A stream that has not yet run a batch has created no outbox; that reads
    as no messages.
    """
    if not path_exists(spark, outbox_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(outbox_path)
