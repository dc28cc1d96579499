"""The notification rule over storage events, for batch and stream alike.

An event names an object in a bucket.  It calls for a completion message
when it announces a newly written object (exact type), in the watched
bucket, whose name is ``processed/<table>/_SUCCESS``.  Each step is a plain
``where``/``select``, so the rule is stateless: the same functions serve a
table of stored events and a Structured Streaming source, and a redelivered
event gives another message.  Filters come before formatting, because
``format_string`` would print ``null`` for a missing name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.messages import (
    encode_utf8,
    format_message,
    is_success_marker,
    marker_table_name,
    object_uri,
)
from hourbook.schemas import MESSAGE_TEMPLATE, OBJECT_FINALIZED


def event_fields(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten the payload: ``bucket`` and ``name``; a missing key reads NULL."""
    return events.select(
        *keep,
        F.col("id"),
        F.col("type"),
        F.col("data.bucket").alias("bucket"),
        F.col("data.name").alias("name"),
    )


def filter_event_route(
    events: DataFrame, bucket: str, event_type: str = OBJECT_FINALIZED
) -> DataFrame:
    """Keep object-finalized events from the watched bucket (exact match)."""
    return events.where((F.col("type") == event_type) & (F.col("bucket") == bucket))


def filter_named_objects(events: DataFrame) -> DataFrame:
    """Drop events whose object name is missing or empty."""
    return events.where(F.col("name").isNotNull() & (F.col("name") != ""))


def filter_success_markers(events: DataFrame) -> DataFrame:
    """Keep names of the form ``processed/<table>/_SUCCESS``."""
    return events.where(is_success_marker(F.col("name")))


def with_table_name(events: DataFrame) -> DataFrame:
    return events.withColumn("table_name", marker_table_name(F.col("name")))


def to_messages(
    markers: DataFrame, template: str = MESSAGE_TEMPLATE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One message per marker event: id, table name and the UTF-8 payload."""
    return markers.select(
        *keep,
        "id",
        "table_name",
        encode_utf8(format_message(F.col("table_name"), template)).alias("payload"),
    )


def notifications(
    events: DataFrame,
    bucket: str,
    template: str = MESSAGE_TEMPLATE,
    keep: tuple[str, ...] = (),
    event_type: str = OBJECT_FINALIZED,
) -> DataFrame:
    """Storage events (nested ``data``) to completion messages.

    ``keep`` names extra input columns to carry through, such as a log offset.
    """
    flat = event_fields(events, keep)
    markers = filter_success_markers(filter_named_objects(filter_event_route(flat, bucket, event_type)))
    return to_messages(with_table_name(markers), template, keep)


def event_audit(events: DataFrame, bucket: str, event_type: str = OBJECT_FINALIZED) -> DataFrame:
    """Every delivery with its object address and the rule's decision.

    ``outcome`` is the first that applies: not_routed, no_name, notified or
    ignored.  ``table_name`` is set for notified rows only.
    """
    flat = event_fields(events)
    bucket_col, name = F.col("bucket"), F.col("name")
    routed = (F.col("type") == event_type) & bucket_col.isNotNull() & (bucket_col == bucket)
    named = name.isNotNull() & (name != "")
    outcome = (
        F.when(~F.coalesce(routed, F.lit(False)), F.lit("not_routed"))
        .when(~named, F.lit("no_name"))
        .when(is_success_marker(name), F.lit("notified"))
        .otherwise(F.lit("ignored"))
    )
    return flat.select(
        "id", object_uri(bucket_col, name).alias("object_uri"), outcome.alias("outcome"), "name"
    ).select(
        "id",
        "object_uri",
        "outcome",
        F.when(F.col("outcome") == "notified", marker_table_name(F.col("name"))).alias("table_name"),
    )


def notifications_per_table(messages: DataFrame) -> DataFrame:
    """Messages per announced table, and how many distinct events caused them."""
    return messages.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("id").alias("events"),
    )
