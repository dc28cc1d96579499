"""End-to-end run: publish the status table, then announce it exactly once.

The batch job writes the table and its marker.  Where no object store routes
events by itself, the run then appends one object-finalized event for the
marker to an event folder, and the notification stream (run to completion on
that folder) turns it into a message in the outbox.  A failed check or write
raises before any marker, event or message exists; every successful run adds
exactly one event and hence one more message.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.plans.flight_hours_job import RunReport, run_flight_hours_job
from hourbook.schemas import (
    DEFAULT_STATUS_TABLE,
    MESSAGE_TEMPLATE,
    OBJECT_FINALIZED,
    STORAGE_EVENT_SCHEMA,
)
from hourbook.sinks.tables import marker_object_name
from hourbook.streaming.notifications import read_outbox, start_notification_stream


@dataclass(frozen=True)
class PublishLayout:
    """Where one deployment keeps its tables, markers, events and messages."""

    root: str

    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def marker_root(self) -> str:
        return f"{self.root}/bucket"

    @property
    def event_dir(self) -> str:
        return f"{self.root}/events"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/notifications"


def record_marker_event(spark: SparkSession, event_dir: str, bucket: str, table: str) -> str:
    """Append one object-finalized event for the table's marker; returns its id."""
    event_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc)
    row = (event_id, OBJECT_FINALIZED, now, (bucket, marker_object_name(table)))
    spark.createDataFrame([row], STORAGE_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(event_dir)
    return event_id


def publish_and_notify(
    spark: SparkSession,
    aircraft: DataFrame,
    flights: DataFrame,
    layout: PublishLayout,
    bucket: str,
    table: str = DEFAULT_STATUS_TABLE,
    template: str = MESSAGE_TEMPLATE,
    versioned: bool = False,
) -> tuple[RunReport, DataFrame]:
    """Publish ``table`` and return the run report and the message the run caused.

    With ``versioned``, ``table`` is a catalog table repointed at a new
    version under the layout's versions folder; otherwise its files live at
    the layout's table path and are replaced in place.
    """
    if versioned:
        report = run_flight_hours_job(
            spark, aircraft, flights, layout.marker_root, table=table, versions_root=layout.versions
        )
    else:
        report = run_flight_hours_job(
            spark, aircraft, flights, layout.marker_root, target_path=layout.table_path(table), table=table
        )
    # Like the marker, the message names the table without its catalog and database.
    event_id = record_marker_event(spark, layout.event_dir, bucket, table.rpartition(".")[2])
    query = start_notification_stream(
        spark, layout.event_dir, layout.outbox, layout.checkpoint, bucket, template
    )
    query.awaitTermination()
    messages = read_outbox(spark, layout.outbox).where(F.col("id") == event_id)
    return report, messages.select("table_name", "payload")
