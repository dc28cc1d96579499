"""Streaming jobs: batching and restarts change nothing in the results.

Each test splits a table into several Parquet files, streams the first part,
stops, adds the rest and restarts on the same checkpoint.  The outbox (or
status table) must then equal the batch result over the whole table.
"""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from hourbook.operators import notifications, roll_up
from hourbook.schemas import EVENT_LOG_LINE_SCHEMA, FLIGHT_SCHEMA, STORAGE_EVENT_SCHEMA
from hourbook.streaming import (
    event_log_messages,
    read_outbox,
    start_event_log_stream,
    start_notification_stream,
    start_streaming_rollup,
)
from tests.compare import assert_same_rows

BUCKET = "fleet-data-q7r2"


def _split(spark, df, folder: str, parts: int) -> list[str]:
    staged = os.path.join(folder, "staged")
    df.repartition(parts).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def _deliver(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for path in files:
        shutil.copy(path, source)


def _rows(df):
    return [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect()]


def test_notification_stream_survives_restart(spark, sf01, scratch_dir):
    events = spark.read.schema(STORAGE_EVENT_SCHEMA).parquet(f"{sf01}/storage_events.parquet")
    files = _split(spark, events, scratch_dir, 6)
    source, outbox, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "outbox", "ckpt"))

    _deliver(files[:3], source)
    start_notification_stream(spark, source, outbox, ckpt, BUCKET, max_files_per_trigger=1).awaitTermination()
    first = _rows(read_outbox(spark, outbox))
    part = spark.read.schema(STORAGE_EVENT_SCHEMA).parquet(*files[:3])
    assert_same_rows(first, _rows(notifications(part, BUCKET)))

    start_notification_stream(spark, source, outbox, ckpt, BUCKET).awaitTermination()
    assert_same_rows(_rows(read_outbox(spark, outbox)), first)

    _deliver(files[3:], source)
    start_notification_stream(spark, source, outbox, ckpt, BUCKET, max_files_per_trigger=2).awaitTermination()
    assert_same_rows(_rows(read_outbox(spark, outbox)), _rows(notifications(events, BUCKET)))


def test_unique_notifications_emit_each_id_once_across_restarts(spark, sf01, scratch_dir):
    events = spark.read.schema(STORAGE_EVENT_SCHEMA).parquet(f"{sf01}/storage_events.parquet")
    files = _split(spark, events, scratch_dir, 4)
    source, outbox, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "outbox", "ckpt"))
    _deliver(files, source)
    start_notification_stream(spark, source, outbox, ckpt, BUCKET, unique=True, max_files_per_trigger=1).awaitTermination()

    # Redeliver every event once more, in new files: no id may come out again.
    again = os.path.join(scratch_dir, "again")
    events.write.parquet(again)
    _deliver(sorted(glob.glob(os.path.join(again, "part-*.parquet"))), source)
    start_notification_stream(spark, source, outbox, ckpt, BUCKET, unique=True).awaitTermination()

    out = read_outbox(spark, outbox)
    assert out.count() == out.select("id").distinct().count()
    want = notifications(events, BUCKET).dropDuplicates(["id"])
    assert_same_rows(_rows(out), _rows(want))


def test_event_log_stream_survives_restart(spark, sf01, scratch_dir):
    lines = spark.read.schema(EVENT_LOG_LINE_SCHEMA).parquet(f"{sf01}/event_log_lines.parquet")
    files = _split(spark, lines, scratch_dir, 5)
    source, outbox, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "outbox", "ckpt"))
    schema = "log_offset bigint, id string, table_name string, payload binary"
    _deliver(files[:2], source)
    start_event_log_stream(spark, source, outbox, ckpt, BUCKET, max_files_per_trigger=1).awaitTermination()
    _deliver(files[2:], source)
    start_event_log_stream(spark, source, outbox, ckpt, BUCKET, max_files_per_trigger=1).awaitTermination()
    got = read_outbox(spark, outbox, schema)
    assert_same_rows(_rows(got), _rows(event_log_messages(lines, BUCKET)))
    assert got.count() == got.select("log_offset").distinct().count()


def test_streaming_rollup_is_current_after_each_run(spark, sf01, scratch_dir):
    snapshot = spark.read.parquet(f"{sf01}/fleet_snapshot.parquet")
    flights = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{sf01}/flight_log.parquet")
    files = _split(spark, flights, scratch_dir, 6)
    source, status, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "status", "ckpt"))

    _deliver(files[:2], source)
    start_streaming_rollup(spark, snapshot, source, status, ckpt, max_files_per_trigger=1).awaitTermination()
    part = spark.read.schema(FLIGHT_SCHEMA).parquet(*files[:2])
    assert_same_rows(_rows(spark.read.parquet(status)), _rows(roll_up(snapshot, part)))

    _deliver(files[2:], source)
    start_streaming_rollup(spark, snapshot, source, status, ckpt, max_files_per_trigger=3).awaitTermination()
    final = spark.read.parquet(status)
    assert final.count() == snapshot.count()
    assert_same_rows(_rows(final), _rows(roll_up(snapshot, flights)))


def test_stream_jobs_over_table_folders(spark, sf01):
    from hourbook.plans import jobs

    streamed = jobs.notification_stream(spark, sf01)
    assert_same_rows(_rows(streamed), _rows(jobs.notification_backfill(spark, sf01)))
    status = jobs.streaming_flight_hours(spark, sf01)
    assert_same_rows(_rows(status), _rows(jobs.updated_status(spark, sf01)))
    assert jobs.unique_notifications(spark, sf01).where(F.col("id").isNull()).count() == 0


def test_json_lines_event_log_folder(spark, sf01, scratch_dir):
    from hourbook.streaming import start_event_text_stream

    lines = spark.read.schema(EVENT_LOG_LINE_SCHEMA).parquet(f"{sf01}/event_log_lines.parquet")
    folder = os.path.join(scratch_dir, "log")
    lines.select("value").repartition(3).write.text(folder)
    outbox, ckpt = os.path.join(scratch_dir, "outbox"), os.path.join(scratch_dir, "ckpt")
    start_event_text_stream(spark, folder, outbox, ckpt, BUCKET, max_files_per_trigger=1).awaitTermination()
    want = event_log_messages(lines, BUCKET).drop("log_offset")
    assert_same_rows(_rows(read_outbox(spark, outbox)), _rows(want))


def test_streaming_rollup_into_a_versioned_table(spark, sf01, scratch_dir):
    snapshot = spark.read.parquet(f"{sf01}/fleet_snapshot.parquet")
    flights = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{sf01}/flight_log.parquet")
    files = _split(spark, flights, scratch_dir, 4)
    source, ckpt = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "ckpt")
    versions = os.path.join(scratch_dir, "versions")
    _deliver(files, source)
    start_streaming_rollup(
        spark, snapshot, source, None, ckpt, max_files_per_trigger=2,
        table="status_streamed", versions_root=versions,
    ).awaitTermination()
    assert_same_rows(_rows(spark.table("status_streamed")), _rows(roll_up(snapshot, flights)))
    assert len(glob.glob(os.path.join(versions, "v=*"))) == 2


def test_stream_stopped_midway_then_restarted(spark, sf01, scratch_dir):
    import time

    events = spark.read.schema(STORAGE_EVENT_SCHEMA).parquet(f"{sf01}/storage_events.parquet")
    files = _split(spark, events, scratch_dir, 8)
    source, outbox, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "outbox", "ckpt"))
    _deliver(files, source)
    query = start_notification_stream(
        spark, source, outbox, ckpt, BUCKET,
        trigger={"processingTime": "200 milliseconds"}, max_files_per_trigger=1,
    )
    deadline = time.monotonic() + 60
    while time.monotonic() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 2:
            break
        time.sleep(0.1)
    query.stop()
    stopped_at = read_outbox(spark, outbox).count()
    assert 0 < stopped_at < notifications(events, BUCKET).count()

    start_notification_stream(spark, source, outbox, ckpt, BUCKET).awaitTermination()
    assert_same_rows(_rows(read_outbox(spark, outbox)), _rows(notifications(events, BUCKET)))


def test_streams_over_an_empty_folder(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    outbox, ckpt = os.path.join(scratch_dir, "outbox"), os.path.join(scratch_dir, "ckpt")
    start_notification_stream(spark, source, outbox, ckpt, BUCKET).awaitTermination()
    assert read_outbox(spark, outbox).count() == 0
    assert read_outbox(spark, outbox).columns == ["id", "table_name", "payload"]
