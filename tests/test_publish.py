"""Publishing: contract before write, marker after, failures leave things as they were."""

from __future__ import annotations

import os

import pytest

from hourbook.operators import ContractViolation, status_contract_check
from hourbook.plans import PublishLayout, publish_and_notify, run_flight_hours_job
from hourbook.schemas import AIRCRAFT_SCHEMA, FLIGHT_SCHEMA, MESSAGE_TEMPLATE
from tests.compare import assert_same_rows

BUCKET = "watched-bucket"


def _inputs(spark, with_null_key: bool = False):
    aircraft = [("A1", "M", 10.0), ("A2", None, 5.0)] + ([(None, "X", 1.0)] if with_null_key else [])
    flights = [("F1", "A1", "2025-01-01", 1.5), ("F2", "A1", "bad", 0.5), ("F3", "ZZ", None, 9.0)]
    return spark.createDataFrame(aircraft, AIRCRAFT_SCHEMA), spark.createDataFrame(flights, FLIGHT_SCHEMA)


def test_job_writes_table_then_empty_marker(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    target = os.path.join(scratch_dir, "tables", "status")
    report = run_flight_hours_job(spark, aircraft, flights, os.path.join(scratch_dir, "bucket"), target, table="status")
    assert report.marker.endswith("/bucket/processed/status/_SUCCESS")
    assert os.path.getsize(os.path.join(scratch_dir, "bucket", "processed", "status", "_SUCCESS")) == 0
    assert (report.aircraft_rows, report.flight_rows, report.status_rows) == (2, 3, 2)
    assert_same_rows([tuple(r) for r in spark.read.parquet(target).collect()], [("A1", "M", 12.0), ("A2", None, 5.0)])


def test_rerun_replaces_the_table(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    target = os.path.join(scratch_dir, "t")
    for _ in range(2):
        run_flight_hours_job(spark, aircraft, flights, scratch_dir, target, table="t")
    assert spark.read.parquet(target).count() == 2


def test_failed_check_keeps_table_and_writes_no_marker(spark, scratch_dir):
    good, flights = _inputs(spark)
    target = os.path.join(scratch_dir, "t")
    bucket = os.path.join(scratch_dir, "bucket")
    run_flight_hours_job(spark, good, flights, bucket, target, table="t")
    marker = os.path.join(bucket, "processed", "t", "_SUCCESS")
    stamp = os.stat(marker).st_mtime_ns
    before = sorted(tuple(r) for r in spark.read.parquet(target).collect())

    bad, _ = _inputs(spark, with_null_key=True)
    with pytest.raises(ContractViolation):
        run_flight_hours_job(spark, bad, flights, bucket, target, table="t")
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == before
    assert os.stat(marker).st_mtime_ns == stamp

    with pytest.raises(ContractViolation):
        run_flight_hours_job(spark, bad, flights, os.path.join(scratch_dir, "fresh"), target, table="t")
    assert not os.path.exists(os.path.join(scratch_dir, "fresh", "processed"))


def test_wrong_schema_fails_the_check(spark):
    aircraft, flights = _inputs(spark)
    from hourbook.operators import roll_up

    status = roll_up(aircraft, flights).withColumnRenamed("model", "type")
    row = status_contract_check(status).first()
    assert row["schema_ok"] is False and row["passed"] is False
    assert row["checked_rows"] == 2 and row["null_key_rows"] == 0
    blank_key = roll_up(spark.createDataFrame([("", "M", 1.0)], AIRCRAFT_SCHEMA), flights)
    assert status_contract_check(blank_key).first()["passed"] is True


def test_target_that_is_an_input_is_refused(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    source = os.path.join(scratch_dir, "in")
    flights.write.parquet(source)
    with pytest.raises(ValueError):
        run_flight_hours_job(
            spark, aircraft, spark.read.parquet(source), scratch_dir, source, table="t", input_paths=[source]
        )
    assert spark.read.parquet(source).count() == 3


def test_each_publish_run_gives_one_message(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    layout = PublishLayout(scratch_dir)
    for run in (1, 2):
        _, messages = publish_and_notify(spark, aircraft, flights, layout, BUCKET, table="fleet status")
        rows = [(r["table_name"], bytes(r["payload"])) for r in messages.collect()]
        assert rows == [("fleet status", (MESSAGE_TEMPLATE % "fleet status").encode("utf-8"))]
        assert spark.read.parquet(layout.outbox).count() == run
    bad, _ = _inputs(spark, with_null_key=True)
    with pytest.raises(ContractViolation):
        publish_and_notify(spark, bad, flights, layout, BUCKET, table="fleet status")
    assert spark.read.parquet(layout.outbox).count() == 2
    assert spark.read.parquet(layout.event_dir).count() == 2


def test_publish_job_over_table_folders(spark, sf01):
    from hourbook.plans import jobs

    rows = jobs.publish_and_notify(spark, sf01).collect()
    assert [r["table_name"] for r in rows] == ["aircraft_status_updated"]
    status = jobs.flight_hours_job(spark, sf01)
    parsed = jobs.aircraft_csv_scan(spark, sf01)
    assert status.count() == parsed.count()


def test_failed_write_leaves_table_and_writes_no_marker(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    target = os.path.join(scratch_dir, "t")
    bucket = os.path.join(scratch_dir, "bucket")
    run_flight_hours_job(spark, aircraft, flights, bucket, target, table="t")
    before = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    with pytest.raises(Exception):
        run_flight_hours_job(
            spark, aircraft, flights, os.path.join(scratch_dir, "other"), target, table="t", fmt="no_such_format"
        )
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == before
    assert not os.path.exists(os.path.join(scratch_dir, "other"))


def _failing_snapshot(spark):
    """Made-up snapshot whose totals fail to compute for one row, mid-write.

    The contract check counts rows and keys only, so it passes; the failure
    fires while the table is being written.
    """
    from pyspark.sql import functions as F

    rows = [(f"A{i}", "M", float(i)) for i in range(50)] + [("BOOM", "M", 1.0)]
    df = spark.createDataFrame(rows, AIRCRAFT_SCHEMA).repartition(4)
    total = F.when(F.col("aircraft_id") == "BOOM", F.raise_error(F.lit("export broke"))).otherwise(
        F.col("initial_total_flight_hours")
    )
    return df.withColumn("initial_total_flight_hours", total.cast("double"))


def test_versioned_table_survives_a_failed_write(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    versions = os.path.join(scratch_dir, "versions")
    bucket = os.path.join(scratch_dir, "bucket")
    run_flight_hours_job(spark, aircraft, flights, bucket, table="status_versioned", versions_root=versions)
    before = sorted(tuple(r) for r in spark.table("status_versioned").collect())
    assert len(before) == 2
    marker = os.path.join(bucket, "processed", "status_versioned", "_SUCCESS")
    stamp = os.stat(marker).st_mtime_ns

    with pytest.raises(Exception, match="export broke"):
        run_flight_hours_job(
            spark, _failing_snapshot(spark), flights, bucket, table="status_versioned", versions_root=versions
        )
    assert sorted(tuple(r) for r in spark.table("status_versioned").collect()) == before
    assert os.stat(marker).st_mtime_ns == stamp

    bigger = spark.createDataFrame([("A1", "M", 1.0), ("A2", "M", 2.0), ("A3", "M", 3.0)], AIRCRAFT_SCHEMA)
    run_flight_hours_job(spark, bigger, flights, bucket, table="status_versioned", versions_root=versions)
    assert spark.table("status_versioned").count() == 3


def test_job_with_an_empty_flight_log(spark, scratch_dir):
    aircraft, _ = _inputs(spark)
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    target = os.path.join(scratch_dir, "t")
    report = run_flight_hours_job(spark, aircraft, empty, scratch_dir, target, table="t")
    assert (report.aircraft_rows, report.flight_rows, report.status_rows) == (2, 0, 2)
    assert_same_rows([tuple(r) for r in spark.read.parquet(target).collect()], [("A1", "M", 10.0), ("A2", None, 5.0)])


def test_versioned_publish_and_notify(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    layout = PublishLayout(scratch_dir)
    _, messages = publish_and_notify(spark, aircraft, flights, layout, BUCKET, table="status_pub", versioned=True)
    assert [r["table_name"] for r in messages.collect()] == ["status_pub"]
    assert spark.table("status_pub").count() == 2


def test_versioned_table_in_a_folder_with_a_quote(spark, scratch_dir):
    aircraft, flights = _inputs(spark)
    versions = os.path.join(scratch_dir, "fleet's versions")
    for _ in range(2):
        run_flight_hours_job(spark, aircraft, flights, scratch_dir, table="status_quoted", versions_root=versions)
    assert spark.table("status_quoted").count() == 2
