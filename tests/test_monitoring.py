"""Deliveries and completions followed over time, and analyses of the log; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from hourbook.operators import analysis, fleet, freshness, intake, versions
from hourbook.operators.rollup import roll_up
from hourbook.plans.incremental import IncrementalStatus
from hourbook.plans.publish import PublishLayout, publish_and_notify
from hourbook.schemas import AIRCRAFT_SCHEMA, CSV_LINE_SCHEMA, DELIVERY_SCHEMA, FLIGHT_SCHEMA
from tests.compare import assert_same_rows

NAN = float("nan")
NOON = datetime(2025, 3, 1, 12)


def _day(n: int) -> datetime:
    return NOON + timedelta(days=n)


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


DELIVERIES = [
    (1, _day(0), "f1", "A", "2025-03-01", 2.0),
    (2, _day(0), "f2", "A", "2025-03-01", NAN),
    (3, _day(0), None, "B", None, 1.0),
    (4, _day(1), "f1", "A", "2025-03-01", 2.0),
    (5, _day(1), "f2", "B", "2025-03-01", 4.0),
    (6, _day(1), None, "B", None, None),
    (7, _day(3), "f1", "A", "2025-03-02", 3.0),
    (8, _day(3), "f1", None, "2025-03-02", 3.0),
    (9, _day(4), "f1", "A", "2025-03-01", 2.0),
]


def test_version_history(spark):
    found = versions.version_history(spark.createDataFrame(DELIVERIES, DELIVERY_SCHEMA))
    short = sorted((r.delivery_offset, r.version, r.deliveries, r.valid_from, r.valid_to) for r in found.collect())
    assert short == [
        (1, 1, 2, _day(0), _day(3)), (2, 1, 1, _day(0), _day(1)), (3, 1, 1, _day(0), None), (5, 2, 1, _day(1), None),
        (6, 1, 1, _day(1), None), (7, 2, 1, _day(3), _day(3)), (8, 3, 1, _day(3), _day(4)), (9, 4, 1, _day(4), None),
    ]


WANT_LOG = [
    (date(2025, 3, 1), "A", NAN, 0.0, NAN),
    (date(2025, 3, 1), "B", 1.0, 0.0, 1.0),
    (date(2025, 3, 2), "A", 2.0, NAN, 2.0),
    (date(2025, 3, 2), "B", 4.0, 0.0, 5.0),
    (date(2025, 3, 4), "A", 0.0, 2.0, 0.0),
    (date(2025, 3, 5), "A", 2.0, 0.0, 2.0),
]


@pytest.mark.parametrize("stops", [[], [0], [0, 1, 2, 3], [1, 3]])
def test_any_split_into_runs_gives_the_same_log_and_table(spark, scratch_dir, stops):
    deliveries = spark.createDataFrame(DELIVERIES, DELIVERY_SCHEMA)
    aircraft = spark.createDataFrame([("A", "m", 10.0), ("B", None, None), ("C", "m", 5.0), (None, "m", 1.0)], AIRCRAFT_SCHEMA)
    state = IncrementalStatus(spark, f"{scratch_dir}/state")
    assert state.log().count() == 0
    for stop in stops:
        state.apply(aircraft, deliveries, until=_day(stop).date())
    state.apply(aircraft, deliveries)
    assert state.apply(aircraft, deliveries) is None
    assert_same_rows(_rows(state.log()), WANT_LOG)
    whole = roll_up(aircraft.where("aircraft_id is not null"), fleet.last_versions(deliveries))
    assert_same_rows(_rows(state.status()), _rows(whole.select(*state.status().columns)))


def test_failed_run_leaves_the_state_as_it_was(spark, scratch_dir):
    deliveries = spark.createDataFrame(DELIVERIES, DELIVERY_SCHEMA)
    aircraft = spark.createDataFrame([("A", "m", 10.0)], AIRCRAFT_SCHEMA)
    state = IncrementalStatus(spark, f"{scratch_dir}/state")
    state.apply(aircraft, deliveries, until=_day(0).date())
    with pytest.raises(Exception, match="made-up failure"):
        state.apply(aircraft.selectExpr("aircraft_id", "model", "cast(raise_error('made-up failure') as double) as initial_total_flight_hours"), deliveries)
    assert len(state.commits()) == 1
    state.apply(aircraft, deliveries)
    assert_same_rows(_rows(state.log()), WANT_LOG)


def _event(name: str, table: str | None, hours: float) -> tuple:
    return name, "google.cloud.storage.object.v1.finalized", NOON + timedelta(hours=hours), ("fleet", f"processed/{table}/_SUCCESS" if table else "other")


def test_delivery_as_of_matches_brute_force(spark):
    loads = [(i, NOON + timedelta(hours=h), None, None, None, None) for i, h in enumerate([0, 0, 5, 30, 30, 31, 100])]
    done = [("a", -1), ("b", 0), ("c", 5.5), ("c", 5.5), ("d", 5.5), ("e", 30), ("f", 99), ("g", 500)]
    completions = spark.createDataFrame([(i, NOON + timedelta(hours=h)) for i, h in done] + [("h", None)], "id string, time timestamp")
    want = []
    for i, h in set(done):
        at = NOON + timedelta(hours=h)
        before = max((NOON + timedelta(hours=x) for _, x in done if x < h), default=datetime.min)
        seen = [(x[1], x[0]) for x in loads if x[1] <= at]
        last = max(seen, default=(None, None))
        want.append((i, at, last[1], last[0], (at - last[0]).total_seconds() if seen else None, sum(x[0] > before for x in seen)))
    assert_same_rows(_rows(freshness.delivery_as_of(completions, spark.createDataFrame(loads, DELIVERY_SCHEMA))), want)


def test_hours_cube_tells_unknown_from_all(spark):
    aircraft = spark.createDataFrame([("A", "m", 0.0), ("A", "m", 1.0), ("B", "m", 0.0), ("B", "n", 0.0), ("C", None, 0.0)], AIRCRAFT_SCHEMA)
    flights = [("1", "A", "2025-03-01", 1.0), ("2", "B", "2025-03-09", None), ("3", "C", "2025-02-30", 2.0), ("4", None, "2025-03-01", 4.0)]
    found = analysis.hours_cube(aircraft, spark.createDataFrame(flights, FLIGHT_SCHEMA))
    assert set(_rows(found)) == {
        ("m", "2025-03", False, False, 1, 1.0, 1), (None, "2025-03", False, False, 2, 4.0, 1), (None, None, False, False, 1, 2.0, 1),
        ("m", None, False, True, 1, 1.0, 1), (None, None, False, True, 3, 6.0, 2),
        (None, "2025-03", True, False, 3, 5.0, 2), (None, None, True, False, 1, 2.0, 1), (None, None, True, True, 4, 7.0, 3),
    }
    assert analysis.hours_cube(aircraft, spark.createDataFrame([], FLIGHT_SCHEMA)).count() == 0


def test_one_far_outlier_does_not_hide_another(spark):
    aircraft = spark.createDataFrame([("A", "m", 0.0), ("B", "n", 0.0)], AIRCRAFT_SCHEMA)
    hours = [1.0, 1.5, 2.0, 2.5, 3.0, 60.0, 9999.99, NAN, None, -1.0]
    flights = [(str(i), "A", None, h) for i, h in enumerate(hours)] + [("s", "B", None, 1.0), ("t", "B", None, 1.0), ("u", "B", None, 1.1)]
    found = analysis.outlying_durations(aircraft, spark.createDataFrame(flights, FLIGHT_SCHEMA))
    assert set(_rows(found)) == {("5", "A", "m", 60.0, 2.5, 1.0), ("6", "A", "m", 9999.99, 2.5, 1.0), ("u", "B", "n", 1.1, 1.0, 0.0)}


def test_inspection_forecast(spark):
    aircraft = spark.createDataFrame([("A", "m", 480.0), ("B", "m", 500.0), ("C", "m", NAN), ("D", "m", -700.0)], AIRCRAFT_SCHEMA)
    flights = [("1", "A", "2025-03-31", 10.0), ("2", "A", "2025-01-01", 5.0), ("3", "A", "2025-01-02", 0.0), ("4", "A", "2025-99-01", 1.0)]
    found = analysis.inspection_forecast(aircraft, spark.createDataFrame(flights, FLIGHT_SCHEMA), days=89)
    assert_same_rows(_rows(found), [("A", "m", 496.0, 500.0, 10.0, 4 * 89 / 10), ("B", "m", 500.0, 1000.0, 0.0, None), ("D", "m", -700.0, 500.0, 0.0, None)])


def test_intake_binds_by_header(spark):
    one, two, bad = (f"raw_data/flights/{x}.csv" for x in "123")
    lines = [
        (one, 1, "﻿aircraft_id,flight_id,flight_duration_hours,flight_date\r"), (one, 2, "A,f1,1.5,2025-03-01\r"), (one, 3, "A,f2,,2025-02-30"),
        (one, 4, "A,f3,NaN,"), (one, 5, ",f4,1,"), (one, 6, "A,f5,1"), (one, 7, "  "), (one, 8, "A,f6,1e999,"),
        (two, 1, "flight_id,aircraft_id,flight_date,flight_duration_hours"), (two, 2, 'f1,"A",2025-03-01,1.50'), (two, 3, "f7,A,,x"),
        (bad, 1, "flight_id,aircraft_id,flight_date,hours"), (bad, 2, "f8,A,2025-03-01,1"), ("raw_data/aircraft/a.csv", 2, "A,m,1"),
    ]
    found = intake.read_flight_lines(spark.createDataFrame(lines, CSV_LINE_SCHEMA)).collect()
    assert {(r.file_path[-5], r.line_no): r.reason for r in found if r.reason} == {
        ("1", 4): "bad_duration", ("1", 5): "missing_key", ("1", 6): "wrong_field_count", ("1", 8): "bad_duration", ("2", 3): "bad_duration", ("3", 2): "bad_header",
    }
    assert {tuple(r)[4:] for r in found if not r.reason} == {("f1", "A", date(2025, 3, 1), 1.5), ("f2", "A", None, None)}


def test_message_names_the_table_without_its_database(spark, scratch_dir):
    spark.sql("create database if not exists fleet_test")
    aircraft, flights = spark.createDataFrame([("A", "m", 1.0)], AIRCRAFT_SCHEMA), spark.createDataFrame([], FLIGHT_SCHEMA)
    report, messages = publish_and_notify(spark, aircraft, flights, PublishLayout(scratch_dir), "b", table="fleet_test.status", versioned=True)
    assert report.marker.endswith("/processed/status/_SUCCESS")
    assert [r.table_name for r in messages.collect()] == ["status"]
    broken = aircraft.selectExpr("aircraft_id", "model", "cast(raise_error('made-up failure') as double) as initial_total_flight_hours")
    with pytest.raises(Exception, match="made-up failure"):
        publish_and_notify(spark, broken, flights, PublishLayout(scratch_dir), "b", table="fleet_test.status", versioned=True)
    assert _rows(spark.table("fleet_test.status")) == [("A", "m", 1.0)]
