"""Fleet reports against rows worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime

from hourbook.operators import diagnostics, events, fleet, quality
from hourbook.schemas import AIRCRAFT_SCHEMA, DELIVERY_SCHEMA, FLIGHT_SCHEMA, STATUS_SCHEMA

NAN, INF = float("nan"), float("inf")
DAY = datetime(2025, 3, 1, 12)


def _rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_last_version_of_a_flight_counts(spark):
    rows = [
        (1, DAY, "f1", "A", None, 2.0), (5, DAY, "f1", "B", None, None), (3, DAY, "f1", "A", None, 9.0),
        (2, DAY, None, "A", None, 1.0), (4, DAY, None, "A", None, 1.5),
    ]
    assert _rows(fleet.last_versions(spark.createDataFrame(rows, DELIVERY_SCHEMA))) == {("B", None), ("A", 1.0), ("A", 1.5)}


def test_inspections_due(spark):
    aircraft = [("A", "m", 499.0), ("B", None, 500.0), ("C", "m", -20.0), ("D", "m", NAN), ("E", "m", None), ("F", "m", 990.0), (None, "m", 1.0)]
    flights = [("1", "A", None, 1.0), ("2", "B", None, 499.9), ("3", "C", None, 1520.0), ("4", "D", None, 900.0), ("5", "F", None, -500.0)]
    due = fleet.inspections_due(spark.createDataFrame(aircraft, AIRCRAFT_SCHEMA), spark.createDataFrame(flights, FLIGHT_SCHEMA))
    assert _rows(due) == {("A", "m", 500.0, 1, 500.0), ("C", "m", 1500.0, 3, 1500.0)}


def test_monthly_utilisation(spark):
    flights = [
        ("1", "A", "2025-01-31", 1.0), ("2", "A", "2025-01-02", None), ("3", "A", "2025-03-01", 2.0), ("4", "A", "2025-02-30", 4.0),
        ("5", "A", None, 8.0), ("6", None, "2024-02-29", None),
    ]
    assert _rows(fleet.monthly_utilisation(spark.createDataFrame(flights, FLIGHT_SCHEMA))) == {
        ("A", "2025-01", 2, 1.0, 1.0), ("A", "2025-03", 1, 2.0, 3.0), ("A", None, 2, 12.0, None), (None, "2024-02", 1, None, None),
    }


def test_late_flight_rows(spark):
    rows = [(i, DAY, None, None, date, None) for i, date in enumerate(["2025-01-30", "2025-01-29", "2025-13-01", None, "2025-04-01"])]
    assert _rows(fleet.late_flight_rows(spark.createDataFrame(rows, DELIVERY_SCHEMA))) == {(1, None, None, "2025-01-29", None, 31)}


def test_completion_gaps(spark):
    at = [datetime(2025, 3, 1, 10, 59, 59, 500_000), datetime(2025, 3, 1, 11, 0, 1), datetime(2025, 3, 1, 11, 0, 2)]
    rows = [("1", "t", at[0]), ("2", "t", at[1]), ("2", "t", at[1]), ("3", "t", at[2]), ("4", "u", at[0]), ("4", "u", at[0]),
            ("5", "v", at[0]), ("6", "v", at[0]), ("7", "w", None)]
    found = fleet.completion_gaps(spark.createDataFrame(rows, "id string, table_name string, time timestamp"))
    assert _rows(found) == {("t", at[2], 1.5), ("u", at[0], None), ("v", at[0], 0.0)}


def test_invalid_durations(spark):
    flights = [("1", "A", None, None), ("2", "A", None, NAN), ("3", "A", None, -INF), ("4", "A", None, -0.5), ("5", "A", None, 0.0)]
    found = quality.invalid_durations(spark.createDataFrame(flights, FLIGHT_SCHEMA)).select("flight_id", "problem")
    assert _rows(found) == {("1", "missing"), ("2", "nan"), ("3", "infinite"), ("4", "negative")}


def test_unusable_totals(spark):
    aircraft = [("A", "m", None), ("B", "m", NAN), ("C", "m", 5.0), ("D", "m", 6.0), ("E", "m", INF), ("F", "m", INF)]
    flights = [("1", "A", None, 2.0), ("2", "C", None, NAN), ("3", "D", None, 1.0), ("4", "E", None, -INF), ("5", "F", None, 1.0)]
    found = quality.unusable_totals(spark.createDataFrame(aircraft, AIRCRAFT_SCHEMA), spark.createDataFrame(flights, FLIGHT_SCHEMA))
    assert _rows(found.select("aircraft_id", "cause")) == {("A", "missing_start"), ("B", "nan_start"), ("C", "nan_flights"), ("E", "opposite_infinities")}


def test_hours_by_model(spark):
    status = spark.createDataFrame([("A", "m", 1.5), ("B", "m", None), ("C", "m", 2.0), ("D", None, 4.0)], STATUS_SCHEMA)
    assert _rows(diagnostics.hours_by_model(status)) == {("m", 3, 1, 3.5), (None, 1, 0, 4.0)}


def test_notifications_per_table(spark):
    messages = spark.createDataFrame([("1", "t"), ("1", "t"), ("2", "t"), ("3", "u")], "id string, table_name string")
    assert _rows(events.notifications_per_table(messages)) == {("t", 3, 2), ("u", 1, 1)}


def test_streaks_cross_months_and_leap_days(spark):
    days = ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-01", "2024-03-03", "2023-02-28", "2023-03-01", "2023-02-29", None, "2024-3-2"]
    flights = [(str(i), "A", day, 1.0) for i, day in enumerate(days)] + [("x", None, "2024-03-02", 1.0), ("y", "B", "2024-03-02", None)]
    found = _rows(fleet.flying_streaks(spark.createDataFrame(flights, FLIGHT_SCHEMA)))
    assert found == {
        ("A", date(2024, 2, 28), date(2024, 3, 1), 3, 4, 4.0), ("A", date(2024, 3, 3), date(2024, 3, 3), 1, 1, 1.0),
        ("A", date(2023, 2, 28), date(2023, 3, 1), 2, 2, 2.0), ("B", date(2024, 3, 2), date(2024, 3, 2), 1, 1, None),
    }


def test_streaks_match_single_days_in_any_time_zone(spark):
    rng = random.Random(5)
    # Around the changes to and from summer time, and near both ends of the calendar.
    days = [date(y, m, d) for y, m in [(1, 1), (2024, 3), (2024, 11), (9999, 12)] for d in range(1, 31)]
    flown = [(key, rng.choice(days)) for key in "ABC" for _ in range(90)]
    expected = set()
    for key, day in set(flown):
        if (key, date.fromordinal(max(1, day.toordinal() - 1))) in flown and day > date.min:
            continue
        last = day.toordinal()
        while (key, date.fromordinal(last + 1)) in flown:
            last += 1
        rows = sum(k == key and day.toordinal() <= x.toordinal() <= last for k, x in flown)
        expected.add((key, day, date.fromordinal(last), last - day.toordinal() + 1, rows, rows * 0.5))
    flights = spark.createDataFrame([("f", key, day.isoformat(), 0.5) for key, day in flown], FLIGHT_SCHEMA).repartition(5)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert _rows(fleet.flying_streaks(flights)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streaks_take_one_shuffle_and_no_hash_table(spark):
    flights = spark.createDataFrame([("1", "A", "2024-02-28", 1.0)], FLIGHT_SCHEMA)
    plan = fleet.flying_streaks(flights)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortAggregate" in plan and "HashAggregate" not in plan


def test_mistyped_keys_match_all_pairs(spark):
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(2)
    known = {"".join(rng.choices("abé", k=rng.randrange(6))) for _ in range(60)}
    flown = {"".join(rng.choices("abé", k=rng.randrange(7))) for _ in range(150)}
    aircraft = spark.createDataFrame([(x, None, 0.0) for x in [*known, *known, None]], AIRCRAFT_SCHEMA)
    flights = spark.createDataFrame([("f", x, None, 1.5) for x in [*flown, *flown, None]], FLIGHT_SCHEMA)
    result = quality.mistyped_aircraft_keys(aircraft, flights)
    similar = {x: sorted(k for k in known if distance(x, k) == 1) for x in flown - known}
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == {x: (2, 3.0, near) for x, near in similar.items() if near}
    plan = result._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
