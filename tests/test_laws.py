"""Relations that must hold between the reports, on every table folder."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourbook.plans import jobs


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and (math.isnan(a) or math.isnan(b)):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_unmatched_and_matched_groups_make_up_recent_hours(spark, request, folder):
    tables = request.getfixturevalue(folder)
    recent = {r[0]: r[1] for r in jobs.recent_hours(spark, tables).collect()}
    unmatched = {r["aircraft_id"]: r for r in jobs.unmatched_flights(spark, tables).collect()}
    snapshot_keys = {r[0] for r in spark.read.parquet(f"{tables}/fleet_snapshot.parquet").select("aircraft_id").collect()}
    matched = {k for k in recent if k is not None and k in snapshot_keys}
    assert set(unmatched) | matched == set(recent)
    assert not set(unmatched) & matched
    for key, row in unmatched.items():
        assert _same(row["flight_hours"], recent[key])


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_spelling_variants_are_unmatched_groups(spark, request, folder):
    tables = request.getfixturevalue(folder)
    unmatched = {r["aircraft_id"]: r for r in jobs.unmatched_flights(spark, tables).collect()}
    for row in jobs.key_spelling_variants(spark, tables).collect():
        twin = unmatched[row["aircraft_id"]]
        assert twin["flight_rows"] == row["flight_rows"]
        assert _same(twin["flight_hours"], row["flight_hours"])


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_status_rows_equal_snapshot_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    counts = jobs.rollup_row_counts(spark, tables).first()
    assert counts["status_rows"] == counts["aircraft_rows"]
    assert counts["recent_hours_rows"] == jobs.recent_hours(spark, tables).count()


KEYS = st.sampled_from(["AC1", "ac1", " AC1", "AC1\t", "AC2", "AC3 ", "\nAC3", "A C", None])
HOURS = st.sampled_from([1.5, 0.0, -2.0, None])


def _python_reports(snapshot_keys, flights):
    exact = {k for k in snapshot_keys if k is not None}
    normalized = {k.strip(" \t\r\n").upper() for k in exact}
    groups: dict = {}
    for key, hours in flights:
        groups.setdefault(key, []).append(hours)

    def total(values):
        present = [v for v in values if v is not None]
        return math.fsum(present) if present else None

    unmatched = sorted(
        ((k, len(v), total(v)) for k, v in groups.items() if k is None or k not in exact),
        key=lambda row: (row[0] is None, row[0] or ""),
    )
    variants = sorted(
        (k, k.strip(" \t\r\n").upper(), n, h)
        for k, n, h in unmatched
        if k is not None and k.strip(" \t\r\n").upper() in normalized
    )
    return unmatched, variants


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(KEYS, max_size=6), st.lists(st.tuples(KEYS, HOURS), max_size=25))
def test_key_reports_match_python(spark, snapshot_keys, flights):
    from hourbook.operators import key_spelling_variants, unmatched_flights
    from hourbook.schemas import AIRCRAFT_SCHEMA, FLIGHT_SCHEMA

    aircraft = spark.createDataFrame([(k, "M", 1.0) for k in snapshot_keys], AIRCRAFT_SCHEMA)
    log = spark.createDataFrame([(f"F{i}", k, None, h) for i, (k, h) in enumerate(flights)], FLIGHT_SCHEMA)
    want_unmatched, want_variants = _python_reports(snapshot_keys, flights)
    got_unmatched = sorted(
        (tuple(r) for r in unmatched_flights(aircraft, log).collect()),
        key=lambda row: (row[0] is None, row[0] or ""),
    )
    assert len(got_unmatched) == len(want_unmatched)
    for got, want in zip(got_unmatched, want_unmatched):
        assert got[:2] == want[:2] and _same(got[2], want[2])
    got_variants = sorted(tuple(r) for r in key_spelling_variants(aircraft, log).collect())
    assert [v[:3] for v in got_variants] == [v[:3] for v in want_variants]


def test_status_delta(spark):
    from hourbook.operators.quality import status_delta

    schema = "aircraft_id string, model string, updated_total_flight_hours double"
    before = spark.createDataFrame([("KITE", "Glider", 10.0), ("KITE", "Glider", 12.0), ("OWL", None, None)], schema)
    after = spark.createDataFrame([("KITE", "Glider", 15.5), (None, "Kite", 1.0)], schema)
    assert {tuple(r) for r in status_delta(before, after).collect()} == {
        ("KITE", 2, 1, 12.0, 15.5, 3.5), ("OWL", 1, 0, None, None, None), (None, 0, 1, None, 1.0, None)
    }
