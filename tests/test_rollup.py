"""Roll-up semantics: unit cases, edge rules and properties."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from hourbook.operators import (
    add_hours,
    coalesce_zero,
    derive_columns,
    left_join_recent,
    project_status,
    recent_hours,
    roll_up,
    updated_status,
)
from hourbook.schemas import AIRCRAFT_SCHEMA, FLIGHT_SCHEMA, RECENT_HOURS_SCHEMA
from tests.compare import assert_same_rows

FLIGHTS = [
    ("north-1", "KITE", "2024-02-03", 0.75),
    ("north-2", "KITE", "2024-02-29", 2.5),
    ("south-1", "HERON", "2024-03-01", 7.25),
    ("south-2", "SWIFT", "2024-03-02", 4.0),
    ("south-3", "SWIFT", "2024-03-02", 0.5),
]


def _totals(df, key="aircraft_id", value="updated_total_flight_hours"):
    return sorted(((r[key], r[value]) for r in df.collect()), key=lambda kv: (kv[0] is None, kv[0] or ""))


def test_sum_per_aircraft(spark):
    out = recent_hours(spark.createDataFrame(FLIGHTS, FLIGHT_SCHEMA))
    assert out.columns == ["aircraft_id", "recent_flight_hours"]
    got = dict(_totals(out, value="recent_flight_hours"))
    assert got == {"KITE": 3.25, "HERON": 7.25, "SWIFT": 4.5}


def test_apply_sums_to_snapshot(spark):
    aircraft = spark.createDataFrame(
        [("KITE", "Glider", 12.5), ("HERON", "Seaplane", 640.0), ("OWL", None, 0.0)], AIRCRAFT_SCHEMA
    )
    recent = spark.createDataFrame([("KITE", 3.25), ("HERON", 10.0)], RECENT_HOURS_SCHEMA)
    out = updated_status(aircraft, recent)
    assert set(out.columns) == {"aircraft_id", "model", "updated_total_flight_hours"}
    got = dict(_totals(out))
    assert got == pytest.approx({"KITE": 15.75, "HERON": 650.0, "OWL": 0.0})


def test_sample_run(spark):
    aircraft = spark.createDataFrame(
        [
            ("KITE", "Glider", 12.5),
            ("HERON", "Seaplane", 640.0),
            ("OWL", None, 31.0),
        ],
        AIRCRAFT_SCHEMA,
    )
    got = dict(_totals(roll_up(aircraft, spark.createDataFrame(FLIGHTS, FLIGHT_SCHEMA))))
    assert got == pytest.approx(
        {"KITE": 15.75, "HERON": 647.25, "OWL": 31.0}
    )


def test_edge_rules(spark):
    """NULL start stays NULL, NaN spreads, negatives subtract, keys match exactly,
    NULL keys never join, repeats count again, unknown aircraft drop out."""
    aircraft = spark.createDataFrame(
        [
            ("K1", "M1", 100.0),
            ("K1", "M1b", 200.0),
            ("K2", "M2", 10.0),
            ("K3", None, None),
            ("K4", "M4", 1.0),
            ("K5", "M5", 2.0),
            ("K6", "M6", 5.0),
            (None, "M7", 9.0),
        ],
        AIRCRAFT_SCHEMA,
    )
    flights = spark.createDataFrame(
        [
            ("E1", "K1", "2025-01-01", 2.5),
            ("E2", "K1", "not-a-date", 1.5),
            ("E3", "K2", "2025-01-01", None),
            ("E4", None, "2025-01-01", 4.0),
            ("E5", "K3", "2025-01-01", None),
            ("E6", "K3", "2025-01-01", 1.0),
            ("E7", " K1", "2025-01-01", 8.0),
            ("E8", "K4", "2025-01-01", float("nan")),
            ("E9", "K5", "2025-01-01", -3.0),
            ("E1", "K1", "2025-01-01", 2.5),
            ("E10", "K9", "2025-01-01", 7.0),
            ("E12", "k1", "2025-01-01", 10.0),
        ],
        FLIGHT_SCHEMA,
    )
    rows = [tuple(r) for r in roll_up(aircraft, flights).collect()]
    assert_same_rows(
        rows,
        [
            ("K1", "M1", 106.5),
            ("K1", "M1b", 206.5),
            ("K2", "M2", 10.0),
            ("K3", None, None),
            ("K4", "M4", float("nan")),
            ("K5", "M5", -1.0),
            ("K6", "M6", 5.0),
            (None, "M7", 9.0),
        ],
    )


def test_all_null_group_sums_to_null_then_counts_as_zero(spark):
    flights = spark.createDataFrame([("E1", "K", None, None), ("E2", "K", None, None)], FLIGHT_SCHEMA)
    assert recent_hours(flights).collect()[0]["recent_flight_hours"] is None
    aircraft = spark.createDataFrame([("K", "M", 3.0)], AIRCRAFT_SCHEMA)
    assert roll_up(aircraft, flights).collect()[0]["updated_total_flight_hours"] == 3.0


def test_null_key_forms_one_group(spark):
    flights = spark.createDataFrame([("E1", None, None, 1.0), ("E2", None, None, 2.0)], FLIGHT_SCHEMA)
    rows = recent_hours(flights).collect()
    assert [(r[0], r[1]) for r in rows] == [(None, 3.0)]


def test_building_blocks(spark):
    aircraft = spark.createDataFrame([("A", "M", 1.0), ("B", "N", 2.0)], AIRCRAFT_SCHEMA)
    recent = spark.createDataFrame([("A", 0.5)], RECENT_HOURS_SCHEMA)
    joined = left_join_recent(aircraft, recent)
    assert joined.count() == 2
    derived = derive_columns(joined)
    assert derived.columns[-2:] == ["recent_hours_cleaned", "updated_total_flight_hours"]
    out = project_status(derived)
    assert out.columns == ["aircraft_id", "model", "updated_total_flight_hours"]
    assert dict(_totals(out)) == {"A": 1.5, "B": 2.0}
    one = spark.range(1).select(
        coalesce_zero(F.lit(None).cast("double")).alias("z"),
        add_hours(F.lit(None).cast("double"), F.lit(1.0)).alias("n"),
    ).first()
    assert one["z"] == 0.0 and one["n"] is None


def _brute_force(aircraft, flights):
    sums: dict[str, list[float]] = {}
    for _, key, _, hours in flights:
        if key is not None and hours is not None:
            sums.setdefault(key, []).append(hours)
    out = []
    for key, model, base in aircraft:
        s = math.fsum(sums.get(key, [])) if key is not None else 0.0
        out.append((key, model, None if base is None else base + s))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_and_ignores_partitioning(spark, seed):
    rng = random.Random(seed)
    keys = [f"AC{i:03d}" for i in range(30)] + [None, "ac001", " AC002"]
    aircraft = [
        (rng.choice(keys), rng.choice(["M1", None, "Ø-long " * 40]), rng.choice([None, 0.0, rng.uniform(0, 5e4)]))
        for _ in range(60)
    ]
    flights = [
        (f"F{i}", rng.choice(keys + ["AC999"]), rng.choice(["2025-01-01", "bad", None]),
         rng.choice([None, -1.0, 0.0, round(rng.uniform(0.25, 18.5), 2)]))
        for i in range(500)
    ]
    a_df = spark.createDataFrame(aircraft, AIRCRAFT_SCHEMA)
    f_df = spark.createDataFrame(flights, FLIGHT_SCHEMA)
    expected = _brute_force(aircraft, flights)
    assert_same_rows([tuple(r) for r in roll_up(a_df, f_df).collect()], expected)
    shuffled = roll_up(a_df.repartition(5), f_df.repartition(7, "flight_date"))
    assert_same_rows([tuple(r) for r in shuffled.collect()], expected)


def test_empty_log_changes_no_total(spark):
    aircraft = spark.createDataFrame([("A", "M", 1.0), ("A", "M", 1.0), (None, None, 2.0)], AIRCRAFT_SCHEMA)
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    assert_same_rows(
        [tuple(r) for r in roll_up(aircraft, empty).collect()],
        [("A", "M", 1.0), ("A", "M", 1.0), (None, None, 2.0)],
    )


def test_rows_equal_snapshot_rows_on_real_tables(spark, sf01):
    from hourbook.plans import jobs

    status = jobs.updated_status(spark, sf01)
    snapshot = spark.read.parquet(f"{sf01}/fleet_snapshot.parquet")
    assert status.count() == snapshot.count()


def test_status_preview_is_a_sub_multiset(spark, sf01, odd):
    from collections import Counter

    from hourbook.plans import jobs

    for tables in (sf01, odd):
        status = Counter(tuple(r) for r in jobs.updated_status(spark, tables).collect() if r[2] == r[2])
        sample = [tuple(r) for r in jobs.status_preview(spark, tables).collect()]
        assert len(sample) == min(10, jobs.updated_status(spark, tables).count())
        finite = Counter(r for r in sample if r[2] == r[2])
        assert all(status[row] >= n for row, n in finite.items())


def test_show_preview_prints_whole_values(spark, capsys):
    from hourbook.operators import show_preview

    long_model = "Velmor VM-321neo, freighter conversion " * 8
    status = spark.createDataFrame([("A1", long_model, 1.0)], "aircraft_id string, model string, updated_total_flight_hours double")
    show_preview(status, 5, label="status")
    printed = capsys.readouterr().out
    assert long_model in printed
    assert "updated_total_flight_hours: double" in printed


def test_status_preview_size_is_a_setting(spark, sf001):
    from hourbook.plans import jobs

    spark.conf.set(jobs.PREVIEW_ROWS_KEY, "3")
    try:
        assert jobs.status_preview(spark, sf001).count() == 3
    finally:
        spark.conf.unset(jobs.PREVIEW_ROWS_KEY)
    assert jobs.status_preview(spark, sf001).count() == 10
