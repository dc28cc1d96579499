"""CSV inputs: Spark's reader on real files, and the line-table parser."""

from __future__ import annotations

import os

import pytest

from hourbook.operators import roll_up
from hourbook.schemas import CSV_LINE_SCHEMA
from hourbook.sources import (
    read_aircraft_csv,
    read_flights_csv,
)
from tests.compare import assert_same_rows

# Made-up exports with the usual defects: a repeated key, an empty total, a
# blank line, padded and lower-case keys, bad numbers, a field too many.
DIRTY_AIRCRAFT = """aircraft_id,model,initial_total_flight_hours
K1,M1,100.0
K1,M1b,200.0
K2,M2,10.0
K3,,
K4,M4,1.0
K5,M5,2.0
K6,M6,5.0
,M7,9.0
"""

DIRTY_FLIGHTS = """flight_id,aircraft_id,flight_date,flight_duration_hours
E1,K1,2025-01-01,2.5
E2,K1,not-a-date,1.5
E3,K2,2025-01-01,abc
E4,,2025-01-01,4.0
E5,K3,2025-01-01
E6,K3,2025-01-01,1.0,extra

E7, K1,2025-01-01, 8.0
E8,K4,2025-01-01,NaN
E9,K5,2025-01-01,-3.0
E1,K1,2025-01-01,2.5
E10,K9,2025-01-01,7.0
E11,"",2025-01-01,"1,5"
E12,k1,2025-01-01,1e1
"""

EXPECTED_DIRTY = [
    ("K1", "M1", 106.5),
    ("K1", "M1b", 206.5),
    ("K2", "M2", 10.0),
    ("K3", None, None),
    ("K4", "M4", float("nan")),
    ("K5", "M5", -1.0),
    ("K6", "M6", 5.0),
    (None, "M7", 9.0),
]


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_dirty_csv_files_through_spark_reader(spark, scratch_dir):
    aircraft = read_aircraft_csv(spark, _write(scratch_dir, "aircraft.csv", DIRTY_AIRCRAFT))
    flights = read_flights_csv(spark, _write(scratch_dir, "flights.csv", DIRTY_FLIGHTS))
    assert len(aircraft.collect()) == 8
    assert len(flights.collect()) == 13
    assert_same_rows([tuple(r) for r in roll_up(aircraft, flights).collect()], EXPECTED_DIRTY)


def test_columns_bind_by_position(spark, scratch_dir):
    swapped = "model,aircraft_id,initial_total_flight_hours\nB737,A001,10.0\n"
    rows = read_aircraft_csv(spark, _write(scratch_dir, "swapped.csv", swapped)).collect()
    assert [tuple(r) for r in rows] == [("B737", "A001", 10.0)]


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CSV_LINE_SCHEMA)
