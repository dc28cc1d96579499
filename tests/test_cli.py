"""The command line runs the batch job and the notification stream."""

from __future__ import annotations

import os

from hourbook.__main__ import main
from hourbook.plans import jobs
from tests.compare import assert_same_rows

# Made-up exports in the shape the job reads.
AIRCRAFT = "aircraft_id,model,initial_total_flight_hours\nKITE,Glider,12.5\nOWL,Night plane,31\n"
FLIGHTS = "flight_id,aircraft_id,flight_date,flight_duration_hours\nnorth-1,KITE,2024-02-03,0.75\nnorth-2,KITE,2024-02-29,2.5\n"


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_flight_hours_command(spark, scratch_dir):
    aircraft = _write(os.path.join(scratch_dir, "raw", "aircraft", "a.csv"), AIRCRAFT)
    flights = _write(os.path.join(scratch_dir, "raw", "flights", "f.csv"), FLIGHTS)
    target = os.path.join(scratch_dir, "tables", "status")
    code = main([
        "flight-hours", "--aircraft", aircraft, "--flights", flights,
        "--marker-root", scratch_dir, "--target", target, "--table", "status",
    ])
    assert code == 0
    assert os.path.exists(os.path.join(scratch_dir, "processed", "status", "_SUCCESS"))
    assert_same_rows(
        [tuple(r) for r in spark.read.parquet(target).collect()],
        [("KITE", "Glider", 15.75), ("OWL", "Night plane", 31.0)],
    )


def test_notify_command(spark, sf001, scratch_dir):
    outbox = os.path.join(scratch_dir, "outbox")
    code = main([
        "notify", "--events", f"{sf001}/storage_events.parquet", "--outbox", outbox,
        "--checkpoint", os.path.join(scratch_dir, "ckpt"), "--bucket", jobs.DEFAULT_WATCHED_BUCKET,
    ])
    assert code == 0
    assert spark.read.parquet(outbox).count() == jobs.notification_backfill(spark, sf001).count()
