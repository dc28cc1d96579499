"""Plan shape: one join, pruned and filtered scans, no Python, no eager jobs."""

from __future__ import annotations

from hourbook.operators import (
    duplicate_flights,
    event_audit,
    key_spelling_variants,
    notifications,
    roll_up,
    rollup_row_counts,
    unmatched_flights,
    unusable_totals,
)
from hourbook.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_plan(spark, sf01):
    df = jobs.updated_status(spark, sf01)
    plan = _plan(df)
    assert plan.count("Join") == 1
    assert "LeftOuter" in plan
    assert "partial_sum" in plan
    assert "ReadSchema: struct<aircraft_id:string,flight_duration_hours:double>" in plan
    assert "PushedFilters: [IsNotNull(aircraft_id)]" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_python_anywhere(spark, sf001):
    for name in ("unmatched_flights", "csv_malformed_lines", "event_audit", "event_log_rejects",
                 "invalid_flight_dates", "duplicate_flights", "rollup_row_counts"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_reports_read_only_needed_columns(spark, sf01):
    plan = _plan(jobs.invalid_durations(spark, sf01))
    assert "ReadSchema: struct<flight_id:string,aircraft_id:string,flight_duration_hours:double>" in plan
    plan = _plan(jobs.event_audit(spark, sf01))
    assert "time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_rollup_counts_read_the_flight_log_once(spark, sf01):
    plan = _plan(jobs.rollup_row_counts(spark, sf01))
    assert "Join" not in plan
    assert plan.count("flight_log.parquet") == 1


JOB_NAMES = sorted(
    name for name, value in vars(jobs).items()
    if callable(value) and not name.startswith("_") and f"{name.upper()}_SQL" in vars(jobs)
)


def test_no_job_pairs_rows_or_runs_python(spark, sf001):
    assert len(JOB_NAMES) >= 40
    for name in JOB_NAMES:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan, name
        assert "NestedLoopJoin" not in plan, name
        assert not any(node in plan for node in PYTHON_NODES), name


def test_contract_check_reads_only_the_snapshot(spark, sf01):
    from hourbook.operators import roll_up, status_contract_check

    snapshot = spark.read.parquet(f"{sf01}/fleet_snapshot.parquet")
    flights = spark.read.parquet(f"{sf01}/flight_log.parquet")
    plan = _plan(status_contract_check(roll_up(snapshot, flights)))
    assert "flight_log.parquet" not in plan
    assert "Join" not in plan
