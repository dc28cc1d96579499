"""Fleet reports and the corrected status run, over a folder of Parquet tables.

As in ``jobs``, a ``<JOB>_SQL`` constant states a job's result in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators import events, fleet, quality
from hourbook.plans.flight_hours_job import run_flight_hours_job
from hourbook.plans.jobs import NOTIFICATION_BACKFILL_SQL, status_table_name, watched_bucket
from hourbook.schemas import AIRCRAFT_ID, STATUS_SCHEMA
from hourbook.session import new_run_dir
from hourbook.sources.tables import DELIVERIES_TABLE, FLIGHT_LOG_TABLE, SNAPSHOT_TABLE, STORAGE_EVENTS_TABLE, read_table, table_path

_VALID_DATE_SQL = """
COALESCE(regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(flight_date, 1, 4) <> '0000'
         AND try_strptime(flight_date, '%Y-%m-%d') IS NOT NULL, FALSE)
"""

CORRECTED_STATUS_JOB_SQL = """
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id, CASE WHEN flight_id IS NULL THEN delivery_offset END
                               ORDER BY delivery_offset DESC) AS age
  FROM flight_deliveries),
hours AS (SELECT aircraft_id, SUM(flight_duration_hours) AS hours FROM versions WHERE age = 1 GROUP BY aircraft_id)
SELECT a.aircraft_id, a.model, a.initial_total_flight_hours + COALESCE(h.hours, 0.0) AS updated_total_flight_hours
FROM fleet_snapshot a LEFT JOIN hours h ON a.aircraft_id = h.aircraft_id
WHERE a.aircraft_id IS NOT NULL
"""


def corrected_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the status table from each delivered flight's last version; return the table.

    Snapshot rows without a key cannot be published and go to a table of rejects first.
    """
    run = new_run_dir(spark, "corrected_status_job")
    aircraft = read_table(spark, tables_dir, SNAPSHOT_TABLE)
    aircraft.where(F.col(AIRCRAFT_ID).isNull()).write.parquet(f"{run}/rejects")
    report = run_flight_hours_job(
        spark,
        aircraft.where(F.col(AIRCRAFT_ID).isNotNull()),
        fleet.last_versions(read_table(spark, tables_dir, DELIVERIES_TABLE)),
        marker_root=f"{run}/bucket",
        versions_root=f"{run}/versions",
        table=status_table_name(spark),
        input_paths=[table_path(tables_dir, x) for x in (SNAPSHOT_TABLE, DELIVERIES_TABLE)],
    )
    return spark.read.schema(STATUS_SCHEMA).parquet(report.target)


INSPECTIONS_DUE_SQL = """
WITH totals AS (
  SELECT a.aircraft_id, a.model, round(a.initial_total_flight_hours, 3) AS b,
         round(a.initial_total_flight_hours + COALESCE(r.hours, 0.0), 3) AS a
  FROM fleet_snapshot a
  LEFT JOIN (SELECT aircraft_id, SUM(flight_duration_hours) AS hours FROM flight_log GROUP BY aircraft_id) r
    ON a.aircraft_id = r.aircraft_id),
marks AS (SELECT *, floor(a / 500) AS reached, greatest(floor(b / 500), 0) AS before
          FROM totals WHERE isfinite(a) AND isfinite(b))
SELECT aircraft_id, model, a AS updated_total_flight_hours, CAST(reached - before AS BIGINT) AS marks_passed,
       reached * 500 AS last_mark
FROM marks WHERE reached > before
"""


def inspections_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft whose flights since the snapshot took them to an inspection."""
    return fleet.inspections_due(read_table(spark, tables_dir, SNAPSHOT_TABLE), read_table(spark, tables_dir, FLIGHT_LOG_TABLE))


MONTHLY_UTILISATION_SQL = f"""
WITH months AS (
  SELECT aircraft_id, CASE WHEN {_VALID_DATE_SQL} THEN substr(flight_date, 1, 7) END AS month,
         COUNT(*) AS flight_rows, SUM(flight_duration_hours) AS flight_hours
  FROM flight_log GROUP BY ALL)
SELECT *, (SELECT SUM(e.flight_hours) FROM months e
           WHERE e.aircraft_id IS NOT DISTINCT FROM m.aircraft_id AND e.month <= m.month) AS hours_to_date
FROM months m
"""


def monthly_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and hours per aircraft and calendar month."""
    return fleet.monthly_utilisation(read_table(spark, tables_dir, FLIGHT_LOG_TABLE))


LATE_FLIGHT_ROWS_SQL = f"""
SELECT delivery_offset, flight_id, aircraft_id, flight_date, flight_duration_hours,
       CAST(date_diff('day', CAST(flight_date AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days
FROM (SELECT * REPLACE (CASE WHEN {_VALID_DATE_SQL} THEN flight_date END AS flight_date) FROM flight_deliveries)
WHERE date_diff('day', CAST(flight_date AS DATE), CAST(loaded_at AS DATE)) > 30
"""


def late_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows that a roll-up of recent dates would miss."""
    return fleet.late_flight_rows(read_table(spark, tables_dir, DELIVERIES_TABLE))


COMPLETION_GAPS_SQL = f"""
WITH completions AS (
  SELECT DISTINCT n.id, n.table_name, e.time
  FROM ({NOTIFICATION_BACKFILL_SQL}) n JOIN storage_events e ON n.id = e.id WHERE e.time IS NOT NULL),
gaps AS (SELECT table_name, time, epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY table_name ORDER BY time) AS gap
         FROM completions)
SELECT table_name, CAST(MAX(time) AS TIMESTAMP) AS last_completed_at, MAX(gap) / 1000000 AS longest_gap_seconds
FROM gaps GROUP BY table_name
"""


def completion_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per announced table, its latest completion and its longest silence."""
    stored = read_table(spark, tables_dir, STORAGE_EVENTS_TABLE)
    return fleet.completion_gaps(events.notifications(stored, watched_bucket(spark), keep=("time",)))


MISTYPED_AIRCRAFT_KEYS_SQL = """
WITH known AS (SELECT DISTINCT aircraft_id FROM fleet_snapshot WHERE aircraft_id IS NOT NULL),
missed AS (SELECT aircraft_id, COUNT(*) AS flight_rows, SUM(flight_duration_hours) AS flight_hours
           FROM flight_log WHERE aircraft_id NOT IN (FROM known) GROUP BY aircraft_id)
SELECT m.aircraft_id, m.flight_rows, m.flight_hours, list(k.aircraft_id ORDER BY k.aircraft_id) AS similar_ids
FROM missed m JOIN known k ON levenshtein(m.aircraft_id, k.aircraft_id) = 1
GROUP BY ALL
"""


def mistyped_aircraft_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight keys outside the snapshot that are one character away from keys in it."""
    return quality.mistyped_aircraft_keys(read_table(spark, tables_dir, SNAPSHOT_TABLE), read_table(spark, tables_dir, FLIGHT_LOG_TABLE))


FLYING_STREAKS_SQL = f"""
WITH daily AS (SELECT aircraft_id, CAST(flight_date AS DATE) AS day, COUNT(*) AS n, SUM(flight_duration_hours) AS hours
               FROM (SELECT * FROM flight_log WHERE {_VALID_DATE_SQL}) WHERE aircraft_id IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY aircraft_id ORDER BY day) AS INTEGER) AS streak FROM daily)
SELECT aircraft_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days, SUM(n)::BIGINT AS flight_rows, SUM(hours) AS flight_hours
FROM marked GROUP BY aircraft_id, streak
"""


def flying_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of days on which an aircraft flew daily."""
    return fleet.flying_streaks(read_table(spark, tables_dir, FLIGHT_LOG_TABLE))
