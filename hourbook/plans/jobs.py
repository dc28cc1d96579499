"""Every job of the library, run over a folder of Parquet tables.

Each function takes a session and a folder holding ``fleet_snapshot``,
``flight_log``, ``storage_events``, ``event_log_lines`` and ``csv_drops``
(``<name>.parquet`` each) and returns a DataFrame.  Read-only jobs return
their lazy result.  Jobs with side effects (publishing a table, running a
stream into an outbox) do their work in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.

Deployment settings come from the session: ``hourbook.watchedBucket`` (the
bucket whose markers are announced), ``hourbook.statusTable`` (the name of
the published table), ``hourbook.publisherFactory`` (the broker client) and
``hourbook.previewRows`` (rows of the unordered status preview, 10 by default).

Where SQL can state a job's result, a ``<JOB>_SQL`` constant beside it
holds that statement in DuckDB's dialect over the same tables, registered
as views under their table names; the tests compare the two.
"""

from __future__ import annotations

import functools
import importlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.messages import encode_utf8 as utf8_of
from hourbook.functions.messages import format_message as message_of
from hourbook.functions.messages import object_uri as object_uri_of
from hourbook.operators import contract, diagnostics, events, quality, rollup
from hourbook.operators.contract import ContractViolation
from hourbook.plans.flight_hours_job import run_flight_hours_job
from hourbook.plans.publish import PublishLayout
from hourbook.plans.publish import publish_and_notify as _publish_and_notify
from hourbook.schemas import AIRCRAFT_ID, AIRCRAFT_SCHEMA, DEFAULT_STATUS_TABLE, NOTIFICATION_SCHEMA, STATUS_SCHEMA
from hourbook.session import file_size, new_run_dir, path_exists, ship_package
from hourbook.sinks.broker import FolderPublisher, publish_and_record, read_receipts, start_broker_stream
from hourbook.sinks.outbox import read_delivered, start_outbox_delivery
from hourbook.sinks.tables import append_outbox
from hourbook.sinks.tables import overwrite_table as write_table
from hourbook.sources import csv_lines, event_log
from hourbook.sources.tables import (
    CSV_DROPS_TABLE,
    EVENT_LOG_TABLE,
    FLIGHT_LOG_TABLE,
    SNAPSHOT_TABLE,
    STORAGE_EVENTS_TABLE,
    read_table,
    stream_table,
    table_path,
)
from hourbook.streaming.notifications import (
    read_outbox,
    start_event_log_stream,
    start_notification_stream,
)
from hourbook.streaming.rollup import start_streaming_rollup

log = logging.getLogger(__name__)

# The bucket whose completion markers the deployment announces.
DEFAULT_WATCHED_BUCKET = "fleet-data-q7r2"
WATCHED_BUCKET_KEY = "hourbook.watchedBucket"
STATUS_TABLE_KEY = "hourbook.statusTable"
PUBLISHER_FACTORY_KEY = "hourbook.publisherFactory"
PREVIEW_ROWS_KEY = "hourbook.previewRows"
PREVIEW_ROWS = 10


def watched_bucket(spark: SparkSession) -> str:
    return spark.conf.get(WATCHED_BUCKET_KEY, DEFAULT_WATCHED_BUCKET)


def status_table_name(spark: SparkSession) -> str:
    return spark.conf.get(STATUS_TABLE_KEY, DEFAULT_STATUS_TABLE)


def preview_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(PREVIEW_ROWS_KEY, str(PREVIEW_ROWS)))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT_TABLE)


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLIGHT_LOG_TABLE)


def _storage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORAGE_EVENTS_TABLE)


def _event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_LOG_TABLE)


def _csv_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_DROPS_TABLE)


# The completion sentence in SQL, for the result statements below.
_MESSAGE_SQL = "'Pipeline Spark terminé avec succès pour la table BigQuery ''' || table_name || '''.'"

# --- roll-up -----------------------------------------------------------------


RECENT_HOURS_SQL = """
SELECT aircraft_id, SUM(flight_duration_hours) AS recent_flight_hours
FROM flight_log GROUP BY aircraft_id
"""


def recent_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed flight hours per exact aircraft key over the whole log."""
    return rollup.recent_hours(_flights(spark, tables_dir))


UPDATED_STATUS_SQL = """
SELECT a.aircraft_id, a.model,
       a.initial_total_flight_hours + COALESCE(r.hours, 0.0) AS updated_total_flight_hours
FROM fleet_snapshot a
LEFT JOIN (SELECT aircraft_id, SUM(flight_duration_hours) AS hours
           FROM flight_log GROUP BY aircraft_id) r
  ON a.aircraft_id = r.aircraft_id
"""


def updated_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per snapshot row: starting total plus summed hours."""
    return rollup.roll_up(_snapshot(spark, tables_dir), _flights(spark, tables_dir))


ROLLUP_ROW_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM fleet_snapshot) AS aircraft_rows,
       (SELECT COUNT(*) FROM flight_log) AS flight_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT aircraft_id FROM flight_log)) AS recent_hours_rows,
       (SELECT COUNT(*) FROM ({UPDATED_STATUS_SQL})) AS status_rows
"""


def rollup_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both inputs, of the per-aircraft sums and of the result."""
    return diagnostics.rollup_row_counts(_snapshot(spark, tables_dir), _flights(spark, tables_dir))


STATUS_CONTRACT_CHECK_SQL = f"""
SELECT COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE aircraft_id IS NULL) AS null_key_rows,
       TRUE AS schema_ok,
       COUNT(*) FILTER (WHERE aircraft_id IS NULL) = 0 AS passed
FROM ({UPDATED_STATUS_SQL})
"""


def status_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll-up result checked against the status table's contract."""
    return contract.status_contract_check(updated_status(spark, tables_dir), STATUS_SCHEMA)


def status_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A few untruncated status rows for a human check.

    The snapshot rows are taken first, so only their flights are summed.
    """
    sample = diagnostics.preview(_snapshot(spark, tables_dir), preview_rows(spark)).collect()
    flights = _flights(spark, tables_dir).where(F.col(AIRCRAFT_ID).isin([row[AIRCRAFT_ID] for row in sample]))
    return rollup.roll_up(spark.createDataFrame(sample, AIRCRAFT_SCHEMA), flights)


# --- data-quality reports ----------------------------------------------------


UNMATCHED_FLIGHTS_SQL = """
SELECT f.aircraft_id, COUNT(*) AS flight_rows, SUM(f.flight_duration_hours) AS flight_hours
FROM flight_log f
WHERE NOT EXISTS (SELECT 1 FROM fleet_snapshot a WHERE a.aircraft_id = f.aircraft_id)
GROUP BY f.aircraft_id
"""


def unmatched_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_flights(_snapshot(spark, tables_dir), _flights(spark, tables_dir))


KEY_SPELLING_VARIANTS_SQL = f"""
WITH unmatched AS ({UNMATCHED_FLIGHTS_SQL}),
norm AS (SELECT DISTINCT upper(trim(aircraft_id, ' ' || chr(9) || chr(13) || chr(10))) AS k
         FROM fleet_snapshot WHERE aircraft_id IS NOT NULL)
SELECT u.aircraft_id, upper(trim(u.aircraft_id, ' ' || chr(9) || chr(13) || chr(10))) AS normalized_id,
       u.flight_rows, u.flight_hours
FROM unmatched u
WHERE u.aircraft_id IS NOT NULL
  AND upper(trim(u.aircraft_id, ' ' || chr(9) || chr(13) || chr(10))) IN (SELECT k FROM norm)
"""


def key_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_spelling_variants(_snapshot(spark, tables_dir), _flights(spark, tables_dir))


DUPLICATE_FLIGHTS_SQL = """
SELECT flight_id, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS versions
FROM (SELECT flight_id, aircraft_id, flight_date,
             CASE WHEN flight_duration_hours = 0 THEN 0.0 ELSE flight_duration_hours END AS d,
             COUNT(*) AS copies
      FROM flight_log WHERE flight_id IS NOT NULL
      GROUP BY flight_id, aircraft_id, flight_date, d)
GROUP BY flight_id HAVING SUM(copies) >= 2
"""


def duplicate_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_flights(_flights(spark, tables_dir))


DUPLICATE_AIRCRAFT_SQL = """
SELECT aircraft_id, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS versions
FROM (SELECT aircraft_id, model,
             CASE WHEN initial_total_flight_hours = 0 THEN 0.0 ELSE initial_total_flight_hours END AS t,
             COUNT(*) AS copies
      FROM fleet_snapshot WHERE aircraft_id IS NOT NULL
      GROUP BY aircraft_id, model, t)
GROUP BY aircraft_id HAVING SUM(copies) >= 2
"""


def duplicate_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_aircraft(_snapshot(spark, tables_dir))


STATUS_DELTA_SQL = f"""
SELECT aircraft_id, SUM(old) AS previous_rows, SUM(1 - old) AS new_rows,
       MAX(previous) AS previous_total, MAX(new) AS new_total, ROUND(MAX(new) - MAX(previous), 3) AS hours_change
FROM (SELECT aircraft_id, 1 AS old, updated_total_flight_hours AS previous, NULL::DOUBLE AS new FROM published_status
      UNION ALL
      SELECT aircraft_id, 0, NULL::DOUBLE, updated_total_flight_hours FROM ({UPDATED_STATUS_SQL}))
GROUP BY aircraft_id
"""


def status_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new roll-up would change in ``published_status``, to review before it is published."""
    previous = spark.read.schema(STATUS_SCHEMA).parquet(table_path(tables_dir, "published_status"))
    return quality.status_delta(previous, updated_status(spark, tables_dir))


INVALID_FLIGHT_DATES_SQL = """
SELECT flight_id, aircraft_id, flight_date,
       CASE WHEN flight_date IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM flight_log
WHERE flight_date IS NULL
   OR NOT COALESCE(regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND substr(flight_date, 1, 4) <> '0000'
                   AND try_strptime(flight_date, '%Y-%m-%d') IS NOT NULL, FALSE)
"""


def invalid_flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_flight_dates(_flights(spark, tables_dir))


INVALID_DURATIONS_SQL = """
SELECT * FROM (
  SELECT flight_id, aircraft_id, flight_duration_hours,
         CASE WHEN flight_duration_hours IS NULL THEN 'missing'
              WHEN isnan(flight_duration_hours) THEN 'nan'
              WHEN isinf(flight_duration_hours) THEN 'infinite'
              WHEN flight_duration_hours < 0 THEN 'negative' END AS problem
  FROM flight_log)
WHERE problem IS NOT NULL
"""


def invalid_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_durations(_flights(spark, tables_dir))


UNUSABLE_TOTALS_SQL = """
WITH r AS (SELECT aircraft_id, SUM(flight_duration_hours) AS hours FROM flight_log GROUP BY aircraft_id),
s AS (SELECT a.aircraft_id, a.model, a.initial_total_flight_hours,
             COALESCE(r.hours, 0.0) AS recent_flight_hours
      FROM fleet_snapshot a LEFT JOIN r ON a.aircraft_id = r.aircraft_id)
SELECT aircraft_id, model, initial_total_flight_hours, recent_flight_hours,
       CASE WHEN initial_total_flight_hours IS NULL THEN 'missing_start'
            WHEN isnan(initial_total_flight_hours) THEN 'nan_start'
            WHEN isnan(recent_flight_hours) THEN 'nan_flights' ELSE 'opposite_infinities' END AS cause
FROM s
WHERE initial_total_flight_hours + recent_flight_hours IS NULL
   OR isnan(initial_total_flight_hours + recent_flight_hours)
"""


def unusable_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unusable_totals(_snapshot(spark, tables_dir), _flights(spark, tables_dir))


# --- CSV exports ---------------------------------------------------------------


# CSV line parsing as SQL: data lines minus one trailing CR, fields split on
# commas outside wholly quoted fields, enclosing quotes dropped, empty fields NULL.
_CSV_DATA_LINES_SQL = r"""
SELECT file_path, line_no, line, text,
       regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
FROM (SELECT file_path, line_no, line, regexp_replace(line, '\r$', '') AS text FROM csv_drops)
WHERE line_no > 1 AND NOT regexp_full_match(text, '\s*')
"""


def _csv_field_sql(index: int) -> str:
    """Field ``index`` of ``fields`` with enclosing quotes dropped; NULL when empty."""
    raw = f"fields[{index + 1}]"
    unquoted = (
        f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, chr(34)) AND ends_with({raw}, chr(34)) "
        f"THEN substr({raw}, 2, length({raw}) - 2) ELSE {raw} END"
    )
    return f"NULLIF({unquoted}, '')"


def _csv_number_sql(text: str) -> str:
    return (
        f"CASE WHEN NOT regexp_full_match({text}, NUMBER_RE) THEN NULL "
        f"WHEN regexp_full_match(trim({text}), '[+-]?NaN') THEN CAST('nan' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({text}), '[+]?Inf(inity)?') THEN CAST('inf' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({text}), '-Inf(inity)?') THEN CAST('-inf' AS DOUBLE) "
        f"ELSE TRY_CAST(trim({text}) AS DOUBLE) END"
    ).replace("NUMBER_RE", _NUMBER_RE_SQL)


_NUMBER_RE_SQL = r"' *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Inf|Infinity) *'"

AIRCRAFT_CSV_SCAN_SQL = f"""
SELECT file_path, line_no, {_csv_field_sql(0)} AS aircraft_id, {_csv_field_sql(1)} AS model,
       {_csv_number_sql(_csv_field_sql(2))} AS initial_total_flight_hours
FROM ({_CSV_DATA_LINES_SQL}) WHERE starts_with(file_path, 'raw_data/aircraft/')
"""

FLIGHT_CSV_SCAN_SQL = f"""
SELECT file_path, line_no, {_csv_field_sql(0)} AS flight_id, {_csv_field_sql(1)} AS aircraft_id,
       {_csv_field_sql(2)} AS flight_date,
       {_csv_number_sql(_csv_field_sql(3))} AS flight_duration_hours
FROM ({_CSV_DATA_LINES_SQL}) WHERE starts_with(file_path, 'raw_data/flights/')
"""


def aircraft_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.aircraft_csv_scan(_csv_drops(spark, tables_dir))


def flight_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.flight_csv_scan(_csv_drops(spark, tables_dir))


CSV_HEADER_CHECK_SQL = r"""
SELECT file_path, header, expected,
       COALESCE(header = expected, FALSE) AS matches, data_lines
FROM (SELECT file_path,
             max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') END) AS header,
             CASE WHEN starts_with(file_path, 'raw_data/aircraft/') THEN 'aircraft_id,model,initial_total_flight_hours'
                  WHEN starts_with(file_path, 'raw_data/flights/')
                       THEN 'flight_id,aircraft_id,flight_date,flight_duration_hours' END AS expected,
             COUNT(*) FILTER (WHERE line_no > 1
                              AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')) AS data_lines
      FROM csv_drops GROUP BY file_path)
"""


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.csv_header_check(_csv_drops(spark, tables_dir))


CSV_MALFORMED_LINES_SQL = f"""
SELECT file_path, line_no, line, problem FROM (
  SELECT file_path, line_no, line,
         CASE WHEN len(fields) > width THEN 'too_many_fields'
              WHEN len(fields) < width THEN 'too_few_fields'
              WHEN num IS NOT NULL AND NOT regexp_full_match(num, {_NUMBER_RE_SQL}) THEN 'bad_number' END AS problem
  FROM (SELECT *, CASE WHEN starts_with(file_path, 'raw_data/aircraft/') THEN 3 ELSE 4 END AS width,
               CASE WHEN starts_with(file_path, 'raw_data/aircraft/') THEN {_csv_field_sql(2)}
                    ELSE {_csv_field_sql(3)} END AS num
        FROM ({_CSV_DATA_LINES_SQL})
        WHERE starts_with(file_path, 'raw_data/aircraft/') OR starts_with(file_path, 'raw_data/flights/')))
WHERE problem IS NOT NULL
"""


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.csv_malformed_lines(_csv_drops(spark, tables_dir))


FLIGHT_HOURS_JOB_SQL = f"""
SELECT a.aircraft_id, a.model,
       a.initial_total_flight_hours + COALESCE(r.hours, 0.0) AS updated_total_flight_hours
FROM ({AIRCRAFT_CSV_SCAN_SQL}) a
LEFT JOIN (SELECT aircraft_id, SUM(flight_duration_hours) AS hours
           FROM ({FLIGHT_CSV_SCAN_SQL}) GROUP BY aircraft_id) r
  ON a.aircraft_id = r.aircraft_id
WHERE NOT EXISTS (SELECT 1 FROM ({AIRCRAFT_CSV_SCAN_SQL}) WHERE aircraft_id IS NULL)
"""


def flight_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse both CSV exports, publish the status table and its marker; return the table.

    A failed contract check or write raises, and the table keeps its content.
    """
    lines = _csv_drops(spark, tables_dir)
    run = new_run_dir(spark, "flight_hours_job")
    report = run_flight_hours_job(
        spark,
        csv_lines.aircraft_csv_scan(lines).drop("file_path", "line_no"),
        csv_lines.flight_csv_scan(lines).drop("file_path", "line_no"),
        marker_root=f"{run}/bucket",
        versions_root=f"{run}/versions",
        table=status_table_name(spark),
        input_paths=[table_path(tables_dir, CSV_DROPS_TABLE)],
    )
    return spark.read.schema(STATUS_SCHEMA).parquet(report.target)


PUBLISH_AND_NOTIFY_SQL = f"""
SELECT table_name, encode({_MESSAGE_SQL}) AS payload
FROM (SELECT 'aircraft_status_updated' AS table_name)
WHERE NOT EXISTS (SELECT 1 FROM fleet_snapshot WHERE aircraft_id IS NULL)
"""


def publish_and_notify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the roll-up of the typed tables and return the one message it causes."""
    layout = PublishLayout(new_run_dir(spark, "publish_and_notify"))
    try:
        _, messages = _publish_and_notify(
            spark,
            _snapshot(spark, tables_dir),
            _flights(spark, tables_dir),
            layout,
            watched_bucket(spark),
            table=status_table_name(spark),
            versioned=True,
        )
    except ContractViolation as failure:
        # A failed check publishes nothing: no marker, no event, no message.
        log.error("publish_and_notify failed its contract check: %s", failure)
        return spark.createDataFrame([], "table_name string, payload binary")
    return messages


# --- storage events and notifications --------------------------------------


EVENT_AUDIT_SQL = r"""
SELECT id, 'gs://' || data.bucket || '/' || data.name AS object_uri, outcome,
       CASE WHEN outcome = 'notified' THEN regexp_extract(data.name, '^processed/([^/]+)/_SUCCESS\n?$', 1) END AS table_name
FROM (SELECT *,
             CASE WHEN NOT COALESCE(type = 'google.cloud.storage.object.v1.finalized'
                                    AND data.bucket = 'fleet-data-q7r2', FALSE) THEN 'not_routed'
                  WHEN data.name IS NULL OR data.name = '' THEN 'no_name'
                  WHEN regexp_matches(data.name, '^processed/([^/]+)/_SUCCESS\n?$') THEN 'notified'
                  ELSE 'ignored' END AS outcome
      FROM storage_events)
"""


def event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_audit(_storage_events(spark, tables_dir), watched_bucket(spark))


NOTIFICATION_BACKFILL_SQL = rf"""
SELECT id, table_name, encode({_MESSAGE_SQL}) AS payload
FROM (SELECT id, regexp_extract(data.name, '^processed/([^/]+)/_SUCCESS\n?$', 1) AS table_name
      FROM storage_events
      WHERE type = 'google.cloud.storage.object.v1.finalized' AND data.bucket = 'fleet-data-q7r2'
        AND data.name <> '' AND regexp_matches(data.name, '^processed/([^/]+)/_SUCCESS\n?$'))
"""


def notification_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification rule over all stored events, written to an outbox."""
    outbox = f"{new_run_dir(spark, 'notification_backfill')}/outbox"
    messages = events.notifications(_storage_events(spark, tables_dir), watched_bucket(spark))
    append_outbox(messages, outbox)
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(outbox)


def _drain_notifications(spark: SparkSession, tables_dir: str, job: str, unique: bool) -> DataFrame:
    run = new_run_dir(spark, job)
    query = start_notification_stream(
        spark,
        table_path(tables_dir, STORAGE_EVENTS_TABLE),
        f"{run}/outbox",
        f"{run}/checkpoint",
        watched_bucket(spark),
        unique=unique,
    )
    query.awaitTermination()
    return read_outbox(spark, f"{run}/outbox")


NOTIFICATION_STREAM_SQL = NOTIFICATION_BACKFILL_SQL


def notification_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events streamed into the outbox, one message per qualifying delivery."""
    return _drain_notifications(spark, tables_dir, "notification_stream", unique=False)


UNIQUE_NOTIFICATIONS_SQL = f"SELECT DISTINCT * FROM ({NOTIFICATION_BACKFILL_SQL})"


def unique_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like the notification stream, but one message per event id."""
    return _drain_notifications(spark, tables_dir, "unique_notifications", unique=True)


EVENT_LOG_NOTIFICATIONS_SQL = rf"""
SELECT log_offset, id, table_name, encode({_MESSAGE_SQL}) AS payload
FROM (SELECT log_offset, json_extract_string(value, '$.id') AS id,
             regexp_extract(json_extract_string(value, '$.data.name'), '^processed/([^/]+)/_SUCCESS\n?$', 1) AS table_name,
             json_extract_string(value, '$.type') AS type,
             json_extract_string(value, '$.data.bucket') AS bucket,
             json_extract_string(value, '$.data.name') AS name
      FROM event_log_lines
      WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE FALSE END)
WHERE type = 'google.cloud.storage.object.v1.finalized' AND bucket = 'fleet-data-q7r2'
  AND name <> '' AND regexp_matches(name, '^processed/([^/]+)/_SUCCESS\n?$')
"""


def event_log_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw JSON event log streamed into the outbox."""
    run = new_run_dir(spark, "event_log_notifications")
    query = start_event_log_stream(
        spark,
        table_path(tables_dir, EVENT_LOG_TABLE),
        f"{run}/outbox",
        f"{run}/checkpoint",
        watched_bucket(spark),
    )
    query.awaitTermination()
    schema = "log_offset bigint, id string, table_name string, payload binary"
    return read_outbox(spark, f"{run}/outbox", schema)


EVENT_LOG_REJECTS_SQL = """
SELECT log_offset, value FROM event_log_lines
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE FALSE END
"""


def event_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_log.event_log_rejects(_event_log(spark, tables_dir))


STREAMING_FLIGHT_HOURS_SQL = UPDATED_STATUS_SQL


def streaming_flight_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight log streamed against the static snapshot; returns the final status table."""
    run = new_run_dir(spark, "streaming_flight_hours")
    status = f"{run}/status"
    query = start_streaming_rollup(
        spark,
        _snapshot(spark, tables_dir),
        table_path(tables_dir, FLIGHT_LOG_TABLE),
        status,
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    if not path_exists(spark, status):
        # An empty log runs no batch; every total then stays as it started.
        write_table(rollup.roll_up(_snapshot(spark, tables_dir), _flights(spark, tables_dir)), path=status)
    return spark.read.schema(STATUS_SCHEMA).parquet(status)


# --- single steps of the roll-up ---------------------------------------------

LEFT_JOIN_RECENT_SQL = f"""
SELECT a.aircraft_id, a.model, a.initial_total_flight_hours, r.recent_flight_hours
FROM fleet_snapshot a LEFT JOIN ({RECENT_HOURS_SQL}) r ON a.aircraft_id = r.aircraft_id
"""


def left_join_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with its summed hours attached (NULL when none)."""
    recent = rollup.recent_hours(_flights(spark, tables_dir))
    return rollup.left_join_recent(_snapshot(spark, tables_dir), recent)


COALESCE_ZERO_SQL = f"""
SELECT aircraft_id, COALESCE(recent_flight_hours, 0.0) AS recent_hours_cleaned
FROM ({LEFT_JOIN_RECENT_SQL})
"""


def coalesce_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot row, the summed hours with NULL counted as no hours."""
    joined = left_join_recent(spark, tables_dir)
    return joined.select(
        "aircraft_id", rollup.coalesce_zero(F.col("recent_flight_hours")).alias(rollup.CLEANED_RECENT)
    )


ADD_HOURS_SQL = f"""
SELECT aircraft_id, initial_total_flight_hours + recent_hours_cleaned AS updated_total_flight_hours
FROM (SELECT aircraft_id, initial_total_flight_hours,
             COALESCE(recent_flight_hours, 0.0) AS recent_hours_cleaned
      FROM ({LEFT_JOIN_RECENT_SQL}))
"""


def add_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot row, starting total plus cleaned hours (NULL start stays NULL)."""
    joined = left_join_recent(spark, tables_dir)
    cleaned = rollup.coalesce_zero(F.col("recent_flight_hours"))
    return joined.select(
        "aircraft_id", rollup.add_hours(F.col("initial_total_flight_hours"), cleaned).alias("updated_total_flight_hours")
    )


DERIVE_COLUMNS_SQL = f"""
SELECT *, initial_total_flight_hours + recent_hours_cleaned AS updated_total_flight_hours
FROM (SELECT *, COALESCE(recent_flight_hours, 0.0) AS recent_hours_cleaned FROM ({LEFT_JOIN_RECENT_SQL}))
"""


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined rows with the cleaned hours and the new total appended."""
    return rollup.derive_columns(left_join_recent(spark, tables_dir))


PROJECT_STATUS_SQL = UPDATED_STATUS_SQL


def project_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived rows cut to the status columns, in table order."""
    return rollup.project_status(derive_columns(spark, tables_dir))


ROW_COUNT_SQL = f"""
SELECT 'fleet_snapshot' AS relation, COUNT(*) AS rows FROM fleet_snapshot
UNION ALL SELECT 'flight_log', COUNT(*) FROM flight_log
UNION ALL SELECT 'recent_hours', COUNT(*) FROM ({RECENT_HOURS_SQL})
UNION ALL SELECT 'updated_status', COUNT(*) FROM ({UPDATED_STATUS_SQL})
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each relation of the roll-up, one row per relation."""
    snapshot, flights = _snapshot(spark, tables_dir), _flights(spark, tables_dir)
    relations = {
        "fleet_snapshot": snapshot,
        "flight_log": flights,
        "recent_hours": rollup.recent_hours(flights),
        "updated_status": rollup.roll_up(snapshot, flights),
    }
    counted = [
        diagnostics.row_count(df).select(F.lit(name).alias("relation"), "rows") for name, df in relations.items()
    ]
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out


PREVIEW_SQL = f"""
SELECT * FROM ({UPDATED_STATUS_SQL})
ORDER BY aircraft_id NULLS FIRST, model NULLS FIRST, updated_total_flight_hours NULLS FIRST
LIMIT {PREVIEW_ROWS}
"""


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first status rows in key order: a repeatable sample for a human check."""
    status = updated_status(spark, tables_dir)
    ordered = status.orderBy(
        F.col("aircraft_id").asc_nulls_first(),
        F.col("model").asc_nulls_first(),
        F.col("updated_total_flight_hours").asc_nulls_first(),
    )
    return diagnostics.preview(ordered, PREVIEW_ROWS)


OUTPUT_CONTRACT_SQL = f"""
SELECT CAST(aircraft_id AS VARCHAR) AS aircraft_id, CAST(model AS VARCHAR) AS model,
       CAST(updated_total_flight_hours AS DOUBLE) AS updated_total_flight_hours
FROM ({UPDATED_STATUS_SQL})
WHERE NOT EXISTS (SELECT 1 FROM fleet_snapshot WHERE aircraft_id IS NULL)
"""


def output_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status rows as the contract shapes them, once the check has passed."""
    status = contract.conform_to_contract(updated_status(spark, tables_dir), STATUS_SCHEMA)
    try:
        contract.enforce_status_contract(status, STATUS_SCHEMA)
    except ContractViolation as failure:
        log.error("output contract not met: %s", failure)
        return spark.createDataFrame([], STATUS_SCHEMA)
    return status


OVERWRITE_TABLE_SQL = UPDATED_STATUS_SQL


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status rows written twice to one path; the second write replaces the first."""
    target = f"{new_run_dir(spark, 'overwrite_table')}/{status_table_name(spark)}"
    status = updated_status(spark, tables_dir)
    for _ in range(2):
        write_table(status, path=target)
    return spark.read.schema(STATUS_SCHEMA).parquet(target)


SUCCESS_MARKER_SQL = f"""
SELECT 'processed/' || table_name || '/_SUCCESS' AS marker, CAST(0 AS BIGINT) AS size_bytes
FROM (SELECT 'aircraft_status_updated' AS table_name)
WHERE NOT EXISTS (SELECT 1 FROM fleet_snapshot WHERE aircraft_id IS NULL)
"""


def success_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the roll-up and report its marker: the path under the marker root and its size."""
    run = new_run_dir(spark, "success_marker")
    table = status_table_name(spark)
    marker_root = f"{run}/bucket"
    schema = "marker string, size_bytes bigint"
    try:
        report = run_flight_hours_job(
            spark, _snapshot(spark, tables_dir), _flights(spark, tables_dir), marker_root,
            target_path=f"{run}/tables/{table}", table=table,
        )
    except ContractViolation as failure:
        log.error("no marker written: %s", failure)
        return spark.createDataFrame([], schema)
    relative = report.marker[len(marker_root) + 1:]
    return spark.createDataFrame([(relative, file_size(spark, report.marker))], schema)


# --- single steps of the notification rule -----------------------------------

EVENT_FIELDS_SQL = """
SELECT id, type, data.bucket AS bucket, data.name AS name FROM storage_events
"""


def event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event with its payload flattened to bucket and name."""
    return events.event_fields(_storage_events(spark, tables_dir))


FILTER_EVENT_ROUTE_SQL = f"""
SELECT * FROM ({EVENT_FIELDS_SQL})
WHERE type = 'google.cloud.storage.object.v1.finalized' AND bucket = 'fleet-data-q7r2'
"""


def filter_event_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object-finalized events of the watched bucket."""
    return events.filter_event_route(event_fields(spark, tables_dir), watched_bucket(spark))


FILTER_NAMED_OBJECTS_SQL = f"""
SELECT * FROM ({FILTER_EVENT_ROUTE_SQL}) WHERE name IS NOT NULL AND name <> ''
"""


def filter_named_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed events that name an object."""
    return events.filter_named_objects(filter_event_route(spark, tables_dir))


FILTER_SUCCESS_MARKERS_SQL = rf"""
SELECT * FROM ({FILTER_NAMED_OBJECTS_SQL}) WHERE regexp_matches(name, '^processed/([^/]+)/_SUCCESS\n?$')
"""


def filter_success_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed, named events whose object is a completion marker."""
    return events.filter_success_markers(filter_named_objects(spark, tables_dir))


OBJECT_URI_SQL = """
SELECT id, 'gs://' || data.bucket || '/' || data.name AS object_uri FROM storage_events
"""


def object_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event with the address of its object (NULL when a part is missing)."""
    flat = event_fields(spark, tables_dir)
    return flat.select("id", object_uri_of(F.col("bucket"), F.col("name")).alias("object_uri"))


EXTRACT_TABLE_NAME_SQL = rf"""
SELECT id, name, regexp_extract(name, '^processed/([^/]+)/_SUCCESS\n?$', 1) AS table_name
FROM ({FILTER_SUCCESS_MARKERS_SQL})
"""


def extract_table_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table each marker event announces."""
    return events.with_table_name(filter_success_markers(spark, tables_dir)).select("id", "name", "table_name")


FORMAT_MESSAGE_SQL = f"""
SELECT id, table_name, {_MESSAGE_SQL} AS message FROM ({EXTRACT_TABLE_NAME_SQL})
"""


def format_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The completion sentence for each announced table."""
    named = extract_table_name(spark, tables_dir)
    return named.select("id", "table_name", message_of(F.col("table_name")).alias("message"))


ENCODE_UTF8_SQL = f"""
SELECT id, table_name, hex(encode(message)) AS payload_hex FROM ({FORMAT_MESSAGE_SQL})
"""


def encode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message bytes of each announced table, shown as hex."""
    messages = format_message(spark, tables_dir)
    return messages.select("id", "table_name", F.hex(utf8_of(F.col("message"))).alias("payload_hex"))


OBJECT_EVENT_SOURCE_SQL = EVENT_FIELDS_SQL


def object_event_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events read as a stream with the fixed schema, landed as they arrive."""
    run = new_run_dir(spark, "object_event_source")
    stream = stream_table(spark, tables_dir, STORAGE_EVENTS_TABLE)
    query = (
        events.event_fields(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/events")
    )
    query.awaitTermination()
    return spark.read.schema("id string, type string, bucket string, name string").parquet(f"{run}/events")


NOTIFICATION_SINK_SQL = NOTIFICATION_BACKFILL_SQL


def notification_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered batch by batch into an outbox through ``foreachBatch``."""
    run = new_run_dir(spark, "notification_sink")
    stream = stream_table(spark, tables_dir, STORAGE_EVENTS_TABLE)
    messages = events.notifications(stream, watched_bucket(spark))
    start_outbox_delivery(messages, f"{run}/outbox", f"{run}/checkpoint").awaitTermination()
    return read_delivered(spark, f"{run}/outbox")


def broker_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every notification of the stored events to a broker; return the receipts.

    The broker is a folder under the run's work folder unless the session
    names a publisher factory as ``hourbook.publisherFactory``
    (``module:callable``).  Receipts are written as the messages go out, so
    the delivery happens exactly once per call however often the result is read.
    """
    run = new_run_dir(spark, "broker_publish")
    ship_package(spark)
    messages = events.notifications(_storage_events(spark, tables_dir), watched_bucket(spark))
    publish_and_record(messages, _publisher_factory(spark, f"{run}/broker"), f"{run}/receipts")
    return read_receipts(spark, f"{run}/receipts")


def broker_delivery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored events' notifications to a broker; return one receipt per accepted message.

    The broker is chosen as in ``broker_publish``.
    """
    run = new_run_dir(spark, "broker_delivery_stream")
    ship_package(spark)
    messages = events.notifications(stream_table(spark, tables_dir, STORAGE_EVENTS_TABLE), watched_bucket(spark))
    factory = _publisher_factory(spark, f"{run}/broker")
    start_broker_stream(messages, factory, f"{run}/receipts", f"{run}/stream").awaitTermination()
    return read_receipts(spark, f"{run}/receipts")


def _publisher_factory(spark: SparkSession, folder: str):
    named = spark.conf.get(PUBLISHER_FACTORY_KEY, None)
    if not named:
        return functools.partial(FolderPublisher, folder)
    module, _, attribute = named.partition(":")
    return getattr(importlib.import_module(module), attribute)


# --- fleet and notifier reports ----------------------------------------------

HOURS_BY_MODEL_SQL = f"""
SELECT model, COUNT(*) AS aircraft_rows,
       COUNT(*) FILTER (WHERE updated_total_flight_hours IS NULL OR isnan(updated_total_flight_hours))
         AS unusable_rows,
       SUM(updated_total_flight_hours) AS total_flight_hours
FROM ({UPDATED_STATUS_SQL}) GROUP BY model
"""


def hours_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet hours per aircraft model, from the status roll-up."""
    return diagnostics.hours_by_model(updated_status(spark, tables_dir))


NOTIFICATIONS_PER_TABLE_SQL = f"""
SELECT table_name, COUNT(*) AS messages, COUNT(DISTINCT id) AS events
FROM ({NOTIFICATION_BACKFILL_SQL}) GROUP BY table_name
"""


def notifications_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion messages per announced table, with the distinct events behind them."""
    messages = events.notifications(_storage_events(spark, tables_dir), watched_bucket(spark))
    return events.notifications_per_table(messages)
