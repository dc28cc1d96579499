"""The batch job: snapshot and flight log in, status table and marker out.

Order of work, and why:

1. Build the roll-up lazily (sum per aircraft, then apply to the snapshot).
2. Check the output contract: exact columns and types, no NULL key.  That is
   one small aggregate job; it runs before the target is touched, so a bad
   result leaves the previous table in place and writes no marker.
3. Replace the target in full: overwrite a path, or write a new version and
   repoint a catalog table at it.  Input and result row counts ride along
   the write through ``observe``, costing no extra pass over the data.
4. Only after the write returned, create or replace the empty marker
   ``processed/<table>/_SUCCESS``, which announces the table to consumers.

Errors are raised, never swallowed: a failed check or write fails the run.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.contract import ContractReport, enforce_status_contract
from hourbook.operators.rollup import roll_up
from hourbook.schemas import DEFAULT_STATUS_TABLE, STATUS_SCHEMA
from hourbook.session import new_run_dir
from hourbook.sinks.tables import (
    overwrite_table,
    reject_target_among_inputs,
    replace_table_version,
    write_success_marker,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    table: str
    target: str | None
    marker: str
    aircraft_rows: int
    flight_rows: int
    status_rows: int
    contract: ContractReport


def conform_status(status: DataFrame) -> DataFrame:
    """The status columns in table order (names and types are checked separately)."""
    return status.select(*STATUS_SCHEMA.fieldNames())


def _observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _rows_seen(observation: Observation, df: DataFrame) -> int:
    """The count observed during the write.

    When the optimizer folds an input that is known to be empty away, its
    observation never reports; only then is the input counted directly.
    """
    try:
        return int(observation.get["rows"])
    except Exception:
        return int(df.count())


def run_flight_hours_job(
    spark: SparkSession,
    aircraft: DataFrame,
    flights: DataFrame,
    marker_root: str,
    target_path: str | None = None,
    table: str = DEFAULT_STATUS_TABLE,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    input_paths: list[str] | None = None,
    versions_root: str | None = None,
    announced: str | None = None,
) -> RunReport:
    """Roll up, check, replace the target, then mark it complete.

    Where the table goes:

    * ``target_path``: the rows are first written to the run folder, and only
      when that has succeeded do they replace the table's files, so a failure
      in the inputs leaves the previous content in place;
    * ``versions_root``: catalog table ``table`` is pointed at a freshly
      written version under that folder in one catalog update, so a failed
      write leaves the previous content in place;
    * neither: written through ``fmt``/``options`` (a catalog table, or a
      warehouse connector that replaces ``table`` itself).

    The marker announces ``announced``, which is by default ``table`` without
    its catalog and database.  ``input_paths`` lists the job's sources, so a target that overlaps one
    is refused before anything is written.
    """
    for target in (target_path, versions_root):
        if target is not None and input_paths:
            reject_target_among_inputs(spark, target, input_paths)

    contract = enforce_status_contract(roll_up(aircraft, flights))

    aircraft_obs, a_obs = _observed_count(aircraft, "aircraft_rows")
    flights_obs, f_obs = _observed_count(flights, "flight_rows")
    status, s_obs = _observed_count(conform_status(roll_up(aircraft_obs, flights_obs)), "status_rows")

    if target_path is not None:
        staged = new_run_dir(spark, "staged-status")
        status.write.parquet(staged)
        overwrite_table(spark.read.schema(status.schema).parquet(staged), path=target_path, fmt=fmt, options=options)
    elif versions_root is not None:
        target_path = replace_table_version(spark, status, table, versions_root, fmt)
    elif fmt == "parquet":
        overwrite_table(status, table=table, fmt=fmt, options=options)
    else:
        overwrite_table(status, fmt=fmt, options={"table": table, **(options or {})})

    marker = write_success_marker(spark, marker_root, announced or table.rpartition(".")[2])
    report = RunReport(
        table=table,
        target=target_path,
        marker=marker,
        aircraft_rows=_rows_seen(a_obs, aircraft),
        flight_rows=_rows_seen(f_obs, flights),
        status_rows=_rows_seen(s_obs, status),
        contract=contract,
    )
    log.info(
        "published %s: %d aircraft rows, %d flight rows, %d status rows; marker %s",
        table,
        report.aircraft_rows,
        report.flight_rows,
        report.status_rows,
        marker,
    )
    return report
