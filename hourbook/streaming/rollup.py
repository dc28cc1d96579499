"""Streaming roll-up: keep aircraft totals current while flights arrive.

The flight log is read as a stream and summed per aircraft with a streaming
aggregation.  Its running sums live in the checkpointed state store, one
entry per aircraft key, and each micro-batch is processed exactly once, so a
stop and restart neither loses nor double-counts a flight.  Partial sums are
taken map-side before the state shuffle, which absorbs a hot aircraft.

Spark cannot left-join a static table to a streaming aggregate, so the
per-batch step runs in ``foreachBatch``: the complete set of current sums
(one row per key, bounded by the fleet, not by the log) is applied to the
static snapshot with the batch roll-up and replaces the status table.  A
replayed batch rewrites the same result, so the step is idempotent.

The status table is either a path, overwritten in each batch, or (with
``versions_root``) a catalog table repointed at a new version after each
batch, so that readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbook.operators.rollup import recent_hours, updated_status
from hourbook.schemas import FLIGHT_SCHEMA
from hourbook.sinks.tables import overwrite_table, replace_table_version
from hourbook.sources.tables import stream_parquet


def start_streaming_rollup(
    spark: SparkSession,
    aircraft: DataFrame,
    flights_path: str,
    status_path: str | None,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    table: str | None = None,
    versions_root: str | None = None,
) -> StreamingQuery:
    """Start the query; the status table is current after each batch."""
    flights = stream_parquet(spark, flights_path, FLIGHT_SCHEMA, max_files_per_trigger)
    sums = recent_hours(flights)

    def publish(batch_sums: DataFrame, _epoch_id: int) -> None:
        status = updated_status(aircraft, batch_sums)
        if versions_root is not None and table is not None:
            replace_table_version(batch_sums.sparkSession, status, table, versions_root, fmt)
        else:
            overwrite_table(status, path=status_path, fmt=fmt)

    return (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
