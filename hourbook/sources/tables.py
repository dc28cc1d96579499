"""Typed Parquet sources for batch and stream.

Tables are read with their fixed schema, so nothing is inferred and the scan
reads only the columns a plan uses.  A table may be one Parquet file or a
folder of them; a stream over a single file watches its folder with a glob
for that file name, since Spark's file-stream source lists folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourbook.schemas import (
    AIRCRAFT_SCHEMA,
    CSV_LINE_SCHEMA,
    DELIVERY_SCHEMA,
    EVENT_LOG_LINE_SCHEMA,
    FLIGHT_SCHEMA,
    STORAGE_EVENT_SCHEMA,
)
from hourbook.session import is_file

SNAPSHOT_TABLE = "fleet_snapshot"
FLIGHT_LOG_TABLE = "flight_log"
STORAGE_EVENTS_TABLE = "storage_events"
EVENT_LOG_TABLE = "event_log_lines"
CSV_DROPS_TABLE = "csv_drops"
DELIVERIES_TABLE = "flight_deliveries"

TABLE_SCHEMAS = {
    SNAPSHOT_TABLE: AIRCRAFT_SCHEMA,
    FLIGHT_LOG_TABLE: FLIGHT_SCHEMA,
    STORAGE_EVENTS_TABLE: STORAGE_EVENT_SCHEMA,
    EVENT_LOG_TABLE: EVENT_LOG_LINE_SCHEMA,
    CSV_DROPS_TABLE: CSV_LINE_SCHEMA,
    DELIVERIES_TABLE: DELIVERY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table of a folder of ``<name>.parquet`` tables."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a Parquet file or folder, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, base = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(folder or "/")
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)
