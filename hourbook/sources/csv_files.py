"""CSV files on any Hadoop path, read with a fixed schema.

This is Spark's own CSV reader: headered files, columns bound by position
(the header is skipped, not checked), permissive parsing, so a bad double or
a missing field becomes NULL and extra fields are dropped.  No schema is
inferred, which saves a pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourbook.schemas import AIRCRAFT_SCHEMA, FLIGHT_SCHEMA


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    options: dict[str, str] | None = None,
) -> DataFrame:
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_aircraft_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return csv_scan(spark, path, AIRCRAFT_SCHEMA)


def read_flights_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return csv_scan(spark, path, FLIGHT_SCHEMA)
