"""Opt-in run diagnostics: row counts and small previews.

Nothing in the transforms counts or prints.  A job that wants counts gets
them from ``observe`` on the DataFrames it writes, so they cost no extra
pass; the standalone report below computes them as one small aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.rollup import roll_up
from hourbook.schemas import AIRCRAFT_ID, MODEL, UPDATED_TOTAL

log = logging.getLogger(__name__)

ROW_COUNT_COLUMNS = ("aircraft_rows", "flight_rows", "recent_hours_rows", "status_rows")


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rollup_row_counts(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """One row: rows of each input, of the per-aircraft sums and of the result.

    The flight log is read once: a partial count per key, one shuffle, then
    the total rows and the number of keys (NULL counting as one key).  The
    single-row parts are stacked and folded with ``max``, so no join is made.
    """
    per_key = flights.groupBy(AIRCRAFT_ID).agg(F.count(F.lit(1)).alias("n"))
    flight_part = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("flight_rows"),
        F.count(F.lit(1)).alias("recent_hours_rows"),
    )
    parts = [
        row_count(aircraft, "aircraft_rows"),
        flight_part,
        row_count(roll_up(aircraft, flights), "status_rows"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).cast("bigint").alias(c) for c in ROW_COUNT_COLUMNS])


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` rows of ``df``, in no particular order."""
    return df.limit(n)


def show_preview(df: DataFrame, n: int = 10, label: str = "") -> None:
    """Print ``n`` untruncated rows and the schema, for a human check of a run."""
    if label:
        log.info("preview of %s", label)
    df.show(n, truncate=False)
    df.printSchema()


def hours_by_model(status: DataFrame) -> DataFrame:
    """Status rows per model: rows, rows without a usable total, and the summed totals.

    NULL models form one group.  Totals that are NULL are skipped and counted
    as unusable; a NaN total makes its model's sum NaN and counts as unusable.
    """
    total = F.col(UPDATED_TOTAL)
    return status.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("aircraft_rows"),
        F.count_if(total.isNull() | F.isnan(total)).alias("unusable_rows"),
        F.sum(total).alias("total_flight_hours"),
    )
