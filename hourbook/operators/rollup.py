"""The usage roll-up: sum activity per asset and add it to each starting total.

Every function here is a lazy ``DataFrame -> DataFrame`` transform; none
triggers a Spark job.  The flight log is aggregated *before* the join, which
cuts the join input to one row per key and keeps the output at exactly one
row per snapshot row.  The aggregate runs as a partial (map-side) sum, a
shuffle on the key and a final sum, so a hot aircraft is collapsed inside
each map task before anything moves.  No join hint is given: the summed side
grows with the fleet, and adaptive execution broadcasts it only when its
measured size is under the broadcast threshold, and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.schemas import (
    AIRCRAFT_ID,
    DURATION,
    INITIAL_TOTAL,
    MODEL,
    RECENT_HOURS,
    UPDATED_TOTAL,
)

# Name of the intermediate column that holds the NULL-free recent hours.
CLEANED_RECENT = "recent_hours_cleaned"


def recent_hours(
    flights: DataFrame,
    key: str = AIRCRAFT_ID,
    hours: str = DURATION,
    out: str = RECENT_HOURS,
) -> DataFrame:
    """Sum of ``hours`` per exact ``key`` value over the whole log.

    NULL keys form one group.  NULL hours are skipped, an all-NULL group sums
    to NULL, NaN spreads and negative hours subtract.  Dates play no part.
    """
    return flights.groupBy(key).agg(F.sum(hours).alias(out))


def left_join_recent(aircraft: DataFrame, recent: DataFrame, key: str = AIRCRAFT_ID) -> DataFrame:
    """Keep every snapshot row and attach its summed hours, if any.

    Equality is exact and not NULL-safe: a NULL key never matches, and flights
    of unknown aircraft drop out.  ``recent`` must hold one row per key.
    """
    return aircraft.join(recent, on=key, how="left")


def coalesce_zero(value: Column) -> Column:
    """A NULL sum counts as no hours."""
    return F.coalesce(value, F.lit(0.0))


def add_hours(base: Column, delta: Column) -> Column:
    """Plain double addition; a NULL base stays NULL."""
    return base + delta


def derive_columns(
    joined: DataFrame,
    base: str = INITIAL_TOTAL,
    recent: str = RECENT_HOURS,
    out: str = UPDATED_TOTAL,
) -> DataFrame:
    """Append the cleaned recent hours, then the new total computed from it."""
    return joined.withColumn(CLEANED_RECENT, coalesce_zero(F.col(recent))).withColumn(
        out, add_hours(F.col(base), F.col(CLEANED_RECENT))
    )


def project_status(
    df: DataFrame,
    key: str = AIRCRAFT_ID,
    model: str = MODEL,
    out: str = UPDATED_TOTAL,
) -> DataFrame:
    """The status columns in table order: key, model, new total."""
    return df.select(key, model, out)


def updated_status(
    aircraft: DataFrame,
    recent: DataFrame,
    key: str = AIRCRAFT_ID,
    model: str = MODEL,
    base: str = INITIAL_TOTAL,
    delta: str = RECENT_HOURS,
    out: str = UPDATED_TOTAL,
) -> DataFrame:
    """Apply already-summed hours to the snapshot: one row per snapshot row."""
    joined = left_join_recent(aircraft, recent, key)
    return project_status(derive_columns(joined, base, delta, out), key, model, out)


def roll_up(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Snapshot plus flight log to status rows: sum first, then apply."""
    return updated_status(aircraft, recent_hours(flights))
