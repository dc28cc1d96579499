"""Data-quality reports around the roll-up.

The roll-up is deliberately permissive: it never drops a row for a bad date,
never rejects a negative duration and matches keys exactly.  These reports
list what that permissiveness hides, so a data team can fix the exports.
They are lazy transforms; each aggregates before it joins, so the flight log
is shuffled once, as partial sums, and joins only meet per-key rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import is_iso_calendar_date
from hourbook.functions.keys import normalize_key
from hourbook.operators.rollup import coalesce_zero, recent_hours
from hourbook.schemas import (
    AIRCRAFT_ID,
    DURATION,
    FLIGHT_DATE,
    FLIGHT_ID,
    INITIAL_TOTAL,
    MODEL,
    UPDATED_TOTAL,
    RECENT_HOURS,
)


def _flight_groups(flights: DataFrame) -> DataFrame:
    """Rows and summed hours per exact aircraft key of the flight log."""
    return flights.groupBy(AIRCRAFT_ID).agg(
        F.count(F.lit(1)).alias("flight_rows"),
        F.sum(DURATION).alias("flight_hours"),
    )


def _snapshot_keys(aircraft: DataFrame, key: F.Column, name: str) -> DataFrame:
    """Distinct non-NULL snapshot keys (in the given spelling), with a match flag.

    De-duplicating first (map-side, on the join's own hash partitioning)
    makes a key repeated in many snapshot rows a single join row.
    """
    return (
        aircraft.select(key.alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
        .withColumn("_in_snapshot", F.lit(True))
    )


def unmatched_flights(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Flight keys that equal no snapshot key exactly, with their rows and hours.

    The NULL key is always unmatched.  Padded or lower-case spellings of a
    snapshot key are unmatched too; ``key_spelling_variants`` names them.

    Written as a left join on the per-key sums plus a NULL test, not as an
    anti join: Catalyst pushes an anti join below the aggregate, which at
    scale would shuffle every raw flight row (hot aircraft included) instead
    of the map-side partial sums.
    """
    keys = _snapshot_keys(aircraft, F.col(AIRCRAFT_ID), AIRCRAFT_ID)
    return (
        _flight_groups(flights)
        .join(keys, on=AIRCRAFT_ID, how="left")
        .where(F.col("_in_snapshot").isNull())
        .select(AIRCRAFT_ID, "flight_rows", "flight_hours")
    )


def key_spelling_variants(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Unmatched flight keys that match a snapshot key once both are normalised.

    The normalised snapshot keys are distinct, so an inner join keeps each
    unmatched key at most once, and it stays above the aggregate.
    """
    keys = _snapshot_keys(aircraft, normalize_key(F.col(AIRCRAFT_ID)), "normalized_id")
    unmatched = unmatched_flights(aircraft, flights).where(F.col(AIRCRAFT_ID).isNotNull())
    return (
        unmatched.withColumn("normalized_id", normalize_key(F.col(AIRCRAFT_ID)))
        .join(keys, on="normalized_id", how="inner")
        .select(AIRCRAFT_ID, "normalized_id", "flight_rows", "flight_hours")
    )


def _deletions(key: F.Column) -> F.Column:
    """Hashes of the key and of every string that is left when one of its characters goes."""
    spelled = F.transform(
        F.sequence(F.lit(0), F.length(key)),
        lambda i: F.xxhash64(F.concat(F.substring(key, F.lit(1), i), F.substring(key, i + 2, F.length(key)))),
    )
    return F.array_distinct(spelled)


def mistyped_aircraft_keys(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Unmatched flight keys that are one character away from snapshot keys, with those keys in ``similar_ids``.

    One character may be wrong, missing or too many.  Two such keys have a
    string in common once at most one character is deleted from each, so
    they meet in an equi-join on those strings instead of all pairs.  Only
    few different keys can share such a string, so no join key gets hot.
    """
    known = _snapshot_keys(aircraft, F.col(AIRCRAFT_ID), "similar_id")
    known = known.select("similar_id", F.explode(_deletions(F.col("similar_id"))).alias("left_over"))
    missed = unmatched_flights(aircraft, flights).where(F.col(AIRCRAFT_ID).isNotNull())
    return (
        missed.select("*", F.explode(_deletions(F.col(AIRCRAFT_ID))).alias("left_over"))
        .join(known, "left_over")
        .where(F.levenshtein(AIRCRAFT_ID, "similar_id", 1) == 1)
        .groupBy(AIRCRAFT_ID)
        .agg(
            F.first("flight_rows").alias("flight_rows"),
            F.first("flight_hours").alias("flight_hours"),
            F.sort_array(F.collect_set("similar_id")).alias("similar_ids"),
        )
    )


def _repeated_keys(df: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Keys seen in two or more rows, with rows and distinct contents.

    Contents are compared with NULL equal to NULL; Spark normalises NaN and
    -0.0 in grouping keys, so doubles compare by value.  Two aggregation
    steps: the first collapses exact copies map-side, the second counts the
    versions per key from those already-reduced rows.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(key, *content).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def duplicate_flights(flights: DataFrame) -> DataFrame:
    """Flight ids delivered more than once; versions > 1 means the flight changed."""
    return _repeated_keys(flights, FLIGHT_ID, [AIRCRAFT_ID, FLIGHT_DATE, DURATION])


def duplicate_aircraft(aircraft: DataFrame) -> DataFrame:
    """Snapshot keys with several rows; each such row gets the full flight sum."""
    return _repeated_keys(aircraft, AIRCRAFT_ID, [MODEL, INITIAL_TOTAL])


def invalid_flight_dates(flights: DataFrame) -> DataFrame:
    """Flight rows whose date is missing or not a real ``YYYY-MM-DD`` date."""
    date = F.col(FLIGHT_DATE)
    return flights.where(date.isNull() | ~is_iso_calendar_date(date)).select(
        FLIGHT_ID,
        AIRCRAFT_ID,
        FLIGHT_DATE,
        F.when(date.isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("problem"),
    )


def invalid_durations(flights: DataFrame) -> DataFrame:
    """Flight rows whose duration is missing, NaN, infinite or negative."""
    d = F.col(DURATION)
    problem = (
        F.when(d.isNull(), F.lit("missing"))
        .when(F.isnan(d), F.lit("nan"))
        .when(d.isin(float("inf"), float("-inf")), F.lit("infinite"))
        .when(d < 0, F.lit("negative"))
    )
    return (
        flights.select(FLIGHT_ID, AIRCRAFT_ID, DURATION, problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def unusable_totals(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Status rows whose new total is NULL or NaN, with the cause."""
    recent = recent_hours(flights)
    base = F.col(INITIAL_TOTAL)
    cleaned = F.col(RECENT_HOURS)
    total = base + cleaned
    cause = (
        F.when(base.isNull(), F.lit("missing_start"))
        .when(F.isnan(base), F.lit("nan_start"))
        .when(F.isnan(cleaned), F.lit("nan_flights"))
        .otherwise(F.lit("opposite_infinities"))
    )
    return (
        aircraft.join(recent, on=AIRCRAFT_ID, how="left")
        .select(AIRCRAFT_ID, MODEL, INITIAL_TOTAL, coalesce_zero(F.col(RECENT_HOURS)).alias(RECENT_HOURS))
        .where(total.isNull() | F.isnan(total))
        .select(AIRCRAFT_ID, MODEL, INITIAL_TOTAL, RECENT_HOURS, cause.alias("cause"))
    )


def status_delta(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Per aircraft key, how the status table changes from one run to the next.

    A key with several rows is compared by its highest total, where NaN ranks
    above every number.  NULL is one key.  Both tables are summed together,
    so nothing is joined.
    """
    total = F.col(UPDATED_TOTAL)
    none = F.lit(None).cast("double")
    rows = previous.select(AIRCRAFT_ID, F.lit(1).alias("old"), total.alias("previous"), none.alias("new")).union(
        new.select(AIRCRAFT_ID, F.lit(0), none, total)
    )
    return (
        rows.groupBy(AIRCRAFT_ID)
        .agg(
            F.sum("old").alias("previous_rows"),
            F.sum(1 - F.col("old")).alias("new_rows"),
            F.max("previous").alias("previous_total"),
            F.max("new").alias("new_total"),
        )
        .withColumn("hours_change", F.round(F.col("new_total") - F.col("previous_total"), 3))
    )
