"""Versions of delivered flights: their history, and what each load changes.

Deliveries with the same flight id are versions of one flight, in the order
of ``delivery_offset``; a row without an id is a flight of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.schemas import AIRCRAFT_ID, DURATION, FLIGHT_DATE, FLIGHT_ID

# Hours are kept as a finite sum and counts of what is no finite number, so that a withdrawn NaN leaves no trace.
SUMS = ("finite", "nans", "ups", "downs")


def alone() -> Column:
    """Tells flights without an id apart."""
    return F.when(F.col(FLIGHT_ID).isNull(), F.col("delivery_offset"))


def version_history(deliveries: DataFrame) -> DataFrame:
    """Every version of each flight, with the number of its deliveries and the time it was in force.

    A version starts with a delivery that differs from the one before it.  The
    last version has no end.
    """
    flight = Window.partitionBy(FLIGHT_ID, "alone").orderBy("delivery_offset")
    content = F.struct(AIRCRAFT_ID, FLIGHT_DATE, DURATION)
    ordered = deliveries.withColumn("alone", alone()).select(
        "*",
        F.row_number().over(flight).alias("place"),
        F.count("*").over(Window.partitionBy(FLIGHT_ID, "alone")).alias("all"),
        F.lag(content).over(flight).alias("before"),
    )
    same = F.lit(True)
    for name in (AIRCRAFT_ID, FLIGHT_DATE, DURATION):
        same &= F.col(f"before.{name}").eqNullSafe(F.col(name))
    starts = ordered.where((F.col("place") == 1) | ~same)
    return starts.select(
        "delivery_offset",
        FLIGHT_ID,
        F.row_number().over(flight).alias("version"),
        AIRCRAFT_ID,
        FLIGHT_DATE,
        DURATION,
        (F.coalesce(F.lead("place").over(flight), F.col("all") + 1) - F.col("place")).cast("bigint").alias("deliveries"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(flight).alias("valid_to"),
    )


def load_heads(deliveries: DataFrame) -> DataFrame:
    """For each load (UTC day) and flight, the one delivery that can count: ``load_date``, the flight and its last row."""
    load_date = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    last = F.max_by(F.struct("delivery_offset", AIRCRAFT_ID, DURATION), "delivery_offset").alias("last")
    return deliveries.groupBy(load_date.alias("load_date"), FLIGHT_ID, alone().alias("alone")).agg(last).select(
        "load_date", FLIGHT_ID, "alone", "last.*"
    )


def counting_changes(heads: DataFrame) -> DataFrame:
    """When rows began and ceased to count: ``load_date``, ``began``, and the row.

    ``heads`` are those of some loads, with the rows that counted before as a
    load without a date.  A row counts from its load until one with a higher
    offset is loaded.
    """
    flight = Window.partitionBy(FLIGHT_ID, "alone").orderBy(F.asc_nulls_first("load_date"))
    highest = F.max("delivery_offset").over(flight.rowsBetween(Window.unboundedPreceding, -1))
    counted = heads.withColumn("highest", highest).where("highest is null or delivery_offset > highest")
    counted = counted.withColumn("until", F.lead("load_date").over(flight))
    row = [FLIGHT_ID, "delivery_offset", AIRCRAFT_ID, DURATION]
    both = F.array(F.struct(F.col("load_date").alias("on"), F.lit(True).alias("began")), F.struct(F.col("until").alias("on"), F.lit(False).alias("began")))
    return counted.select(*row, F.explode(both).alias("change")).select(F.col("change.on").alias("load_date"), "change.began", *row).where("load_date is not null")


def hour_sums(duration: Column, sign: Column) -> list[Column]:
    """The addends of ``SUMS`` for one duration; a NULL adds nothing."""
    infinite = F.abs(duration) == float("inf")
    kinds = {"nans": F.isnan(duration), "ups": infinite & (duration > 0), "downs": infinite & (duration < 0)}
    finite = F.when(duration.isNull() | kinds["nans"] | infinite, 0.0).otherwise(duration) * sign
    return [finite.alias("finite"), *(F.when(x, sign).otherwise(0).cast("bigint").alias(name) for name, x in kinds.items())]


def total_hours(finite: Column, nans: Column, ups: Column, downs: Column) -> Column:
    """The sum that these parts stand for, rounded to thousandths of an hour."""
    return (
        F.when((nans > 0) | ((ups > 0) & (downs > 0)), float("nan"))
        .when(ups > 0, float("inf"))
        .when(downs > 0, float("-inf"))
        .otherwise(F.round(finite, 3) + 0.0)
    )


def change_log(changes: DataFrame, before: DataFrame) -> DataFrame:
    """One row per load and aircraft with a row that began or ceased to count.

    ``before`` has the ``SUMS`` of every aircraft ahead of these loads.
    Besides the log's columns, the sums after each load are returned.
    """
    sign = F.when(F.col("began"), 1).otherwise(-1)
    daily = (
        changes.where(F.col(AIRCRAFT_ID).isNotNull())
        .select("load_date", AIRCRAFT_ID, "began", DURATION, *hour_sums(F.col(DURATION), sign))
        .groupBy("load_date", AIRCRAFT_ID)
        .agg(
            *(F.round(F.coalesce(F.sum(F.when(F.col("began") == began, F.col(DURATION))), F.lit(0.0)), 3).alias(name) for name, began in (("hours_added", True), ("hours_withdrawn", False))),
            *(F.sum(x).alias(x) for x in SUMS),
        )
    )
    # One row per load is left, so even the busiest aircraft is a short window.
    so_far = Window.partitionBy(AIRCRAFT_ID).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    known = before.select(AIRCRAFT_ID, F.struct(*SUMS).alias("known"))
    log = daily.join(known, AIRCRAFT_ID, "left").select(
        "load_date", AIRCRAFT_ID, "hours_added", "hours_withdrawn", *((F.coalesce(f"known.{x}", F.lit(0)) + F.sum(x).over(so_far)).alias(x) for x in SUMS)
    )
    return log.withColumn("recent_flight_hours", total_hours(*map(F.col, SUMS)))
