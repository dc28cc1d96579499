"""Analyses of the flight log by aircraft model: the hours cube, outlying durations and the inspection forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import is_iso_calendar_date
from hourbook.operators.fleet import INSPECTION_HOURS
from hourbook.operators.rollup import derive_columns, left_join_recent, recent_hours
from hourbook.schemas import AIRCRAFT_ID, DURATION, FLIGHT_DATE, FLIGHT_ID, MODEL, UPDATED_TOTAL

OUTLYING_FACTOR = 20
FORECAST_DAYS = 90


def known_models(aircraft: DataFrame) -> DataFrame:
    """The model of every aircraft for which the snapshot names exactly one."""
    models = aircraft.groupBy(AIRCRAFT_ID).agg(F.min(MODEL).alias(MODEL), F.max(MODEL).alias("other"))
    return models.where((F.col(MODEL) == F.col("other")) & F.col(AIRCRAFT_ID).isNotNull()).select(AIRCRAFT_ID, MODEL)


def hours_cube(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights, hours and active aircraft by model and month, with all subtotals.

    The flags tell a subtotal, whose column is NULL, from an unknown value.
    Flights are summed by aircraft and month first, so the busiest aircraft
    meets its model, and enters the cube, as a few rows.
    """
    month = F.when(is_iso_calendar_date(F.col(FLIGHT_DATE)), F.substring(FLIGHT_DATE, 1, 7))
    monthly = flights.groupBy(AIRCRAFT_ID, month.alias("month")).agg(F.count("*").alias("rows"), F.sum(DURATION).alias("hours"))
    cube = monthly.join(known_models(aircraft), AIRCRAFT_ID, "left").cube(MODEL, "month")
    return cube.agg(
        (F.grouping(MODEL) == 1).alias("all_models"),
        (F.grouping("month") == 1).alias("all_months"),
        F.sum("rows").alias("flight_rows"),
        F.sum("hours").alias("flight_hours"),
        F.count_distinct(AIRCRAFT_ID).alias("active_aircraft"),
    )


def medians(values: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The exact median of each group, NULL being one: ``values`` has distinct values and how often each occurs (``n``).

    The counts are added up in the order of the values, as a sorted stream.
    """
    in_order = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = values.select(group, value, F.sum("n").over(in_order).alias("upto"), F.sum("n").over(Window.partitionBy(group)).alias("all"))
    middle = [F.min(F.when(F.col("upto") * 2 >= F.col("all") + shift, F.col(value))) for shift in (0, 1)]
    return placed.groupBy(group).agg(F.round((middle[0] + middle[1]) / 2, 3).alias(name))


def outlying_durations(aircraft: DataFrame, flights: DataFrame, factor: float = OUTLYING_FACTOR) -> DataFrame:
    """Flights whose duration is more than ``factor`` times the usual distance away from their model's median.

    The usual distance is the median one, so far outliers don't widen it.
    Missing, negative and infinite durations and NaN take no part.
    """
    usable = flights.where((F.col(DURATION) >= 0) & (F.col(DURATION) < float("inf")))
    # Equal durations of an aircraft are counted before they meet its model.
    counts = usable.groupBy(AIRCRAFT_ID, DURATION).agg(F.count("*").alias("n"))
    models = known_models(aircraft)
    values = counts.join(models, AIRCRAFT_ID, "left").groupBy(MODEL, DURATION).agg(F.sum("n").alias("n"))
    middle = medians(values, MODEL, DURATION, "median_hours").withColumnRenamed(MODEL, "of")
    distance = F.round(F.abs(F.col(DURATION) - F.col("median_hours")), 9)
    distances = values.join(middle, F.col(MODEL).eqNullSafe(F.col("of"))).select(MODEL, distance.alias("distance"), "n")
    distances = distances.groupBy(MODEL, "distance").agg(F.sum("n").alias("n"))
    spread = medians(distances, MODEL, "distance", "spread_hours").withColumnRenamed(MODEL, "with")
    limits = middle.join(spread, F.col("of").eqNullSafe(F.col("with"))).select("of", "median_hours", "spread_hours")
    return (
        usable.join(models, AIRCRAFT_ID, "left")
        .join(limits, F.col(MODEL).eqNullSafe(F.col("of")))
        .where(distance > F.round(factor * F.col("spread_hours"), 9))
        .select(FLIGHT_ID, AIRCRAFT_ID, MODEL, DURATION, "median_hours", "spread_hours")
    )


def _day(date: Column) -> Column:
    return F.unix_date(F.when(is_iso_calendar_date(date), date.try_cast("date")))


def inspection_forecast(aircraft: DataFrame, flights: DataFrame, interval: int = INSPECTION_HOURS, days: int = FORECAST_DAYS) -> DataFrame:
    """Days until each aircraft reaches its next multiple of ``interval`` hours, at its pace of the last ``days`` days.

    The days end with the log's latest valid date.  Without hours in them there is no forecast.
    """
    latest = flights.agg(F.max(_day(F.col(FLIGHT_DATE)))).first()[0]
    lately = flights.where(_day(F.col(FLIGHT_DATE)) > (latest or 0) - days).groupBy(AIRCRAFT_ID).agg(F.round(F.sum(DURATION), 3).alias("lately"))
    total, window = F.col(UPDATED_TOTAL), F.col("window_hours")
    totals = derive_columns(left_join_recent(aircraft, recent_hours(flights))).join(lately, AIRCRAFT_ID, "left")
    mark = F.greatest(F.floor(total / interval) + 1, F.lit(1)) * interval
    return (
        totals.select(AIRCRAFT_ID, MODEL, F.round(UPDATED_TOTAL, 3).alias(UPDATED_TOTAL), F.coalesce("lately", F.lit(0.0)).alias("window_hours"))
        .where(F.abs(total) < float("inf"))
        .select(AIRCRAFT_ID, MODEL, UPDATED_TOTAL, mark.cast("double").alias("next_mark"), "window_hours")
        .withColumn("days_to_mark", F.when((window > 0) & ~F.isnan(window), (F.col("next_mark") - total) * days / window))
    )
