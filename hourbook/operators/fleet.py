"""Fleet planning and reporting over flights, deliveries and completion messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import is_iso_calendar_date
from hourbook.operators.rollup import derive_columns, left_join_recent, recent_hours
from hourbook.schemas import AIRCRAFT_ID, DURATION, FLIGHT_DATE, FLIGHT_ID, INITIAL_TOTAL, MODEL, UPDATED_TOTAL

INSPECTION_HOURS = 500
LATE_AFTER_DAYS = 30


def last_versions(deliveries: DataFrame) -> DataFrame:
    """Every flight once, as its highest ``delivery_offset`` has it: aircraft key and duration.

    A row without a flight id is a flight of its own.  Repeated deliveries
    collapse in each map task before anything moves.
    """
    alone = F.when(F.col(FLIGHT_ID).isNull(), F.col("delivery_offset"))
    last = F.max_by(F.struct(AIRCRAFT_ID, DURATION), "delivery_offset")
    return deliveries.groupBy(FLIGHT_ID, alone.alias("alone")).agg(last.alias("last")).select("last.*")


def inspections_due(aircraft: DataFrame, flights: DataFrame, interval: int = INSPECTION_HOURS) -> DataFrame:
    """Status rows whose flights took them to or past a multiple of ``interval`` hours.

    Totals are compared in thousandths of an hour, so that summing noise
    cannot hide or invent a mark.  Totals that are no finite number have none.
    """
    totals = derive_columns(left_join_recent(aircraft, recent_hours(flights)))
    before, after = F.round(INITIAL_TOTAL, 3), F.round(UPDATED_TOTAL, 3)
    finite = (F.abs("before") < float("inf")) & (F.abs("after") < float("inf"))
    reached = F.floor(F.col("after") / interval)
    passed = reached - F.greatest(F.floor(F.col("before") / interval), F.lit(0))
    return (
        totals.select(AIRCRAFT_ID, MODEL, before.alias("before"), after.alias("after"))
        .where(finite)
        .select(
            AIRCRAFT_ID,
            MODEL,
            F.col("after").alias(UPDATED_TOTAL),
            passed.alias("marks_passed"),
            (reached * interval).cast("double").alias("last_mark"),
        )
        .where("marks_passed > 0")
    )


def monthly_utilisation(flights: DataFrame) -> DataFrame:
    """Flights and hours per aircraft and month, and the aircraft's hours up to that month.

    Rows without a valid date share the month NULL, which has no hours to date.
    """
    month = F.when(is_iso_calendar_date(F.col(FLIGHT_DATE)), F.substring(FLIGHT_DATE, 1, 7))
    monthly = flights.groupBy(AIRCRAFT_ID, month.alias("month")).agg(
        F.count("*").alias("flight_rows"), F.sum(DURATION).alias("flight_hours")
    )
    # One row per month is left here, so even the busiest aircraft is a short window.
    so_far = Window.partitionBy(AIRCRAFT_ID).orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.when(F.col("month").isNotNull(), F.sum("flight_hours").over(so_far))
    return monthly.withColumn("hours_to_date", to_date)


def flying_streaks(flights: DataFrame) -> DataFrame:
    """Every unbroken run of calendar days on which an aircraft flew.

    Rows without an aircraft or a valid date belong to no day.  An aircraft's
    flights of one day collapse in each map task, so the busiest aircraft
    moves as few rows.  Streaks then merge in one pass over sorted rows.
    """
    day = F.when(is_iso_calendar_date(F.col(FLIGHT_DATE)), F.col(FLIGHT_DATE).try_cast("date"))
    # From midnight, a day and a half reaches the next day but not the one after.
    streak = F.session_window("midnight", "36 hours").alias("streak")
    first_day = F.col("streak.start").cast("date")
    return (
        flights.select(AIRCRAFT_ID, FLIGHT_DATE, day.cast("timestamp_ntz").alias("midnight"), DURATION)
        .where(F.col(AIRCRAFT_ID).isNotNull() & F.col("midnight").isNotNull())
        .groupBy(AIRCRAFT_ID, streak)
        .agg(
            # A maximum of text is taken over sorted rows, which spares each task a hash table of all its streaks.
            F.max(FLIGHT_DATE).cast("date").alias("last_day"),
            F.count("*").alias("flight_rows"),
            F.sum(DURATION).alias("flight_hours"),
        )
        .select(
            AIRCRAFT_ID,
            first_day.alias("first_day"),
            "last_day",
            (F.date_diff("last_day", first_day) + 1).cast("long").alias("days"),
            "flight_rows",
            "flight_hours",
        )
    )


def late_flight_rows(deliveries: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries that came more than ``after_days`` days after their flight date.

    Days are calendar days in UTC, whatever the session's time zone.  Rows
    without a valid flight date have no delay and are left out.
    """
    flown = F.when(is_iso_calendar_date(F.col(FLIGHT_DATE)), F.col(FLIGHT_DATE).try_cast("date"))
    loaded_day = F.floor(F.unix_seconds("loaded_at") / 86400)
    delay = (loaded_day - F.unix_date(flown)).cast("int")
    return deliveries.select(
        "delivery_offset", FLIGHT_ID, AIRCRAFT_ID, FLIGHT_DATE, DURATION, delay.alias("delay_days")
    ).where(F.col("delay_days") > after_days)


def completion_gaps(completions: DataFrame) -> DataFrame:
    """The latest completion of every table and the longest silence between two of its completions.

    ``completions`` has ``id``, ``table_name`` and ``time``; redeliveries of an
    id count once.  Gaps are taken within each hour first and then between
    hours, so a table with very many completions is never one window.
    """
    times = completions.where("time is not null").select("id", "table_name", "time").distinct()
    times = times.select("table_name", F.unix_micros("time").alias("at")).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    within = Window.partitionBy("table_name", "hour").orderBy("at")
    hours = (
        times.withColumn("gap", F.col("at") - F.lag("at").over(within))
        .groupBy("table_name", "hour")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("table_name").orderBy("hour"))
    return (
        hours.withColumn("gap", F.greatest("gap", between))
        .groupBy("table_name")
        .agg(
            F.timestamp_micros(F.max("last")).alias("last_completed_at"),
            (F.max("gap") / 1_000_000).alias("longest_gap_seconds"),
        )
    )
