"""How fresh the deliveries were when a table was completed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def delivery_as_of(completions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each completion (``id``, ``time``), the last delivery loaded by then and how many came since the completion before.

    Both sides are put in one order of time, and every completion takes what
    stands before it.  So nothing is joined by a range.  Deliveries of one
    load are counted first; the order is taken day by day, and the days are
    then linked by one short row each.  Completions without a time are left
    out, and a repeated one counts once.
    """
    completions = completions.where("time is not null").select("id", "time").distinct()
    at = F.unix_micros("time").alias("at")
    last = F.struct(F.unix_micros("loaded_at").alias("at"), F.col("delivery_offset"))
    loads = deliveries.groupBy(F.unix_micros("loaded_at").alias("at")).agg(F.max(last).alias("last"), F.count("*").alias("n"))
    nothing = F.lit(None).cast(loads.schema["last"].dataType)
    times = completions.select(at, nothing.alias("last"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("completed")).distinct()
    points = loads.withColumn("completed", F.lit(False)).union(times).withColumn("day", F.floor(F.col("at") / _DAY))
    # A load at the very time of a completion is part of it.
    so_far = Window.partitionBy("day").orderBy("at", "completed").rowsBetween(Window.unboundedPreceding, 0)
    points = points.select("day", "at", "completed", F.max("last").over(so_far).alias("last"), F.sum("n").over(so_far).alias("seen"))
    done = points.where("completed")
    done = done.withColumn("seen_before", F.lag("seen").over(Window.partitionBy("day").orderBy("at")))
    # One row per calendar day, so a single window holds them.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("day").agg(F.max("last").alias("last"), F.max("seen").alias("n"), F.max(F.when(F.col("completed"), F.col("seen"))).alias("done"))
    days = days.select("day", "done", F.max("last").over(earlier).alias("day_last"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("day_seen"))
    days = days.select("day", "day_last", "day_seen", F.max(F.col("day_seen") + F.col("done")).over(earlier).alias("day_done"))
    found = done.join(days, "day").select(
        "at",
        F.coalesce("last", "day_last").alias("last"),
        (F.col("day_seen") + F.col("seen") - F.coalesce(F.col("day_seen") + F.col("seen_before"), "day_done", F.lit(0))).alias("new_deliveries"),
    )
    return completions.withColumn("at", F.unix_micros("time")).join(found, "at").select(
        "id",
        F.col("time").alias("completed_at"),
        F.col("last.delivery_offset").alias("last_offset"),
        F.timestamp_micros("last.at").alias("last_loaded_at"),
        ((F.col("at") - F.col("last.at")) / 1_000_000).alias("age_seconds"),
        "new_deliveries",
    )
