"""List ranking: running sums along linked lists that are spread over a cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import written

# A list of up to so many links is followed in one task; a longer one is shortened first.
SHORT = 1 << 14


def _followed(values: list[str]):
    """The sums of a short list, by doubling the distance of every link's jump."""

    def run(table: pa.Table) -> pa.Table:
        arcs, nexts = np.asarray(table.column("arc")), table.column("next")
        order = np.argsort(arcs)
        after = order[np.searchsorted(arcs[order], np.asarray(nexts.fill_null(int(arcs[0]))))]
        # The last link jumps to a place past all others, whose sums are zero.
        after = np.append(np.where(np.asarray(nexts.is_null()), len(arcs), after), len(arcs))
        sums = np.vstack([np.column_stack([np.asarray(table.column(x)) for x in values]), np.zeros(len(values), np.int64)])
        for _ in range(len(arcs).bit_length()):
            sums, after = sums + sums[after], after[after]
        return pa.table({"arc": table.column("arc"), **{x: sums[:-1, i] for i, x in enumerate(values)}})

    return run


def sums_to_end(spark: SparkSession, links: DataFrame, values: list[str], short: int = SHORT) -> DataFrame:
    """``arc`` and, for each of ``values``, its sum from that link to the end of its list.

    ``links`` has a unique ``arc`` and ``next``, the following arc (null at
    the end), both integers, besides the values, integers without nulls.  Any number of
    lists may be mixed; an empty table gives an empty one.

    Each round tosses a coin for every link.  A link with heads whose next one
    has tails takes that one over, a quarter of all, until the rest is short.
    The links taken over then get their sums in the opposite order.  So no
    task holds more than ``short`` links, and all rounds together read a few
    times the list.
    """
    columns = ["arc", "next", *values]
    current, taken = written(spark, links.select(columns), "links"), []
    while current.count() > short:
        coin = {x: F.pmod(F.xxhash64(x, F.lit(len(taken))), F.lit(2)) for x in ("arc", "next")}
        takes = (coin["arc"] == 1) & (coin["next"] == 0) & F.col("next").isNotNull()
        takers = current.where(takes).select(F.col("next").alias("arc"), F.struct(*columns).alias("taker"))
        met = written(spark, current.where(coin["arc"] == 0).join(takers, "arc", "left"), "met")
        longer = met.where("taker is not null").select("taker.arc", "next", *[(F.col(x) + F.col(f"taker.{x}")).alias(x) for x in values])
        rest = current.where((coin["arc"] == 1) & ~takes).select(columns)
        current = written(spark, rest.union(met.where("taker is null").select(columns)).union(longer), "links")
        taken.append(met.where("taker is not null").select(columns))
    schema = ", ".join(f"{x} bigint" for x in ("arc", *values))
    sums = current.groupBy(F.lit(0).alias("all")).applyInArrow(_followed(values), schema)
    for links in reversed(taken):
        sums = written(spark, sums, "sums")
        known = sums.select(F.col("arc").alias("next"), F.struct(*values).alias("rest"))
        found = links.join(known, "next", "left").select("arc", *[(F.col(x) + F.coalesce(f"rest.{x}", F.lit(0))).alias(x) for x in values])
        sums = sums.union(found)
    return sums
