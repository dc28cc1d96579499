"""Documents dealt into shards of nearly equal size, equal texts together.

The text's digest puts every document into one of a fixed number of ordered
buckets, so a bucket holds whole groups of equal texts.  Only the buckets'
sizes reach the driver.  There the smallest capacity is searched with which
the buckets, in order, fill no more than the asked number of shards.
"""

from __future__ import annotations

import bisect
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.sources.tables import table_path

BUCKETS = 1 << 16
# Rows of one bucket are numbered in so many parts, for a bucket with very many copies of one text.
PARTS = 64


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered groups into contiguous shards, the largest being as small as possible.

    Returns ``shards + 1`` places, from 0 to the number of groups.  Among the
    cuts that keep the smallest possible capacity, those nearest to equal
    shares are taken.  Shards can be empty.
    """
    ends = [0, *accumulate(sizes)]
    total, groups = ends[-1], len(sizes)

    def reach(start: int, capacity: int) -> int:
        return bisect.bisect_right(ends, ends[start] + capacity) - 1

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == groups

    low, high = max([0, -(-total // shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    # The earliest place of each cut from which the rest still fits.
    earliest = [groups]
    for _ in range(shards):
        earliest.append(bisect.bisect_left(ends, ends[earliest[-1]] - low))
    earliest.reverse()
    cuts = [0]
    for shard in range(1, shards):
        share = total * shard // shards
        near = bisect.bisect_left(ends, share)
        near -= near > 0 and share - ends[near - 1] < ends[min(near, groups)] - share
        cuts.append(min(max(near, earliest[shard], cuts[-1]), reach(cuts[-1], low)))
    return [*cuts, groups]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard) of every document.

    A document's size is its UTF-8 bytes plus 1; a null text has none.  Equal
    texts share a shard, so one text's copies are the least a shard can hold.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"),
    )
    rows = written(spark, rows, "sized")
    parts = written(spark, rows.groupBy("bucket", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")), "bucket-parts")
    buckets = parts.groupBy("bucket").agg(F.sum("bytes"), F.sum("rows")).orderBy("bucket").collect()  # at most BUCKETS rows
    cuts = cut_evenly([x[1] for x in buckets], shards)
    starts = []
    for shard in range(shards):
        slot = 0
        for bucket, _, count in buckets[cuts[shard] : cuts[shard + 1]]:
            starts.append((bucket, shard, slot))
            slot += count
    placed = spark.createDataFrame(starts, "bucket int, shard int, start bigint")
    offsets = parts.join(F.broadcast(placed), "bucket").selectExpr(
        "bucket", "part", "shard", "start + sum(rows) over (partition by bucket order by part) - rows as start"
    )
    numbered = rows.selectExpr("*", "row_number() over (partition by bucket, part order by doc_id) - 1 as place")
    return numbered.join(offsets, ["bucket", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("bigint").alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
