"""Connected components of an edge table, by alternating star contractions.

Every step joins the edges with one row per node (its smallest neighbour), so
a node with very many edges is a skewed join, never a collected list.  The number of steps grows with the logarithm of the
graph's size.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.session import new_run_dir, remove_run_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared run folder and read back: its lineage ends there."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    found = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[found] = path
    return found


def discard(table: DataFrame) -> None:
    """Remove the folder of a table that ``written`` returned, once nothing reads it any more."""
    remove_run_dir(table.sparkSession, _FOLDERS.pop(table))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) of every node with an edge.

    ``edges`` has two columns of integers, in either direction; self-loops
    and repeated edges are ignored, and so are edges with a null end.
    """
    edges = edges.toDF("x", "y").where("x <> y")
    current = edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    current, before = written(spark, current.distinct(), "edges"), None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            break
        before, old = found, current
        current = written(spark, _small_star(_large_star(old)), "edges")
        discard(old)
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(current.select("b", "b").distinct())
