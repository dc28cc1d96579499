"""Boilerplate lines of web sites, by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.sources.tables import table_path

# A line is boilerplate when more than this share of a host's pages carries it.  The share is small, as a site's footers
# and repeated sentences come in many variants.  On a small host every line has a large share, so it must recur as well.
MOST_SHARE = 0.02
LEAST_PAGES = 3
# Tags inside a sentence leave lone words and short pieces of it as lines, which recur by chance; they need this share.
MOST_PIECE_SHARE = 0.3
_SPACED = r"[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]+"
PIECE = rf"^{_SPACED}+(?:$|(?:\s++{_SPACED}+){{1,2}}+(?<![.!?])$)"
# Boilerplate lines (8 bytes each) are broadcast up to this number; beyond it a host's pages are joined in so many parts.
BROADCAST_LINES = 4_000_000
PARTS = 64
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
# Possessive, as any other loop of Java's takes a frame of the stack for every tag in a row.
_BREAK = r"(?:<[^>]*+>\s*+|[\r\n]\s*+)++"


def page_lines(html: Column) -> Column:
    """The visible lines of a page: its text between tags and line ends, trimmed, in order."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, "\n")
    return F.filter(F.transform(F.split(text, _BREAK), lambda line: F.rtrim(line, F.lit(" \t\v\f"))), lambda line: line != "")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def line_key(line: Column) -> Column:
    """A hash of the line whose last bit says whether it can be a piece of a sentence."""
    return F.xxhash64(line).bitwiseAND(F.lit(-2)).bitwiseOR(line.rlike(PIECE).cast("bigint"))


def drop_boilerplate(pages: DataFrame, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Every page's remaining text: ``page_id``, ``host``, ``text``, ``n_lines``, ``n_dropped``.

    A line goes when the pages of its host that carry it are more than
    ``most_share`` of them and at least ``least_pages``; a lone word or a
    piece of up to three words goes when it is on over ``MOST_PIECE_SHARE`` of
    them.  Pages without a host form one group.  A page without lines keeps an empty text.  A line counts
    once per page; all pages of a host count, whatever its size.
    """
    lined = pages.select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines"))
    totals = lined.groupBy("host").agg(F.count("*").alias("pages"))
    # Counted in each map task first, so a host or line on very many pages moves as one row per task.
    carried = (
        lined.select("host", F.explode(F.array_distinct(F.transform("lines", line_key))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("carrying"))
        .where(F.col("carrying") >= least_pages)
    )
    share = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, max(most_share, MOST_PIECE_SHARE)).otherwise(most_share)
    # A host has at most (lines per page / most_share) such lines, however many pages it has.
    common = (
        carried.join(totals, "host")
        .where(F.col("carrying") > share * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("common"))
    )
    common = written(pages.sparkSession, common, "boilerplate")
    if (common.agg(F.sum(F.size("common") + 1)).first()[0] or 0) <= BROADCAST_LINES:
        joined = lined.join(F.broadcast(common), "host", "left")
    else:
        parts = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        joined = lined.withColumn("part", F.pmod(F.xxhash64("page_id", "lines"), F.lit(PARTS)).cast("int")).join(parts, ["host", "part"], "left")
    # The host's lines are hashed once for each page, not searched for every line; most pages then have none of them.
    met = F.when(F.col("common").isNotNull(), F.array_intersect(F.transform("lines", line_key), F.col("common")))
    kept = F.filter("lines", lambda x: ~F.array_contains("met", line_key(x)))
    return (
        joined.withColumn("met", met)
        .withColumn("kept", F.when(F.coalesce(F.size("met"), F.lit(0)) < 1, F.col("lines")).otherwise(kept))
        .select(
            "page_id",
            "host",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("kept")).alias("n_dropped"),
        )
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of all ``pages`` without their sites' boilerplate."""
    return drop_boilerplate(spark.read.parquet(table_path(tables_dir, "pages")))
