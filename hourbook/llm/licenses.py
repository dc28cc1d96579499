"""Licence texts and notices, looked up by the digest of their canonical form.

The canonical form ignores what the same licence may be written with: letter
case, punctuation, line breaks, copyright lines and variant spellings.  A
document is compared as a whole with the known licence texts, and each of
its lines that speaks of a licence with the known notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS, NOTICE_LINES, NOTICE_NAMES, NOTICE_OPENINGS, SAME_WORDS
from hourbook.sources.tables import table_path

# Without a year, only a copyright sign tells the line from one of running text or a list's item (c).
COPYRIGHT_LINE = (
    r"(?im)^[^\w\n]*(?:copyright\b|\(c\)|©)[^\n]*\b[0-9]{4}\b[^\n]*$"
    r"|^[^\w\n]*(?:copyright\s*(?:\(c\)|©)|©)[^\n]*$|^[^\w\n]*all rights reserved[^\w\n]*$"
)
NOTICE_WORD = r"(?i)licen[cs]|(?:released|distributed)\W+under"


def canonical(text: Column) -> Column:
    """The text's words in lower case, one space apart, without copyright lines and with one spelling each."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for first, *others in SAME_WORDS:
        for other in others:
            words = F.replace(words, F.lit(f" {other} "), F.lit(f" {first} "))
    return F.trim(words)


def _known(spark: SparkSession, rows: list[tuple[str, str]], name: str) -> DataFrame:
    """The digests of known texts: a fixed, small table."""
    known = spark.createDataFrame(rows, f"{name} string, text string")
    return known.select(name, F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame) -> DataFrame:
    """For every document: ``doc_id``, ``digest``, ``license_id`` and ``notices``.

    ``license_id`` names the licence whose whole text the document is, else
    null.  ``notices`` lists, sorted, the licences that single lines of the
    document name in a known notice.  Null and empty texts have the digest of
    an empty text and neither.  ``docs`` needs ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    notices = [(k, f"{opening} {name}") for k, names in NOTICE_NAMES.items() for name in names for opening in NOTICE_OPENINGS]
    notices += [(k, f"SPDX-License-Identifier: {k}") for k in NOTICE_NAMES]
    notices += NOTICE_LINES
    # A fixed number of digests, so they fit in a constant map and a line is looked up where it is read.
    entries = [F.lit(x) for row in _known(spark, notices, "notice").select("digest", "notice").collect() for x in row]
    by_digest = F.create_map(*entries)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOTICE_WORD))
    scanned = docs.select(
        "doc_id",
        F.sha2(canonical(text), 256).alias("digest"),
        F.transform(lines, lambda x: F.element_at(by_digest, F.sha2(canonical(x), 256))).alias("notices"),
    )
    long_texts = spark.createDataFrame(LICENSE_DIGESTS, "license_id string, digest string")
    known = F.broadcast(_known(spark, LICENSE_TEXTS, "license_id").union(long_texts))
    return scanned.join(known, "digest", "left").select(
        "doc_id", "digest", "license_id", F.array_sort(F.array_distinct(F.array_compact("notices"))).alias("notices")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of all ``documents``."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
