"""Equal documents, found by comparing lists of verified chunk identifiers.

Every text is cut into chunks where its own content says so, and every chunk
gets a SHA-256 digest.  The digests of all texts are deduplicated to a table of
distinct chunks, which gives each of them a short identifier: the digest's
first bytes where no other chunk has the same ones, else the whole digest.
Documents with the same ordered list of identifiers are equal.  Only these
lists are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends at a space after a punctuation mark, if the next two letters are from the alphabet's second half.
CHUNK_END = r"(?<=[.,;:!?] )(?=[N-Zn-z][n-z])"
# Bytes of a digest that identify a chunk unless another one has the same: about one pair among six billion distinct chunks does.
SHORT_BYTES = 8
# Documents that are dropped (8 bytes each) are broadcast up to this number; beyond it they are joined by shuffle.
BROADCAST_ROWS = 4_000_000


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunk_digests(text: Column) -> Column:
    """The SHA-256 digests of a text's chunks, in order."""
    return F.transform(F.split(text, CHUNK_END), lambda chunk: F.unhex(F.sha2(chunk, 256)))


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, SHORT_BYTES)


def distinct_chunks(texts: DataFrame) -> DataFrame:
    """Every distinct chunk once: its ``digest`` and the ``short`` form of it; ``texts`` has arrays of ``digests``."""
    return texts.select(F.explode("digests").alias("digest")).distinct().select("digest", _short(F.col("digest")).alias("short"))


def recipes(texts: DataFrame) -> DataFrame:
    """``texts`` with ``recipe``, the verified identifiers of its chunks, in place of ``digests``.

    A short form that several distinct chunks share identifies none of them, so
    these keep their whole digests.  There are next to none, so they fit into the plan.
    """
    shared = distinct_chunks(texts).groupBy("short").count().where("count > 1").select("short").collect()
    doubtful = [bytes(row.short) for row in shared]
    return texts.withColumn("recipe", F.transform("digests", lambda x: F.when(_short(x).isin(doubtful), x).otherwise(_short(x)))).drop("digests")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, which of its equals stays: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they differ only in white space between words; of
    equal ones the smallest ``doc_id`` stays.  Null and empty texts are equal
    to each other.  ``docs`` needs ``doc_id`` and ``text``; a row that repeats
    an id is kept like its first.
    """
    spark = docs.sparkSession
    # The one-element transform keeps the normalised text from being computed once for each use.
    parts = F.transform(F.array(normalised(F.col("text"))), lambda x: F.struct(chunk_digests(x).alias("digests"), F.sha2(x, 256).alias("text_sha256")))[0]
    texts = recipes(written(spark, docs.select("doc_id", parts.alias("parts")).select("doc_id", "parts.*"), "chunks"))
    groups = texts.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    # Written out, the groups no longer fix how the join is dealt, so adaptive execution can split a large group.
    groups = written(spark, groups, "groups")
    return texts.join(groups, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; the texts are not shuffled if the ids are few enough."""
    gone = written(docs.sparkSession, dropped.select("doc_id"), "dropped")
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone, "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of equal ``documents``."""
    return exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
