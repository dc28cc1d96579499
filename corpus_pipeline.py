"""From raw documents to packed training sequences, stage by stage.

Every stage gets what the one before it kept, with all columns as they were;
the last one returns packed pieces.  An empty table stays empty.  Run it with
``spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.llm.exact_dedup import exact_duplicates, without
from hourbook.llm.language_id import identify, learn_models
from hourbook.llm.ngram_join import link_similar
from hourbook.llm.packing import default_tokenizer, pack_documents
from hourbook.llm.toxicity import learn_toxicity, score_toxicity
from hourbook.sources.tables import table_path


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside a struct of the other columns, whose names then can't clash with those of results."""
    return docs.select("text", F.struct(*[F.col(f"`{x}`") for x in docs.columns if x != "text"]).alias("document"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if x == "text" else F.col(f"document.`{x}`") for x in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages; null texts and those without a letter are among them."""
    return _together(identify(_apart(docs), learn_models(docs)).where(~F.col("rejected")), docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic texts; without labels, none is."""
    model = learn_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return _together(score_toxicity(_apart(docs), model).where("predicted = 0"), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80% of its five-word shingles."""
    return without(docs, link_similar(docs, words=5, percent=80).where("component_id <> doc_id"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` in a folder of Parquet tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
