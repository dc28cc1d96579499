"""The text jobs over whole tables with nulls and repeated texts, value by value, and every stage of the pipeline."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hourbook.llm import exact_dedup, ngram_join, packing, piece_codec, sharding, topk_search
from hourbook.llm.word_tokens import load_tokenizer
from tests.llm.test_text_jobs import _components


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_packed_documents(spark, odd, texts):
    tokenizer = load_tokenizer(packing.default_tokenizer()).library
    ids = {i: np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for i, x in texts.items()}
    seen = dict.fromkeys(texts, 0)
    for p in packing.packed_documents(spark, odd).orderBy("doc_id", "start").collect():
        assert p.start == seen[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        seen[p.doc_id] += p.length
    assert seen == {i: len(x) for i, x in ids.items()}


def test_document_pieces(spark, odd, texts):
    library = SentencePieceProcessor(model_file=piece_codec.default_model())
    want = set()
    for i, text in texts.items():
        ids = library.encode(text or "")
        want.add((i, len(ids), _sha256(",".join(map(str, ids))), _sha256(library.decode(ids))))
    found = piece_codec.document_pieces(spark, odd).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert {tuple(r) for r in found.collect()} == want


def test_document_shards(spark, odd, texts):
    rows = sharding.document_shards(spark, odd).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len((x or "").encode()) + 1, zlib.crc32((x or "").encode())) for i, x in texts.items()}
    assert {r.shard for r in rows} <= set(range(8)) and {r.law for r in rows} == {"bytes"}
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) == len(texts)


def test_document_components(spark, odd, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.document_components(spark, odd).collect()}
    assert found == _components(texts, 4, 85)


def test_document_copies(spark, odd, texts):
    groups: dict[str, list[int]] = {}
    for i in sorted(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", texts[i] or ""), []).append(i)
    want = {(i, x[0], len(x), i == x[0], _sha256(text)) for text, x in groups.items() for i in x}
    assert {tuple(r) for r in exact_dedup.document_copies(spark, odd).collect()} == want


def test_similar_embeddings(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    column = next(x for x in table.columns if x != "vec_id" and dict(table.dtypes)[x].startswith("array"))
    rows = [(i, v) for i, v in table.select("vec_id", column).collect() if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    widest = max(len(v) for _, v in rows)
    vectors = np.array([[int(np.floor(256 * float(x))) for x in v] + [0] * (widest - len(v)) for _, v in rows], dtype=np.int64)
    names, want = np.array([i for i, _ in rows]), set()
    for place in np.flatnonzero(names % 50 == 0):
        scores = vectors @ vectors[place]
        best = [j for j in np.lexsort((names, -scores)) if j != place][:5]
        want |= {(int(names[place]), k + 1, int(names[j]), int(scores[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in topk_search.similar_embeddings(spark, odd).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_every_stage_keeps_columns_and_takes_an_empty_table(spark, odd):
    # The added columns clash with the names that the stages use themselves.
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("mine")).withColumn("predicted", F.col("doc_id"))
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        rows = [tuple(r) for r in kept.collect()]
        assert rows and len(set(rows)) == len(rows) and set(rows) <= before, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
    name, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs, odd).select("doc_id").distinct().count() == docs.count()
    assert last(spark, docs.limit(0), odd).count() == 0


def test_stages_drop_what_they_should(spark, odd):
    # Made-up documents: a copy with other white space, and a near copy with one word changed at its end.
    prose = " ".join(f"word{i}" for i in range(200))
    rows = [(1, prose), (2, prose.replace(" ", "\n")), (3, prose + " more"), (4, "something else entirely"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.without_copies(spark, docs, odd).collect()} == {1, 3, 4, 5}
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, odd).collect()} == {1, 4, 5, 6}
