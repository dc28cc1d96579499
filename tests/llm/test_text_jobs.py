"""Text preparation against brute force, the tokenizer libraries and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourbook.llm import exact_dedup, language_id, licenses, line_dedup, ngram_join, packing, piece_codec, sharding, topk_search, toxicity
from hourbook.llm.license_texts import LICENSE_TEXTS
from hourbook.llm.merges import LONG_WORD
from hourbook.llm.word_tokens import load_tokenizer

# Made-up rows: null, empty and blank texts, repeats, a very long word and text, clashing column names.
TEXTS = [
    None, "", "   ", "one two three", "One  two\nthree", "one two three", "x" * 3000, "word " * 5000,
    "don't <|endoftext|> ΣΑΣ é ½ 中文 \x1c end", "▁a  b \n c", "😀 \x00",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "en", "src", "mine", 1.0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, ids string, kept string, score double")


def _shingles(text: str | None, words: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def _components(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: _shingles(x, words) for i, x in texts.items()}
    root = {i: i for i in texts}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_copies_match_brute_force(spark, monkeypatch):
    # Small blocks, so that a group of near copies needs several.
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 16)
    rng = random.Random(5)
    base = [str(rng.randrange(900)) for _ in range(120)]
    texts = dict(enumerate(TEXTS))
    for i in range(100, 160):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(50)}"
        texts[i] = " ".join(copy)
    for i in range(200, 240):
        texts[i] = " ".join(rng.choices("abc", k=rng.randrange(1, 12)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r[0]: (r[1], r[2]) for r in ngram_join.link_similar(docs, 4, 85).collect()}
    assert found == _components(texts, 4, 85)


@settings(max_examples=60, deadline=None)
@given(st.integers(7, 400), st.integers(0, 40), st.integers(0, 40), st.sampled_from([80, 85, 95]), st.integers(0, 1 << 30))
def test_linked_sets_share_a_band(common, only_a, only_b, percent, seed):
    values = np.unique(np.random.default_rng(seed).integers(0, 1 << 63, common + only_a + only_b, dtype=np.uint64))
    a, b = np.sort(values[: common + only_a]), np.sort(np.concatenate([values[:common], values[common + only_a :]]))
    if len(a) != len(b) or (a != b).any():
        if 100 * common >= percent * len(values):
            assert np.intersect1d(ngram_join.band_keys(a, percent), ngram_join.band_keys(b, percent)).size


@pytest.mark.parametrize("short_bytes", [8, 1])
def test_exact_copies(odd_docs, monkeypatch, short_bytes):
    # With one byte, most of the many chunks share their short form and have to be told apart by whole digests.
    monkeypatch.setattr(exact_dedup, "SHORT_BYTES", short_bytes)
    chunks = [(100 + i, ", ".join(f"so{(i * k) % 90} Now" for k in range(40)), "en", "src", "mine", 1.0) for i in range(60)]
    more = odd_docs.sparkSession.createDataFrame(chunks, odd_docs.schema)
    texts = {**dict(enumerate(TEXTS)), **{x[0]: x[1] for x in chunks}}
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, v[0], len(v), i == v[0], hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(odd_docs.union(more)).collect()} == want


def test_pieces_match_the_library(odd_docs):
    path = piece_codec.default_model()
    library = SentencePieceProcessor(model_file=path)
    rows = piece_codec.decode_ids(piece_codec.encode_texts(odd_docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, row.text) == (ids, library.decode(ids))


@settings(max_examples=80, deadline=None)
@given(st.text(max_size=60) | st.text("ab \nthe", max_size=3 * LONG_WORD))
def test_any_text_is_tokenised_like_the_libraries(text):
    pieces = piece_codec.load_model(piece_codec.default_model())
    assert pieces.encode([text])[0].tolist() == SentencePieceProcessor(model_file=piece_codec.default_model()).encode(text)
    words = load_tokenizer(packing.default_tokenizer())
    assert words.encode([text])[0].tolist() == words.library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(odd_docs):
    tokenizer = load_tokenizer(packing.default_tokenizer())
    pieces = packing.pack_documents(odd_docs, packing.default_tokenizer()).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        own = [p for p in pieces if p.doc_id == i]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        total = sum(n for _, n in own)
        assert total <= 4096 and total & (total - 1) == 0


def test_whole_examples_keep_all_limits(spark):
    rng = random.Random(1)
    rows = [(i, [1] * rng.randrange(1, 90), rng.randrange(40)) for i in range(300)]
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=50)
    pieces = packing.pack_examples(spark.createDataFrame(rows, "doc_id bigint, ids array<int>, loss_tokens int"), limits).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(300))
    for sequence in {p.sequence_id for p in pieces}:
        own = [p for p in pieces if p.sequence_id == sequence]
        assert len(own) <= 3 and sum(p.length for p in own) <= 100 and sum(rows[p.doc_id][2] for p in own) <= 50


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(1, 5))
def test_cuts_have_the_smallest_largest_shard(sizes, shards):
    cuts = sharding.cut_evenly(sizes, shards)
    assert cuts[0] == 0 and cuts[-1] == len(sizes) and len(cuts) == shards + 1 and cuts == sorted(cuts)

    def best(left: int, parts: int) -> int:
        if parts == 1:
            return sum(sizes[left:])
        return min(max(sum(sizes[left:k]), best(k, parts - 1)) for k in range(left, len(sizes) + 1))

    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) == best(0, shards)


def test_shards(odd_docs):
    rows = sharding.shard_documents(odd_docs, 3).collect()
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert len({r.shard for r in rows if TEXTS[r.doc_id] == "one two three"}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_licenses(spark, odd_docs):
    name, text = LICENSE_TEXTS[0]
    respelt = "Copyright (c) 2024 Somebody\n" + text.upper().replace("SUBLICENSE", "sub-licence").replace(",", " ;")
    docs = spark.createDataFrame([(1, respelt), (2, text + " And more."), (3, "Some prose.\nReleased under the MIT Licence!")], "doc_id bigint, text string")
    found = {r.doc_id: (r.license_id, r.notices) for r in licenses.find_licenses(docs).collect()}
    assert found == {1: (name, []), 2: (None, []), 3: (None, ["MIT"])}
    assert licenses.find_licenses(odd_docs).where("license_id is null and size(notices) = 0").count() == len(TEXTS)


def test_long_licenses_titles_and_headers(spark):
    folder = "/usr/share/common-licenses"
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
    texts = {}
    for file, name in files.items():
        if os.path.exists(f"{folder}/{file}"):
            with open(f"{folder}/{file}", encoding="utf-8") as opened:
                texts[opened.read()] = name
    texts["The MIT License\n\nCopyright (c) The Example Authors\n\n" + LICENSE_TEXTS[0][1]] = "MIT"
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file.'
    docs = spark.createDataFrame([*enumerate(texts), (99, header)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [found[i].license_id for i in range(len(texts))] == list(texts.values())
    assert found[99].license_id is None and found[99].notices == ["Apache-2.0"]


@pytest.mark.parametrize("broadcast_lines", [0, 1000])
def test_boilerplate_lines(spark, monkeypatch, broadcast_lines):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast_lines)
    # Made-up pages: one line is on every page of the first host, and nothing repeats on the second.
    pages = [(i, "http://A.example/x", f"<p>Menu</p><p>own {i}</p><!-- note -->") for i in range(5)]
    pages += [(10, "https://b.example", "<b>Menu</b>"), (11, None, None), (12, "https://b.example?q", "<script>x</script>")]
    found = {r.page_id: (r.host, r.text, r.n_dropped) for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: ("a.example", f"own {i}", 1) for i in range(5)} | {10: ("b.example", "Menu", 0), 11: ("", "", 0), 12: ("b.example", "", 0)}


def test_footers_in_variants_go_and_words_stay(spark):
    # Made-up pages: each of ten footers is on a tenth of them, and tags cut common words out of sentences.
    pages = [(i, "http://a.example", f"<p>Page {i} tells <b>the</b> story {i} <i>of the</i> sea.</p><p>&copy; A, variant {i % 10}, all rights reserved.</p>") for i in range(100)]
    pages = [(i, url, html if i % 5 == 0 else html.replace("<b>the</b>", "a").replace("<i>of the</i>", "at")) for i, url, html in pages]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.n_dropped for r in found} == {1} and not any("variant" in r.text for r in found)
    assert all(r.text.split("\n")[1::2] == ["the", "of the"] for r in found if r.page_id % 5 == 0)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(600, 6)) + rng.integers(0, 4, (600, 1)) * 30)
    vectors[300:320] = vectors[0]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<double>")
    want = set()
    for i in range(0, 600, 10):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:5]
        want |= {(i, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in topk_search.search(rows, F.col("vec_id") % 10 == 0).collect()} == want
    assert topk_search.search(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_short_vectors_end_in_zeros(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [-1.0, 5.0])], "vec_id bigint, vector array<double>")
    assert [tuple(r) for r in topk_search.search(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 3, 9), (0, 2, 1, 3), (0, 3, 2, 0)]


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    languages = language_id.document_languages(spark, tables).where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rates = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = dict(tuple(r) for r in rates)
    assert rates[0] < 0.02 and rates[1] > 0.85


def test_models_take_odd_rows(odd_docs):
    models = language_id.LanguageModels({"en": language_id.count_windows("the cat sat on the mat"), "fr": language_id.count_windows("le chat est sur la table")})
    found = {r.doc_id: r.lang_pred for r in language_id.identify(odd_docs, models).collect()}
    assert [found[i] for i in (0, 1, 2)] == ["und"] * 3 and found[3] == "en"
    assert language_id.identify(odd_docs, language_id.LanguageModels({})).where("lang_pred <> 'und'").count() == 0
    model = toxicity.ToxicityModel([], [])
    model.calibrate([], model.measure([]))
    assert toxicity.score_toxicity(odd_docs, model).where("score between 0 and 1 and predicted = 0").count() == len(TEXTS)


def test_toxicity_is_held_against_the_length():
    # Made-up words: "vile..." ones stand for toxic text, and one of them is in every tenth ordinary text by chance.
    rng = random.Random(7)
    vile, plain = [f"vile{x}" for x in ("gok", "rup", "zat", "mib")], [f"{a}{b}" for a in ("lo", "ha", "ne", "su") for b in ("den", "rim", "tas", "wol")]

    def text(words: int, *places: int) -> str:
        return " ".join(rng.choice(vile if i in places else plain) for i in range(words))

    def labelled() -> list[tuple[int, str]]:
        return [(1, text(100, 10, 30, 50, 70)) for _ in range(40)] + [(0, text(500, *[9] * (i % 10 == 0))) for i in range(200)]

    model = toxicity.ToxicityModel(vile, plain)
    calibration = labelled()
    model.calibrate([toxic for toxic, _ in calibration], model.measure([x for _, x in calibration]))
    scattered, passage = text(30_000, 50, 9000, 17_000, 25_000), text(30_000, 20_000, 20_020, 20_040, 20_060)
    assert (model.score([scattered, passage, text(100, 10, 30, 50, 70), text(30_000)]) >= 0.5).tolist() == [False, True, True, False]


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    for result in (
        exact_dedup.exact_duplicates(none), ngram_join.link_similar(none), sharding.shard_documents(none), licenses.find_licenses(none),
        packing.pack_documents(none, packing.default_tokenizer()), piece_codec.encode_texts(none, piece_codec.default_model()),
        language_id.identify(none, language_id.learn_models(none)),
    ):
        assert result.count() == 0
