"""Byte-level encoding against the tiktoken library, and prefixes against merging by definition."""

from __future__ import annotations

import random

import pytest
import tiktoken

from hourbook.llm import byte_codec
from hourbook.llm.merges import LONG_WORD, WordStore

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Made-up parts: letters of several scripts, white space of all kinds, contractions, runs, and characters new to Unicode.
PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "中", "文", "😀", "'s", "'", "1", "٣", "\x1c", "　", "!", "--", "՘", "the", "ing", "\x85", "q" * 50, " " * 90, "꟎", "𝒳", "<|endoftext|>"]


@pytest.fixture(scope="module")
def model():
    return byte_codec.load_model(byte_codec.default_model())


@pytest.fixture(scope="module")
def library(model):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=model.ids, special_tokens={})


def test_matches_the_library(spark, library):
    rng = random.Random(1)
    texts = [None, "", "word " * 20_000, "中文" * 3000, "x" * 5000, *("".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'mine' as ids", "'mine' as data")
    found = byte_codec.decode_bytes(byte_codec.encode_bytes(docs, byte_codec.default_model()), byte_codec.default_model()).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:100]
        assert bytes(row.data) == text.encode()
    assert byte_codec.encode_bytes(docs.limit(0), byte_codec.default_model()).count() == 0


def test_prefixes_grow_and_change(model):
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices(PARTS, k=rng.randrange(1, 40))).encode()
        prefixes = byte_codec.Prefixes(model, text)
        length = rng.randrange(1, len(text) + 1)
        assert [model.tokens[i] for i in prefixes.ids(length)] == model.merged(text[:length])
        start = rng.randrange(len(text) + 1)
        end, new = rng.randrange(start, len(text) + 1), "".join(rng.choices(PARTS, k=rng.randrange(4))).encode()
        prefixes.replace(start, end, new)
        prefixes.append(b"ing the")
        changed = text[:start] + new + text[end:] + b"ing the"
        assert prefixes.data == changed and prefixes.last == byte_codec.Prefixes(model, changed).last
    long = byte_codec.Prefixes(model, b"the quickest thing " * 5000)
    assert long.replace(1000, 1003, b"zebra") < 200


def test_word_store_stays_within_its_memory():
    import numpy as np

    def encode(words):
        return np.array([ord(c) for x in words for c in x]), np.array([len(x) for x in words])

    store = WordStore(encode, most_bytes=20_000)
    for start in range(0, 2000, 50):
        words = [str(x) for x in range(start, start + 50)] + ["z" * (LONG_WORD + 1), "7"]
        ids, lengths = store.look_up(words)
        assert "".join(map(chr, ids)) == "".join(words) and lengths.tolist() == [len(x) for x in words]
        assert store.bytes < 40_000 and "z" * (LONG_WORD + 1) not in store.places
