"""The language of whole texts, by character language models.

Every language has an interpolated Kneser-Ney model of its letters.  The
models are kept together in sorted arrays of n-gram hashes, one column per
language, so a single search serves all of them.  A text gets the language
with the lowest cross-entropy per letter.  It is rejected when even that one
is far above what texts of its length reach in calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.merges import WordStore
from hourbook.llm.samples import fold, spread_sample
from hourbook.llm.shingles import mix
from hourbook.session import ship_package
from hourbook.sources.tables import table_path

UNDETERMINED = "und"
ORDER = 4
DISCOUNT = 0.75
# The learning sample: about so many whole texts of each language.
SAMPLE_TEXTS = 600
# A text is rejected when its cross-entropy lies so many deviations above the usual.
REJECT_AT = 8.0
# How far the cross-entropy of a single letter strays, in nats; that of a text strays less, by the root of its letters.
SPREAD_OF_LETTERS = 2.0
# Cross-entropies are remembered in steps of 1/1024 nat.
STEP = 1024
_LETTERS = np.zeros(0x110000, dtype=bool)


def _letters() -> np.ndarray:
    if not _LETTERS[97]:
        _LETTERS[[i for i in range(0x110000) if not 0xD800 <= i < 0xE000 and chr(i).isalpha()]] = True
    return _LETTERS


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, each after a gap, with 0 for anything else; and the places of letters and word ends."""
    gap = " " * (ORDER - 1)
    points = np.frombuffer((gap + gap.join(words) + gap).encode("utf-32-le"), dtype=np.uint32)
    symbols = np.where(_letters()[points], points, 0).astype(np.uint64)
    return symbols, np.flatnonzero((symbols[ORDER - 1 :] != 0) | (symbols[ORDER - 2 : -1] != 0)) + ORDER - 1


def _hashed(recent: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The hashes of the n-grams of each order and of their contexts; ``recent[k]`` holds the symbols ``k`` places back."""
    contexts, grams = [np.zeros(len(recent[0]), dtype=np.uint64)], []
    for order in range(1, ORDER + 1):
        grams.append(mix(contexts[-1] * np.uint64(31) + recent[0] + np.uint64(order << 40)))
        if order < ORDER:
            contexts.append(mix(contexts[-1] * np.uint64(37) + recent[order] + np.uint64(order << 48)))
    return grams, contexts


def count_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``ORDER`` symbols of a whole text, last symbol first, and how often each occurs."""
    symbols, at = _spelled([x.lower() for x in text.split()])
    longest = _hashed([symbols[at - k] for k in range(ORDER)])[0][-1]
    _, first, times = np.unique(longest, return_index=True, return_counts=True)
    return np.stack([symbols[at[first] - k] for k in range(ORDER)], axis=1).astype(np.uint32), times


@dataclass
class HashArray:
    """Sorted hashes with a row of values each; unknown hashes get the last row."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, columns: list[tuple[np.ndarray, np.ndarray]], missing: float) -> HashArray:
        keys = np.unique(np.concatenate([k for k, _ in columns]))
        values = np.full((len(keys) + 1, len(columns)), missing, dtype=np.float32)
        for i, (own, found) in enumerate(columns):
            values[np.searchsorted(keys, own), i] = found
        return cls(keys, values)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return self.values[np.where(self.keys[at] == hashes, at, len(self.keys))]


def _shares(windows: np.ndarray, times: np.ndarray) -> list[tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """One language: for each order, n-grams with their discounted shares and contexts with what is left for shorter ones."""
    grams, contexts = _hashed(list(windows.T.astype(np.uint64)))
    tables = []
    for order in range(ORDER):
        keys, first, inverse = np.unique(grams[order], return_index=True, return_inverse=True)
        if order == ORDER - 1:
            counts = np.bincount(inverse, times)
        else:  # in how many different longer n-grams it ends
            longer = np.unique(grams[order + 1], return_index=True)[1]
            counts = np.bincount(inverse[longer], minlength=len(keys)).astype(np.float64)
        around, place = np.unique(contexts[order][first], return_inverse=True)
        shares = np.maximum(counts - DISCOUNT, 0) / np.bincount(place, counts)[place]
        tables.append(((keys, shares), (around, 1 - np.bincount(place, shares))))
    return tables


class LanguageModels:
    """Learned from each language's windows and their counts; scores words, which are remembered."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = sorted(k for k, (_, times) in counts.items() if len(times))
        learned = [_shares(*counts[x]) for x in self.languages]
        self.grams = [HashArray.joined([x[k][0] for x in learned], 0.0) for k in range(ORDER)] if learned else []
        self.contexts = [HashArray.joined([x[k][1] for x in learned], 1.0) for k in range(ORDER)] if learned else []
        self.usual, self.spread_of_texts = 0.0, 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "words"}

    def _score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word: its letters, then its cross-entropy in every language."""
        lowered = [x.lower() for x in words]
        symbols, at = _spelled(lowered)
        owners = np.searchsorted(np.cumsum([len(x) + ORDER - 1 for x in lowered]), at - (ORDER - 1), side="right")
        grams, contexts = _hashed([symbols[at - k] for k in range(ORDER)])
        chance = np.full((len(owners), len(self.languages)), 1e-4, dtype=np.float32)
        for k in range(ORDER):
            chance = self.grams[k].find(grams[k]) + self.contexts[k].find(contexts[k]) * chance
        sums = np.zeros((len(words), len(self.languages) + 1))
        sums[:, 0] = np.bincount(owners, minlength=len(words))
        for k in range(len(self.languages)):
            sums[:, k + 1] = np.bincount(owners, -np.log(np.maximum(chance[:, k], 1e-9)) * STEP, minlength=len(words))
        return np.rint(sums).astype(np.int32).ravel(), np.full(len(words), sums.shape[1], dtype=np.int64)

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of letters (and word ends) of each text, and its cross-entropy per letter in every language."""
        if not hasattr(self, "words"):
            self.words = WordStore(self._score_words)
        split = [x.split() for x in texts]
        flat, _ = self.words.look_up([w for x in split for w in x])
        rows = flat.reshape(-1, len(self.languages) + 1)
        sums = np.vstack([np.zeros((1, rows.shape[1]), np.int64), np.cumsum(rows, axis=0, dtype=np.int64)])
        ends = np.concatenate([[0], np.cumsum([len(x) for x in split])]).astype(np.int64)
        totals = np.diff(sums[ends], axis=0)
        return totals[:, 0], totals[:, 1:] / STEP / np.maximum(totals[:, :1], 1)

    def calibrate(self, letters: np.ndarray, lowest: np.ndarray) -> None:
        """Learn how high the lowest cross-entropy of known texts usually is, and how it spreads between long ones."""
        best = lowest[letters >= 50]
        if len(best) >= 10:
            self.usual, self.spread_of_texts = float(np.median(best)), float(max(np.std(best), 0.05))

    def rejects(self, letters: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        deviation = np.sqrt(self.spread_of_texts**2 + SPREAD_OF_LETTERS**2 / np.maximum(letters, 1))
        return (lowest - self.usual) / deviation > REJECT_AT


def learn_models(docs: DataFrame) -> LanguageModels:
    """Models from a bounded sample of the labelled texts outside the held-out fold; its fold 1 calibrates the rejection.

    The sampled texts are read whole where they lie; only counts and measures reach the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = spread_sample(docs.where("text is not null"), "lang", SAMPLE_TEXTS).select("lang", "text", (fold() == 1).alias("calibrates"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                windows, times = count_windows(text.as_py())
                keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * ORDER), len(times), [None, pa.py_buffer(windows.tobytes())])
                langs = pa.array([lang.as_py()] * len(times), pa.string())
                yield pa.RecordBatch.from_arrays([langs, keys.cast(pa.binary()), pa.array(times, pa.int64())], names=["lang", "window", "times"])

    def learned(texts: DataFrame) -> LanguageModels:
        counted = texts.select("lang", "text").mapInArrow(count, "lang string, window binary, times bigint")
        table = counted.groupBy("lang", "window").agg(F.sum("times").alias("times")).toArrow()
        counts = {}
        for lang in table.column("lang").unique().to_pylist():
            own = table.filter(pc.equal(table.column("lang"), lang))
            windows = np.frombuffer(b"".join(own.column("window").to_pylist()), dtype=np.uint32).reshape(-1, ORDER)
            counts[lang] = (windows, own.column("times").to_numpy())
        return LanguageModels(counts)

    models = learned(sample.where("not calibrates"))
    if not models.languages:
        models = learned(sample)
    if models.languages:
        shared = spark.sparkContext.broadcast(models)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                letters, entropies = shared.value.score(batch.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(letters, pa.int64()), pa.array(entropies.min(axis=1))], names=["letters", "lowest"])

        measured = sample.where("calibrates").select("text").mapInArrow(measure, "letters bigint, lowest double").toArrow()
        models.calibrate(measured.column("letters").to_numpy(), measured.column("lowest").to_numpy())
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1, of the margin over other languages) and ``rejected``.

    Whole texts are scored.  A null text, one without a letter, and any text
    when no language was learned gets ``und``, score 0, and is rejected.
    Columns of these three names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)
    kept = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score", "rejected")])
    schema = kept.select("*").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [x or "" for x in part.column("text").to_pylist()]
                names, scores, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
                if models.languages:
                    letters, entropies = models.score(texts)
                    best, lowest = entropies.argmin(axis=1), entropies.min(axis=1)
                    # Letters depend on each other, so a text counts as a few independent ones.
                    margins = (entropies - lowest[:, None]) * np.minimum(letters, 60)[:, None]
                    known = letters > 0
                    scores = np.where(known, 1 / np.exp(-margins).sum(axis=1), 0.0)
                    names = [models.languages[i] if ok else UNDETERMINED for i, ok in zip(best, known, strict=True)]
                    rejected = models.rejects(letters, lowest) | ~known
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], names=schema.names
                )

    return kept.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the other four folds' ``lang``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify(docs.select("doc_id", "text"), learn_models(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "rejected")
