"""Toxic texts, told by how well two zstandard dictionaries compress their words.

One dictionary is trained on toxic text: it holds the words that set it apart.
The other one holds the most common words of ordinary text.  A window
is one word of the text.  It is compressed with both, before a line that both
dictionaries end in: zstandard would otherwise store so short a text as it
is, and never matches the last bytes of its input.  A window is toxic when the toxic dictionary saves enough bytes over the
ordinary one.  A text counts by the toxic windows of its densest stretch, held
against how often an ordinary text of its length has so dense a stretch by
chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.llm.merges import WordStore
from hourbook.llm.samples import fold, spread_sample
from hourbook.session import ship_package
from hourbook.sources.tables import table_path

# The sample: so many toxic and so many ordinary texts, which are read whole.
SAMPLE_TEXTS = 3000
DICTIONARY_BYTES = 16_384
# A word is toxic text if at least this share of toxic texts has it, this many times the ordinary share, and so many texts.
LEAST_SHARE, LEAST_LIFT, LEAST_TEXTS = 0.02, 8.0, 3
# Ordinary words are ranked by their average share of a text's distinct words, of which a short text counts as having so many.
LEAST_WORDS = 20
# Words in a stretch, and toxic windows in it that are told apart; more count as this many.
STRETCH = 100
MOST_WINDOWS = 8
# The savings from which a window can be toxic.
SAVINGS = range(1, 12)
MATCHING = {"strategy": zstandard.STRATEGY_DFAST, "min_match": 4, "window_log": 17, "hash_log": 14, "chain_log": 14}
_FRAME = b"\n== 0123456789 qwertyuiopasdfghjklzxcvbnm 9876543210 ==\n"
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _window(word: str) -> bytes:
    return b" " + _EDGES.sub("", word.lower()).encode() + b" "


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary holds the words, the first ones nearest to its end."""
    text = b" ".join(x.encode() for x in reversed(words))[-DICTIONARY_BYTES:]
    known = zstandard.ZstdCompressionDict(b" " + text + b" " + _FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters(write_content_size=False, write_checksum=False, write_dict_id=False, **MATCHING)
    known.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=how)


def _densest(toxic: np.ndarray) -> int:
    """The most toxic windows in any stretch of a text, up to ``MOST_WINDOWS``."""
    places = np.flatnonzero(toxic)
    if not len(places):
        return 0
    return min(int((np.searchsorted(places, places + STRETCH) - np.arange(len(places))).max()), MOST_WINDOWS)


def word_shares(text: str) -> dict[str, float]:
    """The distinct words of a text, each with its share of them."""
    words = {_EDGES.sub("", x) for x in text.lower().split()} - {""}
    return dict.fromkeys(sorted(words), 1 / max(len(words), LEAST_WORDS))


class ToxicityModel:
    """Scores texts by two dictionaries of words, the most telling first; ``calibrate`` has to be called before ``score``."""

    def __init__(self, toxic: list[str], ordinary: list[str]) -> None:
        self.toxic, self.ordinary = toxic, ordinary
        self.least, self.share = SAVINGS[0], 0.0
        self.found, self.rates = np.zeros(MOST_WINDOWS + 1), np.ones(MOST_WINDOWS + 1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "pair")}

    def _savings(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not hasattr(self, "pair"):
            self.pair = (_compressor(self.ordinary), _compressor(self.toxic))
        ordinary, toxic = (x.compress for x in self.pair)
        windows = [_window(x) + _FRAME for x in words]
        saved = [len(ordinary(x)) - len(toxic(x)) for x in windows]
        return np.array(saved, dtype=np.int32), np.ones(len(words), dtype=np.int64)

    def savings(self, texts: list[str]) -> list[np.ndarray]:
        """For every window of every text, the bytes that the toxic dictionary saves."""
        if not hasattr(self, "words"):
            self.words = WordStore(self._savings)
        split = [x.split() for x in texts]
        flat, _ = self.words.look_up([w for x in split for w in x])
        return np.split(flat, np.cumsum([len(x) for x in split])[:-1]) if texts else []

    def measure(self, texts: list[str]) -> np.ndarray:
        """For every text its number of words, then the toxic windows of its densest stretch at each of ``SAVINGS``."""
        rows = [[len(x), *(_densest(x >= least) for least in SAVINGS)] for x in self.savings(texts)]
        return np.array(rows, dtype=np.int64).reshape(len(texts), 1 + len(SAVINGS))

    def calibrate(self, toxic: list[int], measured: np.ndarray) -> None:
        """Choose the saving from which a window is toxic, and learn how dense toxic and ordinary texts are."""
        if not len(toxic):
            return
        labels, words = np.array([x == 1 for x in toxic]), measured[:, 0]
        self.share = labels.mean()
        fits = []
        for least, windows in zip(SAVINGS, measured[:, 1:].T, strict=True):
            self.found = np.bincount(windows[labels], minlength=MOST_WINDOWS + 1) / max(labels.sum(), 1)
            dense = np.array([(windows[~labels] >= k).sum() for k in range(MOST_WINDOWS + 1)])
            self.rates = (dense + 0.5) / (np.maximum(words[~labels], STRETCH).sum() + 1)
            flagged = self._chances(windows, words) >= 0.5
            right = flagged[labels].mean() - 3 * flagged[~labels].mean() if 0 < self.share < 1 else 0
            fits.append((right, least, self.found, self.rates))
        best = max(x[0] for x in fits)
        ties = [x for x in fits if x[0] == best]
        _, self.least, self.found, self.rates = ties[len(ties) // 2]

    def _chances(self, windows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The chance that texts with so many toxic windows in their densest stretch, and so many words, are toxic."""
        # An ordinary text has the more stretches that are dense by chance, the longer it is; a short one is a stretch.
        ordinary = (1 - self.share) * -np.expm1(-self.rates * np.maximum(words, STRETCH)[:, None])
        ordinary[:, 0] = 1 - self.share
        toxic = self.share * self.found
        chances = np.maximum.accumulate(toxic / np.maximum(toxic + ordinary, 1e-12), axis=1)
        return chances[np.arange(len(words)), windows]

    def score(self, texts: list[str]) -> np.ndarray:
        savings = self.savings(texts)
        windows = np.array([_densest(x >= self.least) for x in savings], dtype=np.int64)
        return self._chances(windows, np.array([len(x) for x in savings], dtype=np.int64))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, copies, text in zip(*(batch.column(x).to_pylist() for x in ("toxic", "copies", "text")), strict=True):
            # The empty word stands for the text itself.
            found = {"": 1.0, **word_shares(text)}
            columns = [pa.array([x] * len(found), kind) for x, kind in ((toxic, pa.int32()), (copies, pa.int64()))]
            columns += [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["toxic", "copies", "word", "share"])


def _dictionaries(sample: DataFrame) -> ToxicityModel:
    """The dictionaries of a sample (``toxic``, ``text``); copies of a text count once."""
    texts = sample.select(F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("copies"), "text")
    each = texts.mapInArrow(_counted, "toxic int, copies bigint, word string, share double").groupBy("toxic", "copies", "word").agg(F.first("share").alias("share"))
    words = each.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum(F.when(F.col("toxic") == 0, F.col("share"))).alias("share")
    )
    words = written(sample.sparkSession, words, "words")
    whole = words.where("word = ''").first()
    if whole is None:
        return ToxicityModel([], [])
    share, lift = F.col("toxic") / max(whole.toxic, 1), F.col("toxic") / max(whole.toxic, 1) / ((F.col("ordinary") + 0.5) / (whole.ordinary + 1))
    telling = (F.col("toxic") >= LEAST_TEXTS) & (share >= LEAST_SHARE) & (lift >= LEAST_LIFT)
    words = words.where("word <> ''")
    toxic = words.where(telling).orderBy(F.desc(F.col("toxic") * F.log(lift)), "word").limit(DICTIONARY_BYTES // 4)
    ordinary = words.where(~telling & (F.col("ordinary") > 0)).orderBy(F.desc(F.round("share", 9)), "word").limit(DICTIONARY_BYTES // 4)
    return ToxicityModel(*([row.word for row in x.select("word").collect()] for x in (toxic, ordinary)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of labelled documents outside the held-out fold; its fold 1 calibrates."""
    spark = docs.sparkSession
    ship_package(spark)
    # The labels are sampled first: so few rows can be broadcast, and no text is shuffled.
    chosen = spread_sample(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "toxic", SAMPLE_TEXTS)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    model = _dictionaries(sample.where(fold() != 1))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = shared.value.measure(batch.column("text").to_pylist())
            columns = [batch.column("toxic").cast(pa.int32()), pa.array(measured.tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["toxic", "measured"])

    def measured(rows: DataFrame) -> list[Row]:
        return rows.select("toxic", "text").mapInArrow(run, "toxic int, measured array<bigint>").collect()

    # A small table can lack texts in fold 1; then those that taught the words calibrate too.
    rows = measured(sample.where(fold() == 1)) or measured(sample)
    model.calibrate([x.toxic for x in rows], np.array([x.measured for x in rows], dtype=np.int64).reshape(len(rows), 1 + len(SAVINGS)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) appended.

    Whole texts are scored; null and empty ones have no toxic window.  Columns
    of these two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")])
    schema = kept.select("*").schema.add("score", "double").add("predicted", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                scores = shared.value.score([x or "" for x in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=schema.names)

    return kept.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from ``labels.toxic`` of the other four folds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_toxicity(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")
