"""Training sequences packed under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens.  It
is filled by vector bin packing: of the waiting examples that fit, the one
whose needs have the largest dot product with the remaining room goes next,
so that no limit runs out long before the others.

Packing is done inside each partition over a bounded pool of waiting
examples, so nothing is shuffled and no task holds more than the pool.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.word_tokens import load_tokenizer
from hourbook.session import ship_package
from hourbook.sources.tables import table_path

# Examples that wait for a place at one time; more do if they don't fill a sequence yet.
POOL = 512
# Texts tokenised together.
GROUP = 256
END_ID = 2
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, `offset` bigint"


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


class Packer:
    """Places examples into sequences; ``cut`` allows an example to go on in the next one.

    Examples that may be cut bear loss on every token.  Others stay whole, and
    one that fits no sequence at all raises an error.
    """

    def __init__(self, limits: Limits, first_sequence: int, cut: bool) -> None:
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.sequence, self.cut = first_sequence, cut
        self.longest = int(min(limits.tokens, limits.loss_tokens))
        self.needs = np.zeros((0, 3), dtype=np.int64)
        self.waiting: list[tuple[int, int, np.ndarray, int]] = []  # document, start, ids left, all its tokens
        self.out: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray, loss_tokens: int) -> None:
        start, total = 0, len(ids)
        while self.cut and total - start >= self.longest:
            self._place((doc_id, start, ids[start:], total), self.longest, 0)
            self.sequence += 1
            start += self.longest
        need = np.array([total - start, 1, total - start if self.cut else loss_tokens])
        if (need > self.limits).any():
            raise ValueError(f"document {doc_id} needs {need.tolist()} (tokens, segments, loss-bearing tokens)")
        if total > start:
            self.waiting.append((doc_id, start, ids[start:], total))
            self.needs = np.vstack([self.needs, need])
        if len(self.waiting) >= POOL:
            while len(self.waiting) > POOL // 2 and (self.needs.sum(axis=0) >= self.limits).any():
                self._fill(self.limits)

    def finish(self) -> None:
        """Pack what still waits.  The last tokens go into sequences of a power of two, which need no padding."""
        while self.waiting:
            left = int(self.needs[:, 0].sum())
            limits = self.limits.copy()
            if self.cut and left < limits[0]:
                limits[0] = 1 << (left.bit_length() - 1)
            self._fill(limits)

    def _place(self, example: tuple[int, int, np.ndarray, int], length: int, offset: int) -> None:
        doc_id, start, ids, total = example
        self.out.append((doc_id, start, length, ids[:length].astype("<u4").tobytes(), total, self.sequence, offset))

    def _fill(self, limits: np.ndarray) -> None:
        """Fill one sequence from the pool."""
        room, open_, gone = limits.copy(), np.ones(len(self.waiting), dtype=bool), 0
        scaled = self.needs / self.limits
        while open_.any() and (room > 0).all():
            fits = open_ & (self.needs <= room).all(axis=1)
            offset = int(limits[0] - room[0])
            if fits.any():
                chosen = int(np.argmax(np.where(fits, scaled @ (room / self.limits), -1.0)))
                length = int(self.needs[chosen, 0])
                self._place(self.waiting[chosen], length, offset)
                room -= self.needs[chosen]
                open_[chosen] = False
            elif self.cut:
                chosen = int(np.argmax(np.where(open_, self.needs[:, 0], -1)))
                length = int(min(room[0], room[2]))
                self._place(self.waiting[chosen], length, offset)
                doc_id, start, ids, total = self.waiting[chosen]
                self.waiting[chosen] = (doc_id, start + length, ids[length:], total)
                self.needs[chosen] -= (length, 0, length)
                break
            else:
                break
            gone += 1
        self.waiting = [x for x, stays in zip(self.waiting, open_.tolist(), strict=True) if stays]
        self.needs = self.needs[open_]
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.out, strict=True) if self.out else [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        batch = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=names)
        self.out = []
        return batch


def _first_sequence() -> int:
    """Sequence numbers follow from the partition, so a repeated task gives the same ones."""
    return TaskContext.get().partitionId() << 36


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` and pack the tokens, cutting documents where a sequence is full.

    Returns one row per piece: where it begins in its document, its ids
    (``ids``, little-endian unsigned 32-bit), and its sequence and place
    there.  Every document ends in ``end_id``; a null or empty text is that id
    alone.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = load_tokenizer(tokenizer), Packer(limits, _first_sequence(), cut=True)
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                doc_ids, texts = (x.to_pylist() for x in batch.slice(first, GROUP).columns)
                for doc_id, ids in zip(doc_ids, words.encode([x or "" for x in texts]), strict=True):
                    packer.add(doc_id, np.append(ids, np.int32(end_id)), len(ids) + 1)
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack tokenised instruction examples whole: ``doc_id``, ``ids`` (array), ``loss_tokens``.

    Empty or null id arrays take no place; a null ``loss_tokens`` counts as 0.
    """
    ship_package(examples.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, _first_sequence(), cut=False)
        for batch in batches:
            for doc_id, ids, loss in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                packer.add(doc_id, np.array(ids or [], dtype=np.int32), loss or 0)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return examples.select("doc_id", "ids", "loss_tokens").mapInArrow(run, PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens, with a checksum of every piece."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = pack_documents(docs, default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
