"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The model file is read with the sentencepiece library; the merging is done
here, for all new words of a batch at once, and gives the library's ids.  No
piece runs from a word into the next space, so words are merged one by one
and their ids remembered.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from hourbook.llm.merges import MergeTable, WordStore, spread
from hourbook.session import ship_package
from hourbook.sources.tables import table_path

SPACE = "▁"
# Texts encoded together.
GROUP = 256
_UNITS = re.compile(r" +[^ \n]*|\n[^ \n]*")

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """A BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)]
        self.size, self.pieces = size, {x: i for i, x in enumerate(names) if plain[i]}
        if any(SPACE in x.lstrip(SPACE) or (len(x) > 1 and "\n" in x) for x in self.pieces):
            raise ValueError(f"{path}: pieces that run across words are not supported")
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)

        scores = {i: model.get_score(i) for i in self.pieces.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = []
        for piece, into in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    rows.append((left, right, ranks[scores[into]], into))
        self.table = MergeTable(*np.array(rows, dtype=np.int64).T)
        self.single = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i

        surfaces = [x.replace(SPACE, " ").encode() if ok else b"" for x, ok in zip(names, plain, strict=True)]
        for b, i in enumerate(self.bytes.tolist()):
            surfaces[i] = bytes([b])
        surfaces[model.unk_id()] = " ⁇ ".encode()
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.surface_lengths = np.array([len(x) for x in surfaces], dtype=np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.words = WordStore(self._encode_words)

    def _symbol(self, text: str) -> int | None:
        """A piece's id, or a number past all ids for a character without a piece."""
        return self.pieces.get(text, self.size + ord(text) if len(text) == 1 else None)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spelled = [x if x[:1] == "\n" else SPACE + x.replace(" ", SPACE) for x in words]
        points = np.frombuffer("".join(spelled).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        known = self.single[points]
        symbols, lengths = self.table.merge(
            np.where(known < 0, points + self.size, known), np.fromiter(map(len, spelled), np.int64, len(spelled))
        )
        loose = np.flatnonzero(symbols >= self.size)
        if not len(loose):
            return symbols, lengths
        spelt = [self.bytes[list(chr(x - self.size).encode())] for x in symbols[loose].tolist()]
        counts = np.ones(len(symbols), dtype=np.int64)
        counts[loose] = [len(x) for x in spelt]
        ids = np.repeat(symbols, counts)
        ids[np.repeat(symbols >= self.size, counts)] = np.concatenate(spelt)
        ends = np.cumsum(lengths)
        sums = np.concatenate([[0], np.cumsum(counts)])
        return ids, sums[ends] - sums[ends - lengths]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and the number of ids of each."""
        words: list[str] = []
        counts = []
        for text in texts:
            before = len(words)
            if text:
                if SPACE in text:
                    text = text.replace(SPACE, " ")
                if "  " in text or text[0] == " ":
                    words += [x[x[0] == " " :] for x in _UNITS.findall(" " + text)]
                else:
                    words += text.replace("\n", " \n").split(" ")
            counts.append(len(words) - before)
        ids, lengths = self.words.look_up(words)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        return ids, np.diff(ends[places])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.surface_lengths[ids]
        data = self.surface[spread(self.surface_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()
        texts = (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        return [str(x[x[:1] == b" " :], "utf-8", "each-byte") for x in texts]


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with its text column replaced by the array of its piece ids.

    Whole texts are encoded, without begin or end ids.  A null text counts as
    empty and gives an empty array.  ``model`` is a path every executor can
    open.  An existing column named like ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, ids)]
    schema = docs.select(*kept).schema.add(ids, T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_model(model)
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                part = batch.slice(first, GROUP)
                flat, counts = codec.encode([x or "" for x in part.column(len(kept)).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], lists], names=[*kept, ids])

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text of its id arrays appended; a null array gives an empty text."""
    ship_package(tokens.sparkSession)
    kept = [c for c in tokens.columns if c != text]
    schema = tokens.select(*kept).schema.add(text, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_model(model)
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                part = batch.slice(first, GROUP)
                lists = part.column(kept.index(ids))
                counts = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
                texts = codec.decode(np.asarray(lists.flatten()), counts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*kept, text])

    return tokens.select(*kept).mapInArrow(run, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    tokens = encode_texts(docs, default_model()).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256")
    )
    return decode_ids(tokens, default_model()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
