"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A sequence of tokens is the encoding of its bytes exactly when merging the
bytes of any two neighbours gives these two tokens again.  So every prefix of
a piece of text has one valid last token: the one that may follow the last
token of the prefix before it.  Keeping that token for every prefix gives the
encoding of all prefixes at once.  Bytes can then be appended, or changed,
without encoding the rest again.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourbook.llm.merges import MergeTable, WordStore, spread
from hourbook.session import ship_package
from hourbook.sources.tables import table_path

# What is encoded separately: contractions, words, numbers and signs, each with a space before it, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
# White space as Unicode defines it; Python's own class has four more characters.
_SPACES = "\t-\r \x85\xa0  -     　"
# Letters that every version of Unicode has, and signs: texts can be cut between them, and before white space.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_UNITS = re.compile(f"[{_SPACES}]?[{_LATIN}]+(?=[{_SPACES}.,;:!?]|$)|[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_FIRST_OTHER = "ɐ"
# Texts encoded together.
GROUP = 512
# Pieces up to these lengths are encoded together, all at once; a longer one is encoded by itself.
TOGETHER = (24, 96, 768)
# Pairs of tokens that are remembered.
MOST_PAIRS = 100_000


def _unknown_to(kind: str) -> set[str]:
    """Characters that the regex library counts as letters or numbers (``kind``), and the tiktoken library doesn't yet."""
    chars = regex.findall(rf"\p{{{kind}}}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    single = tiktoken.Encoding("kinds", pat_str=rf"\p{{{kind}}}+", mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    known = single.decode(single.encode_ordinary(" ".join(chars))) if chars else ""
    return set(chars) - set(known)


class Vocabulary:
    """The bytes of every token of a rank file; a token's rank is its id."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {i: x for x, i in self.ids.items()}
        self.longest, self.size = max(map(len, self.ids)), max(self.tokens) + 1
        self.surface_lengths = np.array([len(self.tokens.get(i, b"")) for i in range(self.size)], dtype=np.int64)
        self.surface = np.frombuffer(b"".join(self.tokens[i] for i in sorted(self.tokens)), dtype=np.uint8)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids."""
        lengths = self.surface_lengths[ids]
        data = self.surface[spread(self.surface_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


class ByteModel(Vocabulary):
    """Encodes texts with a vocabulary."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}"))
        self._number_beginnings()
        self._pair_up()
        self.words = WordStore(self._encode_units)

    @functools.cached_property
    def unknown(self) -> set[str]:
        return _unknown_to("L") | _unknown_to("N")

    @functools.cached_property
    def split_unknown(self) -> regex.Pattern:
        """As ``split``, for texts with characters that aren't letters or numbers for the tiktoken library."""
        less = f"--[{regex.escape(''.join(sorted(self.unknown)))}]"
        return regex.compile(SPLIT.replace("{L}", rf"[\p{{L}}{less}]").replace("{N}", rf"[\p{{N}}{less}]"), flags=regex.V1)

    @functools.cached_property
    def beginnings(self) -> dict[bytes, int]:
        """Every beginning of a token, with the token's id if it is a whole one."""
        return {x[:n]: -1 for x in self.ids for n in range(1, len(x))} | self.ids

    def _pieces(self, text: str) -> list[str]:
        if text.isalpha() and max(text) < _FIRST_OTHER or text[0] == " " and text[1:].isalpha() and max(text) < _FIRST_OTHER:
            return [text]
        known = text.isascii() or max(text) < _FIRST_OTHER or self.unknown.isdisjoint(text)
        return (self.split if known else self.split_unknown).findall(text)

    def _number_beginnings(self) -> None:
        """The beginnings as a tree: from a beginning and one more byte to the next beginning."""
        beginnings = {x[:n]: -1 for x in self.ids for n in range(1, len(x))} | self.ids
        places = {x: i + 1 for i, x in enumerate(beginnings)} | {b"": 0}
        rows = np.array([(places[x[:-1]], x[-1], i) for x, i in places.items() if x], dtype=np.int64)
        self.longer = MergeTable(rows[:, 0], rows[:, 1], rows[:, 2], rows[:, 2])
        self.whole = np.array([-1, *beginnings.values()], dtype=np.int64)
        # The first two bytes are looked up without hashing.
        self.two = np.full(1 << 16, -1, dtype=np.int64)
        twos = [(x[0] << 8 | x[1], i) for x, i in places.items() if len(x) == 2]
        self.two[[x for x, _ in twos]] = [i for _, i in twos]
        self.one = np.array([places[bytes([i])] for i in range(256)], dtype=np.int64)

    def _pair_up(self) -> None:
        """All pairs of tokens that merge, and for each token the pair that it really comes from."""
        rows = []
        for token, into in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    rows.append((left, right, into, into))
        self.joins = MergeTable(*np.array(rows, dtype=np.int64).T)
        # Single bytes come from no pair; their time is before all merges.
        self.time = np.where(self.surface_lengths > 1, np.arange(self.size), -1)
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        pairs = np.array(rows, dtype=np.int64)[:, :3]
        # Shorter tokens first, as the pairs of longer ones are told by theirs.
        lengths = self.surface_lengths[pairs[:, 2]]
        for length in range(2, self.longest + 1):
            left, right, into = pairs[lengths == length].T
            fits = self.neighbours(left, right, into)
            self.left[into[fits]], self.right[into[fits]] = left[fits], right[fits]
        if ((self.left < 0) & (self.surface_lengths > 1)).any():
            raise ValueError("a token that its own bytes don't merge into is not supported")

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a few bytes by the definition: the pair of the lowest rank merges, the leftmost of equals."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, self.size) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            best = min(ranks)
            if best == self.size:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens can stand next to each other in an encoding."""
        known = self.pairs.get((left, right))
        if known is None:
            a, b = self.tokens[left], self.tokens[right]
            known = a + b not in self.ids and self.merged(a + b) == [a, b]
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def neighbours(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int | None = None) -> np.ndarray:
        """Whether each pair of tokens stays apart when its bytes are merged, before time ``until`` (by default for ever).

        Merges happen in the order of their ranks.  So the merges that made
        the two tokens are undone from the last to the first, and no two
        symbols that touched in between may have merged sooner.
        """
        apart = np.ones(len(left), dtype=bool)
        open_ = np.arange(len(left))
        # An even time is just before a merge of that rank, an odd one just after.
        until = np.full(len(left), self.size * 2) if until is None else np.asarray(until) * 2
        while len(open_):
            at, merges = self.joins.find(left, right)
            meets = merges & (self.joins.ranks[at] * 2 < until)
            apart[open_[meets]] = False
            times = self.time[left], self.time[right]
            stays = ~meets & (np.maximum(*times) >= 0)
            open_, left, right, times = open_[stays], left[stays], right[stays], [x[stays] for x in times]
            # Of equal merges the left one comes first, and so does a merge across the border before the right one.
            undo = times[0] > times[1]
            until = np.where(undo, times[0] * 2, times[1] * 2 + 1)
            left, right = np.where(undo, self.right[left], left), np.where(undo, right, self.left[right])
        return apart

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The last tokens of all prefixes of many pieces, filled in from the shortest to the longest, then read backwards."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
        ends = np.repeat(starts + sizes, sizes)
        # Every token that begins anywhere, by its place.
        at, state, found = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), []
        for length in range(1, self.longest + 1):
            fits = at + length <= ends[at]
            at, state = at[fits], state[fits]
            if length == 1:
                state = self.one[data]
            elif length == 2:
                state = self.two[data[at] << 8 | data[at + 1]]
                at, state = at[state >= 0], state[state >= 0]
            else:
                places, known = self.longer.find(state, data[at + length - 1])
                at, state = at[known], self.longer.into[places[known]]
            if not len(at):
                break
            whole = self.whole[state] >= 0
            found.append((at[whole], at[whole] + length, self.whole[state[whole]]))
        begins, closes, tokens = (np.concatenate(x) for x in zip(*found, strict=True))
        inside = begins - np.repeat(starts, sizes)[begins]
        order = np.argsort(inside, kind="stable")
        begins, closes, tokens = begins[order], closes[order], tokens[order]
        # The last token of the prefix that ends before a byte is kept with that byte.
        last = np.full(len(data) + 1, -1, dtype=np.int64)
        for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(inside[order])) + 1):
            begin, close, token = begins[part], closes[part], tokens[part]
            if inside[order[part[0]]]:
                fits = self.neighbours(last[begin - 1], token)
                close, token = close[fits], token[fits]
            last[close - 1] = token
        rows, at, steps = np.arange(len(pieces)), starts + sizes, []
        while len(rows):
            token = last[at - 1]
            steps.append((rows, token))
            at = at - self.surface_lengths[token]
            more = at > starts[rows]
            rows, at = rows[more], at[more]
        counts = np.bincount(np.concatenate([x for x, _ in steps]), minlength=len(pieces))
        ids, closes = np.empty(int(counts.sum()), dtype=np.int64), np.cumsum(counts)
        for step, (rows, token) in enumerate(steps):
            ids[closes[rows] - 1 - step] = token
        return ids, counts

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self._pieces(x) for x in units]
        pieces = [x.encode() for own in split for x in own]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, order, counts = [], [], np.zeros(len(pieces), dtype=np.int64)
        for low, high in zip((0, *TOGETHER), TOGETHER, strict=False):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(rows):
                found, counts[rows] = self._encode_pieces([pieces[i] for i in rows])
                ids.append(found)
                order.append(rows)
        for row in np.flatnonzero(sizes > TOGETHER[-1]):
            ids.append(np.array(Prefixes(self, pieces[row]).ids(), dtype=np.int64))
            order.append(np.array([row]))
            counts[row] = len(ids[-1])
        flat = np.empty(int(counts.sum()), dtype=np.int64)
        if ids:
            rows, ends = np.concatenate(order), np.cumsum(counts)
            flat[spread(ends[rows] - counts[rows], counts[rows])] = np.concatenate(ids)
        sums = np.concatenate([[0], np.cumsum(counts)])
        return flat, np.diff(sums[np.concatenate([[0], np.cumsum([len(x) for x in split])]).astype(np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and the number of ids of each."""
        units = [_UNITS.findall(x) for x in texts]
        ids, lengths = self.words.look_up([x for own in units for x in own])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum([len(x) for x in units])]).astype(np.int64)])


class Prefixes:
    """One piece of text with the last token of every prefix; the text can grow and change.

    The text counts as one piece: it isn't split into words.
    """

    def __init__(self, model: ByteModel, data: bytes = b"") -> None:
        self.model, self.data = model, b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes; the last tokens of the prefixes so far stay as they are."""
        first = max(0, len(self.data) - self.model.longest + 1)
        self.data += data
        self.last += [-1] * len(data)
        self._find(first, len(self.data) - len(data), [])

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``; returns how many prefixes were encoded anew.

        Last tokens depend only on those of the prefixes that are up to a
        token's length shorter.  Once that many agree with those before the
        edit, so do all others.
        """
        after = self.last[end + 1 :]
        self.data = self.data[:start] + data + self.data[end:]
        self.last = self.last[: start + 1] + [-1] * (len(data) + len(after))
        return self._find(max(0, start - self.model.longest + 1), start, after)

    def _find(self, first: int, known: int, after: list[int]) -> int:
        """Fill in the last tokens past ``known``, from the tokens that begin at ``first`` or later.

        ``after`` has the former last tokens of the final prefixes.
        """
        model, data, last = self.model, self.data, self.last
        beginnings, moved, same = model.beginnings, len(last) - len(after), 0
        for at in range(first, len(data)):
            if at > known and after and at >= moved:
                # The token at ``at`` is final here, as all shorter prefixes were handled.
                same = same + 1 if last[at] == after[at - moved] else 0
                if same >= model.longest:
                    last[at + 1 :] = after[at + 1 - moved :]
                    return at - known
            before = last[at]
            for end in range(at + 1, min(at + model.longest, len(data)) + 1):
                token = beginnings.get(data[at:end])
                if token is None:
                    break
                if token >= 0 and end > known and last[end] < 0 and (not at or model.may_follow(before, token)):
                    last[end] = token
        return len(data) - known

    def ids(self, length: int | None = None) -> list[int]:
        """The encoding of the first ``length`` bytes, by default of all."""
        at, found = len(self.data) if length is None else length, []
        while at:
            found.append(self.last[at])
            at -= len(self.model.tokens[self.last[at]])
        return found[::-1]


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> ByteModel:
    return ByteModel(path)


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_bytes(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with its text column replaced by the array of its token ids.

    Whole texts are encoded, without special tokens: their names in a text are
    ordinary text.  A null text counts as empty and gives an empty array.
    ``model`` is a path every executor can open.  An existing column named
    like ``ids`` is replaced; an empty table gives an empty one.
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


def decode_bytes(tokens: DataFrame, model: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """``tokens`` with the bytes of its id arrays appended as ``data``; a null array gives none.

    An existing column named like ``data`` is replaced.
    """
    ship_package(tokens.sparkSession)
    kept = [c for c in tokens.columns if c != data]
    schema = tokens.select(*kept).schema.add(data, "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_vocabulary(model)
        for batch in batches:
            for first in range(0, len(batch), GROUP):
                part = batch.slice(first, GROUP)
                lists = part.column(kept.index(ids))
                counts = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
                found = codec.decode(np.asarray(lists.flatten()), counts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*kept, data])

    return tokens.select(*kept).mapInArrow(run, schema)


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    tokens = encode_bytes(docs, default_model()).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256")
    )
    return decode_bytes(tokens, default_model()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
