"""Byte-pair merges of many words at once, and a bounded store of finished words."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np

# Longer words are merged one by one with a heap, whose cost doesn't grow with the square of the length.
LONG_WORD = 160
_NEVER = 1 << 30


class MergeTable:
    """Which neighbouring symbols merge, how early, and into what."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, into: np.ndarray) -> None:
        self.keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        self.ranks, self.into = rank.astype(np.int64), into.astype(np.int64)
        # Hash tables of places in ``keys``; what collides in one goes to the next.
        self.slots: list[tuple[np.uint64, np.uint64, np.ndarray]] = []
        left_over, seed = np.arange(len(self.keys)), 0x9E3779B97F4A7C15
        while len(left_over):
            bits = int(len(left_over)).bit_length() + 2
            multiplier, shift = np.uint64(seed), np.uint64(64 - bits)
            at = (self.keys[left_over].view(np.uint64) * multiplier) >> shift
            table = np.zeros(1 << bits, dtype=np.int32)
            table[at] = left_over
            self.slots.append((multiplier, shift, table))
            left_over, seed = left_over[table[at] != left_over], (seed * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, its place in the table and whether it merges at all."""
        keys = (left << 32) | right
        places = np.zeros(len(keys), dtype=np.int64)
        found = np.zeros(len(keys), dtype=bool)
        open_ = np.arange(len(keys))
        for multiplier, shift, table in self.slots:
            held = table[(keys[open_].view(np.uint64) * multiplier) >> shift]
            hit = self.keys[held] == keys[open_]
            places[open_[hit]], found[open_[hit]] = held[hit], True
            open_ = open_[~hit]
        return places, found

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word to the end; returns the flat symbols and the new lengths.

        Each round finds the lowest-ranked pair of every word, the leftmost
        of equals, merges all of these at once and closes the gaps.  Words
        without a pair left leave the arrays.
        """
        out: list[np.ndarray | None] = [None] * len(lengths)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        for word in np.flatnonzero(lengths > LONG_WORD):
            out[word] = self._merge_long(symbols[starts[word] : starts[word + 1]])
        words = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
        keep = np.repeat((lengths > 0) & (lengths <= LONG_WORD), lengths)
        symbols, sizes = symbols[keep].astype(np.int64), lengths[words].astype(np.int64)
        done_words, done_sizes, done_symbols = [], [], []
        places, merges = self.find(symbols, np.append(symbols[1:], -1))
        merges[np.cumsum(sizes) - 1] = False
        ranks = np.where(merges, self.ranks[places], _NEVER)
        while len(words):
            firsts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat((ranks << 32) | np.arange(len(symbols)), firsts)
            open_ = best < _NEVER << 32
            at = best[open_] & 0xFFFFFFFF
            symbols[at] = self.into[places[at]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            if not open_.all():
                closed = np.repeat(~open_, sizes)
                done_words.append(words[~open_])
                done_sizes.append(sizes[~open_])
                done_symbols.append(symbols[closed])
                stays &= ~closed
            moved = np.cumsum(stays)[at] - 1
            symbols, places, ranks = symbols[stays], places[stays], ranks[stays]
            sizes, words = sizes[open_] - 1, words[open_]
            # Only the pairs on both sides of a merged symbol are new.
            firsts = np.cumsum(sizes) - sizes
            touched = np.concatenate([moved[moved > firsts] - 1, moved[moved < firsts + sizes - 1]])
            places[touched], merges = self.find(symbols[touched], symbols[touched + 1])
            ranks[touched] = np.where(merges, self.ranks[places[touched]], _NEVER)
            ranks[firsts + sizes - 1] = _NEVER
        final = np.zeros(len(lengths), dtype=np.int64)
        for word, found in enumerate(out if (lengths > LONG_WORD).any() else ()):
            if found is not None:
                done_words.append(np.array([word]))
                done_sizes.append(np.array([len(found)]))
                done_symbols.append(found)
        if not done_words:
            return np.zeros(0, np.int64), final
        words, sizes, symbols = (np.concatenate(x) for x in (done_words, done_sizes, done_symbols))
        final[words] = sizes
        targets = np.cumsum(final) - final
        merged = np.empty(len(symbols), dtype=np.int64)
        merged[spread(targets[words], sizes)] = symbols
        return merged, final

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, with a heap of pairs and linked neighbours."""
        values = symbols.astype(np.int64).tolist()
        before, after = list(range(-1, len(values) - 1)), [*range(1, len(values)), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def push(lefts: Sequence[int]) -> None:
            pairs = [i for i in lefts if i >= 0 and after[i] >= 0]
            if pairs:
                places, merges = self.find(np.array([values[i] for i in pairs]), np.array([values[after[i]] for i in pairs]))
                for i, place, found in zip(pairs, places.tolist(), merges.tolist(), strict=True):
                    if found:
                        heapq.heappush(heap, (int(self.ranks[place]), i, values[i], values[after[i]], place))

        push(range(len(values)))
        while heap:
            _, i, left, right, place = heapq.heappop(heap)
            j = after[i]
            if values[i] != left or j < 0 or values[j] != right:
                continue
            values[i], values[j], after[i] = int(self.into[place]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            push((before[i], i))
        return np.array([x for x in values if x >= 0], dtype=np.int64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class _Places(dict):
    """Numbers words in the order in which they are first asked for; long words get negative numbers and aren't kept."""

    def __missing__(self, word: str) -> int:
        if len(word) > LONG_WORD:
            self.long.append(word)
            return -len(self.long)
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordStore:
    """Token ids of the words met so far, in at most about ``most_bytes`` of memory.

    The store is emptied when it grows past that.  Long words, such as whole
    passages of a script without spaces, are encoded anew each time.  A Python
    worker serves one stage after another, so only the store in use keeps its
    words.
    """

    # Memory that a word takes besides its characters and ids.
    WORD_BYTES = 200
    _in_use: WordStore | None = None

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_bytes: int = 64 << 20) -> None:
        self.encode, self.most_bytes = encode, most_bytes
        self._clear()

    def _clear(self) -> None:
        self.places, self.bytes = _Places(), 0
        self.ids, self.lengths, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _add(self, words: list[str]) -> None:
        ids, lengths = self.encode(words)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ends = np.cumsum(self.lengths)
        self.bytes += self.WORD_BYTES * len(words) + 2 * sum(map(len, words)) + 4 * len(ids)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one flat array, and how many each word has."""
        if WordStore._in_use is not self:
            if WordStore._in_use is not None:
                WordStore._in_use._clear()
            WordStore._in_use = self
        if self.bytes > self.most_bytes:
            self._clear()
        self.places.new, self.places.long = [], []
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            self._add(self.places.new)
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, lengths, ends = self.ids, self.lengths, self.ends
        if self.places.long:
            more, more_lengths = self.encode(self.places.long)
            ids, lengths = np.concatenate([ids, more.astype(np.int32)]), np.concatenate([lengths, more_lengths])
            places, ends = np.where(places < 0, len(self.lengths) - 1 - places, places), np.cumsum(lengths)
            self.places.long = []
        lengths = lengths[places]
        return ids[spread(ends[places] - lengths, lengths)], lengths
