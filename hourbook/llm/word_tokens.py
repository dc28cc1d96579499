"""Word-level BPE tokenisation with remembered words.

Gives the ids of the tokenizers library for a file whose text is NFC
normalised, lower-cased and cut at white space, and whose words end in
``</w>``.  Words of plain Latin letters, digits and signs are merged here,
many at once; any other word, and any text with rare control characters, goes
to the library itself.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from tokenizers import Tokenizer

from hourbook.llm.merges import MergeTable, WordStore

WORD_END = "</w>"
# Characters at which Python's split() and the tokenizer disagree.
_SEPARATORS = re.compile("[\x1c-\x1f\x85]")
_LATIN = 0x250


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordTokenizer:
    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = model["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        rows = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)]
        self.table = MergeTable(*np.array(rows, dtype=np.int64).T)
        names = _byte_names()
        self.inner = np.array([vocab[x] for x in names], dtype=np.int64)
        self.last = np.array([vocab[x + WORD_END] for x in names], dtype=np.int64)
        # 0: not handled here, 1: letter, 2: digit (a token each), 3: sign.
        kinds = [self._kind(chr(i)) for i in range(_LATIN)]
        self.kinds = np.array(kinds, dtype=np.int8)
        self.lower = np.array([ord(chr(i).lower()) if k else i for i, k in enumerate(kinds)], dtype=np.uint32)
        self.words = WordStore(self._encode_words)

    @staticmethod
    def _kind(char: str) -> int:
        # An apostrophe can open a contraction and "<" a special token.
        if char.isspace() or len(char.lower()) != 1 or ord(char.lower()) >= _LATIN or char in "'<" or ord(char) in range(0x7F, 0xA1):
            return 0
        if char.isalpha():
            return 1
        return 2 if char.isnumeric() else 3 if char.isprintable() else 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(sizes)
        kinds = np.where(points < _LATIN, self.kinds[np.minimum(points, _LATIN - 1)], 0)
        plain = np.minimum.reduceat(kinds, ends - sizes) > 0
        keep = np.repeat(plain, sizes)
        points, kinds = self.lower[points[keep]], kinds[keep]
        ends = np.cumsum(sizes[plain])
        closes = np.append(kinds[1:] != kinds[:-1], True) | (kinds == 2)
        closes[ends - 1] = True
        # Every character below 0x250 has one or two UTF-8 bytes.
        wide = points >= 0x80
        at = np.cumsum(1 + wide) - 1
        data = np.zeros(int(at[-1]) + 1 if len(at) else 0, dtype=np.uint8)
        data[at] = np.where(wide, 0x80 | (points & 0x3F), points)
        data[at[wide] - 1] = 0xC0 | (points[wide] >> 6)
        symbols = self.inner[data]
        tails = at[closes]
        symbols[tails] = self.last[data[tails]]
        ids, counts = self.table.merge(symbols, np.diff(tails, prepend=-1))
        sums = np.concatenate([[0], np.cumsum(counts)])
        per_word = np.diff(sums[np.concatenate([[0], np.cumsum(closes)[ends - 1]]).astype(np.int64)])
        if plain.all():
            return ids, per_word
        lengths = np.zeros(len(words), dtype=np.int64)
        lengths[plain] = per_word
        others = np.flatnonzero(~plain)
        found = [x.ids for x in self.library.encode_batch([words[i] for i in others], add_special_tokens=False)]
        lengths[others] = [len(x) for x in found]
        out = np.empty(int(lengths.sum()), dtype=np.int64)
        ours = np.repeat(plain, lengths)
        out[ours] = ids
        out[~ours] = np.array([i for x in found for i in x], dtype=np.int64)
        return out, lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each whole text."""
        words: list[str] = []
        counts = []
        apart = {i for i, text in enumerate(texts) if _SEPARATORS.search(text)}
        for i, text in enumerate(texts):
            before = len(words)
            if i not in apart:
                words += text.split()
            counts.append(len(words) - before)
        ids, lengths = self.words.look_up(words)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        found = np.split(ids, ends[:-1])
        for i in apart:
            found[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, dtype=np.int32)
        return found


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
