"""Distinct word-shingle sets of many texts at once, as 64-bit hashes.

Words are runs of anything but the six ASCII white-space characters, with A-Z
lower-cased.  All texts of a block are hashed together in flat arrays: a
polynomial hash of every word comes from prefix sums over the bytes, and a
shingle's hash from those of its words.  Two different shingles share a hash
with a chance of about 2**-64 per pair, which is treated as never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

# One random-looking value per byte; upper-case letters share those of lower case.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes of text hashed at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 18
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; only the usual size is kept."""
    kept = max(size, BLOCK_BYTES + 1)
    if kept in _powers:
        return _powers[kept]
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(kept, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if kept == BLOCK_BYTES + 1:
        _powers[kept] = (tables[0], tables[1])
    return tables[0], tables[1]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks of whole texts: first row, bytes, offsets.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words begin (n + 1 places)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    A text with fewer words than a shingle has its whole word sequence as one
    shingle; a null text or one without words has an empty set.
    """
    for _, data, offsets in text_blocks(texts):
        hashes, firsts = word_hashes(data, offsets)
        count = max(len(hashes) - words + 1, 0)
        rolled = np.zeros(count, dtype=np.uint64)
        for k in range(words):
            rolled = rolled * _STEP + hashes[k : k + count]
        rolled = mix(rolled)
        for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(rolled[start : end - words + 1])
            elif end > start:
                short = np.uint64(end - start)
                for value in hashes[start:end]:
                    short = mix(np.array([short], np.uint64) * _STEP + value)[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)
