"""Vectorised word and shingle hashing of whole Arrow batches of texts.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Its hash is a polynomial over 2^64 of random
byte values, taken for all words of a batch at once; nothing loops over words
in Python, and a word of any length costs the same per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Character class of the white space that separates words, for regular expressions.
SPACE_CLASS = r"\x20\x09-\x0D"

SHINGLE_WORDS = 5
#: Texts are hashed in runs of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

_BLOCK = 1 << 18
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = base & _MASK
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _BLOCK + 1)
_INV = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240501).integers(1, _MASK, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[_IS_SPACE] = 0
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (first row, end row, bytes, offsets)."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1] or b"\0" * 8, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of adjoining texts: (hash, first byte, end byte) per word, and word offsets per text.

    ``offsets`` holds the first byte of each text and the end of the last.
    ``fold_case`` makes A-Z equal to a-z.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    word = ~_IS_SPACE[data]
    edge = np.ones(n + 1, dtype=bool)
    edge[1:n] = ~word[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(word & edge[:-1])
    edge[1:n] = ~word[1:]
    edge[offsets] = True
    ends = np.flatnonzero(word & edge[1:]) + 1
    values = _FOLDED if fold_case else _EXACT
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        k = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        high = ends[k - 1]
        if high - low > _BLOCK:
            hashes[i] = _long_word(data[low:high], values)
        else:
            at = starts[i:k] - low
            hashes[i:k] = np.add.reduceat(values[data[low:high]] * _POW[: high - low], at) * _INV[at]
        i = k
    return mix(hashes), starts, ends, np.searchsorted(starts, offsets)


def _long_word(data: np.ndarray, values: np.ndarray) -> int:
    total, shift, step = 0, 1, pow(_BASE, _BLOCK, 1 << 64)
    for at in range(0, len(data), _BLOCK):
        part = values[data[at : at + _BLOCK]]
        total = (total + int((part * _POW[: len(part)]).sum()) * shift) & _MASK
        shift = shift * step & _MASK
    return total


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` adjoining words, in order."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + words[k : k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    for row, end, data, offsets in text_slices(texts):
        words, _, _, at = hash_words(data, offsets, fold_case=True)
        windows = window_hashes(words, size)
        for i in range(end - row):
            low, high = at[i], at[i + 1]
            if high - low >= size:
                yield np.unique(windows[low : high - size + 1])
            elif high > low:
                yield window_hashes(words[low:high], int(high - low)) + np.uint64(high - low)
            else:
                yield windows[:0]
