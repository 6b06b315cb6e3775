"""Word hashes for whole columns of text at once.

Words are runs of bytes other than ASCII white space. They are hashed in numpy
over the column's UTF-8 bytes, without making a Python object per word: a
running polynomial over the bytes gives each word's value as a difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_MARKS = [b for b in range(33, 128) if not chr(b).isalnum()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _after_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each word begins behind its leading marks; words of marks alone keep their start."""
    marks = np.zeros(256, dtype=bool)
    marks[_MARKS] = True
    marked = np.flatnonzero(marks[data[starts]])
    if not len(marked):
        return starts
    letters = np.append(np.flatnonzero(~marks[data]), len(data))
    # White space is no mark, so a word without letters finds a place at or behind its end.
    after = letters[np.searchsorted(letters, starts[marked])]
    anchors = starts.copy()
    anchors[marked] = np.where(after < ends[marked], after, starts[marked])
    return anchors


def hash_words(texts: pa.Array, lower: bool = False, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the number of words of each text.

    ``lower`` takes A-Z as a-z. ``fold`` also ignores punctuation at both ends of
    words. Null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    values = _VALUES[_LOWER] if lower or fold else _VALUES.copy()
    if fold:
        values[_MARKS] = 0
    filled = ~_SPACE[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = filled[inner]
    last = np.append(~filled[1:] | first[1:], True) & filled
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    anchors = _after_marks(data, starts, ends) if fold else starts
    hashes = np.empty(len(starts), dtype=np.uint64)
    at, size = 0, 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        low, high = int(starts[at]), int(ends[upto - 1])
        if high - low > size:
            size = max(high - low, min(_BLOCK, len(data)))
            powers, inverse = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * powers[:high - low], out=sums[1:])
        begin = starts[at:upto] - low
        hashes[at:upto] = (sums[ends[at:upto] - low] - sums[begin]) * inverse[anchors[at:upto] - low]
        at = upto
    return mix(hashes), np.diff(np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words inside one text, and the index of each one's first word."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    joined = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        joined = mix(joined * _BASE + hashes[k:len(hashes) - n + 1 + k])
    ends = np.repeat(np.cumsum(counts), counts)[:len(joined)]
    at = np.flatnonzero(np.arange(len(joined)) + n <= ends)
    return joined[at], at
