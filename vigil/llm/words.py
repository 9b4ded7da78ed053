"""Words of whole Arrow batches of texts as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than the ASCII blanks 0x20 and 0x09-0x0D.  Its
hash is a polynomial in random byte values; prefix sums over the text give the
hash of every word at once.  Equal words have equal hashes in every task.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD1342543DE82EF95
_SEGMENT = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text boundaries of a string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """Words of several texts: their hashes and byte spans, each text's first word and its first byte."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    data: np.ndarray


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of every text; ``fold_case`` treats A-Z as a-z."""
    data, bounds = buffers(texts)
    inside = _IN_WORD[data]
    breaks = bounds[:-1][bounds[:-1] < len(data)]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[breaks] = inside[breaks]
    last[breaks[breaks > 0] - 1] = inside[breaks[breaks > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, values, i = np.empty(len(starts), np.uint64), _FOLDED if fold_case else _VALUES, 0
    while i < len(starts):  # in segments, so that the powers stay in the cache
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, "right")))
        lo, n = starts[i], int(ends[j - 1] - starts[i])
        power, inverse = _powers(1 << max(21, (n - 1).bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[lo : lo + n]] * power[:n], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        hashes[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds), bounds, data)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive entries, by doubling; runs cross text boundaries."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, have, block, size = None, 0, hashes, 1
    while True:
        if n & size:
            if out is None:
                out, have = block, size
            else:
                m = len(hashes) - have - size + 1
                out = out[:m] * np.uint64(pow(_GRAM_BASE, size, 1 << 64)) + block[have : have + m]
                have += size
        if have == n:
            return mix(out)
        m = len(block) - size
        block = block[:m] * np.uint64(pow(_GRAM_BASE, size, 1 << 64)) + block[size : size + m]
        size *= 2


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integer ranges [start, start + length)."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths)


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20):
    """Parts of a batch with at most ``limit`` bytes of text each (or one longer text)."""
    _, bounds = buffers(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


class Prefixes:
    """Prefix sums over a sequence of hashes that give the hash of any span at once."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        self.powers, self.inverse = _powers(1 << max(16, len(hashes).bit_length()))
        np.cumsum(hashes * self.powers[: len(hashes)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def without(self, starts: np.ndarray, gaps: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span with the entry at ``gaps`` left out."""
        head = (self.sums[gaps] - self.sums[starts]) * self.inverse[starts]
        return mix(head + (self.sums[ends] - self.sums[gaps + 1]) * self.inverse[starts + 1])
