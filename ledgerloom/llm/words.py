"""Word and shingle hashes of whole Arrow string columns, computed in numpy without a loop over words.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D; A-Z count as
a-z. Texts are handled in slices of bounded size, so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 250_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_RNG = np.random.Generator(np.random.PCG64(20240611))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_ROOT = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values after which every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _ROOT), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about SLICE_BYTES each (one row at least)."""
    n = batch.num_rows
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), n]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word begins and ends in them, and each text's words.

    The last array holds the offsets at which each text's words begin and end. Null and blank texts
    have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~_SEPARATOR[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    opens[edges] |= inside[edges]
    begin = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] |= inside[edges - 1]
    return data, begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, ends)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets at which each text's words begin and end."""
    data, begin, end, at = word_bounds(texts)
    if not len(begin):
        return np.empty(0, np.uint64), at
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mixed((total[end] - total[begin]) * down[begin]), at


def shingle_hashes(words: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words and the offsets of each text's runs.

    A text with 1 to k-1 words has its whole sequence as the only run.
    """
    counts = np.diff(at)
    place = np.arange(len(words))
    last = np.repeat(at[1:], counts)
    total = np.zeros(len(words), np.uint64)
    for j in range(k):
        there = place + j < last
        total[there] += words[place[there] + j] * _PLACE[j]
    keep = (place + k <= last) | (place == np.repeat(at[:-1], counts))
    runs = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(runs)])


def run_hashes(words: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the ``k`` words from each place in ``first``, at the same cost for any ``k``."""
    up, down = _powers(1 << max(19, int(len(words)).bit_length()))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mixed((total[first + k] - total[first]) * down[first])


def distinct(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes sorted within each text, repeats removed, with new offsets."""
    if not len(hashes):
        return hashes, at
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return h[first], np.searchsorted(o[first], np.arange(len(at)))
