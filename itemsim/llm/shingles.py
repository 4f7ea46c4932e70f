"""Word shingle sets and b-bit MinHash signatures of whole texts, in numpy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z in lower case. A shingle is ``width``
consecutive words; a text with fewer words is one shingle, and a text without
words has none. Shingles are 64-bit fingerprints, so sets are exact up to
collisions that even a large corpus does not expect within one pair of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from itemsim.llm.chunk_encoding import row_slices, text_bytes
from itemsim.llm.fingerprints import CASELESS_VALUES, mix, span_fingerprints

class ShingleRows(NamedTuple):
    """Distinct, ascending shingles of rows ``first ..``; row i has
    ``shingles[offsets[i]:offsets[i + 1]]``."""

    first: int
    shingles: np.ndarray
    offsets: np.ndarray


def word_fingerprints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and the index of each row's first word."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = (data != 32) & ~((data >= 9) & (data <= 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= solid
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_fingerprints(data, starts, stops, CASELESS_VALUES), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[ShingleRows]:
    """Shingle sets of whole texts, a bounded amount of text at a time. Null texts are empty."""
    for first, part in row_slices(texts):
        words, at = word_fingerprints(*text_bytes(part))
        counts = np.diff(at)
        # Positions past a row's last whole shingle are dropped below.
        grams = np.zeros(len(words), np.uint64)
        for k in range(width):
            grams[: len(words) - k] += words[k:] * np.uint64(2 * k + 3) ** np.uint64(5)
        grams = mix(grams)
        row = np.repeat(np.arange(len(counts)), counts)
        whole = np.arange(len(words)) - at[row] <= counts[row] - width
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            short = words[at[i] : at[i + 1]]
            grams[at[i]] = mix(np.array([(short * np.arange(11, 11 + len(short), dtype=np.uint64)).sum()]))[0] ^ np.uint64(len(short))
            whole[at[i]] = True
        grams, row = grams[whole], row[whole]
        cuts = np.searchsorted(row, np.arange(len(counts) + 1))
        sets = [np.unique(grams[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        yield ShingleRows(first, np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))))


@lru_cache(maxsize=4)
def _permutations(n: int) -> np.ndarray:
    return mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, n) | np.uint32(1)


def signatures(shingles: np.ndarray, offsets: np.ndarray, positions: int) -> np.ndarray:
    """One byte (8 bits) of the smallest permuted shingle for each of
    ``positions`` permutations; rows without shingles get zeros."""
    out = np.zeros((len(offsets) - 1, positions), np.uint8)
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return out
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, shifts = _permutations(positions)
    for k in range(positions):
        least = np.minimum.reduceat((short ^ shifts[k]) * factors[k], offsets[full])
        out[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out
