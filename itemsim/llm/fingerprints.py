"""64-bit fingerprints of many pieces of text at once, in numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z

_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            out = np.full(n, base, np.uint64)
            out[:1] = 1
            _POWERS.append(np.cumprod(out, out=out))
    return _POWERS


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray = BYTE_VALUES
) -> np.ndarray:
    """A fingerprint of each span ``data[start:stop]``, independent of its place.

    It is the sum of the bytes' values times powers of BASE. Differences of
    running sums give it for all spans at once.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts] ^ (stops - starts).astype(np.uint64))
