"""Masked CRC-32C of many byte strings at once, as record files store it.

numpy computes the checksums of fixed-size blocks side by side and then folds
each string's blocks together. Zeros put before a message leave the checksum's
raw remainder unchanged, so every string is padded at its front.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

BLOCK = 256
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The byte table, and for each byte of a remainder what it becomes after BLOCK zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    far = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    for _ in range(BLOCK):
        far = step[far & 255] ^ (far >> 8)
    return step, far


def masked_crc32c(messages: Sequence[bytes | memoryview]) -> np.ndarray:
    """Masked CRC-32C of each message; each must hold four bytes or more."""
    if not len(messages):
        return np.zeros(0, np.uint32)
    step, far = _tables()
    sizes = np.fromiter(map(len, messages), np.int64, len(messages))
    if sizes.min() < 4:
        raise ValueError("messages must hold at least four bytes")
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    for message, size, end in zip(messages, sizes.tolist(), (ends * BLOCK).tolist(), strict=True):
        padded[end - size : end] = np.frombuffer(message, np.uint8)
    first = ends * BLOCK - sizes
    for k in range(4):  # the remainder starts as all ones
        padded[first + k] ^= 0xFF
    lanes = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    rest = np.zeros(lanes.shape[1], np.uint32)
    for column in lanes:
        rest = step[(rest ^ column) & 255] ^ (rest >> 8)
    starts = ends - blocks
    crc = rest[starts]
    for k in range(1, int(blocks.max())):
        more = np.flatnonzero(blocks > k)
        c = crc[more]
        moved = far[0][c & 255] ^ far[1][(c >> 8) & 255] ^ far[2][(c >> 16) & 255] ^ far[3][c >> 24]
        crc[more] = moved ^ rest[starts[more] + k]
    crc = ~crc
    return ((crc >> 15) | (crc << 17)) + np.uint32(MASK_DELTA)
