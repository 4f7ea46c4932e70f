"""Tokenize whole texts by encoding each distinct white-space chunk once.

A chunk is a run of white space followed by a run of other characters. No
match of a byte-level or word-level split pattern crosses the border between
two chunks, so a text's ids are its chunks' ids joined together. Most words of
a corpus repeat, so a task encodes each distinct chunk once, remembers its ids
under a 64-bit fingerprint, and assembles the texts' ids in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from itemsim.llm.fingerprints import span_fingerprints

SLICE_BYTES = 1 << 20
CACHED_CHUNKS = 1_000_000
ENCODED_AT_ONCE = 4096


class TokenRows(NamedTuple):
    """Ids of rows ``first .. first + len(offsets) - 2`` of a batch; row i has
    ``ids[offsets[i]:offsets[i + 1]]``."""

    first: int
    ids: np.ndarray
    offsets: np.ndarray


def row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string array into runs of rows of at most ``max_bytes`` of text
    (a longer text forms a run of its own); null texts become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array without nulls, and each row's start in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts begin, and the end of the last one.

    A border lies before an ASCII white-space byte whose predecessor surely is
    no white space. A predecessor that may end a multi-byte white-space
    character makes no border, which only makes that chunk longer.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    solid = (data > 32) & (data != 127)
    # Multi-byte white space begins with C2 (two bytes) or E1, E2, E3 (three).
    wide = data >= 0x80
    solid[1:] &= ~(wide[1:] & (data[:-1] == 0xC2))
    solid[2:] &= ~(wide[2:] & (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = space[1:] & solid[:-1]
    border[offsets] = True
    return np.flatnonzero(border)


class ChunkEncoder:
    """Encodes batches of texts; ``encode`` turns a list of chunks into one id
    sequence for each. At most ``cached_chunks`` chunks are remembered, and all
    are forgotten when more come, so memory stays bounded."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        cached_chunks: int = CACHED_CHUNKS,
    ):
        self._encode = encode
        self._limit = cached_chunks
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # ascending fingerprints
        self._starts = np.zeros(0, np.int64)  # of each chunk's ids in the pool
        self._sizes = np.zeros(0, np.int32)
        self._pool = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        """Encode chunks and remember them; ``keys`` ascend and are new."""
        coded = [
            np.asarray(ids, np.uint32)
            for i in range(0, len(chunks), ENCODED_AT_ONCE)
            for ids in self._encode(chunks[i : i + ENCODED_AT_ONCE])
        ]
        sizes = np.fromiter(map(len, coded), np.int32, len(coded))
        used = self._used + int(sizes.sum())
        if used > len(self._pool):
            self._pool = np.concatenate((self._pool[: self._used], np.zeros(used, np.uint32)))
        self._pool[self._used : used] = np.concatenate(coded)
        starts = self._used + np.cumsum(sizes, dtype=np.int64) - sizes
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.insert(self._starts, at, starts)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._used = used

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[at] == keys

    def rows(self, texts: pa.Array, end_id: int | None = None) -> Iterator[TokenRows]:
        """Ids of whole texts, a bounded amount of text at a time. ``end_id``
        is appended to every text."""
        for first, part in row_slices(texts):
            data, offsets = text_bytes(part)
            borders = chunk_starts(data, offsets)
            starts, stops = borders[:-1], borders[1:]
            keys, example, chunk = np.unique(
                span_fingerprints(data, starts, stops), return_index=True, return_inverse=True
            )
            new = np.flatnonzero(~self._known(keys))
            if len(self._keys) + len(new) > self._limit:
                self._forget()
                new = np.arange(len(keys))
            if len(new):
                plain = data.tobytes()
                spans = zip(starts[example[new]].tolist(), stops[example[new]].tolist(), strict=True)
                self._learn(keys[new], [plain[a:b].decode() for a, b in spans])
            at = np.searchsorted(self._keys, keys)[chunk]
            sizes = self._sizes[at].astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ids = self._pool[np.repeat(self._starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
            offsets = ends[np.searchsorted(borders, offsets)]
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], np.uint32(end_id))
                offsets = offsets + np.arange(len(offsets))
            yield TokenRows(first, ids, offsets)


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str, cached_chunks: int = CACHED_CHUNKS) -> ChunkEncoder:
    """A chunk encoder over a ``tokenizers`` library definition. Strings of
    special tokens that occur in a text are ordinary text. A reused Python
    worker keeps the encoder, and so its known chunks, from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    return ChunkEncoder(encode, cached_chunks)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file in ``folder`` (default: TOKENIZER_DIR). It is
    read once where the job starts and travels to the tasks as a broadcast."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
