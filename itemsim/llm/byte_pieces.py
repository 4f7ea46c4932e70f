"""Byte-level BPE through a sentencepiece model written from a rank vocabulary.

Every byte is mapped to one character, so a byte sequence of the vocabulary
becomes a piece of text. A piece's score is its negative rank: sentencepiece
merges the pair with the highest score, which is the pair of lowest rank. The
model is serialized directly in sentencepiece's protobuf layout, with identity
normalization and no added spaces. Nothing is trained.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.chunk_encoding import ChunkEncoder

# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte b is written as the character FIRST_CHARACTER + b: letters only, so no
# byte turns into a space or a control character.
FIRST_CHARACTER = 0x4E00
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

_TO_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}


def byte_characters(data: bytes) -> str:
    """The text that stands for a byte string."""
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def read_ranks(vocabulary: str) -> list[bytes]:
    """Byte sequences by rank, from lines of base64 text and rank. Ranks must be dense."""
    pairs = [line.split() for line in vocabulary.splitlines() if line.strip()]
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | bytes) -> bytes:
    """A protobuf field: a varint, or length-delimited bytes."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialize_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose id of each piece is its rank; the
    obligatory unknown piece follows them."""
    score = lambda x: _varint(2 << 3 | 5) + struct.pack("<f", x)
    entry = lambda text, rank, kind: _field(1, _field(1, text.encode()) + score(-float(rank)) + _field(3, kind))
    normal, unknown, bpe = 1, 2, 2
    vocabulary = [entry(byte_characters(p), rank, normal) for rank, p in enumerate(pieces)]
    # Trainer: model type, vocabulary size, ids of unknown, start, end and padding (-1: none).
    none = (1 << 64) - 1
    trainer = b"".join(
        _field(k, v)
        for k, v in ((3, bpe), (4, len(pieces) + 1), (40, len(pieces)), (41, none), (42, none), (43, none))
    )
    # Normalizer: identity, no dummy prefix, white space neither removed nor escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(vocabulary) + entry("<unk>", 0, unknown) + _field(2, trainer) + _field(3, normalizer)


class BytePieces:
    """Encoder and decoder over a rank vocabulary and its split pattern."""

    def __init__(self, vocabulary: str, pattern: str = SPLIT_PATTERN):
        from sentencepiece import SentencePieceProcessor

        pieces = read_ranks(vocabulary)
        self._whole = {p: i for i, p in enumerate(pieces)}
        self._split = regex.compile(pattern)
        self._model = SentencePieceProcessor(model_proto=serialize_model(pieces))
        self._pieces = pa.array(pieces, pa.large_binary())
        self._decimals = pa.array([b"%d " % i for i in range(len(pieces))], pa.large_binary())
        self.encoder = ChunkEncoder(self._encode)

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk: its pre-tokens encoded one by one and joined. A
        pre-token that is itself in the vocabulary is one id."""
        words = [[w.encode() for w in self._split.findall(c)] for c in chunks]
        flat = [w for ws in words for w in ws if w not in self._whole]
        coded = iter(self._model.encode([byte_characters(w) for w in flat], num_threads=1) if flat else ())
        return [
            [i for w in ws for i in ((self._whole[w],) if w in self._whole else next(coded))] for ws in words
        ]

    def _joined(self, table: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
        """For each row, the table's entries of its ids, joined."""
        taken = table.take(pa.array(ids))
        ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data = memoryview(taken.buffers()[2] or b"") if len(ids) else memoryview(b"")
        cuts = ends[offsets].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
        """The bytes each row's ids stand for: every piece mapped back to its bytes."""
        return self._joined(self._pieces, ids, offsets)

    def decimals(self, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
        """Each row's ids as decimal numbers, one space between them."""
        return [x[:-1] for x in self._joined(self._decimals, ids, offsets)]


@lru_cache(maxsize=1)
def byte_pieces(vocabulary: str, pattern: str = SPLIT_PATTERN) -> BytePieces:
    """One codec per Python worker; a reused worker keeps it from task to task."""
    return BytePieces(vocabulary, pattern)


def encode_documents(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole ``text``.

    Null texts are empty; empty texts have no ids. Repeated rows, null ids and
    extra columns of ``docs`` do no harm: each row is encoded on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pieces(shared.value, pattern)
        for batch in batches:
            for rows in codec.encoder.rows(batch.column("text")):
                ids = pa.ListArray.from_arrays(
                    pa.array(rows.offsets.astype(np.int32)), pa.array(rows.ids.astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.first, len(ids)), ids], ["doc_id", "ids"]
                )

    return _id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``data`` (bytes) of every row of ``doc_id, ids``. Null
    ids of a row decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pieces(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            sizes = lists.value_lengths().fill_null(0)
            offsets = np.concatenate(([0], np.cumsum(np.asarray(sizes))))
            data = codec.decode(np.asarray(lists.flatten()), offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([bytes(x) for x in data], pa.binary())], ["doc_id", "data"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def round_trip_digests(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode every whole text in one pass over the table, and
    return digests of both: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by one space) and ``decoded_sha256`` (of the bytes)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sha256 = lambda rows: pa.array([hashlib.sha256(x).hexdigest() for x in rows], pa.string())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pieces(shared.value, pattern)
        for batch in batches:
            for first, ids, offsets in codec.encoder.rows(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(offsets) - 1),
                        pa.array(np.diff(offsets)),
                        sha256(codec.decimals(ids, offsets)),
                        sha256(codec.decode(ids, offsets)),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return _id_and_text(docs).mapInArrow(digest, DIGEST_SCHEMA)


def _id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
