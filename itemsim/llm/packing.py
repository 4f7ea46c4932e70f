"""Pack token sequences of documents into as few fixed-length training
sequences as possible, with certified lower bounds.

Pieces are dealt to partitions of bounded size, and each partition is packed by
best-fit decreasing. Dual-feasible functions give a lower bound on the number
of sequences that any packing of the same pieces needs. A partition that meets
its bound is certified and gives back only its emptiest sequence. A partition
with a gap gives back all sequences with room left. What was given back is
dealt anew, so partitions exchange documents, and is packed again, until one
partition holds the rest or nothing improves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.chunk_encoding import library_encoder
from itemsim.session import scratch_path

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, part long, bin long, offset long, open boolean"
PARTITION_PIECES = 20_000
STEP_PARAMETERS = 32


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize every whole ``text``, append ``end_id`` and cut only what is
    longer than ``capacity``: all pieces but the first are then full.

    A null text is an empty one, so its only piece holds ``end_id``. Null and
    repeated ids and extra columns do no harm: rows are handled one by one.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer.value)
        for batch in batches:
            for first, ids, offsets in encoder.rows(batch.column("text"), end_id):
                data = memoryview(ids.astype("<u4")).cast("B")
                lengths = np.diff(offsets)
                counts = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                head = lengths - (counts - 1) * capacity
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[row], capacity)
                begin = (offsets[row] + start) * 4
                crc = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(first + row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of ``lengths`` needs.

    Two families of dual-feasible functions are tried and the best bound
    counts. The first rounds lengths above ``capacity - t`` up to a whole
    sequence and ignores those below ``t``; the second rounds lengths to
    multiples of ``capacity / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    t = np.arange(1, capacity // 2 + 1)
    kept = total[capacity - t] - total[t - 1]
    best = int((-(-kept // capacity) + number[-1] - number[capacity - t]).max()) if len(t) else 0
    for k in range(1, STEP_PARAMETERS + 1):
        steps = (k + 1) * sizes
        rounded = np.where(steps % capacity == 0, k * sizes, steps // capacity * capacity)
        best = max(best, -(-int(counts @ rounded) // (k * capacity)))
    return max(best, -(-int(total[-1]) // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ``lengths`` must descend.
    A piece goes where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        bins[i], offsets[i] = target, capacity - room
        by_room[room - length].append(target)
        rooms |= 1 << (room - length)
    return bins, offsets


def pack_partition(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one partition and mark the sequences it gives back as ``open``."""
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
    lengths = pieces["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(bins, lengths).astype(np.int64)
    if len(filled) > fewest_sequences(lengths, capacity):
        given_back = filled < capacity
    else:
        given_back = (np.arange(len(filled)) == filled.argmin()) & (filled < capacity)
    return pieces.assign(bin=bins, offset=offsets, open=given_back[bins])


def pack_pieces(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (``PIECE_SCHEMA``).

    Sequences are filled from offset 0 without holes, up to ``capacity``.
    Every round's rows are written to the shared work folder, so a lost
    executor repeats one round at most. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    folder = scratch_path(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    stored = spark.read.schema(PIECE_SCHEMA).parquet(f"{folder}/pieces")
    columns = PIECE_SCHEMA.replace(",", " ").split()[::2]
    # A full piece is a sequence of its own; negative numbers are theirs.
    packed = stored.where(F.col("length") >= capacity).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest, before, turn = stored.where(F.col("length") < capacity), None, 0
    while n_rest := rest.count():
        parts = -(-n_rest // partition_pieces)
        dealt = rest.select(*columns, F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(parts)).alias("part"))
        dealt.groupBy("part").applyInPandas(
            lambda rows: pack_partition(rows, capacity), PACKED_SCHEMA
        ).write.parquet(f"{folder}/round-{turn}")
        done = spark.read.schema(PACKED_SCHEMA).parquet(f"{folder}/round-{turn}")
        sequence = F.lit(turn << 56) + F.col("part") * F.lit(1 << 24) + F.col("bin")
        # Nothing is left to exchange once one partition held all that was open,
        # or when dealing it anew gave back as many pieces as before.
        last = parts == 1 or n_rest == before
        kept = done if last else done.where(~F.col("open"))
        packed = packed.unionByName(kept.select(*columns, sequence.alias("sequence_id"), "offset"))
        if last:
            break
        rest, before, turn = done.where("open"), n_rest, turn + 1
    return packed
