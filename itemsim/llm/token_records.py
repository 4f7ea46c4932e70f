"""Token sequences as length-delimited binary records with an offset index.

A record is framed as

    length (uint64) | masked CRC-32C of the length | payload | masked CRC-32C of the payload

with all numbers little-endian. The payload is the document's id (int64)
followed by its token ids in the smallest unsigned width that holds the
vocabulary (2 or 4 bytes). Files hold the documents in ascending ``doc_id``
order. The index is a separate Parquet table with one row per record, so a
trainer can read records in any order without scanning the files.

A task writes its records to a new file name at each attempt and only the
attempt that Spark commits enters the index. Files of lost or repeated
attempts are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsim.llm.chunk_encoding import library_encoder
from itemsim.llm.crc32c import masked_crc32c
from itemsim.sources.shared_files import open_folder

INDEX_SCHEMA = (
    "doc_id long, shard int, position long, file string, offset long, size long, "
    "first_token long, n_tokens long, id_bytes int"
)
RECORD_SCHEMA = "doc_id long, shard int, first_token long, ids binary"
HEADER = 12
NULL_ID = -(1 << 63)
READ_SPAN = 8 << 20


def _vocabulary_bytes(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Each payload with its length and the two masked checksums around it."""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    heads, tails = masked_crc32c(lengths), masked_crc32c(payloads)
    return [
        b"".join((n, struct.pack("<I", h), p, struct.pack("<I", t)))
        for n, h, p, t in zip(lengths, heads.tolist(), payloads, tails.tolist(), strict=True)
    ]


def unframe_records(records: list[memoryview]) -> list[memoryview]:
    """Payloads of framed records; a wrong length or checksum raises ValueError."""
    lengths, payloads = [r[:8] for r in records], [r[HEADER:-4] for r in records]
    heads, tails = masked_crc32c(lengths), masked_crc32c(payloads)
    for record, payload, head, tail in zip(records, payloads, heads.tolist(), tails.tolist(), strict=True):
        if struct.unpack("<QI", record[:HEADER]) != (len(payload), head):
            raise ValueError("record length is damaged")
        if struct.unpack("<I", record[-4:]) != (tail,):
            raise ValueError("record payload is damaged")
    return payloads


def write_token_records(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Tokenize ``text`` of every document and write record files and their index.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is an empty one, so its record holds only ``end_id``. Null ids come
    first and are read back as null. Repeated ids are all written, in any
    order among themselves. An empty table gives an index without rows.

    Returns the index: ``doc_id``, ``shard`` and ``position`` (order of the
    documents), ``file``, ``offset`` and ``size`` of the record,
    ``first_token`` (ids before it in its shard), ``n_tokens`` and ``id_bytes``.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    id_bytes = _vocabulary_bytes(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer.value)
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:05d}-{uuid.uuid4().hex}.records"
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        out, offset, position, first = None, 0, 0, 0
        for batch in batches:
            doc_ids = batch.column("doc_id")
            plain = doc_ids.fill_null(NULL_ID).to_pylist()
            for rows in encoder.rows(batch.column("text"), end_id):
                ids = memoryview(rows.ids.astype(f"<u{id_bytes}")).cast("B")
                cuts = (rows.offsets * id_bytes).tolist()
                n = len(cuts) - 1
                payloads = [
                    struct.pack("<q", doc) + ids[a:b]
                    for doc, a, b in zip(plain[rows.first : rows.first + n], cuts, cuts[1:])
                ]
                framed = frame_records(payloads)
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(b"".join(framed))
                sizes = np.fromiter(map(len, framed), np.int64, n)
                counts = np.diff(rows.offsets)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": doc_ids.slice(rows.first, n),
                        "shard": np.full(n, shard, np.int32),
                        "position": position + np.arange(n),
                        "file": pa.array([name] * n, pa.string()),
                        "offset": offset + np.cumsum(sizes) - sizes,
                        "size": sizes,
                        "first_token": first + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "id_bytes": np.full(n, id_bytes, np.int32),
                    }
                )
                offset, position, first = offset + int(sizes.sum()), position + n, first + int(counts.sum())
        if out:
            out.close()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )
    index = f"{folder}/index"
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def _stored_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict[str, list]]:
    """The records of index rows, a bounded span of a file at a time: columns
    ``doc_id``, ``shard``, ``first_token`` and ``ids`` (little-endian uint32)."""
    library_encoder.cache_clear()  # a worker that wrote records may still hold its tokenizer's tables
    system, path = open_folder(folder)
    name, source = None, None
    for batch in batches:
        rows = batch.to_pydict()
        places = list(zip(rows["file"], rows["offset"], rows["size"], strict=True))
        start = 0
        while start < len(places):
            # Neighbouring records are fetched by one read.
            file, begin, size = places[start]
            stop, end = start + 1, begin + size
            while stop < len(places) and places[stop][:2] == (file, end) and end - begin < READ_SPAN:
                end += places[stop][2]
                stop += 1
            if file != name:
                name, source = file, system.open_input_file(f"{path}/{file}")
            span = memoryview(source.read_at(end - begin, begin))
            payloads = unframe_records([span[o - begin : o - begin + s] for _, o, s in places[start:stop]])
            docs = [struct.unpack("<q", p[:8])[0] for p in payloads]
            yield {
                "doc_id": [None if d == NULL_ID else d for d in docs],
                "shard": rows["shard"][start:stop],
                "first_token": rows["first_token"][start:stop],
                "ids": [
                    np.frombuffer(p[8:], f"<u{w}").astype("<u4").tobytes()
                    for p, w in zip(payloads, rows["id_bytes"][start:stop], strict=True)
                ],
            }
            start = stop


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name: ``doc_id``, ``shard``,
    ``first_token`` and ``ids`` (little-endian uint32). Lengths and checksums
    are verified. Any subset and order of index rows may be read."""
    types = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("first_token", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _stored_records(batches, folder):
            yield pa.RecordBatch.from_pydict(records, schema=types)

    return index.mapInArrow(read, RECORD_SCHEMA)


def shard_starts(index: DataFrame) -> DataFrame:
    """``shard`` and ``shard_start``, the ids in all shards before it: one row per file."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))


def record_digests(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """Read all records back: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian uint32)."""

    types = pa.schema(
        [("doc_id", pa.int64()), ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    )

    # Read and digested in one step: a second one would need another Python worker for each core.
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _stored_records(batches, folder):
            ids = records.pop("ids")
            records |= {"n_tokens": [len(x) // 4 for x in ids], "ids_crc32": [zlib.crc32(x) for x in ids]}
            yield pa.RecordBatch.from_pydict(records, schema=types)

    spread = index.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")
    read = spread.mapInArrow(digest, "doc_id long, shard int, first_token long, n_tokens long, ids_crc32 long")
    # One row per file of records, so the broadcast side stays small.
    return read.join(F.broadcast(shard_starts(index)), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )
