"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independently compressed frames. A bundle ends with a
seek table in a skippable frame (the Zstandard seekable format), so ordinary
tools decompress the whole file and readers can jump to any frame. The index
maps every record to its frame and its offset inside the decompressed frame.

Pages with equal payloads are stored once: the one with the smallest id as
``response``, the others as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.sources.shared_files import open_folder

FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, file string, frame int, offset long, size long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    name = (uri or "").strip("<>").rpartition(":")[2]
    return int(name) if name else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload. The HTTP
    header keeps the payload's length in both."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": PROFILE if refers_to is not None else "",
        "WARC-Refers-To": record_uri(refers_to) if refers_to is not None else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def parse_record(record: memoryview) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""

    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of every frame."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def frame_places(source) -> np.ndarray:
    """Offset, compressed and plain size of each frame, from a bundle's seek table."""
    end = source.size()
    count, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("bundle has no seek table")
    sizes = np.frombuffer(source.read_at(8 * count, end - 9 - 8 * count), "<u4").reshape(-1, 2).astype(np.int64)
    return np.column_stack((np.cumsum(sizes[:, 0]) - sizes[:, 0], sizes))


def payload_digest(payload: Column) -> Column:
    return F.unhex(F.sha1(F.coalesce(payload.cast("string"), F.lit(""))))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload a page with a smaller id has.

    Only digests are grouped, and pages with a payload of their own are left
    out, so Spark can broadcast the result where it turns out small.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = pages.where((F.octet_length(payload) >= least_bytes) & F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"), payload_digest(F.col("html")).alias("digest")
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (
        digests.join(first.where("n > 1"), "digest")
        .where("page_id <> refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def write_bundles(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) and return the index.

    A null html is an empty payload, a null url is left out. Payloads under
    ``least_bytes`` are always responses. Rows with a null id are responses and
    nothing refers to them; rows that repeat an id are all written. A task
    writes a new file at each attempt and the index names only files of
    committed attempts. An empty table gives an index without rows.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        out, frames, records, ids = None, [], [], []

        def close_frame() -> pa.RecordBatch:
            nonlocal records, ids
            plain = b"".join(records)
            packed = zstandard.ZstdCompressor().compress(plain)
            out.write(packed)
            sizes = np.fromiter(map(len, records), np.int64, len(records))
            index = {
                "page_id": pa.array(ids, pa.int64()),
                "file": pa.array([name] * len(ids), pa.string()),
                "frame": np.full(len(ids), len(frames), np.int32),
                "offset": np.cumsum(sizes) - sizes,
                "size": sizes,
            }
            frames.append((len(packed), len(plain)))
            records, ids = [], []
            return pa.RecordBatch.from_pydict(index)

        held = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                payload = (html.as_py() or "").encode()
                record = warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), stamp)
                if records and held + len(record) > frame_bytes:
                    yield close_frame()
                    held = 0
                records.append(record)
                ids.append(page_id.as_py())
                held += len(record)
        if records:
            yield close_frame()
        if out:
            out.write(seek_table(frames))
            out.close()

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    # An id may repeat with another payload, so the id alone does not tell which row is a revisit.
    digested = rows.withColumn("digest", payload_digest(F.col("html")))
    marked = digested.join(revisits(pages, least_bytes), ["page_id", "digest"], "left")
    marked = marked.select("page_id", "url", "html", "refers_to")
    marked.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names, frame by frame: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    The payload of a response is checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        at, file, source, places, plain = (None, None), None, None, None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] != file:
                    file = row["file"]
                    source = system.open_input_file(f"{path}/{file}")
                    places = frame_places(source)
                if (file, row["frame"]) != at:
                    offset, size, plain_size = places[row["frame"]].tolist()
                    packed = source.read_at(size, offset)
                    plain = memoryview(zstandard.ZstdDecompressor().decompress(packed, max_output_size=plain_size))
                    at = (file, row["frame"])
                warc, http, payload = parse_record(plain[row["offset"] : row["offset"] + row["size"]])
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response":
                    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {warc['WARC-Record-ID']} is damaged")
                found.append(
                    {
                        "page_id": page_of(warc["WARC-Record-ID"]),
                        "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": digest,
                        "record_type": warc["WARC-Type"],
                        "refers_to": page_of(warc.get("WARC-Refers-To")),
                    }
                )
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )
    spread = index.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
    return spread.mapInArrow(read, RECORD_SCHEMA)
