"""Near-duplicate texts by a multi-index Hamming join of b-bit MinHash signatures.

Two texts are linked when the Jaccard similarity of their word shingle sets
reaches a threshold. Their signatures then differ in few positions, ``distance``
at most except for a stated error rate. Signatures are cut into so many chunks
that, by the pigeonhole principle, two signatures within ``distance`` agree in
some chunk up to one position. Every chunk is indexed once for each position
left out, so each such pair meets under some key.

Texts that meet are gathered in families and links are confirmed inside them on
the full shingle sets:

- exact copies (equal sets) stand behind one representative from the start;
- a key met by few texts yields their pairs, kept if the signatures are near;
- a key met by many texts ties each of them to the first one, never all pairs;
- a large family is cut into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.fingerprints import mix
from itemsim.llm.shingles import shingle_sets, signatures
from itemsim.operators.graph import connected_components
from itemsim.session import scratch_path

POSITIONS = 128
MISS_RATE = 1e-5
FEW = 8  # texts under one key that are still paired with each other
BLOCK_TEXTS = 1000
BROADCAST_ROWS = 2_000_000  # two numbers a row; more rows than this are joined by a shuffle
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
EDGE_SCHEMA = "src long, dst long, tied boolean"


def signature_distance(threshold: float, positions: int = POSITIONS, miss_rate: float = MISS_RATE) -> int:
    """The number of differing positions that signatures of sets with
    similarity ``threshold`` exceed with a probability below ``miss_rate``."""
    differ = (1 - threshold) * 255 / 256
    tail, d = 1.0, -1
    while tail > miss_rate and d < positions:
        d += 1
        tail -= math.comb(positions, d) * differ**d * (1 - differ) ** (positions - d)
    return d


def signature_rows(docs: DataFrame, width: int, positions: int = POSITIONS) -> DataFrame:
    """Shingle count, set fingerprint and signature of every whole text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, offsets in shingle_sets(batch.column("text"), width):
                sums = [np.zeros(len(shingles) + 1, np.uint64) for _ in range(2)]
                for k, out in enumerate(sums):
                    np.cumsum(mix(shingles + np.uint64(k + 1)), out=out[1:])
                marks = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                codes = signatures(shingles, offsets, positions)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(codes)),
                        pa.array(np.diff(offsets)),
                        *map(pa.array, marks),
                        pa.array([row.tobytes() for row in codes], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def chunk_keys(codes: np.ndarray, distance: int) -> np.ndarray:
    """One key for each position of each signature: the chunk that holds the
    position, without it. Signatures within ``distance`` share a key."""
    n, positions = codes.shape
    chunks = min(positions, (distance + 2) // 2)  # so one chunk has at most one difference
    chunk = np.arange(positions) * chunks // positions
    values = mix(codes.astype(np.uint64) + np.arange(1, positions + 1, dtype=np.uint64) * np.uint64(256))
    whole = np.add.reduceat(values, np.flatnonzero(np.diff(chunk, prepend=-1)), axis=1)
    return mix(whole[:, chunk] - values + np.arange(positions, dtype=np.uint64)).view(np.int64)


def key_rows(representatives: DataFrame, distance: int) -> DataFrame:
    """``key, doc_id`` for every key of every signature."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = np.stack([np.frombuffer(x, np.uint8) for x in batch.column("signature").to_pylist()])
                found = chunk_keys(codes, distance)
                ids = np.repeat(batch.column("doc_id").to_numpy(), codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(ids)], ["key", "doc_id"])

    return representatives.select("doc_id", "signature").mapInArrow(keys, "key long, doc_id long")


def key_edges(keys: np.ndarray, ids: np.ndarray, seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of rows sorted by key, without those among the first ``seen`` rows.

    Up to FEW texts of a key are paired; from the next one on, all texts of
    the key are tied to its first, the smallest id. Returns sources, targets
    and the tied flag.
    """
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    head = np.repeat(starts, np.diff(starts, append=len(keys)))
    row = np.arange(len(keys))
    place = row - head
    new = row >= seen
    src, dst, tied = [], [], []
    for lag in range(1, FEW):
        at = np.flatnonzero(new & (place >= lag) & (place < FEW))
        src, dst, tied = [*src, ids[at - lag]], [*dst, ids[at]], [*tied, np.zeros(len(at), bool)]
        at = np.flatnonzero(new & (place == FEW))
        src, dst, tied = [*src, ids[head[at]]], [*dst, ids[at - FEW + lag]], [*tied, np.ones(len(at), bool)]
    at = np.flatnonzero(new & (place >= FEW))
    src, dst, tied = [*src, ids[head[at]]], [*dst, ids[at]], [*tied, np.ones(len(at), bool)]
    return np.concatenate(src), np.concatenate(dst), np.concatenate(tied)


def candidate_edges(keyed: DataFrame) -> DataFrame:
    """``src, dst, tied`` of texts that meet under a key, each pair once."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)  # first rows of the key that is still open
        for batch in batches:
            if not batch.num_rows:
                continue
            seen = len(keys)
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            ids = np.concatenate((ids, batch.column("doc_id").to_numpy()))
            src, dst, tied = key_edges(keys, ids, seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(src, dst)), pa.array(np.maximum(src, dst)), pa.array(tied)],
                ["src", "dst", "tied"],
            )
            first = int(np.searchsorted(keys, keys[-1]))
            keys, ids = keys[first : first + FEW + 1], ids[first : first + FEW + 1]

    rows = keyed.repartition("key").sortWithinPartitions("key", "doc_id")
    return rows.mapInArrow(meet, EDGE_SCHEMA).groupBy("src", "dst").agg(F.max("tied").alias("tied"))


def near_signatures(edges: DataFrame, representatives: DataFrame, distance: int) -> DataFrame:
    """The edges whose signatures differ in at most ``distance`` positions."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("signature", "other")
                )
                kept = pa.array((a != b).sum(axis=1) <= distance)
                yield batch.select(["src", "dst"]).filter(kept)

    codes = representatives.select("doc_id", "signature")
    return (
        edges.join(codes.withColumnRenamed("doc_id", "src"), "src")
        .join(codes.select(F.col("doc_id").alias("dst"), F.col("signature").alias("other")), "dst")
        .mapInArrow(near, "src long, dst long")
    )


def fewer_edges(edges: DataFrame) -> DataFrame:
    """Edges (``src`` below ``dst``) with the same components, but far fewer in
    dense groups: each target keeps only its smallest source, to which its other
    sources are tied too. A text has a bounded number of sources, as it has a
    bounded number of keys."""
    least = F.min("src").over(Window.partitionBy("dst"))
    starred = edges.select("src", "dst", least.alias("least"))
    ends = F.explode(F.array("src", "dst")).alias("dst")
    return starred.select(F.col("least").alias("src"), ends).where("src < dst").distinct()


def linked_groups(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set of its group; sets are grouped over links of
    at least ``percent`` similarity.

    A group grows from one set: every member is compared with all sets that
    belong to no group yet, so sets already linked are never compared again.
    """
    codes = np.unique(shingles, return_inverse=True)[1]
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    marked = np.zeros(int(codes.max(initial=-1)) + 1, bool)
    group = np.full(len(sizes), -1)
    rest_codes, rest_owner = codes, owner
    for first in range(len(sizes)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            one = queue.pop()
            own = codes[offsets[one] : offsets[one + 1]]
            marked[own] = True
            shared = np.bincount(rest_owner[marked[rest_codes]], minlength=len(sizes))
            marked[own] = False
            linked = np.flatnonzero(
                (group < 0) & (shared > 0) & (100 * shared >= percent * (sizes + sizes[one] - shared))
            )
            group[linked] = first
            queue.extend(linked.tolist())
            if len(linked):
                free = group[rest_owner] < 0
                rest_codes, rest_owner = rest_codes[free], rest_owner[free]
    return group


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast if they are counted to be few, so that
    a join with them leaves the texts where they are."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def confirmed_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``src, dst`` edges that span the groups of linked texts within each
    family. ``members`` has ``doc_id, family``."""
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # Every two blocks of a family meet in one place; a family of one block is whole.
    placed = (
        members.join(sizes, "family")
        .select("doc_id", "family", "blocks", block.alias("block"), other.alias("other"))
        .where("blocks = 1 or block <> other")
        .select("doc_id", F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("place"))
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _places(batches):
            parts = list(shingle_sets(texts, width))
            offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p.offsets) for p in parts]))))
            group = linked_groups(np.concatenate([p.shingles for p in parts]), offsets, percent)
            linked = np.flatnonzero(group != np.arange(len(group)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[group[linked]]), pa.array(ids[linked])], ["src", "dst"])

    return (
        docs.join(broadcast_if_small(placed), "doc_id")
        .select("place", "doc_id", "text")
        .repartition("place")
        .sortWithinPartitions("place", "doc_id")
        .mapInArrow(confirm, "src long, dst long")
    )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts of each place, from rows sorted by place."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.large_string())])
    open_place, held = None, []

    def whole():
        table = pa.concat_tables(held).combine_chunks()
        return table["doc_id"].to_numpy(), table["text"].combine_chunks()

    for batch in batches:
        places = batch.column("place").to_numpy()
        rows = pa.Table.from_batches([batch]).select(["doc_id", "text"]).cast(schema)
        cuts = [*np.flatnonzero(np.diff(places, prepend=~places[:1])).tolist(), len(places)]
        for a, b in zip(cuts, cuts[1:]):
            if held and places[a] != open_place:
                yield whole()
                held = []
            open_place = places[a]
            held.append(rows.slice(a, b - a))
    if held:
        yield whole()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, positions: int = POSITIONS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    the document is that one).

    Texts are linked when ``100 * shared >= percent * united`` shingles. Null
    and empty texts have no shingles, link with nothing and are kept. Rows with
    a null id keep a null component and are kept. Rows that repeat an id are
    returned as often as they occur and share the component of the id. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    distance = signature_distance(percent / 100, positions)
    signed = stored(signature_rows(docs, width, positions), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    alike = ["set_a", "set_b", "n_shingles"]
    # Stored, so that adaptive execution may split the rows of a large class in the join.
    classes = stored(sets.groupBy(*alike).agg(F.min("doc_id").alias("first_id")), "classes")
    copies = stored(sets.select("doc_id", *alike).join(classes, alike).select("doc_id", "first_id"), "copies")
    heads = copies.select(F.col("first_id").alias("doc_id")).distinct()
    representatives = stored(
        sets.join(heads, "doc_id").select("doc_id", "signature").dropDuplicates(["doc_id"]), "representatives"
    )
    edges = stored(candidate_edges(key_rows(representatives, distance)), "candidates")
    near = near_signatures(edges.where("not tied").select("src", "dst"), representatives, distance)
    met = near.unionByName(edges.where("tied").select("src", "dst"))
    families = connected_components(fewer_edges(met))
    members = families.select(F.col("node").alias("doc_id"), F.col("label").alias("family"))
    links = confirmed_links(docs.where("doc_id is not null"), members, width, percent)
    # Copies under different ids, and an id that repeats with other texts, are links too.
    same = copies.where("doc_id <> first_id").select(F.col("first_id").alias("src"), F.col("doc_id").alias("dst"))
    components = connected_components(stored(links.unionByName(same).where("src <> dst"), "links"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def keep_first_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id."""
    dropped = near_duplicates(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)
