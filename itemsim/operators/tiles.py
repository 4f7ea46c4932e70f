"""All-against-all scoring of vectors, one tile of rows at a time.

Exact nearest-neighbour lists need every (seed, item) score, but neither the
pairs nor copies of the items have to travel. The items are written once, in
order and in files of one tile each, to the shared work folder. Every task holds
one block of seeds, reads the files one after the other, multiplies with numpy
and keeps only what survives: the best ``depth`` items of each seed, or links
above a threshold. What is written and shuffled thus grows with the items, the
seeds and the results; the number of products still grows with items x seeds.

Products are formed in single precision first. Pairs that its rounding error
can't rule out are scored again in double precision, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions.scalars import rounded_score
from itemsim.session import scratch_path
from itemsim.sources.shared_files import open_folder

# Rows densified and multiplied at once inside a tile.
_CHUNK_ROWS = 1024
# Scores are ranked by 9 decimals, so a better one is higher by half of the last at least.
_HALF_STEP = 0.5e-9


def vector_columns(features: str = "features", prefix: str = "f") -> list:
    """A vector struct split into plain columns for the Python tiles."""
    u = F.col(features)
    return [
        u.type.alias(f"{prefix}_type"),
        u.indices.alias(f"{prefix}_idx"),
        u.values.alias(f"{prefix}_val"),
    ]


def densify(types, indices, values, dim: int, keep_dims: int | None = None) -> np.ndarray:
    """Rows of sparse/dense vector parts as one dense float matrix.

    ``keep_dims`` drops every slot at or beyond it (e.g. score text only).
    """
    width = keep_dims if keep_dims is not None else dim
    out = np.zeros((len(values), width))
    for r, (t, idx, val) in enumerate(zip(types, indices, values)):
        val = np.asarray(val, dtype=float)
        if t == 1:
            out[r, : min(width, len(val))] = val[:width]
        else:
            idx = np.asarray(idx, dtype=np.int64)
            keep = idx < width
            out[r, idx[keep]] = val[keep]
    return out


def block_scores(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """items (M x D) times seeds (B x D) transposed, in row chunks."""
    out = np.empty((items.shape[0], seeds.shape[0]))
    st = seeds.T
    for lo in range(0, items.shape[0], _CHUNK_ROWS):
        out[lo : lo + _CHUNK_ROWS] = items[lo : lo + _CHUNK_ROWS] @ st
    return out


def matrix(rows: pa.Table, slots: np.ndarray, dim: int) -> np.ndarray:
    """The given slots of the vectors in ``f_type, f_idx, f_val``, one row each."""
    values = rows["f_val"].combine_chunks()
    sizes = pc.list_value_length(values).fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sparse = np.repeat(rows["f_type"].to_numpy() == 0, sizes)
    slot[sparse] = rows["f_idx"].combine_chunks().flatten().to_numpy()
    place = np.full(dim, -1)
    place[slots] = np.arange(len(slots))
    place = place[np.minimum(slot, dim - 1)]
    keep = (place >= 0) & (slot < dim)
    out = np.zeros((len(sizes), len(slots)))
    out[row[keep], place[keep]] = values.flatten().to_numpy()[keep]
    return out


class RoughScores:
    """Single-precision products of some seeds with items, and how far they can be off."""

    def __init__(self, seeds: np.ndarray, slots: np.ndarray | None = None):
        self.seeds = seeds.astype(np.float32)
        self.lengths = np.sqrt((seeds * seeds).sum(axis=1))
        self.positive = not (seeds < 0).any()
        self.unit = (seeds.shape[1] + 8) * float(np.finfo(np.float32).eps)

    def of(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Scores (seeds x items), each seed's absolute error and the relative error.
        Sums without negative terms have a relative error only."""
        scores = self.seeds @ items.astype(np.float32).T
        if self.positive and not (items < 0).any():
            return scores, np.zeros(len(self.seeds)), self.unit
        longest = math.sqrt((items * items).sum(axis=1).max(initial=0))
        return scores, self.unit * self.lengths * longest, 0.0


def save_tiles(items: DataFrame, order_cols: list[str], rows_per_tile: int) -> tuple[str, int]:
    """Write the items in ascending order (nulls first), about ``rows_per_tile`` to a
    file. Returns the new folder and the number of tiles."""
    folder = scratch_path(items.sparkSession, "vector-tiles")
    tiles = max(1, math.ceil(items.count() / rows_per_tile))
    placed = items.repartitionByRange(tiles, *order_cols) if tiles > 1 else items.coalesce(1)
    placed.sortWithinPartitions(*order_cols).write.parquet(folder)
    return folder, tiles


def read_tiles(folder: str, rows_per_tile: int, part: int = 0, parts: int = 1) -> Iterator[pa.Table]:
    """The saved items in order: those of every ``parts``-th file from ``part`` on."""
    filesystem, path = open_folder(folder)
    found = filesystem.get_file_info(fs.FileSelector(path))
    for name in sorted(f.path for f in found if f.path.endswith(".parquet"))[part::parts]:
        with filesystem.open_input_file(name) as file:
            for batch in pq.ParquetFile(file).iter_batches(rows_per_tile):
                yield pa.Table.from_batches([batch])


def _hide_excluded(scores: np.ndarray, seeds: pa.Table, tile: pa.Table) -> None:
    """Give items that a seed excludes (by row_ref, by title) the lowest score."""
    if "exclude_refs" in seeds.column_names:
        refs = seeds["exclude_refs"].combine_chunks()
        sizes = pc.list_value_length(refs).fill_null(0).to_numpy(zero_copy_only=False)
        at = pd.Index(tile["row_ref"].to_pandas()).get_indexer(refs.flatten().to_pandas())
        scores[np.repeat(np.arange(len(sizes)), sizes)[at >= 0], at[at >= 0]] = -np.inf
    if "exclude_title" in seeds.column_names:
        codes, titles = pd.factorize(tile["app_name"].to_pandas())
        wanted = pd.Index(titles).get_indexer(seeds["exclude_title"].to_pandas())
        for seed in np.flatnonzero(wanted >= 0):
            scores[seed, codes == wanted[seed]] = -np.inf


def best_items(
    seeds: pa.Table,
    tiles: Iterator[pa.Table],
    dim: int,
    item_cols: list[str],
    rough_scores: Callable[[np.ndarray, np.ndarray], RoughScores] = RoughScores,
) -> pa.Table:
    """Per seed, the ``depth`` best items by score (9 decimals); among equals, those that
    come first. One tile is in memory at a time, besides the best items so far.
    ``rough_scores`` takes the seeds' values and slots and says which items to score."""
    every = matrix(seeds, np.arange(dim), dim)
    slots = np.flatnonzero(every.any(axis=0))
    exact = every[:, slots]
    rough = rough_scores(exact, slots)
    depth = seeds["depth"].to_numpy()
    least = np.full(len(depth), -np.inf)
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(depth)
    numbers, rows, first = [np.zeros(0, np.int64)], [], 0
    for tile in tiles:
        items = matrix(tile, slots, dim)
        scores, off, share = rough.of(items)
        _hide_excluded(scores, seeds, tile)
        enough = (least + _HALF_STEP) * (1 - share) - off
        entered = []
        for j in np.flatnonzero((scores.max(axis=1, initial=-np.inf) >= enough) & (depth > 0)):
            found = np.flatnonzero((scores[j] >= enough[j]) & (scores[j] > -np.inf))
            if len(found) > depth[j]:
                lowest = np.partition(scores[j][found], len(found) - depth[j])[len(found) - depth[j]]
                margin = 2 * (abs(lowest) * share + off[j] + _HALF_STEP)
                found = found[scores[j][found] >= lowest - margin]
            value = np.concatenate((best[j][0], items[found] @ exact[j]))
            number = np.concatenate((best[j][1], first + found))
            ranked = np.round(value, 9)
            # Stable: items that came earlier stay before equal ones.
            top = np.argsort(-ranked, kind="stable")[: depth[j]]
            best[j] = value[top], number[top]
            if len(top) == depth[j]:
                least[j] = ranked[top[-1]]
            entered.append(number[top[number[top] >= first]])
        if entered:
            new = np.unique(np.concatenate(entered))
            numbers.append(new)
            rows.append(tile.select(item_cols).take(pa.array(new - first)))
        first += len(tile)
    if not rows:
        return pa.table({"seed_key": pa.array([], pa.string())})
    picked = np.searchsorted(np.concatenate(numbers), np.concatenate([n for _, n in best]))
    seed = pa.array(np.repeat(np.arange(len(best)), [len(n) for _, n in best]))
    out = pa.concat_tables(rows).take(pa.array(picked))
    named = {c: seeds[c].take(seed) for c in ("seed_key", "depth")}
    return pa.table({**named, "score": np.concatenate([v for v, _ in best]), **{c: out[c] for c in item_cols}})


def top_depth(
    items: DataFrame,
    seeds: DataFrame,
    *,
    dim: int,
    item_cols: list[str],
    order_cols: list[str],
    items_per_tile: int = 4096,
    seeds_per_tile: int = 1024,
    rough: Callable[[np.ndarray, np.ndarray], RoughScores] = RoughScores,
) -> DataFrame:
    """Exact per-seed top-``depth`` by dot product (9 decimals), then ``order_cols``.

    ``items``: ``row_ref`` plus ``item_cols`` and ``features``. ``seeds``:
    ``seed_key``, ``features``, ``depth`` and optionally ``exclude_refs`` (an array) or
    ``exclude_title`` (then ``item_cols`` has ``app_name``). Another ``rough`` than the
    default may miss items.
    Returns ``seed_key``, ``score`` and ``item_cols`` for at most ``depth``
    rows per seed.
    """
    spark = items.sparkSession
    item_cols = list(dict.fromkeys(["row_ref", *item_cols, *order_cols]))
    order = list(dict.fromkeys([*order_cols, "row_ref"]))
    folder, tiles = save_tiles(items.select(*item_cols, *vector_columns()), order, items_per_tile)
    blocks = max(1, math.ceil(seeds.count() / seeds_per_tile))
    # Few seeds: several tasks share a block of them, each with a part of the tiles.
    parts = min(tiles, math.ceil(4 * spark.sparkContext.defaultParallelism / blocks))
    extra = [c for c in ("exclude_refs", "exclude_title") if c in seeds.columns]
    block = F.pmod(F.xxhash64("seed_key"), F.lit(blocks)).cast("int")
    placed = seeds.select(
        "seed_key",
        F.col("depth").cast("int").alias("depth"),
        *extra,
        *vector_columns(),
        F.explode(F.sequence(block * parts, block * parts + (parts - 1))).alias("task"),
    ).repartitionById(blocks * parts, F.col("task"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        for task in pc.unique(rows["task"]).to_pylist():
            mine = rows.filter(pc.equal(rows["task"], task))
            for first in range(0, len(mine), 2 * seeds_per_tile):
                some = mine.slice(first, 2 * seeds_per_tile)
                tiles_read = read_tiles(folder, items_per_tile, task % parts, parts)
                found = best_items(some, tiles_read, dim, item_cols, rough)
                if len(found):
                    yield from found.combine_chunks().to_batches(max_chunksize=1 << 16)

    types = {f.name: f.dataType.simpleString() for f in items.schema.fields}
    schema = ", ".join(["seed_key string, depth int, score double", *(f"`{c}` {types[c]}" for c in item_cols)])
    found = placed.mapInArrow(score, schema)
    if parts > 1:
        best_first = Window.partitionBy("seed_key").orderBy(
            rounded_score("score").desc(), *[F.col(c).asc_nulls_first() for c in order]
        )
        found = found.withColumn("place", F.row_number().over(best_first)).where("place <= depth").drop("place")
    return found.drop("depth")


def _linked(seeds: np.ndarray, rough: RoughScores, items: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Items and seeds whose dot product reaches ``threshold``, ascending by item."""
    scores, off, share = rough.of(items)
    off = (off + 2 * share * threshold)[:, None]
    item, seed = np.nonzero((scores >= threshold - off).T)
    unsure = np.flatnonzero(scores[seed, item] < threshold + off[seed, 0])
    keep = np.ones(len(item), bool)
    for lo in range(0, len(unsure), _CHUNK_ROWS):
        some = unsure[lo : lo + _CHUNK_ROWS]
        keep[some] = np.einsum("ij,ij->i", items[item[some]], seeds[seed[some]]) >= threshold
    return item[keep], seed[keep]


def threshold_links(
    items: DataFrame, dim: int, threshold: float, items_per_tile: int = 4096, seeds_per_tile: int = 4096
) -> DataFrame:
    """``src, dst``: links between rows of ``row_ref, features`` that connect all rows whose
    dot product over the first ``dim`` slots reaches ``threshold``, directly or through others.

    Each tile meets itself and those before it. A row linked with several rows of a
    tile gets a link to one of them, and these are linked with each other.
    """
    folder, tiles = save_tiles(items.select("row_ref", *vector_columns()), ["row_ref"], items_per_tile)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            for block in read_tiles(folder, seeds_per_tile, number, tiles):
                every = matrix(block, np.arange(dim), dim)
                slots = np.flatnonzero(every.any(axis=0))
                seeds = every[:, slots]
                rough = RoughScores(seeds)
                names = block["row_ref"].to_numpy()
                together = np.zeros(0, np.int64)
                for tile in read_tiles(folder, items_per_tile):
                    refs = tile["row_ref"].to_numpy()
                    if refs[0] > names[-1]:
                        break
                    item, seed = _linked(seeds, rough, matrix(tile, slots, dim), threshold)
                    again = np.flatnonzero(item[1:] == item[:-1])
                    together = np.union1d(together, seed[again] * len(names) + seed[again + 1])
                    one = np.append(True, item[1:] != item[:-1])[: len(item)]
                    src, dst = refs[item[one]], names[seed[one]]
                    yield _link_batch(src[src != dst], dst[src != dst])
                yield _link_batch(names[together // len(names)], names[together % len(names)])

    numbers = items.sparkSession.range(0, tiles, 1, tiles)
    return numbers.mapInArrow(links, "src string, dst string")


def _link_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(src, pa.string()), pa.array(dst, pa.string())], ["src", "dst"])
