"""Exact top-k search by inner product with two cover trees.

Queries and data are both indexed by cover trees: a node has a centre, a
covering radius, and children whose radii shrink by half from level to level.
For a query node and a data node,

    centre * centre + |query centre| * data radius + |data centre| * query radius + radius * radius

bounds every inner product between them. A pair is skipped when its bound lies
below the worst k-th score of the queries in the node.

Across tasks the same bound works on regions. Region centres and a first lower
bound of each k-th score come from a bounded sample of the data. All rows are
assigned to regions, which are cut into blocks of bounded size, and only blocks
of region pairs that can matter meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.session import scratch_path

SAMPLE_ROWS = 2048
REGIONS = 64
DATA_BLOCK = 8192
QUERY_BLOCK = 1024
LEAF = 512
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
PAIR_SCHEMA = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Rows ``start .. stop`` of the tree's order, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    stop: int
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.length = float(np.linalg.norm(self.centre))


def _covering_balls(points: np.ndarray, radius: float, most: int) -> list[np.ndarray] | None:
    """Row numbers of ``points`` in balls of ``radius`` around some of them, each without
    what earlier ones cover; None if that takes more than ``most`` balls. Rounding may
    move rows at a ball's edge."""
    squares = np.einsum("ij,ij->i", points, points)
    balls, free = [], np.ones(len(points), bool)
    while free.any():
        if len(balls) == most:
            return None
        centre = free.argmax()
        near = free & (squares + squares[centre] - 2 * (points @ points[centre]) <= radius**2)
        near[centre] = True
        balls.append(np.flatnonzero(near))
        free &= ~near
    return balls


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> tuple[Node, np.ndarray]:
    """A cover tree over the rows of ``points``, and the order its nodes refer to.
    Nodes of up to ``leaf`` rows are not split."""
    order = np.arange(len(points))

    def build(start: int, stop: int) -> Node:
        rows = order[start:stop]
        centre = points[rows[0]]
        away = np.linalg.norm(points[rows] - centre, axis=1)
        node = Node(centre, float(away.max()), start, stop)
        if stop - start <= leaf or node.radius == 0:
            return node
        # Where rows lie too far apart to be covered by few balls, nodes below
        # would hold hardly any rows; one product of all is cheaper.
        balls = _covering_balls(points[rows], node.radius / 2, 4 * (stop - start) // leaf)
        if balls is None:
            return node
        parts = [rows[ball] for ball in balls]
        order[start:stop] = np.concatenate(parts)
        for part in parts:
            node.children.append(build(start, start + len(part)))
            start += len(part)
        return node

    return build(0, len(points)), order


def highest_product(a: Node, b: Node) -> float:
    """An upper bound of the inner products between two nodes' rows."""
    bound = float(a.centre @ b.centre) + a.length * b.radius + b.length * a.radius + a.radius * b.radius
    return bound + 1e-9 * abs(bound) + 1e-6


def _highest(scores: np.ndarray, ids: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each row's ``k`` highest scores, ties to smaller ids, in any order.
    Places of scores under the row's floor may be filled with NO_SCORE and NO_ID."""
    if np.count_nonzero(scores >= floors[:, None]) * 16 <= scores.size:
        # Good floors leave so few scores that sorting them is cheaper than a look at all.
        row, column = np.nonzero(scores >= floors[:, None])
        passing, names = scores[row, column].astype(np.int64), ids[column]
        order = np.lexsort((names, ~passing, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, place, order = (x[place < k] for x in (row, place, order))
        best, found = np.full((len(scores), k), NO_SCORE), np.full((len(scores), k), NO_ID)
        best[row, place], found[row, place] = passing[order], names[order]
        return best, found
    by_id = np.argsort(ids)
    scores = scores[:, by_id].astype(np.int64)
    limit = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > limit, scores == limit
    taken = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    columns = np.nonzero(taken)[1].reshape(-1, k)
    return np.take_along_axis(scores, columns, 1), ids[by_id][columns]


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    ids: np.ndarray,
    data: np.ndarray,
    k: int,
    leaf: int = LEAF,
) -> pd.DataFrame:
    """Each query's best ``k`` rows of one block, its own row left out. Rows
    with a score under the query's floor may be missing."""
    # Products of whole numbers are exact in doubles up to 2**53.
    limit = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(1, queries.shape[1])
    exact = (lambda x: x) if limit < 2**53 else (lambda x: x.astype(np.int64))
    (query_root, query_order), (data_root, data_order) = cover_tree(queries, leaf), cover_tree(data, leaf)
    query_ids, queries, floors = query_ids[query_order], queries[query_order], floors[query_order].copy()
    ids, data = ids[data_order], data[data_order]
    scores, found = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), NO_ID)
    pending = [(query_root, data_root)]
    while pending:
        q, d = pending.pop()
        rows, columns = slice(q.start, q.stop), slice(d.start, d.stop)
        if highest_product(q, d) < floors[rows].min():
            continue
        split_query = q.children and (not d.children or q.stop - q.start > leaf and q.radius >= d.radius)
        if split_query:
            pending += [(child, d) for child in q.children]
        elif d.children:
            # The last one pushed is searched first: the most promising child.
            pending += [(q, child) for child in sorted(d.children, key=lambda child: highest_product(q, child))]
        else:
            # No more than ``leaf`` queries at once, which bounds the products held.
            for start in range(q.start, q.stop, leaf):
                rows = slice(start, min(start + leaf, q.stop))
                new = exact(queries[rows]) @ exact(data[columns]).T
                new[query_ids[rows, None] == ids[None, columns]] = NO_SCORE
                if new.shape[1] > 4 * k:
                    new, names = _highest(new, ids[columns], floors[rows], k)
                else:
                    new, names = new.astype(np.int64), np.broadcast_to(ids[columns], new.shape)
                both = np.concatenate((scores[rows], new), axis=1)
                names = np.concatenate((found[rows], names), axis=1)
                best = np.lexsort((names, ~both))[:, :k]
                scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
                worst = scores[rows, -1]
                floors[rows] = np.maximum(floors[rows], np.where(worst == NO_SCORE, -np.inf, worst))
    row, place = np.nonzero(scores != NO_SCORE)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": found[row, place], "score": scores[row, place]})


def whole_numbers(vectors: DataFrame, factor: float) -> DataFrame:
    """``vec_id`` and ``code`` = floor(factor * component). Vectors that are
    null, empty, or hold a null or non-finite component are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * factor)).alias("code")
    )


def _matrix(codes: pa.Array) -> np.ndarray:
    return np.asarray(codes.flatten()).reshape(len(codes), -1).astype(np.float64)


def exact_top_k(
    codes: DataFrame, is_query: Column, k: int, sample_rows: int = SAMPLE_ROWS, leaf: int = LEAF
) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``codes`` has ``vec_id`` and ``code`` (array of long) as ``whole_numbers``
    makes them, all of one length; it is read several times. Rows equal in
    ``code`` tie, and ties go to smaller ids, so of many equal vectors only
    the ``k + 1`` smallest ids are candidates; all of them are still queries.
    Returns ``query_id, rank, vec_id, score``; a query with fewer other rows
    has fewer results. An empty table gives an empty result. ``leaf`` is the
    number of rows up to which tree nodes stay whole; it changes only the speed.
    """
    spark = codes.sparkSession
    among_equal = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    data = codes.withColumn("n", among_equal).where(F.col("n") <= k + 1).drop("n")
    queries = codes.where(is_query)
    sample = codes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    sample_ids = np.asarray(sample["vec_id"])
    points = _matrix(sample["code"].combine_chunks()) if len(sample) else np.zeros((0, 1))
    n_rows, n_queries = codes.agg(F.count("*"), F.count_if(is_query)).first()
    data_regions = min(REGIONS, len(points), 1 + n_rows // DATA_BLOCK)
    # Each region of queries may need its own copy of the data, so there are only as many as fill a block.
    query_regions = min(data_regions, 1 + n_queries // QUERY_BLOCK)
    shared = spark.sparkContext.broadcast((sample_ids, points))

    def floors_of(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """What each query's k-th highest score is at least, from the sample."""
        sample_ids, points = shared.value
        if len(points) < k:
            return np.full(len(rows), -np.inf)
        products = rows @ points.T
        products[ids[:, None] == sample_ids[None, :]] = -np.inf
        # Sums of very large products are rounded, by no more than this.
        lengths = np.linalg.norm(rows, axis=1) * np.linalg.norm(points, axis=1).max()
        rounding = np.finfo(float).eps * rows.shape[1] * lengths
        # Scores are whole numbers; equal ones still count.
        return np.partition(products, -k, axis=1)[:, -k] - rounding - 0.5

    folder = scratch_path(spark, "vector-regions")

    def assigned(rows: DataFrame, name: str, n_regions: int, asked: bool) -> DataFrame:
        """``rows`` with their region and distance from its centre; only queries get a floor.
        They are stored, since the regions' sizes are needed before the rows can be dealt out."""

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres = shared.value[1][:n_regions]
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = _matrix(batch.column("code"))
                away = np.stack([np.linalg.norm(rows - c, axis=1) for c in centres], axis=1)
                floors = floors_of(batch.column("vec_id").to_numpy(), rows) if asked else np.full(len(rows), -np.inf)
                places = [away.argmin(axis=1).astype(np.int32), away.min(axis=1), floors]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *map(pa.array, places)], ["vec_id", "code", "region", "away", "floor"]
                )

        schema = "vec_id long, code array<long>, region int, away double, floor double"
        rows.select("vec_id", "code").mapInArrow(assign, schema).write.parquet(f"{folder}/{name}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    queries = assigned(queries, "queries", query_regions, asked=True)
    data = assigned(data, "data", data_regions, asked=False)

    def regions(rows: DataFrame, block: int) -> dict[int, tuple[Node, float, int]]:
        """Node, lowest floor and number of blocks of each region: REGIONS rows at most."""
        found = rows.groupBy("region").agg(F.max("away"), F.min("floor"), F.count("*")).collect()
        return {r: (Node(points[r], away, 0, 0), floor, -(-n // block)) for r, away, floor, n in found}

    of_queries, of_data = regions(queries, QUERY_BLOCK), regions(data, DATA_BLOCK)
    meeting = [
        (q, d, q_blocks, d_blocks)
        for q, (q_node, floor, q_blocks) in of_queries.items()
        for d, (d_node, _, d_blocks) in of_data.items()
        if highest_product(q_node, d_node) >= floor
    ]
    pair_schema = "query_region int, data_region int, query_blocks long, data_blocks long"

    def placed(rows: DataFrame, side: str, other: str) -> DataFrame:
        """Each row once for every block of the other side that it has to meet."""
        own = F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_blocks")).alias(f"{side}_block")
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        pairs = spark.createDataFrame(meeting, pair_schema)  # REGIONS ** 2 rows at most
        met = rows.withColumnRenamed("region", f"{side}_region").join(F.broadcast(pairs), f"{side}_region")
        return met.select("vec_id", "code", "floor", "query_region", "data_region", own, each)

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return none
        (q_ids, q), (ids, d) = (
            (np.asarray(t["vec_id"]), _matrix(t["code"].combine_chunks())) for t in (asked, stored)
        )
        found = search_block(q_ids, q, np.asarray(asked["floor"]), ids, d, k, leaf)
        return pa.Table.from_pandas(found, schema=none.schema, preserve_index=False)

    none = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    tile = ["query_region", "data_region", "query_block", "data_block"]
    found = (
        placed(queries, "query", "data")
        .groupBy(tile)
        .cogroup(placed(data, "data", "query").groupBy(tile))
        .applyInArrow(search, PAIR_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
