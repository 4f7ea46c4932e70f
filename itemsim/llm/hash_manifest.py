"""A Merkle manifest of a document table: one hash that changes with any document.

Every document is a leaf. Within a group (a language, say) the leaves stand in
order of their ids, and every ``fanout`` neighbours are hashed into one node of
the next level, until one node is left. The groups' last nodes are hashed
together in the same way and give the root. A document's proof is the list of
its siblings on the way up: with it, one document can be checked against the
root without reading any other.

A level is one window over its nodes. Lag and lead columns at the fixed offsets
1 to ``fanout - 1`` hold the neighbours. A neighbour counts if it lies in the
same run, which the node's slot and the run's length tell. The first node of
each run then has all the run's digests in its row and makes the parent. Windows
cover blocks of whole runs, so a group that holds most rows is spread as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.small_sides import broadcast_if_small

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_RUNS = 32
#: monotonically_increasing_id() counts a partition's rows from partition << 33.
PARTITION_SHIFT = 33
PROOF_TYPE = "array<struct<before:string,after:string>>"


def leaf_digest(**values: Column) -> Column:
    """SHA-256 of a document's LEAF_COLUMNS; ``values`` replace columns by name.

    Each value is written as its length in UTF-8 bytes, a colon and the value, or
    as ``-`` if null, so no two different rows are written alike.
    """
    fields = [values.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    framed = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*framed), 256)


def _placed(rows: DataFrame, folder: str) -> DataFrame:
    """Leaves (``grp, doc_id, leaf, ...``) with ``tree`` (names the group, in the
    groups' order), ``pos`` (place in the group, from 0) and ``n`` (its leaves).

    Rows are sorted over range partitions and stored with their place in the
    partition, so one small table of partition sizes gives all places.
    """
    spark = rows.sparkSession
    order = [F.col(c).asc_nulls_first() for c in ("grp", "doc_id", "leaf")]
    number = F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.shiftright(number, PARTITION_SHIFT), "place": number.bitwiseAND((1 << PARTITION_SHIFT) - 1)}
    ).write.parquet(f"{folder}/leaves")
    rows = spark.read.parquet(f"{folder}/leaves")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count("*").alias("size"))
    starts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    ranked = rows.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("place"))
    groups = ranked.groupBy(F.col("grp").alias("of_grp")).agg(F.min("rank").alias("tree"), F.count("*").alias("n"))
    placed = ranked.join(broadcast_if_small(groups), F.col("grp").eqNullSafe(F.col("of_grp")))
    return placed.withColumn("pos", F.col("rank") - F.col("tree")).drop("part", "place", "start", "rank", "of_grp")


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``before`` and ``after``: the joined digests of the other nodes of the
    run, left and right of each node (``tree, pos, n, digest``)."""
    block = F.floor(F.col("pos") / (fanout * BLOCK_RUNS))
    row = Window.partitionBy("tree", block).orderBy("pos")
    slot = F.col("pos") % fanout
    run_length = F.least(F.lit(fanout), F.col("n") - F.col("pos") + slot)
    offsets = range(1, fanout)
    left = [F.when(slot >= i, F.lag("digest", i).over(row)) for i in reversed(offsets)]
    right = [F.when(slot + i < run_length, F.lead("digest", i).over(row)) for i in offsets]
    return nodes.withColumns({"before": F.concat_ws("", *left), "after": F.concat_ws("", *right)})


def hashed_levels(nodes: DataFrame, folder: str, fanout: int) -> list[DataFrame]:
    """The levels of all trees from the leaves up, each stored under ``folder``."""
    spark, levels = nodes.sparkSession, []
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        path = f"{folder}/level-{len(levels)}"
        with_siblings(nodes, fanout).write.parquet(path)
        levels.append(spark.read.parquet(path))
        if largest <= 1:
            return levels
        largest = -(-largest // fanout)
        nodes = levels[-1].where((F.col("n") > 1) & (F.col("pos") % fanout == 0)).select(
            "tree",
            F.floor(F.col("pos") / fanout).alias("pos"),
            F.ceil(F.col("n") / fanout).alias("n"),
            F.sha2(F.concat("before", "digest", "after"), 256).alias("digest"),
        )


def with_proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest level with the columns of ``tops`` (one row for each ``tree``) and
    ``proof``: siblings of each level up to the tree's last node, then the
    ``rest`` that ``tops`` gives."""
    carried = [c for c in tops.columns if c not in ("tree", "rest")]
    tops, above = broadcast_if_small(tops), None
    for nodes in reversed(levels):
        last = nodes.where(F.col("n") == 1).join(tops, "tree").withColumnRenamed("rest", "proof")
        if above is not None:
            parents = above.select("tree", F.col("pos").alias("parent"), "proof", *carried)
            own = F.array(F.struct("before", "after"))
            inner = (
                nodes.where(F.col("n") > 1)
                .withColumn("parent", F.floor(F.col("pos") / fanout))
                .join(parents, ["tree", "parent"])
                .withColumn("proof", F.concat(own, "proof"))
            )
            last = last.unionByName(inner.drop("parent"))
        above = last
    return above


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, at: F.sha2(F.concat(at.before, node, at.after), 256))


def proof_digests(proof: Column) -> Column:
    """All siblings of a proof as one string, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda at: F.concat(at.before, at.after)), "")


def audit_copies(docs: DataFrame, folder: str, received: str = "text", group: str = "lang", fanout: int = 8) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each text against it.

    Returns ``doc_id, leaf, subroot`` (the group's last node), ``root, proof``
    (``before`` and ``after`` siblings of each level), ``folded_root`` (what the
    copy in column ``received`` and the proof lead to) and ``verified``.

    Nulls in any column are values of their own, and null groups form a group. Rows
    with equal ids stand in order of their leaves. A group of one row is its own
    subroot. An empty table gives no rows. Other columns are ignored. Levels are
    stored under ``folder``.
    """
    spark = docs.sparkSession
    leaves = docs.select(
        F.col(group).cast("string").alias("grp"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("leaf"),
        leaf_digest(text=F.col(received)).alias("copy"),
    )
    placed = _placed(leaves, folder).select("tree", "pos", "n", F.col("leaf").alias("digest"), "doc_id", "copy")
    levels = hashed_levels(placed, f"{folder}/groups", fanout)
    ends = reduce(DataFrame.unionByName, [x.where(F.col("n") == 1).select("tree", "digest") for x in levels])
    # The groups' last nodes are the leaves of one more tree.
    one = ends.select(F.lit(None).cast("string").alias("grp"), F.col("tree").alias("doc_id"), F.col("digest").alias("leaf"))
    joined = _placed(one, f"{folder}/joined").select("tree", "pos", "n", F.col("leaf").alias("digest"), "doc_id")
    upper = hashed_levels(joined, f"{folder}/top", fanout)
    root = reduce(DataFrame.unionByName, [x.where(F.col("n") == 1).select("tree", F.col("digest").alias("root")) for x in upper])
    tops = with_proofs(upper, root.withColumn("rest", F.array().cast(PROOF_TYPE)), fanout).select(
        F.col("doc_id").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("rest")
    )
    tops.write.parquet(f"{folder}/subroots")
    found = with_proofs(levels, spark.read.parquet(f"{folder}/subroots"), fanout)
    folded = found.withColumn("folded_root", fold_proof(F.col("copy"), F.col("proof")))
    return folded.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
