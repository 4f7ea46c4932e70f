"""Connected components of an edge table, in Spark.

Labels start as the node names; every round each node takes the smallest
label among itself and its neighbours, then jumps to its label's label, which
halves path lengths. Each round's labels are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor only repeats
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.session import ensure_checkpoint_dir

MAX_ROUNDS = 64


def _saved(df: DataFrame) -> DataFrame:
    """Checkpoint reliably; persisting first keeps the checkpoint from
    recomputing the plan it writes."""
    kept = df.persist()
    saved = kept.checkpoint()
    kept.unpersist()
    return saved


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, label`` for every node of ``edges`` (``src, dst``); the label is
    the smallest node name of its component."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Both directions in one pass: a union would compute the edges twice.
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    sym = _saved(edges.select(F.inline(F.array(F.struct("src", "dst"), back))).distinct())
    labels = _saved(
        sym.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("nbr")).select(
            "node", F.least("node", "nbr").alias("label")
        )
    )
    for _ in range(max_rounds):
        spread = sym.join(labels, sym["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label"
        )
        merged = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        jumped = _saved(
            merged.join(parent, merged["label"] == parent["p_node"], "left").select(
                "node", F.least("label", F.coalesce("p_label", "label")).alias("label")
            )
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
