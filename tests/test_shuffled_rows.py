"""Neighbour searches move a row a few times at most, however many tiles or groups there are."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsim.functions import vectors as vec
from itemsim.operators import similarity as sim
from itemsim.operators.activity import library_elements
from itemsim.operators.tiles import threshold_links, top_depth
from itemsim.plans import common

ROWS = 96


def shuffled_rows(df) -> int:
    """Rows that the exchanges of a collected frame wrote."""

    def count(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return count(plan.executedPlan())
        if name.endswith("QueryStage"):
            return count(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        below = plan.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(count(below.apply(i)) for i in range(below.size()))

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def points(spark):
    """Random vectors, made up for these tests, some with negative parts."""
    values = np.random.default_rng(3).normal(size=(ROWS, 6)).round(2)
    rows = [(f"r{i:03}", str(i), v.tolist()) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "row_ref string, id string, f array<double>")
    return values, frame.select("row_ref", "id", vec.dense(F.col("f")).alias("features")).localCheckpoint()


def test_scoring_many_tiles_does_not_copy_the_items(points):
    values, frame = points
    seeds = frame.select(F.col("row_ref").alias("seed_key"), "features", F.lit(3).alias("depth"))
    top = top_depth(frame, seeds, dim=6, item_cols=["id"], order_cols=["row_ref"], items_per_tile=8, seeds_per_tile=4)
    scores = values @ values.T
    found = {(r["seed_key"], r["id"]) for r in top.collect()}
    assert found == {(f"r{i:03}", str(j)) for i in range(ROWS) for j in np.argsort(-scores[i], kind="stable")[:3]}
    # Seeds travel to their parts of the tiles, and their best items to the ranking.
    assert shuffled_rows(top) <= 20 * ROWS


def test_links_of_many_tiles_join_the_same_rows(points):
    values, frame = points
    links = threshold_links(frame, 6, 6.0, items_per_tile=8, seeds_per_tile=5)
    assert shuffled_rows(links) == 0

    def groups(edges) -> set:
        label = list(range(ROWS))
        for a, b in edges:
            label = [label[b] if x == label[a] else x for x in label]
        return {frozenset(i for i in range(ROWS) if label[i] == x) for x in label}

    assert groups((int(r.src[1:]), int(r.dst[1:])) for r in links.collect()) == groups(zip(*np.nonzero(values @ values.T >= 6)))


def test_users_who_own_the_nearest_games_get_a_longer_list(spark, tiny_dir):
    vectors, catalog = common.vectors(spark, tiny_dir), common.clean_catalog(spark, tiny_dir)
    elements = library_elements(common.raw(spark, tiny_dir, common.USER_LIBRARIES))
    columns = ("user_id", "seed_id", "rank", "id", "app_name", F.round("score", 9))
    found = (sim.user_recommendations(vectors, catalog, elements, spare=n).select(*columns) for n in (1000, 0))
    long, short = (frame.collect() for frame in found)
    assert len(long) > 0 and sorted(long) == sorted(short)
