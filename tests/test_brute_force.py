"""Distributed neighbour queries against plain in-memory brute force on the
small tables (whole tables, every row)."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsim.functions import vectors as vec
from itemsim.operators import similarity as sim
from itemsim.plans import common


@pytest.fixture(scope="module", params=["tiny", "odd"])
def dataset(request, spark, tiny_dir, odd_dir):
    d = tiny_dir if request.param == "tiny" else odd_dir
    vectors = common.vectors(spark, d, persist=True)
    rows = vectors.select(
        "row_ref", "id", "app_name", "genres", "price", vec.to_array(F.col("features")).alias("f")
    ).collect()
    mat = np.array([r["f"] for r in rows])
    return d, vectors, rows, mat


def _key(score, *rest):
    return (-round(score, 9), *[(x is not None, x or "") for x in rest])


def test_recommend_batch_matches_brute_force(spark, dataset):
    d, vectors, rows, mat = dataset
    requests = common.raw(spark, d, common.TITLE_REQUESTS)
    titles = {r["title"] for r in requests.collect() if r["title"] is not None}
    got = defaultdict(list)
    for r in sim.recommend_many(vectors, sim.title_seeds(vectors, requests)).collect():
        got[r["seed_title"]].append((r["rank"], r["id"], round(r["score"], 9)))
    want = {}
    for t in titles:
        seeds = sorted((r["id"], r["row_ref"], i) for i, r in enumerate(rows) if r["app_name"] == t)
        if not seeds:
            continue
        s = mat @ mat[seeds[0][2]]
        order = sorted(
            range(len(rows)),
            key=lambda i: _key(s[i], rows[i]["id"], rows[i]["app_name"], rows[i]["genres"], rows[i]["price"]),
        )[:11]
        want[t] = sorted(
            (rank, rows[i]["id"], round(s[i], 9))
            for rank, i in enumerate(order, start=1)
            if rows[i]["app_name"] != t
        )
    assert {t: sorted(v) for t, v in got.items()} == {t: v for t, v in want.items() if v}


def test_scores_by_title_name_their_seed(dataset):
    _, vectors, rows, mat = dataset
    for title in ("Skyforge Arena", "Unknown Game"):
        seeds = sorted((r["id"], r["row_ref"], i) for i, r in enumerate(rows) if r["app_name"] == title)
        got = {r["row_ref"]: r for r in sim.seed_scores_by_title(vectors, title).collect()}
        assert len(got) == (len(rows) if seeds else 0)
        for r, score, text in zip(rows, *(m @ m[seeds[0][2]] for m in (mat, mat[:, :3000])) if seeds else ([], [])):
            g = got[r["row_ref"]]
            assert g["score"] == pytest.approx(score) and g["text_score"] == pytest.approx(text)
            assert (g["seed_id"], g["seed_ref"], g["titles_sharing"]) == (*seeds[0][:2], len(seeds))
    assert sim.seed_scores_by_title(vectors, "no such game").isEmpty()


def test_titles_that_differ_by_typing_share_a_seed(spark, dataset):
    _, vectors, rows, _ = dataset
    titles = spark.createDataFrame([("  SKYFORGE   arena ",), ("Skyforge Arena",), ("",), (None,)], "title string")
    (seed,) = sim.normal_title_seeds(vectors, titles).collect()
    alike = [r for r in rows if " ".join(r["app_name"].lower().split()) == "skyforge arena"]
    first = min(alike, key=lambda r: (r["id"], r["row_ref"]))
    assert (seed["norm"], seed["seed_ref"], seed["seed_title"]) == ("skyforge arena", first["row_ref"], first["app_name"])


def test_all_items_top_k_matches_brute_force(dataset):
    _, vectors, rows, mat = dataset
    s = mat @ mat.T
    want = {}
    for a in range(len(rows)):
        others = sorted(
            (i for i in range(len(rows)) if i != a), key=lambda i: _key(s[a, i], rows[i]["row_ref"])
        )[:10]
        want[rows[a]["row_ref"]] = [rows[i]["row_ref"] for i in others]
    got = defaultdict(list)
    for r in sim.all_items_top_k(vectors, items_per_tile=64, seeds_per_tile=50).collect():
        got[r["seed_ref"]].append((r["rank"], r["row_ref"]))
    assert {k: [x for _, x in sorted(v)] for k, v in got.items()} == want


def test_similar_groups_match_union_find(dataset):
    _, vectors, rows, mat = dataset
    text = mat[:, :3000]
    s = text @ text.T
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(len(rows)):
            if a != b and s[a, b] >= 0.9:
                parent[find(a)] = find(b)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[find(i)].append(rows[i]["row_ref"])
    want = {ref: (min(g), len(g)) for g in groups.values() for ref in g}
    got = {
        r["row_ref"]: (r["group_ref"], r["group_size"])
        for r in sim.similar_item_groups(vectors, items_per_tile=64, seeds_per_tile=50).collect()
    }
    assert got == want
