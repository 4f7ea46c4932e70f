"""A five-game example worked out by hand from the feature formulas, run from
raw catalog lines to labelled recommendations. All rows are made up."""

import math

import pytest
from pyspark.sql import functions as F

from itemsim.operators import activity, catalog, features, similarity

CATALOG_LINES = [
    "{u'id': u'1', u'app_name': u'Star Miner', u'developer': u'Orbit', u'genres': [u'Action', u'Indie'], u'price': 4.99, u'tags': [u'Retro']}",
    "{'id': '2', 'app_name': 'Star Miner 2', 'developer': 'Orbit', 'genres': ['Action'], 'price': 0.0}",
    "{'id': '3', 'app_name': 'Caf\\xe9 Story', 'genres': ['Casual', None], 'price': 9.5, 'beta': True}",
    "{'id': '4', 'developer': 'Moss', 'genres': None, 'price': None}",
    "{'id': '5', 'app_name': 'Star Miner', 'developer': 'Moss', 'genres': [], 'price': 5.0,}",
    "{'app_name': 'No Id'}",
    '{"id": "6", "beta": false}',
    "{'id': '7', 'app_name':",
    "None",
]

REVIEWS = [
    ("u1", [("1", "Great space game"), ("2", "Don't miss the space mining!")]),
    ("u2", [("1", "Mining is fun 10/10"), ("3", None), ("99", "orphan")]),
    ("u3", []),
]

LIBRARIES = [
    ("a", [("1", "100"), ("2", "200")]),
    ("b", [("1", "0"), ("3", "20"), ("99", "9000")]),
    ("c", []),
]

REVIEW_SCHEMA = "user_id string, reviews array<struct<item_id:string, review:string>>"
LIBRARY_SCHEMA = (
    "user_id string, items array<struct<item_id:string, item_name:string, "
    "playtime_forever:string, playtime_2weeks:bigint>>"
)

SCORES = {
    ("1", "1"): 1.0625, ("1", "2"): 0.656372, ("1", "3"): 0.025, ("1", "4"): 0.150438,
    ("1", "5"): 0.132215, ("2", "2"): 2.0, ("2", "3"): 0.1, ("2", "4"): 0.059039,
    ("2", "5"): 0.227457, ("3", "3"): 1.01, ("3", "4"): 0.164564, ("3", "5"): 0.0,
    ("4", "4"): 1.0, ("4", "5"): 0.515725, ("5", "5"): 1.0,
}


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame(list(enumerate(CATALOG_LINES)), "line_no bigint, line string")
    reviews = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    libs = spark.createDataFrame(
        [(u, [(i, None, p, 0) for i, p in items]) for u, items in LIBRARIES], LIBRARY_SCHEMA
    )
    cat = catalog.ingest_catalog(lines)
    sides = activity.ingest_reviews(reviews), activity.ingest_usage(libs)
    prof = features.item_profiles(cat, *sides)
    fitted = features.fit_vectors_from_reviews(cat, *sides)
    prof.idf = fitted.weights.idf
    return lines, cat, prof, fitted.vectors


def test_catalog_rows(golden):
    _, cat, _, _ = golden
    rows = {r["id"]: r.asDict() for r in cat.collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5"]
    assert rows["3"]["app_name"] == "Café Story"
    assert rows["3"]["developer"] == "Unknown Studio"
    assert rows["3"]["genres"] == "Casual"
    assert rows["4"]["app_name"] == "Unknown Game"
    assert rows["4"]["genres"] == ""
    assert [rows[i]["price"] for i in "12345"] == ["4.99", "0.0", "9.5", None, "5.0"]


def test_rejects(golden):
    lines, *_ = golden
    rej = {r["line_no"]: r["reason"] for r in catalog.catalog_rejects(lines).collect()}
    assert rej == {5: "missing_id", 6: "unparsable", 7: "unparsable", 8: "not_a_record"}


def test_tokens(golden):
    _, _, prof, _ = golden
    toks = {}
    for r in features.item_tokens(prof).collect():
        toks.setdefault(r["id"], []).append((r["pos"], r["token"]))
    as_text = {k: " ".join(t if t else "∅" for _, t in sorted(v)) for k, v in toks.items()}
    assert as_text["1"] == "star miner action indie orbit great space game mining fun"
    assert as_text["2"] == "star miner ∅ action orbit dont miss space mining"
    assert as_text["3"] == "caf story casual unknown studio"
    assert as_text["4"] == "unknown game ∅ moss"
    assert as_text["5"] == "star miner ∅ moss"


def test_buckets(golden):
    _, _, prof, _ = golden
    w = {r["bucket"]: r["doc_freq"] for r in prof.idf.collect()}
    for bucket in (372, 1633, 1286, 250, 2977, 1319, 2975, 750, 1440, 1149, 530, 2071, 375):
        assert bucket in w
    assert w[372] == 3  # the empty token, in rows 2, 4 and 5
    assert w[2170] == 3  # star


def test_text_norm_and_playtime(golden):
    _, _, prof, vectors = golden
    norms = {}
    for r in features.vector_entries(vectors).collect():
        if r["slot"] < 3000:
            norms[r["id"]] = norms.get(r["id"], 0.0) + r["value"] ** 2
    assert all(abs(v - 1.0) < 1e-9 for v in norms.values())
    scaled = {r["id"]: r["scaled"] for r in features.playtime_scaling(prof).collect()}
    assert scaled == pytest.approx({"1": 0.25, "2": 1.0, "3": 0.1, "4": 0.0, "5": 0.0})


def test_score_matrix(golden):
    *_, vectors = golden
    for seed in "12345":
        got = {
            r["id"]: r["score"] for r in similarity.seed_scores(vectors, seed).collect()
        }
        for other, score in got.items():
            key = (seed, other) if (seed, other) in SCORES else (other, seed)
            assert score == pytest.approx(SCORES[key], abs=1e-6)
            assert 0.0 <= score <= 2.0 + 1e-9


def test_recommend_star_miner(golden):
    *_, vectors = golden
    rows = similarity.recommend(vectors, "Star Miner").orderBy("rank").collect()
    assert [(r["rank"], r["id"], r["match_percent"], r["match_band"], r["price_label"]) for r in rows] == [
        (2, "2", 65, "medium", "Free"),
        (3, "4", 15, "low", "N/A"),
        (5, "3", 2, "low", "$9.5"),
    ]
    assert {r["seed_id"] for r in rows} == {"1"}
    assert rows[0]["score"] == pytest.approx(0.656372, abs=1e-6)


def test_exclude_first_and_unknown(golden):
    *_, vectors = golden
    rows = similarity.recommend_exclude_first(vectors, "Star Miner", k=2).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in rows] == [(1, "2"), (2, "4")]
    assert similarity.recommend(vectors, "star miner").count() == 0


def test_batch_equals_single(golden, spark):
    *_, vectors = golden
    titles = spark.createDataFrame([("Star Miner",), ("Café Story",), ("nope",), (None,)], "title string")
    batch = similarity.recommend_many(vectors, similarity.title_seeds(vectors, titles))
    for title in ("Star Miner", "Café Story"):
        single = similarity.recommend(vectors, title)
        a = sorted((r["rank"], r["id"], round(r["score"], 9)) for r in single.collect())
        b = sorted(
            (r["rank"], r["id"], round(r["score"], 9))
            for r in batch.where(F.col("seed_title") == title).collect()
        )
        assert a == b
    assert batch.where(F.col("seed_title") == "nope").count() == 0


def test_no_side_tables_scales_to_half(golden):
    _, cat, _, _ = golden
    v = features.fit_vectors_from_reviews(cat).vectors
    entries = features.vector_entries(v).where(F.col("slot") == 3000).collect()
    assert len(entries) == 5 and all(math.isclose(r["value"], 0.5) for r in entries)
    assert v.count() == 5
