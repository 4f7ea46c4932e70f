"""Per-review term counting gives the vectors that plain Python derives from each row's merged text."""

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from itemsim.functions import vectors as vec

from itemsim.operators import activity, catalog, features
from itemsim.plans import common


def _arrays(vectors):
    rows = vectors.select("row_ref", vec.to_array(F.col("features")).alias("f")).collect()
    return {r["row_ref"]: np.array(r["f"]) for r in rows}


def _expected(profiles):
    """TF-IDF vectors and scaled playtime of the merged profiles, in numpy."""
    words = {}
    for r in features.item_tokens(profiles).collect():
        words.setdefault(r["row_ref"], []).append(r["token"])
    hashing = HashingTF(numFeatures=3000)
    rows = {r["row_ref"]: r["avg_playtime"] for r in features.with_row_ref(profiles).collect()}
    counts = {ref: np.zeros(3000) for ref in rows}
    bucket = {t: hashing.indexOf(t) for t in set().union(*words.values())}
    for ref, tokens in words.items():
        np.add.at(counts[ref], [bucket[t] for t in tokens], 1)
    df = sum((c > 0).astype(int) for c in counts.values())
    low, high = min(rows.values()), max(rows.values())
    out = {}
    for ref, c in counts.items():
        v = c * np.log((len(rows) + 1) / (df + 1))
        norm = np.linalg.norm(v)
        scaled = 0.5 if high == low else (rows[ref] - low) / (high - low)
        out[ref] = np.append(v / norm if norm else v, scaled)
    return out


def _both(cat, reviews, usage):
    split = features.fit_vectors_from_reviews(cat, reviews, usage).vectors
    return _expected(features.item_profiles(cat, reviews, usage)), _arrays(split)


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_same_vectors_on_tables(spark, tiny_dir, odd_dir, small_dir, which):
    d = {"tiny": tiny_dir, "odd": odd_dir, "small": small_dir}[which]
    a, b = _both(common.clean_catalog(spark, d), common.clean_reviews(spark, d), common.clean_usage(spark, d))
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k], atol=1e-12), k


def test_same_vectors_on_white_space_edges(spark):
    # Made-up rows whose texts end in white space, are blank after cleaning,
    # or are missing, so the empty tokens at the end of the text matter.
    lines = spark.createDataFrame(
        [
            (0, "{'id': '1', 'app_name': 'A b ', 'developer': '', 'genres': []}"),
            (1, "{'id': '2', 'app_name': '123', 'developer': '!!', 'genres': ['  ']}"),
            (2, "{'id': '3', 'app_name': 'Solo', 'developer': 'Dev'}"),
            (3, "{'id': '4', 'app_name': 'Four', 'developer': 'D', 'genres': ['X']}"),
            (4, "{'id': '2', 'app_name': 'Two', 'developer': 'E'}"),
        ],
        "line_no bigint, line string",
    )
    cat = catalog.ingest_catalog(lines)
    reviews = spark.createDataFrame(
        [
            ("1", "great game  "), ("1", "10/10"), ("1", "zzz \t"), ("1", "~~~"),
            ("2", "?!"), ("2", " "), ("2", None),
            ("4", "fun"), ("4", "fun"), ("4", "  ...  "),
            (None, "orphan text"),
        ],
        "item_id string, review string",
    )
    usage = spark.createDataFrame([("1", 5.0), ("3", 1.0)], "item_id string, playtime_forever double")
    a, b = _both(cat, reviews, usage)
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k], atol=1e-12), k
    a2, b2 = _both(cat, None, None)
    for k in a2:
        assert np.allclose(a2[k], b2[k], atol=1e-12), k
