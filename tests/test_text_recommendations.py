"""Titles that name no game, placed in the catalog's feature space, against plain Python."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover

from itemsim.operators import features
from itemsim.operators.catalog_stats import resolve_requests_normalized
from itemsim.plans import common, recommend


def _tokens(text, stop):
    words = re.split(r"\s", re.sub(r"[^a-zA-Z\s]", "", text).lower())
    while words and not words[-1]:
        words.pop()
    return [w for w in words if w not in stop]


def test_unmatched_titles_equal_brute_force(spark, odd_dir):
    catalog, reviews = common.clean_catalog(spark, odd_dir), common.clean_reviews(spark, odd_dir)
    texts = defaultdict(list)
    for r in features.item_tokens(features.item_profiles(catalog, reviews)).collect():
        texts[r.row_ref].append(r.token)
    rows = {r.row_ref: r for r in features.with_row_ref(catalog).collect()}
    refs, hashing, stop = sorted(rows), HashingTF(numFeatures=3000), set(StopWordsRemover.loadDefaultStopWords("english"))
    bucket = {w: hashing.indexOf(w) for w in set().union(*texts.values())}
    counts = np.zeros((len(refs), 3000))
    for i, ref in enumerate(refs):
        np.add.at(counts[i], [bucket[w] for w in texts[ref]], 1)
    idf = np.log((len(refs) + 1) / ((counts > 0).sum(axis=0) + 1))

    def unit(v):
        norm = np.linalg.norm(v)
        return v / norm if norm else v

    matrix = np.array([unit(c * idf) for c in counts])
    requests = common.raw(spark, odd_dir, common.TITLE_REQUESTS).select("request_id", "title")
    want = {}
    for r in resolve_requests_normalized(catalog, requests).collect():
        if r.seed_id is None and re.search("[A-Za-z]", r.title or ""):
            asked = np.zeros(3000)
            np.add.at(asked, [hashing.indexOf(w) for w in _tokens(r.title, stop)], 1)
            scores = matrix @ unit(asked * idf)
            best = sorted((-round(s, 9), ref, s) for ref, s in zip(refs, scores) if round(s, 9) > 0)[:10]
            for rank, (_, ref, score) in enumerate(best, 1):
                want[r.request_id, rank] = (r.title, ref, rows[ref].id, rows[ref].app_name, pytest.approx(score))
    got = recommend.unmatched_request_recommendations(spark, odd_dir).collect()
    assert {(r.request_id, r.rank): (r.title, r.row_ref, r.id, r.app_name, r.score) for r in got} == want
    assert want and len(got) == len(want)
