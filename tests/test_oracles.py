"""Spark jobs against reference SQL run by DuckDB over the same raw tables."""

import math
from collections import Counter

import duckdb
import pytest

from itemsim.operators import activity, activity_stats
from itemsim.plans import ingest, reports

TABLES = ["store_lines", "user_reviews", "user_libraries", "review_feed", "title_requests"]

CASES = [
    (activity.REVIEW_ROWS_SQL, ingest.ingest_reviews),
    (activity.MEAN_PLAYTIME_SQL, ingest.ingest_usage),
    (activity_stats.REVIEW_STATS_SQL, reports.review_stats_by_item),
    (activity_stats.REVIEW_VOTES_SQL, reports.review_helpfulness),
    (activity_stats.OWNERS_SQL, reports.owners_per_item),
    (activity_stats.LIBRARY_ANOMALIES_SQL, reports.library_anomalies),
    (activity_stats.TOP_REVIEW_WORDS_SQL, reports.top_review_words),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _bag(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=["small", "odd"])
def duck(request, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("sql, query", CASES, ids=[q.__name__ for _, q in CASES])
def test_matches_reference_sql(spark, duck, sql, query):
    d, con = duck
    got = query(spark, d)
    cols = got.columns
    res = con.execute(sql)
    names = [x[0] for x in res.description]
    want_rows = [dict(zip(names, r)) for r in res.fetchall()]
    assert sorted(names) == sorted(cols)
    assert _bag([r.asDict() for r in got.collect()], cols) == _bag(want_rows, cols)


def test_stop_words_are_sparks_defaults(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(activity_stats.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
