"""Learned and approximate queries against exact answers and held-out data."""

import math
from collections import defaultdict

from itemsim.operators import catalog_stats as cs
from itemsim.operators.activity import library_elements, review_elements
from itemsim.plans import common, reports


def test_quantiles_within_rank_bounds(spark, small_dir):
    got = {r["item_id"]: r for r in reports.approx_playtime_quantiles(spark, small_dir).collect()}
    values = defaultdict(list)
    for e in library_elements(common.raw(spark, small_dir, common.USER_LIBRARIES)).collect():
        if e["item_id"] is not None and e["playtime"] is not None:
            values[e["item_id"]].append(e["playtime"])
    assert set(got) == set(values)
    for item, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[item]["entries"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "median"), (0.9, "p90")):
            v = got[item][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_reviewer_estimates_within_bounds(spark, small_dir):
    got = {r["item_id"]: r["estimate"] for r in reports.approx_reviewers_per_item(spark, small_dir).collect()}
    exact = defaultdict(set)
    for r in review_elements(common.raw(spark, small_dir, common.USER_REVIEWS)).collect():
        if r["item_id"] is not None:
            exact[r["item_id"]].add(r["user_id"])
    for r in common.raw(spark, small_dir, common.REVIEW_FEED).select("item_id", "user_id").collect():
        if r["item_id"] is not None:
            exact[r["item_id"]].add(r["user_id"])
    assert set(got) == set(exact)
    for item, users in exact.items():
        n = len(users)
        assert abs(got[item] - n) <= max(0.05 * n, 2 if n < 1000 else 0)


def test_title_estimates(spark, small_dir):
    catalog = common.clean_catalog(spark, small_dir)
    exact = cs.title_count(catalog).first()
    est = cs.approx_title_count(catalog).first()
    assert abs(est["titles_estimate"] - exact["titles"]) <= 0.02 * exact["titles"]
    assert abs(est["ids_estimate"] - exact["distinct_ids"]) <= 0.02 * exact["distinct_ids"]


def test_title_list_positions(spark, small_dir):
    rows = reports.title_list(spark, small_dir).orderBy("position").collect()
    titles = sorted({r["app_name"] for r in common.clean_catalog(spark, small_dir).collect()},
                    key=lambda t: t.encode("utf-8"))
    assert [r["app_name"] for r in rows] == titles
    assert [r["position"] for r in rows] == list(range(1, len(titles) + 1))
