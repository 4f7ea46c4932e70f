"""Catalog, library and review reports against plain Python over whole tables
with nulls, repeated rows and repeated ids."""

import unicodedata
from collections import Counter, defaultdict
from itertools import product

import pytest

from itemsim.operators.catalog import catalog_full_parse
from itemsim.operators.catalog_stats import release_year
from itemsim.plans import common, recommend, reports

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    """Parsed catalog records with an id, in line order."""
    rows = catalog_full_parse(common.catalog_lines(spark, odd_dir)).collect()
    return sorted((r for r in rows if r["id"] is not None), key=lambda r: r["line_no"])


@pytest.fixture(scope="module")
def catalog(spark, odd_dir):
    return common.clean_catalog(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def rows_of(spark, odd_dir):
    return lambda report: Counter(map(_plain, report(spark, odd_dir).collect()))


def _plain(row):
    cells = (tuple(x) if isinstance(x, list) else x for x in row)
    return tuple(round(x, 6) if isinstance(x, float) else x for x in cells)


def _first(records):
    found = {}
    for r in records:
        found.setdefault(r["id"], r)
    return found.values()


def _by_label(records, field):
    groups = defaultdict(list)
    for r in records:
        for label in set(r[field] or []):
            groups[label].append(r)
    return groups.items()


def _is_free(price):
    try:
        return price is not None and float(price) == 0
    except ValueError:
        return False


@pytest.mark.parametrize("report, field", [(reports.genre_counts, "genres"), (reports.tag_counts, "tags")])
def test_label_counts(rows_of, records, report, field):
    want = Counter((g, len({r["id"] for r in rs}), len(rs)) for g, rs in _by_label(records, field))
    assert rows_of(report) == want


def test_release_years(rows_of, records):
    def year(text):
        parts = (text or "").split("-")
        if [len(p) for p in parts] == [4, 2, 2] and "".join(parts).isdigit():
            return int(parts[0])
        parts = (text or "").split(" ")
        return int(parts[1]) if len(parts) == 2 and parts[0] in MONTHS and parts[1].isdigit() else None

    assert rows_of(reports.release_year_counts) == Counter(
        Counter(year(r["release_date"]) for r in _first(records)).items()
    )


def test_cube_has_every_subtotal(spark, odd_dir, records):
    years = {r["release_date"]: r["year"] for r in spark.createDataFrame(
        [(d,) for d in {r["release_date"] for r in records}], "release_date string"
    ).withColumn("year", release_year("release_date")).collect()}
    games = defaultdict(set)
    for r in _first(records):
        price = r["price_value"]
        band = None if price is None else "free" if price == 0 else "under 10" if price < 10 else "10 or more"
        genres = {g for g in r["genres"] or [] if g is not None} or {None}
        for cell in product(genres, [years[r["release_date"]]], [band]):
            for flags in product([False, True], repeat=3):
                games[(*(None if f else x for x, f in zip(cell, flags)), *flags)].add(r["id"])
    found = reports.catalog_cube(spark, odd_dir).collect()
    assert {tuple(r[:6]): r.games for r in found} == {k: len(v) for k, v in games.items()}
    assert len(found) == len(games)


def test_prices_and_early_access_by_genre(rows_of, records):
    priced = [r for r in records if r["price_value"] is not None]
    want = Counter()
    for genre, rs in _by_label(_first(priced), "genres"):
        prices = [r["price_value"] for r in rs]
        want[_plain((genre, len(rs), prices.count(0), sum(prices) / len(rs), max(prices)))] += 1
    assert rows_of(reports.price_stats_by_genre) == want
    want = Counter()
    for genre, rs in _by_label(_first(records), "genres"):
        early = sum(r["early_access"] is True for r in rs)
        want[_plain((genre, len(rs), early, early / len(rs)))] += 1
    assert rows_of(reports.early_access_share) == want


def test_developers_and_free_games(rows_of, catalog):
    groups = defaultdict(list)
    for r in catalog:
        groups[r["developer"]].append(r)
    assert rows_of(reports.developer_counts) == Counter(
        (d, len({r["id"] for r in rs}), len(rs), sum(_is_free(r["price"]) for r in rs)) for d, rs in groups.items()
    )
    free = Counter((r["id"], r["app_name"], r["price"]) for r in catalog if _is_free(r["price"]))
    assert rows_of(reports.free_games) == free


def test_repeated_ids_and_titles(rows_of, catalog):
    by_id, by_title = defaultdict(list), defaultdict(set)
    for r in catalog:
        by_id[r["id"]].append(r)
        by_title[r["app_name"]].add(r["id"])
    assert rows_of(reports.duplicate_catalog_ids) == Counter(
        (i, len(rs), len(set(rs)), tuple(sorted({r["price"] for r in rs} - {None})))
        for i, rs in by_id.items()
        if len(rs) > 1
    )
    assert rows_of(reports.shared_titles) == Counter(
        (t, tuple(sorted(ids)), min(ids)) for t, ids in by_title.items() if len(ids) > 1
    )
    assert rows_of(reports.title_count) == Counter([(len(by_title), len(catalog), len(by_id))])


def test_requests_resolve_to_the_smallest_id(spark, odd_dir, rows_of, catalog):
    def normal(text):
        return " ".join(unicodedata.normalize("NFC", text or "").lower().split())

    exact, alike = defaultdict(list), defaultdict(list)
    for r in catalog:
        exact[r["app_name"]].append(r["id"])
        alike[normal(r["app_name"])].append(r["id"])
    alike.pop("", None)
    asked = common.raw(spark, odd_dir, common.TITLE_REQUESTS).collect()
    assert rows_of(recommend.resolve_requests) == Counter(
        (r["request_id"], r["title"], min(ids, default=None), bool(ids), len(ids))
        for r in asked
        for ids in [exact.get(r["title"], [])]
    )
    assert rows_of(reports.resolve_requests_normalized) == Counter(
        (r["request_id"], r["title"], min(alike.get(normal(r["title"]), []), default=None), r["title"] in exact)
        for r in asked
    )


def test_orphans_silent_games_and_top_played(spark, odd_dir, rows_of, catalog):
    ids = {r["id"] for r in catalog}
    reviews = common.clean_reviews(spark, odd_dir).collect()
    usage = common.clean_usage(spark, odd_dir).collect()
    lists = common.raw(spark, odd_dir, common.USER_LIBRARIES).select("items.item_id").collect()
    reviewed = Counter(r["item_id"] for r in reviews)
    used = Counter(i for r in lists for i in r["item_id"] or [])
    assert rows_of(reports.orphan_reviews) == Counter(
        (i, reviewed[i], used[i]) for i in {*reviewed, *used} - ids - {None}
    )
    told = {r["item_id"] for r in reviews if r["review"] is not None}
    timed = {r["item_id"] for r in usage if r["playtime_forever"] is not None}
    assert rows_of(reports.items_without_signals) == Counter((i, i in told, i in timed) for i in ids - (told & timed))
    owners = sorted(reports.owners_per_item(spark, odd_dir).collect(), key=lambda r: (-r["total_minutes"], r["item_id"]))
    titles = defaultdict(list)
    for r in catalog:
        titles[r["id"]].append(r["app_name"])
    assert rows_of(reports.top_played_games) == Counter(
        _plain((n, r["item_id"], min(titles[r["item_id"]], default=None), r["total_minutes"], r["owners"]))
        for n, r in enumerate(owners[:20], start=1)
    )
