"""Joins along time against plain Python."""

from datetime import datetime, timedelta, timezone

import numpy as np

from itemsim.operators.time_joins import daily_peaks, with_latest_before
from itemsim.plans import common, feed

START = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _utc(moment):
    return moment.astimezone(timezone.utc)


def test_latest_review_before_each_request(spark, odd_dir):
    events = common.raw(spark, odd_dir, common.REVIEW_FEED).collect()
    want = []
    for r in common.raw(spark, odd_dir, common.TITLE_REQUESTS).collect():
        mine = [e for e in events if e.user_id == r.user_id and e.posted_at < r.requested_at]
        e = max(mine, key=lambda e: (e.posted_at, e.event_id), default=None)
        since = (r.requested_at - e.posted_at) // timedelta(seconds=1) if e else None
        want.append((r.request_id, r.title, *((e.event_id, e.item_id, e.recommend, e.posted_at) if e else [None] * 4), since))
    got = feed.request_last_review(spark, odd_dir).collect()
    assert sorted((r.request_id, r.title, *r[4:]) for r in got) == sorted(want)
    assert any(w[2] for w in want)


def test_latest_event_crosses_days_and_never_counts_its_own_moment(spark):
    at = lambda h: START + timedelta(hours=h)
    events = [("a", 1, at(1)), ("a", 2, at(1)), ("a", 3, at(50)), (None, 4, at(0)), ("b", 5, at(9))]
    rows = [("a", at(1)), ("a", at(2)), ("a", at(49)), ("a", at(50)), ("a", at(51)), (None, at(60)), ("b", at(8)), ("c", at(8))]
    found = with_latest_before(
        spark.createDataFrame(rows, "user string, at timestamp"), spark.createDataFrame(events, "user string, event int, posted timestamp"),
        "user", "at", "posted", "event",
    ).collect()
    got = {(r.user, _utc(r["at"])): r.latest and r.latest.event for r in found}
    assert got == dict(zip(rows, [None, 2, 2, 2, 3, None, None, None]))


def test_daily_peaks_equal_brute_force(spark):
    rng = np.random.RandomState(8)
    spans = []
    for _ in range(300):
        a = START + timedelta(minutes=int(rng.randint(0, 4 * 24 * 6)) * 10)
        spans.append((a, a + timedelta(minutes=int(rng.choice([10, 30, 200])))))
    spans += [(START + timedelta(days=6), START + timedelta(days=9)), (START, START), (None, START)]
    real = [s for s in spans if s[0] and s[0] < s[1]]
    want = {}
    for n in range(12):
        day, after = START + timedelta(days=n), START + timedelta(days=n + 1)
        here = [s for s in real if s[0] < after and s[1] > day]
        moments = [day, *(a for a, _ in here if a >= day)]
        if here:
            peak, first = min((-sum(a <= m < b for a, b in here), m) for m in moments)
            want[day.date()] = (len(here), -peak, first)
    got = daily_peaks(spark.createDataFrame(spans, "a timestamp, b timestamp"), "a", "b").collect()
    assert {r.day: (r.sessions, r.peak, _utc(r.peak_start)) for r in got} == want and len(got) == len(want)


def test_peaks_of_the_feed_count_its_sessions(spark, tiny_dir):
    days = feed.peak_concurrent_reviewers(spark, tiny_dir).collect()
    sessions = [s for s in feed.feed_user_sessions(spark, tiny_dir).collect() if s.user_id is not None]
    for d in days:
        assert d.peak == sum(s.session_start <= d.peak_start < s.session_end for s in sessions) <= d.sessions
