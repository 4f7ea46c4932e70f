"""Feed jobs over several micro-batches, restarts and brute-force checks.
The small feed files written here are made up for the test."""

import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from itemsim.plans import common, feed
from itemsim.streaming import bursts
from itemsim.streaming import feed as fs
from itemsim.streaming.bursts import burst_alerts, write_burst_alerts

T0 = datetime(2024, 5, 1, 0, 0, 0)


def _event(eid, item, minutes, lag_minutes=0, user="u1", rec=True):
    posted = T0 + timedelta(minutes=minutes)
    return (eid, user, item, rec, f"text {eid}", "english", posted, posted + timedelta(minutes=lag_minutes))


_CLOCK = [1_700_000_000]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, fs.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    # The file source takes files in modification-time order; space them out.
    _CLOCK[0] += 10
    for f in Path(folder, name).glob("*.parquet"):
        os.utime(f, (_CLOCK[0], _CLOCK[0]))


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def _files(spark, landing, batches):
    # One sub-folder per delivery; the source reads them as separate files.
    for i, rows in enumerate(batches):
        _write(spark, landing, f"part{i}", rows)
    return f"{landing}/*"


def test_dedup_across_batches_and_restart(spark, landing, tmp_path):
    b0 = [_event(1, "a", 0), _event(2, "b", 5)]
    b1 = [_event(1, "a", 0), _event(3, "a", 10, lag_minutes=120)]
    src = _files(spark, landing, [b0, b1])
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    fs.run_until_caught_up(fs.land_events(fs.read_feed(spark, src, 1), store, ckpt))
    assert sorted(r["event_id"] for r in spark.read.parquet(store).collect()) == [1, 2, 3]
    # A restart picks up only the new delivery; the old ids stay de-duplicated.
    _write(spark, landing, "part2", [_event(2, "b", 5), _event(4, "c", 20)])
    fs.run_until_caught_up(fs.land_events(fs.read_feed(spark, src, 1), store, ckpt))
    assert sorted(r["event_id"] for r in spark.read.parquet(store).collect()) == [1, 2, 3, 4]


def test_changelog_totals_resume(spark, landing, tmp_path):
    src = _files(spark, landing, [[_event(1, "a", 0), _event(2, "a", 1, rec=False)], [_event(2, "a", 1, rec=False)]])
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ck")
    fs.run_until_caught_up(fs.write_changelog(fs.item_totals(fs.read_feed(spark, src, 1)), out, ckpt))
    _write(spark, landing, "part9", [_event(3, "a", 2), _event(4, "b", 3)])
    fs.run_until_caught_up(fs.write_changelog(fs.item_totals(fs.read_feed(spark, src, 1)), out, ckpt))
    got = {r["item_id"]: r for r in fs.item_totals_view(fs.latest(spark.read.parquet(out), ["item_id"])).collect()}
    assert got["a"]["events"] == 3 and got["a"]["recommended"] == 2
    assert got["a"]["recommend_share"] == pytest.approx(2 / 3)
    assert got["b"]["events"] == 1


def test_watermark_drops_events_after_window_closed(spark, landing, tmp_path):
    b0 = [_event(1, "a", 0)]
    b1 = [_event(2, "a", 300)]  # moves the watermark to 04:00
    b2 = [_event(3, "b", 301)]  # the next batch closes the 00:00 window
    b3 = [_event(4, "a", 10)]  # posted 00:10, after its window closed: dropped
    src = _files(spark, landing, [b0, b1, b2, b3])
    out = str(tmp_path / "wm")
    q = fs.write_append(fs.watermarked_counts(fs.read_feed(spark, src, 1)), out, out + "_ck")
    fs.run_until_caught_up(q)
    rows = {r["window_start"]: r["events"] for r in spark.read.parquet(out).collect()}
    assert rows.get(T0) == 1


def test_late_events(spark, landing, tmp_path):
    src = _files(spark, landing, [[_event(1, "a", 0, 61), _event(2, "a", 0, 60)], [_event(1, "a", 0, 61)]])
    out = str(tmp_path / "late")
    fs.run_until_caught_up(fs.write_append(fs.late_events(fs.read_feed(spark, src, 1)), out, out + "_ck"))
    rows = spark.read.parquet(out).collect()
    assert [(r["event_id"], r["lag_seconds"]) for r in rows] == [(1, 3660)]


def _distinct_feed(spark, d):
    return common.raw(spark, d, common.REVIEW_FEED).dropDuplicates(["event_id"]).toPandas()


def test_sessions_match_brute_force(spark, tiny_dir):
    got = feed.feed_user_sessions(spark, tiny_dir).toPandas()
    ev = _distinct_feed(spark, tiny_dir).sort_values(["user_id", "posted_at"])
    want = []
    for user, g in ev.groupby("user_id"):
        start = prev = None
        items, n = set(), 0
        for _, r in g.iterrows():
            t = r["posted_at"]
            if prev is not None and t - prev >= pd.Timedelta(minutes=30):
                want.append((user, start, prev + pd.Timedelta(minutes=30), n, len(items)))
                start, items, n = None, set(), 0
            if start is None:
                start = t
            n += 1
            if r["item_id"] is not None:
                items.add(r["item_id"])
            prev = t
        want.append((user, start, prev + pd.Timedelta(minutes=30), n, len(items)))

    def norm(ts):
        return pd.Timestamp(ts).tz_localize(None) if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts)

    got_set = {(r.user_id, norm(r.session_start), norm(r.session_end), r.events, r.items) for r in got.itertuples()}
    want_set = {(u, norm(s), norm(e), n, i) for u, s, e, n, i in want}
    assert got_set == want_set


def test_daily_trending_matches_pandas(spark, tiny_dir):
    got = feed.feed_daily_trending(spark, tiny_dir).toPandas()
    ev = _distinct_feed(spark, tiny_dir)
    ev["day"] = pd.to_datetime(ev["posted_at"]).dt.tz_convert("UTC").dt.date if pd.to_datetime(ev["posted_at"]).dt.tz is not None else pd.to_datetime(ev["posted_at"]).dt.date
    totals = ev.groupby("day").size()
    counts = ev[ev.item_id.notna()].groupby(["day", "item_id"]).size().reset_index(name="events")
    counts = counts.sort_values(["day", "events", "item_id"], ascending=[True, False, True])
    want = set()
    for day, g in counts.groupby("day"):
        for rank, r in enumerate(g.head(10).itertuples(), start=1):
            want.add((day, rank, r.item_id, r.events, round(r.events / totals[day], 9)))
    got_set = {(r.day, r.rank, r.item_id, r.events, round(r.share, 9)) for r in got.itertuples()}
    assert got_set == want


def test_merge_reviews_matches_batch(spark, tiny_dir):
    got = {r["item_id"]: (r["merged_reviews"], r["review_count"]) for r in feed.feed_merge_reviews(spark, tiny_dir).collect()}
    dump = common.clean_reviews(spark, tiny_dir).select("item_id", "review")
    live = common.raw(spark, tiny_dir, common.REVIEW_FEED).dropDuplicates(["event_id"]).select("item_id", "review")
    want = {
        r["item_id"]: (r["merged_reviews"], r["review_count"])
        for r in fs.merged_reviews_table(dump.unionByName(live)).collect()
    }
    assert got == want


def test_feed_counts_exact(spark, tiny_dir):
    ev = _distinct_feed(spark, tiny_dir)
    hourly = feed.feed_hourly_item_counts(spark, tiny_dir)
    assert hourly.agg(F.sum("events")).first()[0] == len(ev)
    totals = feed.feed_item_totals(spark, tiny_dir)
    assert totals.agg(F.sum("events")).first()[0] == int(ev.item_id.notna().sum())
    landed = feed.feed_ingest_stream(spark, tiny_dir)
    assert landed.count() == len(ev) == landed.select("event_id").distinct().count()


def test_language_mix_matches_pandas(spark, tiny_dir):
    got = {(r.item_id, r.language): (r.events, round(r.share, 9)) for r in feed.review_language_mix(spark, tiny_dir).collect()}
    ev = _distinct_feed(spark, tiny_dir)
    ev = ev[ev.item_id.notna()]
    counts = ev.groupby(["item_id", "language"], dropna=False).size()
    totals = ev.groupby("item_id").size()
    want = {
        (i, None if pd.isna(lang) else lang): (int(n), round(n / totals[i], 9))
        for (i, lang), n in counts.items()
    }
    assert got == want


def test_merge_upserts_touch_only_changed_games(spark, landing, tmp_path):
    dump = spark.createDataFrame([("a", "old a"), ("b", "old b"), ("c", None)], "item_id string, review string")
    src = _files(spark, landing, [[_event(1, "a", 0), _event(2, "b", 1)], [_event(3, "a", 2), _event(1, "a", 0)]])
    store, changelog = str(tmp_path / "store"), str(tmp_path / "merged")
    fs.merged_reviews_table(dump).withColumn("batch_id", F.lit(-1).cast("bigint")).write.parquet(changelog)
    upsert = fs.merged_review_upserts(dump, store)
    q = (
        fs.distinct_events(fs.read_feed(spark, src, 1))
        .writeStream.foreachBatch(lambda b, i: upsert(b, i, changelog))
        .option("checkpointLocation", changelog + "_ck")
        .trigger(availableNow=True)
        .start()
    )
    fs.run_until_caught_up(q)
    log = spark.read.parquet(changelog)
    touched = {(r["item_id"], r["batch_id"]) for r in log.collect()}
    assert ("b", 1) not in touched and ("a", 1) in touched
    got = {r["item_id"]: (r["merged_reviews"], r["review_count"]) for r in fs.latest(log, ["item_id"]).collect()}
    assert got == {
        "a": ("old a text 1 text 3", 3),
        "b": ("old b text 2", 2),
        "c": ("", 0),
    }


def test_merge_reads_only_earlier_batches_from_the_store(spark, tmp_path, monkeypatch):
    """The first batch merges without reading the store; a repeated one counts once."""
    store, changelog = str(tmp_path / "store"), str(tmp_path / "merged")
    dump = spark.createDataFrame([("a", "old a"), (None, "no game")], "item_id string, review string")
    events = [_event(i, item, i) for i, item in enumerate(["a", "a", None, "b", "a", "b"])]
    events[1] = (*events[1][:4], None, *events[1][5:])  # a review without text
    merged, real = [], fs.merged_reviews_table
    monkeypatch.setattr(fs, "merged_reviews_table", lambda corpus: merged.append(corpus.inputFiles()) or real(corpus))
    upsert = fs.merged_review_upserts(dump, store)
    batch = lambda rows: spark.createDataFrame(rows, fs.FEED_SCHEMA)
    upsert(batch(events[:4]), 0, changelog)
    assert merged == [[]]
    upsert(batch(events[:4]), 0, changelog)  # as after a crash before the commit
    landed = set(spark.read.parquet(store).inputFiles())
    upsert(batch(events[4:5]), 1, changelog)
    upsert(batch(events[2:3]), 2, changelog)  # no game at all
    assert merged[2] and set(merged[2]) <= landed and len(merged) == 3
    got = {r["item_id"]: (r["merged_reviews"], r["review_count"]) for r in fs.latest(spark.read.parquet(changelog), ["item_id"]).collect()}
    assert got == {"a": ("old a text 0 text 4", 3), "b": ("text 3", 1)}


def test_trend_counts_days_without_reviews(spark, odd_dir):
    events = {e.event_id: e for e in common.raw(spark, odd_dir, common.REVIEW_FEED).withColumn("day", fs.utc_day("posted_at")).collect()}
    by_day = {}
    for e in events.values():
        if e.item_id is not None:
            by_day.setdefault(e.item_id, {}).setdefault(e.day, []).append(e.recommend)
    last = max(max(days) for days in by_day.values())
    want = {}
    for item, days in by_day.items():
        day = min(days)
        while day <= last:
            recent = [x for back in range(7) for x in days.get(day - timedelta(days=back), [])]
            rated = [x for x in recent if x is not None]
            share = sum(rated) / len(rated) if rated else None
            want[item, day] = (len(days.get(day, [])), pytest.approx(len(recent) / 7), share and pytest.approx(share))
            day += timedelta(days=1)
    found = feed.review_trend(spark, odd_dir).collect()
    assert len(found) == len(want) and {(r.item_id, r.day): tuple(r[2:]) for r in found} == want


def test_a_landing_folder_without_files_gives_no_rows(spark, tmp_path):
    (tmp_path / "review_feed.parquet").mkdir()
    for job in (
        feed.feed_ingest_stream, feed.feed_late_events, feed.feed_hourly_item_counts, feed.feed_watermarked_counts,
        feed.feed_item_totals, feed.feed_daily_trending, feed.feed_user_sessions, feed.review_language_mix, feed.review_trend,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def _bursts(events):
    """Alerts by plain counting: item and hour -> events, events of the 24 hours before."""
    hours = Counter()
    for item, posted in {e[0]: (e[2], e[6]) for e in events}.values():
        if item is not None:
            hours[item, posted.replace(minute=0, second=0, microsecond=0)] += 1
    earlier = lambda item, h: sum(hours.get((item, h - timedelta(hours=i)), 0) for i in range(1, 25))
    found = {key: (n, earlier(*key)) for key, n in hours.items()}
    return {key: v for key, v in found.items() if v[0] >= 3 and 8 * v[0] > v[1]}


def test_late_reviews_raise_and_withdraw_burst_alerts(spark, landing, tmp_path):
    folder = str(tmp_path / "bursts")
    steady = [_event(i, "a", 60 * i) for i in range(20)]
    burst = [_event(100 + i, "a", 60 * 21 + i) for i in range(4)]
    late = [_event(200 + i, "a", 60 * (i % 20), lag_minutes=3000) for i in range(30)]  # withdraws the alert
    next_day = [*burst, *[_event(300 + i, "b", 60 * 30 + i) for i in range(3)], _event(400, None, 5)]
    src = _files(spark, landing, [steady, burst])
    alerts = lambda: {(r.item_id, r.window_start): (r.events, r.earlier_events) for r in burst_alerts(spark, folder).collect()}
    seen = [*steady, *burst]
    fs.run_until_caught_up(write_burst_alerts(fs.read_feed(spark, src, 1), folder))
    assert alerts() == _bursts(seen) and len(alerts()) == 1
    for i, more in enumerate((late, next_day)):  # each run resumes the one before
        _write(spark, landing, f"part{7 + i}", more)
        seen += more
        fs.run_until_caught_up(write_burst_alerts(fs.read_feed(spark, src, 1), folder))
        assert alerts() == _bursts(seen)
    assert ("a", burst[0][6].replace(minute=0)) not in alerts()


def test_bursts_are_judged_without_reading_back_the_same_batch(spark, landing, tmp_path, monkeypatch):
    folder, read, real = str(tmp_path / "bursts"), [], bursts.judged_hours
    monkeypatch.setattr(bursts, "judged_hours", lambda counts: read.append(set(counts.inputFiles())) or real(counts))
    first = [_event(i, "a", i) for i in range(4)]
    second = [first[0], *[_event(10 + i, "a", 60 + i) for i in range(3)], _event(20, None, 1)]
    src = _files(spark, landing, [first])
    run = lambda: fs.run_until_caught_up(write_burst_alerts(fs.read_feed(spark, src, 1), folder))
    alerts = lambda: {(r.item_id, r.window_start): (r.events, r.earlier_events) for r in burst_alerts(spark, folder).collect()}
    run()
    stored = set(spark.read.parquet(f"{folder}/counts").inputFiles())
    _write(spark, landing, "part7", second)
    run()
    assert read == [set(), stored]
    assert alerts() == _bursts([*first, *second])
    # As after a crash before the second batch was committed: it is judged again.
    for name in ("1", ".1.crc"):
        Path(folder, "checkpoint", "commits", name).unlink()
    run()
    assert len(read) == 3 and alerts() == _bursts([*first, *second])


def test_burst_alerts_of_a_feed(spark, odd_dir):
    events = [tuple(r) for r in common.raw(spark, odd_dir, common.REVIEW_FEED).collect()]
    rows = feed.review_burst_alerts(spark, odd_dir).collect()
    assert {(r.item_id, r.window_start): (r.events, r.earlier_events) for r in rows} == _bursts(events) and rows
