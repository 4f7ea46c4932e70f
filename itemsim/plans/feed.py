"""Query functions for the live review feed. Each runs its streaming job until
the feed folder is caught up (``availableNow``), with its checkpoint and
output in a run-scoped folder under the shared work folder, and returns the
job's final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemsim.operators.time_joins import daily_peaks, with_latest_before
from itemsim.plans import common
from itemsim.session import scratch_path
from itemsim.sources.tables import table_path
from itemsim.streaming import feed as fs
from itemsim.streaming.bursts import burst_alerts, write_burst_alerts


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.read_feed(spark, table_path(data_dir, common.REVIEW_FEED))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_path(spark, "feed_reviews")
    fs.run_until_caught_up(fs.land_events(_feed(spark, data_dir), store, store + "_checkpoint"))
    return fs.read_output(spark, store, StructType.fromDDL(fs.FEED_SCHEMA))


def _changelog(spark: SparkSession, stream: DataFrame, name: str, keys: list[str]) -> DataFrame:
    out = scratch_path(spark, name)
    fs.run_until_caught_up(fs.write_changelog(stream, out, out + "_checkpoint"))
    return fs.latest(fs.read_output(spark, out, fs.changelog_schema(stream)), keys)


def _appended(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    fs.run_until_caught_up(fs.write_append(stream, out, out + "_checkpoint"))
    return fs.read_output(spark, out, stream.schema)


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landed(spark, data_dir)


def feed_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, fs.late_events(_feed(spark, data_dir)), "feed_late_quarantine")


def feed_hourly_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = fs.hourly_item_counts(_feed(spark, data_dir))
    return _changelog(spark, stream, "feed_hourly_counts", ["item_id", "window_start"])


def feed_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, fs.watermarked_counts(_feed(spark, data_dir)), "feed_watermarked_counts")


def feed_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _changelog(spark, fs.item_totals(_feed(spark, data_dir)), "feed_item_totals", ["item_id"])
    return fs.item_totals_view(state)


def feed_daily_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _changelog(
        spark, fs.daily_item_counts(_feed(spark, data_dir)), "feed_daily_counts", ["day", "item_id"]
    )
    return fs.daily_trending(counts)


def feed_new_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    known = common.raw(spark, data_dir, common.USER_REVIEWS)
    stream = fs.new_reviewers(_feed(spark, data_dir), known)
    return _changelog(spark, stream, "feed_new_reviewers", ["user_id"])


def feed_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.user_sessions(_landed(spark, data_dir))


def peak_concurrent_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most reviewers active at the same moment, for each day of the feed."""
    sessions = fs.user_sessions(_landed(spark, data_dir)).where(F.col("user_id").isNotNull())
    return daily_peaks(sessions, "session_start", "session_end")


def review_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a game got far more reviews than in the day before."""
    folder = scratch_path(spark, "review-bursts")
    fs.run_until_caught_up(write_burst_alerts(_feed(spark, data_dir), folder))
    return burst_alerts(spark, folder)


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reviews of each game with seven-day averages of volume and approval."""
    return fs.review_trend(spark.read.schema(fs.FEED_SCHEMA).parquet(table_path(data_dir, common.REVIEW_FEED)))


def request_last_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title request with the last live review that its user posted before it."""
    requests = common.raw(spark, data_dir, common.TITLE_REQUESTS).select("request_id", "user_id", "title", "requested_at")
    events = common.raw(spark, data_dir, common.REVIEW_FEED).select(
        "user_id", "event_id", "item_id", "recommend", "posted_at"
    )
    found = with_latest_before(requests, events, "user_id", "requested_at", "posted_at", "event_id")
    passed = F.unix_micros("requested_at") - F.unix_micros("latest.posted_at")
    return found.select(
        *requests.columns,
        *[F.col(f"latest.{c}") for c in ("event_id", "item_id", "recommend", "posted_at")],
        F.floor(passed / 1_000_000).alias("seconds_since"),
    )


def feed_merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged review text per game, upserted as feed batches arrive."""
    dump = common.clean_reviews(spark, data_dir)
    store = scratch_path(spark, "feed_reviews")
    changelog = scratch_path(spark, "merged_reviews")
    fs.merged_reviews_table(dump).withColumn("batch_id", F.lit(-1).cast("bigint")).write.parquet(
        changelog
    )
    upsert = fs.merged_review_upserts(dump, store)
    q = (
        fs.distinct_events(_feed(spark, data_dir))
        .writeStream.foreachBatch(lambda batch, batch_id: upsert(batch, batch_id, changelog))
        .option("checkpointLocation", changelog + "_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    fs.run_until_caught_up(q)
    return fs.latest(spark.read.parquet(changelog), ["item_id"])


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, how its live reviews split by declared language (text in
    non-Latin scripts vanishes from the features, so a game reviewed mostly in
    such languages leans on its catalog text alone)."""
    counts = _changelog(
        spark, fs.language_counts(_feed(spark, data_dir)), "feed_language_counts", ["item_id", "language"]
    )
    return fs.language_mix(counts)
