"""Structured Streaming jobs over the live review feed.

The feed arrives as Parquet files in ``ingested_at`` order and may redeliver
an event (same ``event_id``, identical row) at any distance. Every job reads
it with the declared schema, drops redeliveries with ``dropDuplicates`` on
``event_id`` (kept in the state store, so it holds across micro-batches and
restarts), and checkpoints its progress under the shared work folder.

Two sinks are used:

* the Parquet file sink (exactly-once through its commit log) for append-only
  outputs: the landed review store and the late-event quarantine;
* a changelog table written by ``foreachBatch`` for running aggregates: each
  micro-batch appends the rows its update changed, tagged with the batch id,
  and readers take the latest row per key. A replayed batch rewrites the same
  rows, so the result stays exact, and unchanged keys are never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from itemsim.session import path_exists

FEED_SCHEMA = (
    "event_id bigint, user_id string, item_id string, recommend boolean, review string, "
    "language string, posted_at timestamp, ingested_at timestamp"
)

LATE_AFTER_SECONDS = 3600
SESSION_GAP_MINUTES = 30


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A landing folder is read as it is; a single file becomes a glob that
    matches exactly that file, since the file source lists folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile() and len(path) > 1:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder (or file) as a stream with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def utc_day(ts: str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event once, however far apart its deliveries arrive."""
    return feed.dropDuplicates(["event_id"])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def land_events(feed: DataFrame, store_path: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct event to the clean review store (Parquet, exactly once)."""
    return (
        distinct_events(feed)
        .writeStream.format("parquet")
        .option("path", store_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def lag_seconds() -> Column:
    micros = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    return F.floor(micros / 1_000_000).cast("bigint")


def late_events(feed: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events that arrived more than ``threshold_seconds`` after being posted.

    The filter runs before the de-duplication, so only late event ids are
    kept in state."""
    late = feed.where(
        (F.unix_micros("ingested_at") - F.unix_micros("posted_at")) > threshold_seconds * 1_000_000
    )
    return distinct_events(late).select(
        "event_id", "item_id", "posted_at", "ingested_at", lag_seconds().alias("lag_seconds")
    )


def write_append(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def write_changelog(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregate, appending each batch's changed rows."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return (
        df.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has written to ``path``; no rows if nothing has arrived yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def changelog_schema(stream: DataFrame) -> StructType:
    """The columns that ``write_changelog`` writes for ``stream``."""
    return StructType([*stream.schema.fields, StructField("batch_id", LongType())])


def latest(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog table."""
    values = [c for c in changelog.columns if c not in (*keys, "batch_id")]
    newest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v")
    )
    return newest.select(*keys, "v.*")


def hourly_item_counts(feed: DataFrame) -> DataFrame:
    """Running counts per game and posting hour, late events included."""
    return (
        distinct_events(feed)
        .groupBy("item_id", F.window("posted_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("recommend"), True)).alias("recommended"),
            F.count(F.when(~F.col("recommend"), True)).alias("not_recommended"),
        )
        .select(
            "item_id", F.col("w.start").alias("window_start"), "events", "recommended", "not_recommended"
        )
    )


def watermarked_counts(feed: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly counts per game emitted once the event-time watermark passes the
    window's end; events arriving after that are dropped, and so is the state
    of closed windows and of de-duplicated ids older than the watermark.

    As with any chain of stateful operators in Spark, a micro-batch filters
    late rows by the watermark the previous batch ended with, so an event is
    dropped once a batch has closed its window."""
    events = feed.withWatermark("posted_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    return (
        events.groupBy("item_id", F.window("posted_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("recommend"), True)).alias("recommended"),
            F.count(F.when(~F.col("recommend"), True)).alias("not_recommended"),
        )
        .select(
            "item_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "recommended",
            "not_recommended",
        )
    )


def item_totals(feed: DataFrame) -> DataFrame:
    """Running per-game totals kept in state."""
    return (
        distinct_events(feed)
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("recommend"), True)).alias("recommended"),
            F.count("recommend").alias("rated"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
    )


def item_totals_view(state: DataFrame) -> DataFrame:
    return state.select(
        "item_id",
        "events",
        "recommended",
        F.when(F.col("rated") > 0, F.col("recommended") / F.col("rated")).alias("recommend_share"),
        "first_posted",
        "last_posted",
    )


def daily_item_counts(feed: DataFrame) -> DataFrame:
    """Running counts per posting day and game (a null game counts too)."""
    return (
        distinct_events(feed)
        .groupBy(utc_day("posted_at").alias("day"), "item_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def daily_trending(day_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most reviewed games per day, with their share of the day's events."""
    totals = day_counts.groupBy("day").agg(F.sum("events").alias("day_events"))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("item_id").asc())
    ranked = (
        day_counts.where(F.col("item_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return ranked.join(totals, "day").select(
        "day",
        F.col("rank").cast("int"),
        "item_id",
        "events",
        (F.col("events") / F.col("day_events")).alias("share"),
    )


def new_reviewers(feed: DataFrame, known_users: DataFrame) -> DataFrame:
    """Feed reviewers absent from the review dump (stream-static anti-join)."""
    known = known_users.select("user_id").distinct()
    return (
        distinct_events(feed)
        .join(known, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.min("ingested_at").alias("first_seen"), F.count(F.lit(1)).alias("events"))
    )


def user_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each reviewer's events split into sessions at idle gaps of ``gap_minutes`` or more.

    Ordering a reviewer's whole history in one task would not survive a
    reviewer with a third of the feed, so events are ordered within
    (user, posting hour) buckets only. The gap is shorter than a bucket, so an
    event's predecessor is either in its bucket or is the last event of the
    previous hour. Sessions that began in an earlier bucket are carried by a
    window over the user's buckets, which are few. Events without a user form
    the sessions of one nameless reviewer.
    """
    if not 0 < gap_minutes <= 60:
        raise ValueError("gap_minutes must lie between 1 and 60, the length of a bucket")
    gap_us = gap_minutes * 60 * 1_000_000
    # A struct equals another one with the same null inside, so joins keep null users.
    ev = events.select(F.struct("user_id").alias("user"), "item_id", "posted_at").withColumn(
        "bucket", utc_hour("posted_at")
    )
    bucket_last = ev.groupBy("user", "bucket").agg(F.max("posted_at").alias("prev_bucket_last"))
    shifted = bucket_last.select(
        "user",
        (F.col("bucket") + F.expr("INTERVAL 1 HOUR")).alias("bucket"),
        "prev_bucket_last",
    )
    in_bucket = Window.partitionBy("user", "bucket").orderBy("posted_at")
    flagged = (
        ev.join(shifted, ["user", "bucket"], "left")
        .withColumn("prev", F.coalesce(F.lag("posted_at").over(in_bucket), F.col("prev_bucket_last")))
        .withColumn(
            "starts",
            F.col("prev").isNull()
            | ((F.unix_micros("posted_at") - F.unix_micros("prev")) >= gap_us),
        )
        .withColumn(
            "running_start",
            F.max(F.when(F.col("starts"), F.col("posted_at"))).over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    bucket_starts = flagged.groupBy("user", "bucket").agg(
        F.max(F.when(F.col("starts"), F.col("posted_at"))).alias("last_start")
    )
    carry = bucket_starts.select(
        "user",
        "bucket",
        F.max("last_start")
        .over(
            Window.partitionBy("user").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("carry"),
    )
    sessions = flagged.join(carry, ["user", "bucket"]).withColumn(
        "session_start", F.coalesce("running_start", "carry")
    )
    return sessions.groupBy(F.col("user.user_id").alias("user_id"), "session_start").agg(
        (F.max("posted_at") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("item_id").alias("items"),
    )


def review_trend(events: DataFrame, days: int = 7) -> DataFrame:
    """Reviews of each game on every day, with averages over the last ``days`` days.

    A game's calendar runs without gaps from its first review to the last day of
    any game. Days without reviews count as zero, also before the first review.
    The share of recommendations weighs every review equally and is null where
    none of the days has a recommendation. Events without a game or time are ignored.

    Events are counted by game and day first, so a window holds one row for each
    day of a game, however many reviews it has.
    """
    events = events.select("event_id", "item_id", "recommend", utc_day("posted_at").alias("day"))
    events = events.where("item_id IS NOT NULL AND day IS NOT NULL")
    last_day = F.lit(events.agg(F.max("day")).first()[0]).cast("date")
    counts = distinct_events(events).groupBy("item_id", "day").agg(
        F.count("*").alias("reviews"), F.count("recommend").alias("rated"), F.count_if("recommend").alias("liked")
    )
    by_day = Window.partitionBy("item_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    calendar = counts.withColumn("until", until).select(
        "item_id",
        F.posexplode(F.sequence("day", "until")).alias("since", "day"),
        *[F.when(F.col("since") == 0, F.col(c)).otherwise(0).alias(c) for c in ("reviews", "rated", "liked")],
    )
    recent = Window.partitionBy("item_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return calendar.select(
        "item_id",
        "day",
        "reviews",
        (F.sum("reviews").over(recent) / days).alias(f"average_{days}d"),
        F.try_divide(F.sum("liked").over(recent), F.sum("rated").over(recent)).alias(f"recommend_share_{days}d"),
    )


STORE_BUCKETS = 256


def item_bucket() -> Column:
    """Hash bucket of a game id; the landed store is partitioned by it."""
    return F.pmod(F.xxhash64("item_id"), F.lit(STORE_BUCKETS)).cast("int")


def merged_review_upserts(
    dump_reviews: DataFrame, store_path: str
) -> Callable[[DataFrame, int, str], None]:
    """A ``foreachBatch`` body that lands a batch of distinct events, then
    re-merges only the games the batch touched into the changelog.

    The batch itself is at hand, so only reviews of earlier batches are read
    from the landed store. It is partitioned by game bucket, so the touched
    games' history scans only their buckets (at most ``STORE_BUCKETS``
    values are ever listed, whatever the feed size)."""

    def upsert(batch: DataFrame, batch_id: int, changelog: str) -> None:
        spark = batch.sparkSession
        batch = batch.where(F.col("item_id").isNotNull()).withColumn("item_bucket", item_bucket()).persist()
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # The store's files are listed here, before this batch adds its own.
        landed = spark.read.schema(tagged.schema).parquet(store_path) if path_exists(spark, store_path) else None
        tagged.write.mode("append").partitionBy("item_bucket").parquet(store_path)
        changed = batch.select("item_id", "item_bucket").distinct()
        buckets = [r[0] for r in changed.select("item_bucket").distinct().collect()]
        if not buckets:
            batch.unpersist()
            return
        changed = changed.select("item_id")
        corpus = dump_reviews.join(changed, "item_id", "left_semi").select("item_id", "review").unionByName(
            batch.select("item_id", "review")
        )
        if landed is not None:
            # A batch that was repeated after a crash has landed twice.
            earlier = (
                landed.where((F.col("batch_id") < batch_id) & F.col("item_bucket").isin(buckets))
                .join(changed, "item_id", "left_semi")
                .dropDuplicates(["event_id"])
            )
            corpus = corpus.unionByName(earlier.select("item_id", "review"))
        merged_reviews_table(corpus).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(changelog)
        batch.unpersist()

    return upsert


def merged_reviews_table(corpus: DataFrame) -> DataFrame:
    """Per game: non-null reviews sorted in binary order joined by single spaces, and their count."""
    return (
        corpus.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.concat_ws(" ", F.array_sort(F.collect_list("review"))).alias("merged_reviews"),
            F.count("review").alias("review_count"),
        )
    )


def language_counts(feed: DataFrame) -> DataFrame:
    """Running distinct-event counts per game and declared language."""
    return (
        distinct_events(feed)
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id", "language")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def language_mix(counts: DataFrame) -> DataFrame:
    """Each language's share of a game's feed reviews."""
    totals = counts.groupBy("item_id").agg(F.sum("events").alias("item_events"))
    return counts.join(totals, "item_id").select(
        "item_id", "language", "events", (F.col("events") / F.col("item_events")).alias("share")
    )
