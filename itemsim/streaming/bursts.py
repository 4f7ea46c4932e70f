"""Alerts on games whose reviews in one hour far exceed their recent average.

Spark's running counts per game and hour say which hours a micro-batch changed.
Such an hour can raise or withdraw alerts for itself and for the 24 hours after
it, because it is part of their average. So each batch judges the changed games
again, but only over the days of its changes and their neighbours. A game's hours
are counted before they are compared, so a much reviewed game is no larger than
any other.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemsim.session import path_exists
from itemsim.streaming.feed import hourly_item_counts, latest, read_output, utc_day

MIN_EVENTS = 3
TIMES_AVERAGE = 3
AVERAGE_HOURS = 24
COUNTS_SCHEMA = "item_id string, window_start timestamp, events bigint, batch_id bigint"
ALERTS_SCHEMA = (
    "item_id string, window_start timestamp, events bigint, earlier_events bigint, is_alert boolean, batch_id bigint"
)


def judged_hours(counts: DataFrame) -> DataFrame:
    """``counts`` (``item_id, window_start, events``, one row for each hour with events)
    with ``earlier_events``, those of the 24 hours before, and ``is_alert``."""
    before = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-AVERAGE_HOURS * 3600, -1)
    )
    judged = counts.withColumn("earlier_events", F.coalesce(F.sum("events").over(before), F.lit(0)))
    above = F.col("events") * AVERAGE_HOURS > F.col("earlier_events") * TIMES_AVERAGE
    return judged.withColumn("is_alert", (F.col("events") >= MIN_EVENTS) & above)


def write_burst_alerts(feed: DataFrame, folder: str) -> StreamingQuery:
    """Keep the alerts under ``folder`` up to date with the feed.

    Every micro-batch appends the hours it judged. Hours below ``MIN_EVENTS`` were
    never an alert and are left out; a withdrawn alert is appended as such. A batch
    that is repeated after a crash appends the same rows again, which changes nothing.
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark, store = batch.sparkSession, f"{folder}/counts"
        tag = F.lit(batch_id).cast("bigint")
        changed = batch.withColumn("batch_id", tag).withColumn("day", utc_day("window_start")).persist()
        # The store's files are listed here, before this batch adds its own.
        stored = spark.read.schema(f"{COUNTS_SCHEMA}, day date").parquet(store) if path_exists(spark, store) else None
        changed.write.mode("append").partitionBy("day").parquet(store)
        # One value for each day with new reviews.
        days = {r.day for r in changed.select("day").distinct().collect()}
        if not days:
            changed.unpersist()
            return
        judged_days = days | {d + timedelta(days=1) for d in days}
        hours = changed
        if stored is not None:
            read_days = judged_days | {d - timedelta(days=1) for d in days}
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(sorted(read_days)))
            hours = hours.unionByName(earlier.join(changed.select("item_id").distinct(), "item_id", "left_semi"))
        # Dealt out by game once, for the newest counts and for the window over a game's hours.
        hours = hours.drop("day").repartition("item_id")
        judged = judged_hours(latest(hours, ["item_id", "window_start"]))
        judged.where(utc_day("window_start").isin(sorted(judged_days)) & (F.col("events") >= MIN_EVENTS)).withColumn(
            "batch_id", tag
        ).write.mode("append").parquet(f"{folder}/alerts")
        changed.unpersist()

    hourly = hourly_item_counts(feed.where(F.col("item_id").isNotNull()))
    return (
        hourly.select("item_id", "window_start", "events")
        .writeStream.foreachBatch(judge)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that hold now: ``item_id, window_start, events, earlier_events``."""
    log = read_output(spark, f"{folder}/alerts", spark.createDataFrame([], ALERTS_SCHEMA).schema)
    return latest(log, ["item_id", "window_start"]).where("is_alert").drop("is_alert")
