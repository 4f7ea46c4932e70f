"""Joins along time: the latest earlier event of each row, and how many intervals
overlap at once.

A key may hold a large share of all events, and so may a day. Rows are therefore
ordered within slices of time only, and what a slice needs from earlier ones is
carried over in one small row for each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def with_latest_before(
    rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, event_id: str
) -> DataFrame:
    """``rows`` with ``latest``: the event (a struct of its columns) of the same ``key``
    with the latest ``event_at`` strictly before the row's ``at``; among several, the
    highest ``event_id``. It is null if there is none or if the key is null.

    Each event is compared within its day; earlier days hand on their last event.
    """
    first = [event_at, event_id]
    event = F.struct(*first, *[c for c in events.columns if c not in (*first, key)])
    kind = events.select(event.alias("event")).schema["event"].dataType
    asked = rows.select(
        F.col(key).alias("key"), F.unix_micros(at).alias("us"), F.struct("*").alias("row"), F.lit(None).cast(kind).alias("event")
    )
    seen = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.unix_micros(event_at).alias("us"), F.lit(None).cast(asked.schema["row"].dataType).alias("row"), event.alias("event")
    )
    both = asked.unionByName(seen).withColumn("day", F.floor(F.col("us") / DAY_US))
    same_day = Window.partitionBy("key", "day").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("key", "day").agg(F.max("event").alias("last"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = days.select("key", "day", F.max("last").over(earlier).alias("carried"))
    return (
        both.withColumn("in_day", F.max("event").over(same_day))
        .where(F.col("row").isNotNull())
        .join(handed_on, ["key", "day"], "left")
        .select("row.*", F.coalesce("in_day", "carried").alias("latest"))
    )


def _moment(us: Column) -> Column:
    return F.timestamp_micros(us.cast("long"))


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """``day, sessions, peak, peak_start`` for each UTC day on which an interval is open.

    An interval is open from ``start`` up to, but not including, ``end``; empty and
    null ones are ignored. ``sessions`` counts those open at any moment of the day,
    ``peak`` the most that are open at once, and ``peak_start`` is the first moment
    of the day at which that many are.

    Starts and ends are summed up by moment, then in order within each hour. Each
    hour begins with the number that earlier hours leave open.
    """
    spans = intervals.select(F.unix_micros(start).alias("a"), F.unix_micros(end).alias("b")).where("a < b")
    first, last = F.floor(F.col("a") / DAY_US), F.floor((F.col("b") - 1) / DAY_US)
    spans = spans.withColumn("days", F.sequence(first, last))
    mark = lambda us, change: F.struct(us.cast("long").alias("us"), F.lit(change).alias("change"))
    # Midnights change nothing, but the number open then belongs to the new day too.
    midnights = F.transform(F.slice("days", 2, F.size("days")), lambda d: mark(d * DAY_US, 0))
    marks = spans.select(F.explode(F.concat(F.array(mark(F.col("a"), 1), mark(F.col("b"), -1)), midnights)).alias("m"))
    moments = marks.groupBy(F.col("m.us").alias("us")).agg(F.sum("m.change").alias("change"))
    moments = moments.withColumn("hour", F.floor(F.col("us") / HOUR_US))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening"))
    so_far = Window.partitionBy("hour").orderBy("us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = moments.withColumn("change", F.sum("change").over(so_far)).join(opening, "hour")
    top = F.max(F.struct((F.col("opening") + F.col("change")).alias("peak"), (-F.col("us")).alias("less"))).alias("top")
    peaks = levels.groupBy(F.floor(F.col("us") / DAY_US).alias("n")).agg(top)
    open_on = spans.select(F.explode("days").alias("n")).groupBy("n").agg(F.count("*").alias("sessions"))
    return open_on.join(peaks, "n").select(
        F.date_from_unix_date(F.col("n").cast("int")).alias("day"), "sessions", "top.peak", _moment(-F.col("top.less")).alias("peak_start")
    )
