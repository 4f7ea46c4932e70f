"""Review and library ingestion: flatten each user's nested lists into one row
per review or owned game, and average playtime per game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.scalars import decimal_to_double
from itemsim.sources.literal import parse_literal_lines


def _elements(df: DataFrame, keep: str, array: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per list element with only ``fields`` of it.

    The fields are taken as parallel arrays and zipped before the explode, so
    the Parquet scan reads just those nested fields."""
    zipped = F.arrays_zip(*[F.col(f"{array}.{f}").alias(f) for f in fields])
    return df.select(keep, F.explode(zipped).alias("e")).select(
        keep, *[F.col(f"e.{f}").alias(f) for f in fields]
    )


def review_elements(user_reviews: DataFrame, *extra: str) -> DataFrame:
    """One row per element of each user's review list (null or empty lists give none)."""
    return _elements(user_reviews, "user_id", "reviews", ("item_id", "review", *extra))


def ingest_reviews(user_reviews: DataFrame) -> DataFrame:
    """The clean review table: ``item_id, review`` per review, the user dropped."""
    return review_elements(user_reviews).select("item_id", "review")


def library_elements(user_libraries: DataFrame) -> DataFrame:
    """One row per owned game with its playtime converted to minutes as a double."""
    el = _elements(user_libraries, "user_id", "items", ("item_id", "playtime_forever", "playtime_2weeks"))
    return el.select(
        "user_id",
        "item_id",
        F.col("playtime_forever").alias("playtime_text"),
        decimal_to_double("playtime_forever").alias("playtime"),
        "playtime_2weeks",
    )


def ingest_usage(user_libraries: DataFrame) -> DataFrame:
    """Mean playtime per game over all library entries; zeros count, nulls do not.

    The mean aggregates partially on the map side, so a game present in every
    library still ships one (sum, count) pair per partition.
    """
    return (
        library_elements(user_libraries)
        .groupBy("item_id")
        .agg(F.avg("playtime").alias("playtime_forever"))
    )


def ingest_review_lines(lines: DataFrame) -> DataFrame:
    """``item_id, review`` of every review in a dump of Python-literal lines."""
    parsed = parse_literal_lines(lines, {"reviews": ("reviews", "reviews")})
    return parsed.select(F.inline("reviews"))


def ingest_usage_lines(lines: DataFrame) -> DataFrame:
    """Mean playtime per game of a library dump of Python-literal lines, by the
    rules of :func:`ingest_usage`."""
    entries = parse_literal_lines(lines, {"items": ("items", "items")}).select(F.inline("items"))
    minutes = decimal_to_double("playtime_forever")
    return entries.groupBy("item_id").agg(F.avg(minutes).alias("playtime_forever"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names; tests compare the jobs above with them.
REVIEW_ROWS_SQL = """
SELECT r.item_id AS item_id, r.review AS review
FROM (SELECT unnest(reviews) AS r FROM user_reviews)
"""

MEAN_PLAYTIME_SQL = r"""
WITH el AS (SELECT unnest(items) AS it FROM user_libraries)
SELECT it.item_id AS item_id,
       avg(CASE WHEN regexp_matches(it.playtime_forever,
                  '^[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\x0B\f\r]*$')
                THEN CAST(regexp_extract(it.playtime_forever,
                  '^[ \t\n\x0B\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\x0B\f\r]*$', 1) AS DOUBLE)
           END) AS playtime_forever
FROM el
GROUP BY it.item_id
"""
