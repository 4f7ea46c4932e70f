"""Catalog reports: counts per genre, tag, developer and year, duplicate ids,
shared titles, free games, price levels and title resolution."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from itemsim.functions.scalars import price_label
from itemsim.operators.ranking import with_global_position

MONTHS_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _with_id(full: DataFrame) -> DataFrame:
    return full.where(F.col("id").isNotNull())


def first_record_per_id(full: DataFrame) -> DataFrame:
    """One parsed record per id: the one on the lowest line.

    ``min`` over a struct led by line_no aggregates map-side, so an id
    repeated on many lines never forms a sorted group.
    """
    cols = [c for c in full.columns if c not in ("line_no", "id")]
    first = full.groupBy("id").agg(F.min(F.struct("line_no", *cols)).alias("r"))
    return first.select("id", "r.*")


def label_counts(full: DataFrame, list_col: str, label: str) -> DataFrame:
    """Games and records per element of a list column (each counted once per record)."""
    exploded = _with_id(full).select(
        "id", F.explode(F.array_distinct(list_col)).alias(label)
    )
    return exploded.groupBy(label).agg(
        F.countDistinct("id").alias("games"), F.count(F.lit(1)).alias("records")
    )


def developer_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("developer").agg(
        F.countDistinct("id").alias("games"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(price_label("price") == "Free", True)).alias("free_rows"),
    )


def duplicate_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many distinct versions and prices they have."""
    return (
        catalog.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.struct("app_name", "developer", "price", "genres")).alias(
                "distinct_versions"
            ),
            F.array_sort(F.collect_set("price")).alias("prices"),
        )
        .where(F.col("copies") >= 2)
    )


def shared_titles(catalog: DataFrame) -> DataFrame:
    """Titles naming two or more distinct ids; the first id is the lookup's seed."""
    return (
        catalog.groupBy("app_name")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select("app_name", "ids", F.element_at("ids", 1).alias("seed_id"))
    )


def free_games(catalog: DataFrame) -> DataFrame:
    return catalog.where(price_label("price") == "Free").select("id", "app_name", "price")


def release_year(date_text) -> F.Column:
    """Year of 'YYYY-MM-DD' or 'Mon YYYY' (English three-letter month); else null."""
    iso = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}$"
    mon = r"^(?:" + "|".join(MONTHS_ABBR) + r") ([0-9]{4})$"
    c = F.col(date_text)
    return (
        F.when(c.rlike(iso), F.regexp_extract(c, iso, 1))
        .when(c.rlike(mon), F.regexp_extract(c, mon, 1))
        .cast("int")
    )


def release_year_counts(full: DataFrame) -> DataFrame:
    firsts = first_record_per_id(_with_id(full))
    return firsts.groupBy(release_year("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("games")
    )


def price_band(value) -> F.Column:
    """'free' (0), 'under 10' or '10 or more'; null without a price."""
    value = F.col(value)
    return F.when(value == 0, "free").when(value < 10, "under 10").when(value.isNotNull(), "10 or more")


def catalog_cube(full: DataFrame) -> DataFrame:
    """Games by genre, release year and price band, with every subtotal.

    Where a flag (``all_genres``, ``all_years``, ``all_prices``) is true, the row
    sums over that attribute; a null beside a false flag means unknown. A game
    counts once for each of its genres, but only once where ``all_genres`` is
    true: there only its first genre's row counts, which needs no distinct ids.
    An empty catalog gives no rows.
    """
    games = first_record_per_id(_with_id(full)).select(
        release_year("release_date").alias("release_year"),
        price_band("price_value").alias("price_band"),
        F.posexplode_outer(F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))).alias("place", "genre"),
    )
    leads = F.coalesce(F.col("place"), F.lit(0)) == 0
    sums = games.withColumn("leads", leads).cube("genre", "release_year", "price_band").agg(
        (F.grouping("genre") == 1).alias("all_genres"),
        (F.grouping("release_year") == 1).alias("all_years"),
        (F.grouping("price_band") == 1).alias("all_prices"),
        F.count_if("leads").alias("once"),
        F.count("*").alias("by_genre"),
    )
    return sums.select(
        "genre",
        "release_year",
        "price_band",
        "all_genres",
        "all_years",
        "all_prices",
        F.when(F.col("all_genres"), F.col("once")).otherwise(F.col("by_genre")).alias("games"),
    )


def price_stats_by_genre(full: DataFrame) -> DataFrame:
    priced = first_record_per_id(_with_id(full).where(F.col("price_value").isNotNull()))
    per_genre = priced.select("price_value", F.explode(F.array_distinct("genres")).alias("genre"))
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("priced_games"),
        F.count(F.when(F.col("price_value") == 0, True)).alias("free_games"),
        F.avg("price_value").alias("mean_price"),
        F.max("price_value").alias("max_price"),
    )


def early_access_share(full: DataFrame) -> DataFrame:
    firsts = first_record_per_id(_with_id(full))
    per_genre = firsts.select("early_access", F.explode(F.array_distinct("genres")).alias("genre"))
    return (
        per_genre.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("early_access"), True)).alias("early_access_games"),
        )
        .withColumn("share", F.col("early_access_games") / F.col("games"))
    )


def title_list(catalog: DataFrame) -> DataFrame:
    """Distinct titles numbered from 1 in binary order, without a single-task sort."""
    titles = catalog.select("app_name").distinct()
    return with_global_position(titles, "app_name").select("position", "app_name")


def title_count(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.countDistinct("app_name").alias("titles"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def approx_title_count(catalog: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct titles and ids (relative error ``rsd``)."""
    return catalog.agg(
        F.approx_count_distinct("app_name", rsd).cast("bigint").alias("titles_estimate"),
        F.approx_count_distinct("id", rsd).cast("bigint").alias("ids_estimate"),
    )


@F.pandas_udf(StringType())
def normal_title(s: pd.Series) -> pd.Series:
    """NFC, lower-case, trimmed, white-space runs collapsed to one space."""
    return s.map(
        lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split())
    )


def resolve_requests_normalized(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests matched on normalised titles, flagging which also match exactly."""
    norm = catalog.select("id", "app_name", normal_title("app_name").alias("norm"))
    by_norm = norm.where(F.col("norm") != "").groupBy("norm").agg(F.min("id").alias("seed_id"))
    exact = catalog.select(F.col("app_name").alias("exact_title")).distinct()
    req = requests.select("request_id", "title", normal_title("title").alias("req_norm"))
    return (
        req.join(by_norm, F.col("req_norm") == F.col("norm"), "left")
        .join(exact, F.col("title") == F.col("exact_title"), "left")
        .select(
            "request_id",
            "title",
            "seed_id",
            F.col("exact_title").isNotNull().alias("exact"),
        )
    )


def catalog_price_history(full: DataFrame) -> DataFrame:
    """Every distinct price text each id was listed with, and the first line
    it appeared on, to audit re-listed games."""
    return (
        _with_id(full)
        .where(F.col("price_text").isNotNull())
        .groupBy("id", F.col("price_text").alias("price"))
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("records"))
    )
