"""Query functions for catalog, review and library reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import activity_stats as act
from itemsim.operators import catalog as cat
from itemsim.operators import catalog_stats as cs
from itemsim.plans import common
from itemsim.session import scratch_path
from itemsim.sources.tables import read_table, replace_table


def _full(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_full_parse(common.catalog_lines(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.label_counts(_full(spark, data_dir), "genres", "genre")


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.label_counts(_full(spark, data_dir), "tags", "tag")


def developer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.developer_counts(common.clean_catalog(spark, data_dir))


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.duplicate_catalog_ids(common.clean_catalog(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.shared_titles(common.clean_catalog(spark, data_dir))


def free_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.free_games(common.clean_catalog(spark, data_dir))


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.release_year_counts(_full(spark, data_dir))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games by genre, release year and price band, with every subtotal."""
    return cs.catalog_cube(_full(spark, data_dir))


def price_stats_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.price_stats_by_genre(_full(spark, data_dir))


def early_access_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.early_access_share(_full(spark, data_dir))


def title_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.title_list(common.clean_catalog(spark, data_dir))


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.title_count(common.clean_catalog(spark, data_dir))


def approx_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.approx_title_count(common.clean_catalog(spark, data_dir))


def resolve_requests_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.resolve_requests_normalized(
        common.clean_catalog(spark, data_dir), common.raw(spark, data_dir, common.TITLE_REQUESTS)
    )


def review_stats_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.review_stats_by_item(common.raw(spark, data_dir, common.USER_REVIEWS))


def review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.review_dates(common.raw(spark, data_dir, common.USER_REVIEWS))


def review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.review_helpfulness(common.raw(spark, data_dir, common.USER_REVIEWS))


def top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.top_review_words(common.clean_reviews(spark, data_dir))


def owners_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.owners_per_item(common.raw(spark, data_dir, common.USER_LIBRARIES))


def top_played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    owners = act.owners_per_item(common.raw(spark, data_dir, common.USER_LIBRARIES))
    return act.top_played_games(owners, common.clean_catalog(spark, data_dir))


def library_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "library_quarantine")
    replace_table(act.library_anomalies(common.raw(spark, data_dir, common.USER_LIBRARIES)), out)
    return read_table(spark, out)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.orphan_reviews(
        common.clean_catalog(spark, data_dir),
        common.clean_reviews(spark, data_dir),
        common.raw(spark, data_dir, common.USER_LIBRARIES),
    )


def items_without_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.items_without_signals(
        common.clean_catalog(spark, data_dir),
        common.clean_reviews(spark, data_dir),
        common.clean_usage(spark, data_dir),
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.approx_playtime_quantiles(common.raw(spark, data_dir, common.USER_LIBRARIES))


def approx_reviewers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.approx_reviewers_per_item(
        common.raw(spark, data_dir, common.USER_REVIEWS),
        common.raw(spark, data_dir, common.REVIEW_FEED),
    )


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.catalog_price_history(_full(spark, data_dir))
