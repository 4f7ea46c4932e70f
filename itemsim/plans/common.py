"""Shared inputs of the query functions: each reads the raw tables under a
folder of Parquet tables and derives the clean tables and vectors with Spark."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from itemsim.operators.activity import ingest_reviews, ingest_usage
from itemsim.operators.catalog import ingest_catalog, parse_catalog
from itemsim.operators.features import item_profiles, usage_rows
from itemsim.operators.term_counts import fit_vectors_by_counts, fit_weights, term_counts, weigh
from itemsim.session import ensure_checkpoint_dir
from itemsim.sources.tables import read_lines, read_table, table_path

STORE_LINES = "store_lines"
USER_REVIEWS = "user_reviews"
USER_LIBRARIES = "user_libraries"
REVIEW_FEED = "review_feed"
TITLE_REQUESTS = "title_requests"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, STORE_LINES))


def parsed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog(catalog_lines(spark, data_dir))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_catalog(catalog_lines(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_reviews(raw(spark, data_dir, USER_REVIEWS))


def clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_usage(raw(spark, data_dir, USER_LIBRARIES))


def profiles(spark: SparkSession, data_dir: str, with_reviews=True, with_usage=True) -> DataFrame:
    return item_profiles(
        clean_catalog(spark, data_dir),
        clean_reviews(spark, data_dir) if with_reviews else None,
        clean_usage(spark, data_dir) if with_usage else None,
    )


def vectors(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    """The fitted vectors table (``features`` as a vector struct).

    The intermediate rows are kept (memory, spilling to disk) while the fits
    and the transform read them, and the vectors are checkpointed to the
    shared checkpoint folder: later scans (seed lookup, scoring, tiling) read
    those files, and a lost executor never forces the build again.
    """
    reviews = clean_reviews(spark, data_dir)
    rows = usage_rows(clean_catalog(spark, data_dir), clean_usage(spark, data_dir))
    if not persist:
        return fit_vectors_by_counts(rows, reviews)[1]
    # The catalog rows feed several branches of the plan; parse them once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    counts = term_counts(rows, reviews).persist(StorageLevel.MEMORY_AND_DISK)
    ensure_checkpoint_dir(spark)
    # Persisted first, so the checkpoint writes the computed rows instead of
    # running the plan a second time.
    weighed = weigh(rows, counts, fit_weights(rows, counts)).persist(StorageLevel.MEMORY_AND_DISK)
    v = weighed.checkpoint()
    weighed.unpersist()
    counts.unpersist()
    rows.unpersist()
    return v


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every used bucket."""
    rows = usage_rows(clean_catalog(spark, data_dir), clean_usage(spark, data_dir))
    return fit_weights(rows, term_counts(rows, clean_reviews(spark, data_dir))).idf
