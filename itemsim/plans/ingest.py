"""Ingestion query functions. Each runs its job into a run-scoped table folder
under the shared work folder and returns the written table, so the sink is
exercised end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import catalog
from itemsim.plans import common
from itemsim.session import scratch_path
from itemsim.sources.tables import build_unless_complete, read_table, replace_table


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "store_clean")
    replace_table(common.clean_catalog(spark, data_dir), out)
    return read_table(spark, out)


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "user_reviews_clean")
    build_unless_complete(spark, out, lambda: common.clean_reviews(spark, data_dir))
    return read_table(spark, out)


def ingest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "users_items_clean")
    build_unless_complete(spark, out, lambda: common.clean_usage(spark, data_dir))
    return read_table(spark, out)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "catalog_quarantine")
    replace_table(catalog.catalog_rejects(common.catalog_lines(spark, data_dir)), out)
    return read_table(spark, out)


def catalog_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_schema_inference(common.catalog_lines(spark, data_dir))


def catalog_full_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_full_parse(common.catalog_lines(spark, data_dir))


def catalog_other_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_other_fields(common.catalog_lines(spark, data_dir))
