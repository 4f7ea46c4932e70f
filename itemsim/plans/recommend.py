"""Query functions for features and recommendations over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.scalars import price_label
from itemsim.operators import evaluation
from itemsim.operators import features as feat
from itemsim.operators import similarity as sim
from itemsim.operators.catalog_stats import normal_title, resolve_requests_normalized
from itemsim.operators.term_counts import fit_weights, load_weights, save_weights, term_counts, weigh
from itemsim.plans import common
from itemsim.session import scratch_path

FLAGSHIP_TITLE = "Skyforge Arena"
FLAGSHIP_ID = "3070"


def build_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.vectors_as_arrays(common.vectors(spark, data_dir))


def vectors_without_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = feat.fit_vectors_from_reviews(common.clean_catalog(spark, data_dir))
    return feat.vectors_as_arrays(fitted.vectors)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.profiles(spark, data_dir)


def item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.item_tokens(common.profiles(spark, data_dir))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.idf_weights(spark, data_dir)


def playtime_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.playtime_scaling(common.profiles(spark, data_dir, with_reviews=False))


def vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.vector_entries(common.vectors(spark, data_dir))


def catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.clean_catalog(spark, data_dir).select(
        "id", "app_name", "price", price_label("price").alias("price_label")
    )


def recommend(spark: SparkSession, data_dir: str, title: str = FLAGSHIP_TITLE, k: int = 10) -> DataFrame:
    return sim.recommend(common.vectors(spark, data_dir), title, k)


def recommend_explained(
    spark: SparkSession, data_dir: str, title: str = FLAGSHIP_TITLE, k: int = 10
) -> DataFrame:
    return evaluation.explain(
        common.vectors(spark, data_dir),
        common.clean_catalog(spark, data_dir),
        common.clean_reviews(spark, data_dir),
        title,
        k,
    )


def recommend_exclude_first(
    spark: SparkSession, data_dir: str, title: str = FLAGSHIP_TITLE, k: int = 10
) -> DataFrame:
    return sim.recommend_exclude_first(common.vectors(spark, data_dir), title, k)


def recommend_by_id(spark: SparkSession, data_dir: str, item_id: str = FLAGSHIP_ID, k: int = 10) -> DataFrame:
    return sim.recommend_by_id(common.vectors(spark, data_dir), item_id, k)


def seed_scores(spark: SparkSession, data_dir: str, item_id: str = FLAGSHIP_ID) -> DataFrame:
    return sim.seed_scores(common.vectors(spark, data_dir), item_id)


def seed_scores_by_title(spark: SparkSession, data_dir: str, title: str = FLAGSHIP_TITLE) -> DataFrame:
    return sim.seed_scores_by_title(common.vectors(spark, data_dir), title)


def recommend_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    vectors = common.vectors(spark, data_dir, persist=True)
    requests = common.raw(spark, data_dir, common.TITLE_REQUESTS)
    seeds = sim.title_seeds(vectors, requests)
    return sim.recommend_many(vectors, seeds, k)


def request_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every logged request joined to its title's ranked results."""
    vectors = common.vectors(spark, data_dir, persist=True)
    requests = common.raw(spark, data_dir, common.TITLE_REQUESTS)
    seeds = sim.title_seeds(vectors, requests)
    results = sim.recommend_many(vectors, seeds, k)
    return requests.join(results, requests["title"] == results["seed_title"]).select(
        "request_id",
        "user_id",
        "seed_id",
        "rank",
        "id",
        "app_name",
        "score",
        "match_percent",
        "match_band",
        "price_label",
    )


def recommend_by_title_normalized(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every logged request whose title matches a catalog title but for case,
    spaces and Unicode form, joined to the ranked results of that title."""
    vectors = common.vectors(spark, data_dir, persist=True)
    requests = common.raw(spark, data_dir, common.TITLE_REQUESTS)
    seeds = sim.normal_title_seeds(vectors, requests)
    results = sim.recommend_many(vectors, seeds.drop("norm"), k)
    asked = requests.select("request_id", "user_id", "title", normal_title("title").alias("norm"))
    return (
        asked.join(seeds.select("norm", "seed_title"), "norm")
        .join(results, "seed_title")
        .select("request_id", "user_id", "title", *sim.RESULT_COLUMNS)
        .drop("genres", "price")
    )


def unmatched_request_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Requests whose title names no game, answered with the games whose text is
    closest to the typed words."""
    catalog = common.clean_catalog(spark, data_dir)
    requests = common.raw(spark, data_dir, common.TITLE_REQUESTS).select("request_id", "title")
    found = resolve_requests_normalized(catalog, requests).where(F.col("seed_id").isNotNull())
    unmatched = requests.where(F.col("title").rlike("[A-Za-z]")).join(found, "request_id", "left_anti")
    folder = scratch_path(spark, "catalog-texts")
    rows = feat.usage_rows(catalog)
    term_counts(rows, common.clean_reviews(spark, data_dir)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    save_weights(rows, fit_weights(rows, counts), f"{folder}/weights")
    weights = load_weights(spark, f"{folder}/weights")
    return sim.recommend_for_texts(weigh(rows, counts, weights), weights, unmatched, k)


def all_items_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sim.all_items_top_k(common.vectors(spark, data_dir, persist=True), k)


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the seed its exact title resolves to."""
    catalog = common.clean_catalog(spark, data_dir)
    per_title = catalog.groupBy("app_name").agg(
        F.min("id").alias("seed_id"), F.count(F.lit(1)).alias("titles_sharing")
    )
    requests = common.raw(spark, data_dir, common.TITLE_REQUESTS)
    joined = requests.join(per_title, requests["title"] == per_title["app_name"], "left")
    return joined.select(
        "request_id",
        "title",
        "seed_id",
        F.col("seed_id").isNotNull().alias("matched"),
        F.coalesce("titles_sharing", F.lit(0)).cast("bigint").alias("titles_sharing"),
    )
