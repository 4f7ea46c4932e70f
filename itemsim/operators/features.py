"""Item profiles and the hybrid feature vectors.

A profile is one catalog row joined with its merged review text and mean
playtime. The features are hashed term counts of the cleaned text (3,000
buckets) weighed by IDF and L2-normalised, then min-max scaled playtime in slot
3,000. Each review is counted on its own, so no row grows with a game's reviews.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions import vectors as vec
from itemsim.functions.scalars import clean_text
from itemsim.operators.term_counts import Weights, fit_vectors_by_counts

NUM_TEXT_BUCKETS = 3000


def merge_reviews(reviews: DataFrame) -> DataFrame:
    """``item_id, merged_reviews``: an item's non-null reviews sorted in binary
    order and joined by single spaces ('' when all are null)."""
    return (
        reviews.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.concat_ws(" ", F.array_sort(F.collect_list("review"))).alias("merged_reviews"))
    )


def mean_playtime(usage: DataFrame) -> DataFrame:
    """``item_id, avg_playtime``: mean of the stored per-item means."""
    return usage.groupBy("item_id").agg(F.avg("playtime_forever").alias("avg_playtime"))


def with_row_ref(df: DataFrame) -> DataFrame:
    """Name each catalog row ``id#n``: n is its 0-based position among rows
    sharing the id, ordered by app_name, developer, price, genres (nulls first)."""
    w = Window.partitionBy("id").orderBy(
        F.col("app_name").asc_nulls_first(),
        F.col("developer").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("genres").asc_nulls_first(),
    )
    return df.withColumn(
        "row_ref", F.concat(F.col("id"), F.lit("#"), (F.row_number().over(w) - 1).cast("string"))
    )


def item_profiles(
    catalog: DataFrame, reviews: DataFrame | None = None, usage: DataFrame | None = None
) -> DataFrame:
    """One profile per catalog row; duplicate ids stay separate and unmultiplied.

    Reviews and playtime are aggregated per item before the joins, so each
    join is many-to-one. A missing side table gives '' reviews or 0 playtime
    as a literal column, never a self-join.
    """
    df = catalog
    if reviews is not None:
        merged = merge_reviews(reviews).withColumnRenamed("item_id", "id")
        df = df.join(merged, "id", "left")
    else:
        df = df.withColumn("merged_reviews", F.lit(""))
    if usage is not None:
        play = mean_playtime(usage).withColumnRenamed("item_id", "id")
        df = df.join(play, "id", "left")
    else:
        df = df.withColumn("avg_playtime", F.lit(0.0))
    df = df.select(
        "id",
        "app_name",
        "developer",
        "price",
        "genres",
        F.coalesce("merged_reviews", F.lit("")).alias("merged_reviews"),
        F.coalesce(F.nanvl("avg_playtime", F.lit(0.0)), F.lit(0.0))
        .cast("double")
        .alias("avg_playtime"),
    )
    text = F.concat_ws(" ", "app_name", "genres", "developer", "merged_reviews")
    return df.withColumn("text_context", text).withColumn("text_clean", clean_text(text))


@dataclass
class FittedVectors:
    weights: Weights
    vectors: DataFrame


def vectors_as_arrays(vectors: DataFrame) -> DataFrame:
    """The vectors table with ``features`` as a plain ``array<double>``."""
    return vectors.select(
        "id",
        "app_name",
        "genres",
        "price",
        "avg_playtime",
        vec.to_array(F.col("features")).alias("features"),
    )


def item_tokens(profiles: DataFrame) -> DataFrame:
    """One row per kept token of each profile row, with its position."""
    words = Tokenizer(inputCol="text_clean", outputCol="words").transform(with_row_ref(profiles))
    df = StopWordsRemover(inputCol="words", outputCol="filtered_words").transform(words)
    return df.select(
        "row_ref", "id", F.posexplode("filtered_words").alias("pos", "token")
    ).select("row_ref", "id", F.col("pos").cast("int"), "token")


def playtime_scaling(profiles: DataFrame) -> DataFrame:
    """Min-max scaled playtime over all catalog rows (0.5 when all are equal)."""
    bounds = profiles.agg(
        F.struct(F.min("avg_playtime").alias("lo"), F.max("avg_playtime").alias("hi"))
    ).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("avg_playtime") - lo) / (hi - lo))
    return profiles.select("id", "app_name", "avg_playtime", scaled.alias("scaled"))


def vector_entries(vectors: DataFrame) -> DataFrame:
    """Non-zero slots of each row's features as ``(row_ref, id, slot, value)``."""
    u = F.col("features")
    sparse = F.arrays_zip(u.indices.alias("slot"), u.values.alias("value"))
    dense = F.transform(u.values, lambda v, i: F.struct(i.alias("slot"), v.alias("value")))
    entries = F.when(u.type == 0, sparse).otherwise(dense)
    return (
        vectors.select("row_ref", "id", F.explode(entries).alias("e"))
        .select("row_ref", "id", F.col("e.slot").cast("int").alias("slot"), F.col("e.value").alias("value"))
        .where(F.col("value") != 0)
    )


def usage_rows(catalog: DataFrame, usage: DataFrame | None = None) -> DataFrame:
    """Catalog rows with ``row_ref`` and mean playtime (0 when absent), no text merged."""
    df = catalog
    if usage is not None:
        df = df.join(mean_playtime(usage).withColumnRenamed("item_id", "id"), "id", "left")
    else:
        df = df.withColumn("avg_playtime", F.lit(0.0))
    df = df.select(
        "id",
        "app_name",
        "developer",
        "price",
        "genres",
        F.coalesce(F.nanvl("avg_playtime", F.lit(0.0)), F.lit(0.0)).cast("double").alias("avg_playtime"),
    )
    return with_row_ref(df)


def fit_vectors_from_reviews(
    catalog: DataFrame,
    reviews: DataFrame | None = None,
    usage: DataFrame | None = None,
    num_buckets: int = NUM_TEXT_BUCKETS,
) -> FittedVectors:
    """Fit document frequencies and the playtime range on the catalog rows and
    give the same rows their vectors."""
    weights, vectors = fit_vectors_by_counts(usage_rows(catalog, usage), reviews, num_buckets)
    return FittedVectors(weights, vectors)
