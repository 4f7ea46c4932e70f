"""Hashed term counts of each catalog row without building its merged text.

The feature text of a row is its catalog part (title, genres, developer)
followed by every review of its id, sorted and joined by single spaces. A game
holding a large share of all reviews would make that one enormous string.
Splitting at single white-space characters distributes over the joins, so
the token sequence is the concatenation of each piece's own split (trailing
empties kept); the only difference is that the tokenizer drops the trailing
empty tokens of the whole text. So:

* each review is cleaned, split, stop-word filtered and hashed on its own, and
  the counts are summed per (id, bucket) with map-side combining, which
  spreads a hot game over up to 3,000 keys;
* each catalog row's own part is counted the same way;
* the empty tokens the whole text would lose at its end are subtracted from
  the empty token's bucket. They come from the last non-blank piece in text
  order (the largest review, in binary order, that has a letter) and the blank
  pieces after it, found with two small aggregations of their own.

The sums equal the counts of the merged text exactly. IDF, normalisation and
playtime scaling then run as aggregations over the (row, bucket) counts, with
the same arithmetic, in the same order, as the MLlib stages, and produce the
vectors as plain structs: no step of the vector build leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions import vectors as vec
from itemsim.functions.scalars import clean_text

WHITE_SPACE = r"\s"


def _split_all(text) -> F.Column:
    """Split at every single white-space character, keeping trailing empties."""
    return F.split(text, WHITE_SPACE, -1)


def _trailing_blank(clean) -> F.Column:
    """Empty tokens a piece ends with: its trailing white space, or every
    token when the piece has no letter left."""
    nonblank = clean.rlike(r"\S")
    return F.when(nonblank, F.length(F.regexp_extract(clean, r"\s*$", 0))).otherwise(
        F.size(_split_all(clean))
    )


ENTRIES = "array<struct<bucket:int,n:double>>"


def _hashed(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``entries``: the hashed term counts of ``clean``, trailing empties included."""
    words = texts.withColumn("words", _split_all(F.col("clean")))
    kept = StopWordsRemover(inputCol="words", outputCol="kept").transform(words)
    tf = HashingTF(inputCol="kept", outputCol="tf", numFeatures=num_buckets).transform(kept)
    u = F.unwrap_udt("tf")
    pair = lambda e: F.struct(e.getField("indices").alias("bucket"), e.getField("values").alias("n"))
    return tf.withColumn("entries", F.transform(F.arrays_zip(u.indices, u.values), pair)).drop("words", "kept", "tf")


@dataclass
class ReviewCounts:
    """What reviews add to the text of their games, without most of the reviews.

    * ``terms``: ``id, bucket, n``, the hashed term counts, trailing empties included.
    * ``last``: ``id, last``, the last review with a letter, in binary order.
    * ``blank``: ``id, review, copies``, reviews without a letter; only those after
      ``last`` matter.

    The last two give the empty tokens that the text loses at its end. Counts of
    further reviews can be added at any time (``add_counts``).
    """

    terms: DataFrame
    last: DataFrame
    blank: DataFrame


def count_reviews(reviews: DataFrame, num_buckets: int = 3000) -> ReviewCounts:
    """Count the terms of ``item_id, review`` rows; rows with a null are ignored."""
    texts = reviews.where(F.col("item_id").isNotNull() & F.col("review").isNotNull()).select(
        F.col("item_id").alias("id"), "review"
    )
    hashed = _hashed(texts.select("id", clean_text("review").alias("clean")), num_buckets)
    terms = (
        # The outer form: for a plain explode, Spark would hash each text twice,
        # first to skip those without a term.
        hashed.select("id", F.explode_outer("entries").alias("e"))
        .groupBy("id", F.col("e.bucket").alias("bucket"))
        .agg(F.sum("e.n").alias("n"))
        .where(F.col("bucket").isNotNull())
    )
    # Only reviews without a letter are counted by text, so the counts of all other
    # reviews need no text in their aggregation.
    letter = F.col("review").rlike("[A-Za-z]")
    last = texts.where(letter).groupBy("id").agg(F.max("review").alias("last"))
    blank = texts.where(~letter).groupBy("id", "review").agg(F.count(F.lit(1)).alias("copies"))
    return ReviewCounts(terms, last, blank)


def add_counts(a: ReviewCounts, b: ReviewCounts) -> ReviewCounts:
    """The counts of both sets of reviews together."""
    terms = a.terms.unionByName(b.terms).groupBy("id", "bucket").agg(F.sum("n").alias("n"))
    last = a.last.unionByName(b.last).groupBy("id").agg(F.max("last").alias("last"))
    blank = a.blank.unionByName(b.blank).groupBy("id", "review").agg(F.sum("copies").alias("copies"))
    return ReviewCounts(terms, last, _after_last(blank, last).drop("last"))


def _after_last(blank: DataFrame, last: DataFrame) -> DataFrame:
    """Reviews without a letter that come after every review with one. The last review
    never moves back, so others can't matter again."""
    return blank.join(last, "id", "left").where(F.col("last").isNull() | (F.col("review") > F.col("last")))


def _empties_lost(counts: ReviewCounts) -> DataFrame:
    """``id``, ``last_trail`` and ``after``: empty tokens that an item's reviews would
    lose at the end of its text. They end the last review with a letter (null if there
    is none) and make up the reviews after it."""
    after = (
        _after_last(counts.blank, counts.last)
        .groupBy("id")
        .agg(F.sum(F.col("copies") * F.size(_split_all(clean_text("review")))).alias("after"))
    )
    trail = counts.last.select("id", _trailing_blank(clean_text("last")).alias("last_trail"))
    return trail.join(after, "id", "full")


def term_counts(
    rows: DataFrame, reviews: DataFrame | ReviewCounts | None, num_buckets: int = 3000
) -> DataFrame:
    """``row_ref, bucket, n``: the hashed term counts of each row's full
    feature text (rows with ``row_ref, id, app_name, genres, developer``).
    Reviews may come as rows or as counts."""
    empty_bucket = HashingTF(numFeatures=num_buckets).indexOf("")
    own_text = clean_text(F.concat_ws(" ", "app_name", "genres", "developer")).alias("clean")
    per_row = _hashed(rows.select("row_ref", "id", own_text), num_buckets)
    lost = _trailing_blank(F.col("clean"))
    entries = F.col("entries")
    if reviews is not None:
        counts = reviews if isinstance(reviews, ReviewCounts) else count_reviews(reviews, num_buckets)
        of_item = counts.terms.groupBy("id").agg(F.collect_list(F.struct("bucket", "n")).alias("of_reviews"))
        per_row = per_row.join(of_item, "id", "left").join(_empties_lost(counts), "id", "left")
        lost = F.coalesce("after", F.lit(0)) + F.coalesce("last_trail", lost)
        entries = F.concat(entries, F.coalesce("of_reviews", F.array().cast(ENTRIES)))
    correction = F.struct(F.lit(empty_bucket).alias("bucket"), (-lost).cast("double").alias("n"))
    return _summed(per_row.select("row_ref", F.concat(entries, F.array(correction)).alias("entries")))


def _summed(per_row: DataFrame) -> DataFrame:
    """``row_ref, bucket, n`` with repeated buckets of a row added up."""
    return (
        per_row.select("row_ref", F.explode("entries").alias("e"))
        .groupBy("row_ref", F.col("e.bucket").alias("bucket"))
        .agg(F.sum("e.n").alias("n"))
        .where(F.col("n") != 0)
    )


@dataclass
class Weights:
    """Fitted weights: IDF per used bucket, the playtime range, and the IDF of a
    bucket that no row uses."""

    idf: DataFrame
    low: Column
    high: Column
    unused_idf: Column


def fit_weights(rows: DataFrame, counts: DataFrame) -> Weights:
    """Document frequency per bucket over all rows (N = rows, duplicates
    counted), IDF = ln((N + 1) / (df + 1)), and min/max mean playtime."""
    bounds = rows.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.min("avg_playtime").alias("lo"),
            F.max("avg_playtime").alias("hi"),
        )
    ).scalar()
    n_rows = bounds.getField("n")
    idf = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")).select(
        F.col("bucket").cast("int"),
        "doc_freq",
        F.log((n_rows + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
    )
    return Weights(idf, bounds.getField("lo"), bounds.getField("hi"), F.log(n_rows + 1.0))


def save_weights(rows: DataFrame, weights: Weights, path: str) -> None:
    """The fitted IDF table, and the playtime range with the IDF of unused buckets, as two small Parquet tables."""
    weights.idf.write.parquet(f"{path}/idf")
    rows.agg(
        weights.low.alias("low"), weights.high.alias("high"), weights.unused_idf.alias("unused_idf")
    ).write.parquet(f"{path}/playtime")


def load_weights(spark: SparkSession, path: str) -> Weights:
    bounds = spark.read.parquet(f"{path}/playtime")
    return Weights(
        spark.read.parquet(f"{path}/idf"),
        bounds.select("low").scalar(),
        bounds.select("high").scalar(),
        bounds.select("unused_idf").scalar(),
    )


def unit_texts(counts: DataFrame, weights: Weights) -> DataFrame:
    """``row_ref, e``: the TF-IDF entries (``bucket, v``) of counted texts, ascending
    by bucket and scaled to length 1 (a zero vector stays zero). The texts may be
    other than those that the weights were fitted on.

    The IDF table has at most one row per bucket, so it is broadcast."""
    known = F.broadcast(weights.idf.select("bucket", "idf"))
    tfidf = (
        counts.join(known, "bucket", "left")
        .select("row_ref", "bucket", "n", "idf", weights.unused_idf.alias("unused"))
        .select("row_ref", "bucket", (F.col("n") * F.coalesce("idf", "unused")).alias("v"))
    )
    per_row = tfidf.groupBy("row_ref").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "v"))).alias("e")
    )
    # The norm is its own column: inside the lambda it would be recomputed per element.
    per_row = per_row.withColumn(
        "norm", F.sqrt(F.aggregate("e", F.lit(0.0), lambda acc, x: acc + x.getField("v") * x.getField("v")))
    )
    norm = F.col("norm")
    return per_row.select(
        "row_ref",
        F.filter(
            F.transform(
                "e",
                lambda x: F.struct(
                    x.getField("bucket").alias("bucket"),
                    F.when(norm > 0, x.getField("v") / norm).otherwise(x.getField("v")).alias("v"),
                ),
            ),
            lambda x: x.getField("v") != 0,
        ).alias("e"),
    )


def weigh(
    rows: DataFrame, counts: DataFrame, weights: Weights, num_buckets: int = 3000
) -> DataFrame:
    """The vectors: TF-IDF of the counts, L2-normalised (sums in bucket order,
    zero vectors stay zero), then min-max scaled playtime (0.5 when all
    equal) in slot ``num_buckets``, as a sparse vector struct."""
    text = unit_texts(counts, weights)
    lo, hi = weights.low, weights.high
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("avg_playtime") - lo) / (hi - lo))
    joined = rows.join(text, "row_ref", "left").withColumn("scaled", scaled)
    entries = F.concat(
        F.coalesce("e", F.array().cast("array<struct<bucket:int,v:double>>")),
        F.when(
            F.col("scaled") != 0,
            F.array(F.struct(F.lit(num_buckets).alias("bucket"), F.col("scaled").alias("v"))),
        ).otherwise(F.array().cast("array<struct<bucket:int,v:double>>")),
    )
    features = vec.sparse(
        num_buckets + 1,
        F.transform(entries, lambda x: x.getField("bucket")),
        F.transform(entries, lambda x: x.getField("v")),
    )
    return joined.select(
        "row_ref", "id", "app_name", "genres", "price", "avg_playtime", features.alias("features")
    )


def fit_vectors_by_counts(
    rows: DataFrame, reviews: DataFrame | None, num_buckets: int = 3000
) -> tuple[Weights, DataFrame]:
    counts = term_counts(rows, reviews, num_buckets)
    weights = fit_weights(rows, counts)
    return weights, weigh(rows, counts, weights, num_buckets)
