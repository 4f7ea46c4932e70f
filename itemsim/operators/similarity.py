"""Recommendations: score catalog rows against a seed's feature vector.

The score is the plain dot product of two hybrid vectors (L2-normalised text
plus scaled playtime), so it spans 0-2. Results are ranked by the score
rounded to 9 decimals, then id and the other output columns, so ties never
depend on partitioning.

A single seed is scored entirely in the JVM: the seed's dense vector is a
scalar subquery and each row's sparse (or dense) vector is multiplied with
higher-order functions, ending in a TakeOrderedAndProject. Many seeds go
through the tiled kernel in :mod:`itemsim.operators.tiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions import vectors as vec
from itemsim.functions.scalars import match_band, match_percent, price_label, rounded_score
from itemsim.operators.catalog_stats import normal_title
from itemsim.operators.graph import connected_components
from itemsim.operators.term_counts import Weights, term_counts, unit_texts
from itemsim.operators.tiles import threshold_links, top_depth
from itemsim.session import scratch_path

RESULT_COLUMNS = [
    "seed_id",
    "seed_title",
    "rank",
    "id",
    "app_name",
    "genres",
    "price",
    "score",
    "match_percent",
    "match_band",
    "price_label",
]
ORDER_COLUMNS = ["id", "app_name", "genres", "price"]


def dot_with(features: str, seed_vec: Column, upto: int | None = None) -> Column:
    """Dot product of a vector column with a dense ``array<double>``.

    Sparse rows multiply only their non-zeros; dense rows zip the arrays.
    ``upto`` restricts the product to slots below it.
    """
    u = F.col(features)
    zero = F.lit(0.0)

    def term(i, v):
        prod = v * F.element_at(seed_vec, i + 1)
        return prod if upto is None else F.when(i < upto, prod).otherwise(zero)

    sparse = F.aggregate(F.zip_with(u.indices, u.values, term), zero, lambda a, x: a + x)
    dense = F.aggregate(
        F.transform(u.values, lambda v, i: term(i, v)), zero, lambda a, x: a + x
    )
    return F.when(u.type == 0, sparse).otherwise(dense)


def slot_value(features: str, slot: int) -> Column:
    """One slot of a vector column (0 when a sparse vector omits it)."""
    u = F.col(features)
    pos = F.array_position(u.indices, slot)
    sparse = F.when(pos > 0, F.element_at(u.values, pos.cast("int"))).otherwise(F.lit(0.0))
    return F.when(u.type == 0, sparse).otherwise(F.element_at(u.values, slot + 1))


def _seed_scalar(seed_rows: DataFrame) -> Column:
    """The first seed row as a scalar subquery struct (null when there is none)."""
    return (
        seed_rows.orderBy("id", "row_ref")
        .limit(1)
        .select(
            F.struct(
                F.col("id").alias("id"),
                F.col("row_ref").alias("row_ref"),
                F.col("app_name").alias("title"),
                vec.to_array(F.col("features")).alias("vec"),
            )
        )
        .scalar()
    )


def _order(score: str = "score") -> list[Column]:
    return [rounded_score(score).desc(), *[F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]]


def _labelled(df: DataFrame) -> DataFrame:
    pct = match_percent("score")
    return df.select(
        "seed_id",
        "seed_title",
        F.col("rank").cast("int"),
        "id",
        "app_name",
        "genres",
        "price",
        "score",
        pct.alias("match_percent"),
        match_band(pct).alias("match_band"),
        price_label("price").alias("price_label"),
    )


def _ranked_top(scored: DataFrame, n: int) -> DataFrame:
    """The ``n`` best rows with their rank; the limit runs before the ranking
    window, so the window only ever sees ``n`` rows. Rows that look alike in
    every output column are told apart by row_ref."""
    order = [*_order(), F.col("row_ref")]
    top = scored.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def score_against_seed(vectors: DataFrame, seed_rows: DataFrame) -> DataFrame:
    """Every vectors row scored against the first of ``seed_rows`` (lowest id,
    then row_ref). No seed row gives no rows."""
    seed = _seed_scalar(seed_rows)
    cols = ["row_ref", "id", "app_name", "genres", "price", "features"]
    # The seed is projected first, once: a subquery may not sit inside a lambda.
    with_seed = (
        vectors.select(seed.alias("seed"), *cols)
        .where(F.col("seed").isNotNull())
        .select(
            F.col("seed.id").alias("seed_id"),
            F.col("seed.title").alias("seed_title"),
            F.col("seed.vec").alias("seed_vec"),
            *cols,
        )
    )
    return with_seed.select(
        "seed_id", "seed_title", *cols, dot_with("features", F.col("seed_vec")).alias("score")
    )


def recommend(vectors: DataFrame, title: str, k: int = 10) -> DataFrame:
    """Games like ``title``: the top k + 1 rows (seed included), then rows with
    the seed's title dropped; ranks keep their gaps, so 0 to k + 1 rows."""
    return _labelled(recommended_rows(vectors, title, k))


def recommended_rows(vectors: DataFrame, title: str, k: int = 10) -> DataFrame:
    """The rows that :func:`recommend` returns, with ``row_ref`` and ``features``."""
    scored = score_against_seed(vectors, vectors.where(F.col("app_name") == F.lit(title)))
    return _ranked_top(scored, k + 1).where(F.col("app_name") != F.lit(title))


def recommend_exclude_first(vectors: DataFrame, title: str, k: int = 10) -> DataFrame:
    """As :func:`recommend`, but the seed's title is removed before ranking, so
    exactly min(k, remaining) rows come back, ranked 1..n."""
    seeds = vectors.where(F.col("app_name") == F.lit(title))
    scored = score_against_seed(vectors, seeds).where(F.col("app_name") != F.lit(title))
    return _labelled(_ranked_top(scored, k))


def recommend_by_id(vectors: DataFrame, item_id: str, k: int = 10) -> DataFrame:
    """Recommendation for a game chosen by id: the seed is its first row; rows
    with that id or the seed's title are dropped after taking k + 1."""
    seeds = vectors.where(F.col("id") == F.lit(item_id))
    scored = score_against_seed(vectors, seeds)
    top = _ranked_top(scored, k + 1).where(
        (F.col("id") != F.lit(item_id)) & (F.col("app_name") != F.col("seed_title"))
    )
    return _labelled(top)


def _split_scores(vectors: DataFrame, seeds: DataFrame, text_slots: int, extra: list[Column]) -> DataFrame:
    """Every vectors row scored against the first of ``seeds``, split into text
    and usage parts. ``extra`` columns are evaluated beside the seed."""
    named = [c.alias(f"extra_{i}") for i, c in enumerate(extra)]
    keep = ["row_ref", "id", "app_name"]
    vec = F.col("seed_vec")
    text = dot_with("features", vec, upto=text_slots)
    usage = slot_value("features", text_slots) * F.element_at(vec, text_slots + 1)
    others = ["seed", *[f"extra_{i}" for i in range(len(extra))]]
    return (
        vectors.select(_seed_scalar(seeds).alias("seed"), *named, *keep, "features")
        .where(F.col("seed").isNotNull())
        .select(F.col("seed.vec").alias("seed_vec"), *others, *keep, "features")
        .select(*keep, text.alias("text_score"), usage.alias("usage_score"), *others)
        .withColumn("score", F.col("text_score") + F.col("usage_score"))
    )


def seed_scores(vectors: DataFrame, item_id: str, text_slots: int = 3000) -> DataFrame:
    """The full score column against one seed id, split into text and usage parts."""
    seeds = vectors.where(F.col("id") == F.lit(item_id))
    return _split_scores(vectors, seeds, text_slots, []).select(
        "row_ref", "id", "app_name", "score", "text_score", "usage_score"
    )


def seed_scores_by_title(vectors: DataFrame, title: str, text_slots: int = 3000) -> DataFrame:
    """As :func:`seed_scores` for the row that ``title`` stands for, with that
    row's ``seed_ref`` and ``seed_id`` and how many rows share the title. An
    unknown title gives no rows."""
    seeds = vectors.where(F.col("app_name") == F.lit(title))
    sharing = seeds.agg(F.count(F.lit(1))).scalar()
    return _split_scores(vectors, seeds, text_slots, [sharing]).select(
        "row_ref",
        "id",
        "app_name",
        "score",
        "text_score",
        "usage_score",
        F.col("seed.row_ref").alias("seed_ref"),
        F.col("seed.id").alias("seed_id"),
        F.col("extra_0").alias("titles_sharing"),
    )


def title_seeds(vectors: DataFrame, titles: DataFrame) -> DataFrame:
    """``seed_title, seed_id, seed_ref``: for each distinct title that names a
    catalog row, its lowest id (then row_ref). Aggregated with ``min`` over a
    struct, so a title shared by many rows never lands in one sorted group."""
    t = titles.where(F.col("title").isNotNull()).select("title").distinct()
    matches = vectors.select("app_name", "id", "row_ref").join(
        t, F.col("app_name") == F.col("title")
    )
    best = matches.groupBy("title").agg(F.min(F.struct("id", "row_ref")).alias("s"))
    return best.select(
        F.col("title").alias("seed_title"),
        F.col("s.id").alias("seed_id"),
        F.col("s.row_ref").alias("seed_ref"),
    )


def normal_title_seeds(vectors: DataFrame, titles: DataFrame) -> DataFrame:
    """``norm, seed_title, seed_id, seed_ref``: for each distinct normal form of
    ``titles`` that names a catalog row, its lowest id (then row_ref)."""
    wanted = titles.select(normal_title("title").alias("norm")).where("norm <> ''").distinct()
    rows = vectors.select(normal_title("app_name").alias("norm"), "id", "row_ref", "app_name")
    best = rows.join(wanted, "norm").groupBy("norm").agg(F.min(F.struct("id", "row_ref", "app_name")).alias("s"))
    return best.select(
        "norm",
        F.col("s.app_name").alias("seed_title"),
        F.col("s.id").alias("seed_id"),
        F.col("s.row_ref").alias("seed_ref"),
    )


def recommend_many(vectors: DataFrame, seeds: DataFrame, k: int = 10, **tiles) -> DataFrame:
    """:func:`recommend` for many seeds at once (``seed_title, seed_id, seed_ref``).

    The seed vectors join by row_ref; the tiled kernel returns each seed's
    top k + 1 over all rows; rows with the seed's title are then dropped.
    """
    seed_vecs = seeds.join(
        vectors.select(F.col("row_ref").alias("seed_ref"), "features"), "seed_ref"
    ).select(
        F.col("seed_title").alias("seed_key"),
        "seed_id",
        "features",
        F.lit(k + 1).alias("depth"),
    )
    top = top_depth(
        vectors,
        seed_vecs,
        dim=_dim(vectors),
        item_cols=["id", "app_name", "genres", "price"],
        order_cols=ORDER_COLUMNS,
        **tiles,
    )
    w = Window.partitionBy("seed_key").orderBy(*_order())
    ranked = (
        top.withColumn("rank", F.row_number().over(w))
        .join(seeds.select(F.col("seed_title").alias("seed_key"), "seed_id"), "seed_key")
        .withColumnRenamed("seed_key", "seed_title")
        .where(F.col("app_name") != F.col("seed_title"))
    )
    return _labelled(ranked)


def text_vectors(texts: DataFrame, weights: Weights, num_buckets: int = 3000) -> DataFrame:
    """``text, features``: each distinct text (``text``) in the feature space that
    ``weights`` were fitted for, with no playtime. The weights stay as they are."""
    none = F.lit(None).cast("string")
    rows = texts.select("text").distinct().select(
        F.col("text").alias("row_ref"), none.alias("id"), F.col("text").alias("app_name"), none.alias("genres"), none.alias("developer")
    )
    unit = unit_texts(term_counts(rows, None, num_buckets), weights)
    features = vec.sparse(num_buckets + 1, F.col("e.bucket"), F.col("e.v"))
    return unit.select(F.col("row_ref").alias("text"), features.alias("features"))


def recommend_for_texts(
    vectors: DataFrame, weights: Weights, requests: DataFrame, k: int = 10, **tiles
) -> DataFrame:
    """For each request (``request_id, title``), the ``k`` rows of ``vectors`` whose text is
    closest to the typed title. Playtime plays no part, and rows that share no weighed
    word with the title are left out, so a request can have fewer rows or none."""
    asked = text_vectors(requests.select(F.col("title").alias("text")), weights)
    seeds = asked.select(F.col("text").alias("seed_key"), "features", F.lit(k).alias("depth"))
    top = top_depth(
        vectors, seeds, dim=_dim(vectors), item_cols=["id", "app_name"], order_cols=["row_ref"], **tiles
    ).where(rounded_score("score") > 0)
    best_first = Window.partitionBy("seed_key").orderBy(rounded_score("score").desc(), "row_ref")
    ranked = top.withColumn("rank", F.row_number().over(best_first).cast("int"))
    return requests.join(ranked, F.col("title") == F.col("seed_key")).select(
        "request_id", "title", "rank", "row_ref", "id", "app_name", "score"
    )


def _dim(vectors: DataFrame) -> int:
    """Vector width, read from the ML attribute metadata when present."""
    meta = vectors.schema["features"].metadata or {}
    size = meta.get("ml_attr", {}).get("num_attrs")
    return int(size) if size else 3001


def all_items_top_k(vectors: DataFrame, k: int = 10, **tiles) -> DataFrame:
    """For every row, its k best other rows by score, then row_ref."""
    seeds = vectors.select(
        F.col("row_ref").alias("seed_key"),
        F.array("row_ref").alias("exclude_refs"),
        "features",
        F.lit(k).alias("depth"),
    )
    top = top_depth(
        vectors,
        seeds,
        dim=_dim(vectors),
        item_cols=["id"],
        order_cols=["row_ref"],
        **tiles,
    )
    w = Window.partitionBy("seed_key").orderBy(rounded_score("score").desc(), "row_ref")
    seed_ids = vectors.select(F.col("row_ref").alias("seed_key"), F.col("id").alias("seed_id"))
    return (
        top.withColumn("rank", F.row_number().over(w).cast("int"))
        .join(seed_ids, "seed_key")
        .select(
            F.col("seed_key").alias("seed_ref"), "seed_id", "rank", "row_ref", "id", "score"
        )
    )


def first_rows(vectors: DataFrame) -> DataFrame:
    """``id, seed_ref``: the smallest row_ref of each id."""
    return vectors.groupBy("id").agg(F.min("row_ref").alias("seed_ref"))


def most_played(catalog: DataFrame, elements: DataFrame) -> DataFrame:
    """``user_id, seed_id``: the catalog game each user played most (ties: the
    smaller id). Users who played none are left out."""
    ids = catalog.select(F.col("id").alias("item_id")).distinct()
    return (
        elements.where(F.col("playtime") > 0)
        .join(ids, "item_id", "left_semi")
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.col("playtime")).alias("neg"), "item_id")).alias("s"))
        .select("user_id", F.col("s.item_id").alias("seed_id"))
    )


def _similar_lists(vectors: DataFrame, depth: DataFrame, **tiles) -> DataFrame:
    """``seed_ref, similar``: the ``depth`` best rows of each seed row, best first,
    without rows that share its title."""
    seeds = depth.join(
        vectors.select(F.col("row_ref").alias("seed_ref"), F.col("app_name").alias("exclude_title"), "features"),
        "seed_ref",
    ).withColumnRenamed("seed_ref", "seed_key")
    top = top_depth(
        vectors, seeds, dim=_dim(vectors), item_cols=["id", "app_name"], order_cols=["row_ref"], **tiles
    )
    row = F.struct((-rounded_score("score")).alias("below"), "row_ref", "id", "app_name", "score")
    return top.groupBy(F.col("seed_key").alias("seed_ref")).agg(F.array_sort(F.collect_list(row)).alias("similar"))


def _unowned(users: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """``similar`` of each user's seed row, cut to the ``k`` best that the user does not
    own, and ``listed``, its length before."""
    new = F.filter("similar", lambda row: ~F.array_contains("owned", row.id))
    return users.join(lists, "seed_ref").select(
        "user_id", "seed_id", F.slice(new, 1, k).alias("similar"), F.size("similar").alias("listed")
    )


def user_recommendations(
    vectors: DataFrame, catalog: DataFrame, elements: DataFrame, k: int = 10, spare: int = 30, **tiles
) -> DataFrame:
    """For each library user, the k rows most like the game they played most,
    skipping games they own and rows titled like that game.

    Each seed row is scored once for all of its users and keeps ``k + spare``
    candidates. Users who own so many of them that fewer than k are left are
    served from a second, longer list: k and the rows of all owned games, which
    is as many as a user can lose. Rows sharing the seed's title are skipped
    while scoring, however many they are.
    """
    folder = scratch_path(vectors.sparkSession, "user-recommendations")
    owned = elements.where(F.col("item_id").isNotNull()).groupBy("user_id").agg(F.collect_set("item_id").alias("owned"))
    users = (
        most_played(catalog, elements)
        .join(first_rows(vectors).withColumnRenamed("id", "seed_id"), "seed_id")
        .join(owned, "user_id")
    )
    depth = users.select("seed_ref").distinct().withColumn("depth", F.lit(k + spare))
    _unowned(users, _similar_lists(vectors, depth, **tiles), k).write.parquet(folder)
    served = vectors.sparkSession.read.parquet(folder)
    # A shorter list than asked for has all rows of the catalog.
    is_short = (F.size("similar") < k) & (F.col("listed") == k + spare)
    if served.where(is_short).limit(1).count():
        short = users.join(served.where(is_short).select("user_id"), "user_id", "left_semi")
        rows_per_id = vectors.groupBy(F.col("id").alias("item_id")).agg(F.count(F.lit(1)).alias("n"))
        need = (
            short.select("user_id", "seed_ref", F.explode("owned").alias("item_id"))
            .join(rows_per_id, "item_id")
            .groupBy("seed_ref", "user_id")
            .agg((F.sum("n") + k).alias("need"))
        )
        depth = need.groupBy("seed_ref").agg(F.max("need").cast("int").alias("depth"))
        served = served.where(~is_short).unionByName(_unowned(short, _similar_lists(vectors, depth, **tiles), k))
    return served.select("user_id", "seed_id", F.posexplode("similar").alias("place", "row")).select(
        "user_id", "seed_id", (F.col("place") + 1).alias("rank"), "row.id", "row.app_name", "row.score"
    )


def similar_item_groups(
    vectors: DataFrame, threshold: float = 0.9, text_slots: int = 3000, **tiles
) -> DataFrame:
    """Rows linked by a text dot product of at least ``threshold``, grouped
    transitively; each group is named by its smallest row_ref. Rows of the same
    text are compared with others once."""
    u = F.col("features")
    slots = F.coalesce(u.indices, F.sequence(F.lit(0), u.size - 1))
    pairs = F.arrays_zip(slots.alias("slot"), u.values.alias("value"))
    texts = vectors.select("row_ref", "id", F.filter(pairs, lambda x: x.slot < text_slots).alias("text"))
    square = F.aggregate("text", F.lit(0.0), lambda total, x: total + x.value * x.value)
    # Equal texts are linked only if they are long enough; shorter ones stay apart.
    apart = F.when(square < threshold, F.col("row_ref")).otherwise("")
    texts = texts.withColumn("digest", F.sha2(F.concat_ws(" ", F.col("text").cast("string"), apart), 256))
    firsts = texts.groupBy("digest").agg(F.min("row_ref").alias("first_ref"))
    features = vec.sparse(text_slots, F.col("text.slot"), F.col("text.value")).alias("features")
    distinct = texts.join(firsts.select(F.col("first_ref").alias("row_ref")), "row_ref", "left_semi")
    labels = connected_components(
        threshold_links(distinct.select("row_ref", features), text_slots, threshold, **tiles)
    )
    grouped = (
        texts.select("row_ref", "id", "digest")
        .join(firsts, "digest")
        .join(labels.withColumnRenamed("node", "first_ref"), "first_ref", "left")
        .withColumn("group_ref", F.coalesce("label", "first_ref"))
    )
    sizes = grouped.groupBy("group_ref").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_ref").select("row_ref", "id", "group_ref", "group_size")
