"""Review and library reports: per-game review volume, parsed dates and votes,
frequent words, owners and playtime, quarantined library rows, orphans and
approximate distinct counts and quantiles."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions.scalars import clean_text, decimal_to_double
from itemsim.operators.activity import library_elements, review_elements

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def review_stats_by_item(user_reviews: DataFrame) -> DataFrame:
    """Per game review count, recommend share and mean text length, after
    collapsing repeated (user, item, posted, text) elements."""
    el = review_elements(user_reviews, "posted", "recommend")
    uniq = el.groupBy("user_id", "item_id", "posted", "review").agg(
        F.max("recommend").alias("recommend")
    )
    return (
        uniq.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(F.when(F.col("recommend"), True)).alias("recommended"),
            F.count("recommend").alias("_rated"),
            F.avg(F.length("review")).alias("mean_chars"),
        )
        .select(
            "item_id",
            "reviews",
            "recommended",
            F.when(F.col("_rated") > 0, F.col("recommended") / F.col("_rated")).alias(
                "recommend_share"
            ),
            "mean_chars",
        )
    )


def _month_number(name) -> F.Column:
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(MONTH_NAMES, start=1))):
        expr = F.when(name == m, F.lit(i)).otherwise(expr)
    return expr


_MONTH_ALT = "|".join(MONTH_NAMES)
POSTED = rf"^Posted ({_MONTH_ALT}) ([0-9]{{1,2}})(?:, ([0-9]{{4}}))?\.$"
EDITED = rf"^Last edited ({_MONTH_ALT}) ([0-9]{{1,2}}), ([0-9]{{4}})\.$"


def _date(y, m, d) -> F.Column:
    return F.try_to_date(F.concat_ws("-", y, m.cast("string"), d), "yyyy-M-d")


def review_dates(user_reviews: DataFrame) -> DataFrame:
    """Posted and edited texts parsed into dates; a posted text without a year
    keeps month and day and is flagged."""
    el = review_elements(user_reviews, "posted", "last_edited")
    posted = F.col("posted")
    ok = posted.rlike(POSTED)
    month = F.when(ok, _month_number(F.regexp_extract(posted, POSTED, 1)))
    day = F.when(ok, F.regexp_extract(posted, POSTED, 2).cast("int"))
    year = F.when(ok, F.nullif(F.regexp_extract(posted, POSTED, 3), F.lit("")))
    edited = F.col("last_edited")
    eok = edited.rlike(EDITED)
    edited_date = F.when(
        eok,
        _date(
            F.regexp_extract(edited, EDITED, 3),
            _month_number(F.regexp_extract(edited, EDITED, 1)),
            F.regexp_extract(edited, EDITED, 2),
        ),
    )
    return el.select(
        "user_id",
        "item_id",
        F.when(year.isNotNull(), _date(year, month, day.cast("string"))).alias("posted_date"),
        month.alias("posted_month"),
        day.alias("posted_day"),
        (ok & year.isNull()).alias("year_missing"),
        edited_date.alias("edited_date"),
    ).withColumn("year_missing", F.coalesce("year_missing", F.lit(False)))


def num(c, pat: str, group: int) -> F.Column:
    """A captured digit run as bigint; null if it overflows."""
    return F.regexp_extract(c, pat, group).try_cast("bigint")


HELPFUL = r"^([0-9]+) of ([0-9]+) people \([0-9]+%\) found this review helpful$"
FUNNY_MANY = r"^([0-9]+) people found this review funny$"


def review_helpfulness(user_reviews: DataFrame) -> DataFrame:
    el = review_elements(user_reviews, "helpful", "funny")
    h, f = F.col("helpful"), F.col("funny")
    yes = F.when(h.rlike(HELPFUL), num(h, HELPFUL, 1)).when(h == "No ratings yet", F.lit(0))
    total = F.when(h.rlike(HELPFUL), num(h, HELPFUL, 2)).when(h == "No ratings yet", F.lit(0))
    funny = (
        F.when(f == "", F.lit(0))
        .when(f == "1 person found this review funny", F.lit(1))
        .when(f.rlike(FUNNY_MANY), num(f, FUNNY_MANY, 1))
    )
    return el.select(
        "user_id",
        "item_id",
        yes.cast("bigint").alias("helpful_yes"),
        total.cast("bigint").alias("helpful_total"),
        funny.cast("bigint").alias("funny_votes"),
    )


def top_review_words(reviews: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent non-empty words after the feature cleaning.

    Each review contributes its tokens (occurrences) and its distinct tokens
    (documents) in one exploded stream, aggregated map-side per word.
    """
    df = reviews.where(F.col("review").isNotNull()).select(clean_text("review").alias("text_clean"))
    df = Tokenizer(inputCol="text_clean", outputCol="words").transform(df)
    df = StopWordsRemover(inputCol="words", outputCol="kept").transform(df)
    kept = F.filter("kept", lambda t: t != "")
    tagged = F.concat(
        F.transform(kept, lambda t: F.struct(t.alias("w"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(
            F.array_distinct(kept),
            lambda t: F.struct(t.alias("w"), F.lit(0).alias("o"), F.lit(1).alias("d")),
        ),
    )
    counts = (
        df.select(F.explode(tagged).alias("e"))
        .groupBy(F.col("e.w").alias("word"))
        .agg(F.sum("e.o").alias("occurrences"), F.sum("e.d").alias("documents"))
    )
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "word",
        F.col("occurrences").cast("bigint"),
        F.col("documents").cast("bigint"),
    )


def owners_per_item(user_libraries: DataFrame) -> DataFrame:
    """Distinct owners, players and recent players per game, plus total
    minutes over distinct (user, game, playtime text) entries.

    Three aggregations, each keyed finer than the next, so a game owned by
    everybody is only ever summed map-side."""
    el = library_elements(user_libraries).where(F.col("item_id").isNotNull())
    entries = el.groupBy("item_id", "user_id", "playtime_text").agg(
        F.first("playtime").alias("playtime"),
        F.max(F.col("playtime_2weeks") > 0).alias("recent"),
    )
    per_user = entries.groupBy("item_id", "user_id").agg(
        F.sum("playtime").alias("minutes"),
        F.max(F.col("playtime") > 0).alias("played"),
        F.max("recent").alias("recent"),
    )
    return per_user.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count(F.when(F.col("played"), True)).alias("players"),
        F.count(F.when(F.col("recent"), True)).alias("recent_players"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("total_minutes"),
    )


def top_played_games(owners: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    titles = catalog.groupBy(F.col("id").alias("item_id")).agg(F.min("app_name").alias("app_name"))
    order = [F.col("total_minutes").desc(), F.col("item_id").asc()]
    top = owners.orderBy(*order).limit(n)
    return (
        top.join(titles, "item_id", "left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "item_id",
            "app_name",
            "total_minutes",
            "owners",
        )
    )


def library_anomalies(user_libraries: DataFrame) -> DataFrame:
    """Distinct library rows whose claimed count, playtimes or item ids look wrong."""
    rows = user_libraries.dropDuplicates()
    items = F.col("items")
    length = F.when(items.isNull(), F.lit(None).cast("int")).otherwise(F.size(items))
    bad = F.size(
        F.filter(items, lambda e: decimal_to_double(e.getField("playtime_forever")).isNull())
    )
    ids = F.transform(items, lambda e: e.getField("item_id"))
    dup = F.size(ids) - F.size(F.array_distinct(ids))
    flagged = rows.select(
        "user_id",
        "account_id",
        "items_count",
        length.alias("list_length"),
        (F.coalesce(length, F.lit(0)) != F.col("items_count")).alias("count_mismatch"),
        F.coalesce(bad, F.lit(0)).cast("bigint").alias("bad_playtimes"),
        F.coalesce(dup, F.lit(0)).cast("bigint").alias("duplicate_items"),
    )
    return flagged.where(
        F.col("count_mismatch") | (F.col("bad_playtimes") > 0) | (F.col("duplicate_items") > 0)
    )


def orphan_reviews(catalog: DataFrame, reviews: DataFrame, user_libraries: DataFrame) -> DataFrame:
    """Item ids used by reviews or libraries that no catalog row has."""
    r = reviews.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("review_rows")
    )
    u = (
        library_elements(user_libraries)
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("usage_rows"))
    )
    ids = catalog.select(F.col("id").alias("item_id")).distinct()
    return (
        r.join(u, "item_id", "full")
        .join(ids, "item_id", "left_anti")
        .select(
            "item_id",
            F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_rows"),
            F.coalesce("usage_rows", F.lit(0)).cast("bigint").alias("usage_rows"),
        )
    )


def items_without_signals(catalog: DataFrame, reviews: DataFrame, usage: DataFrame) -> DataFrame:
    ids = catalog.select("id").distinct()
    reviewed = (
        reviews.where(F.col("review").isNotNull() & F.col("item_id").isNotNull())
        .select(F.col("item_id").alias("id"))
        .distinct()
        .withColumn("has_reviews", F.lit(True))
    )
    used = (
        usage.where(F.col("playtime_forever").isNotNull() & F.col("item_id").isNotNull())
        .select(F.col("item_id").alias("id"))
        .distinct()
        .withColumn("has_usage", F.lit(True))
    )
    return (
        ids.join(reviewed, "id", "left")
        .join(used, "id", "left")
        .select(
            "id",
            F.coalesce("has_reviews", F.lit(False)).alias("has_reviews"),
            F.coalesce("has_usage", F.lit(False)).alias("has_usage"),
        )
        .where(~(F.col("has_reviews") & F.col("has_usage")))
    )


def approx_playtime_quantiles(user_libraries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per game from mergeable quantile summaries
    (rank error about 1/accuracy of the entries)."""
    el = library_elements(user_libraries).where(
        F.col("item_id").isNotNull() & F.col("playtime").isNotNull()
    )
    q = F.percentile_approx("playtime", [0.5, 0.9], accuracy)
    return el.groupBy("item_id").agg(F.count(F.lit(1)).alias("entries"), q.alias("q")).select(
        "item_id", "entries", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )


def approx_reviewers_per_item(user_reviews: DataFrame, feed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct reviewers per game from HyperLogLog sketches over the dump and
    the feed (about 1.04 / sqrt(2^lg_k) relative error)."""
    dump = review_elements(user_reviews).select("item_id", "user_id")
    live = feed.select("item_id", "user_id")
    both = dump.unionByName(live).where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    return both.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("estimate")
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names; tests compare the reports above with them.
REVIEW_STATS_SQL = """
WITH el AS (SELECT user_id, unnest(reviews) AS r FROM user_reviews),
uniq AS (
  SELECT user_id, r.item_id AS item_id, r.posted AS posted, r.review AS review,
         max(r.recommend) AS recommend
  FROM el GROUP BY user_id, r.item_id, r.posted, r.review
)
SELECT item_id,
       count(*) AS reviews,
       count(*) FILTER (WHERE recommend) AS recommended,
       CASE WHEN count(recommend) > 0
            THEN (count(*) FILTER (WHERE recommend)) / count(recommend) END AS recommend_share,
       avg(length(review)) AS mean_chars
FROM uniq WHERE item_id IS NOT NULL GROUP BY item_id
"""

REVIEW_VOTES_SQL = r"""
WITH el AS (SELECT user_id, unnest(reviews) AS r FROM user_reviews)
SELECT user_id, r.item_id AS item_id,
  CASE WHEN regexp_matches(r.helpful, '^([0-9]+) of ([0-9]+) people \([0-9]+%\) found this review helpful$')
       THEN TRY_CAST(regexp_extract(r.helpful, '^([0-9]+) of', 1) AS BIGINT)
       WHEN r.helpful = 'No ratings yet' THEN 0 END AS helpful_yes,
  CASE WHEN regexp_matches(r.helpful, '^([0-9]+) of ([0-9]+) people \([0-9]+%\) found this review helpful$')
       THEN TRY_CAST(regexp_extract(r.helpful, '^[0-9]+ of ([0-9]+) people', 1) AS BIGINT)
       WHEN r.helpful = 'No ratings yet' THEN 0 END AS helpful_total,
  CASE WHEN r.funny = '' THEN 0
       WHEN r.funny = '1 person found this review funny' THEN 1
       WHEN regexp_matches(r.funny, '^([0-9]+) people found this review funny$')
       THEN TRY_CAST(regexp_extract(r.funny, '^([0-9]+) people', 1) AS BIGINT) END AS funny_votes
FROM el
"""

OWNERS_SQL = r"""
WITH el AS (
  SELECT user_id, it.item_id AS item_id, it.playtime_forever AS playtime_text,
         CASE WHEN regexp_matches(it.playtime_forever,
                '^[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\x0B\f\r]*$')
              THEN CAST(regexp_extract(it.playtime_forever,
                '^[ \t\n\x0B\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\x0B\f\r]*$', 1) AS DOUBLE)
         END AS playtime,
         it.playtime_2weeks AS recent
  FROM (SELECT user_id, unnest(items) AS it FROM user_libraries)
  WHERE it.item_id IS NOT NULL
),
entries AS (
  SELECT item_id, user_id, playtime_text, any_value(playtime) AS playtime, max(recent > 0) AS recent
  FROM el GROUP BY item_id, user_id, playtime_text
),
per_user AS (
  SELECT item_id, user_id, sum(playtime) AS minutes, max(playtime > 0) AS played, max(recent) AS recent
  FROM entries GROUP BY item_id, user_id
)
SELECT item_id,
       count(*) AS owners,
       count(*) FILTER (WHERE played) AS players,
       count(*) FILTER (WHERE recent) AS recent_players,
       coalesce(sum(minutes), 0.0) AS total_minutes
FROM per_user GROUP BY item_id
"""

LIBRARY_ANOMALIES_SQL = r"""
WITH rows AS (SELECT DISTINCT * FROM user_libraries),
flagged AS (
  SELECT user_id, account_id, items_count,
         CAST(len(items) AS INTEGER) AS list_length,
         coalesce(len(items), 0) <> items_count AS count_mismatch,
         CAST(coalesce(len(list_filter(items, lambda e: NOT coalesce(regexp_matches(e.playtime_forever,
              '^[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\x0B\f\r]*$'), false))), 0) AS BIGINT)
           AS bad_playtimes,
         CAST(coalesce(len(items) - len(list_distinct(list_transform(items, lambda e: e.item_id)))
              - CASE WHEN list_contains(list_transform(items, lambda e: e.item_id IS NULL), true) THEN 1 ELSE 0 END, 0)
              AS BIGINT) AS duplicate_items
  FROM rows
)
SELECT * FROM flagged WHERE count_mismatch OR bad_playtimes > 0 OR duplicate_items > 0
"""

# Spark's default English stop words (StopWordsRemover), in its own order; the
# reference SQL below needs them as a literal list.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

_STOP_WORDS_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

TOP_REVIEW_WORDS_SQL = rf"""
WITH el AS (SELECT unnest(reviews) AS r FROM user_reviews),
docs AS (
  SELECT row_number() OVER () AS rid,
         lower(regexp_replace(r.review, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS clean
  FROM el WHERE r.review IS NOT NULL
),
words AS (SELECT rid, unnest(regexp_split_to_array(clean, '[ \t\n\x0B\f\r]')) AS word FROM docs),
kept AS (SELECT rid, word FROM words WHERE word <> '' AND word NOT IN ({_STOP_WORDS_SQL})),
counts AS (
  SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS documents FROM kept GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
       word, occurrences, documents
FROM counts
ORDER BY occurrences DESC, word
LIMIT 100
"""
