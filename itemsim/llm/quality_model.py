"""Quality classifier learned from trusted good texts and unlabelled web text.

Nobody marks bad texts. The classifier minimises the non-negative
positive-unlabelled risk

    prior * mean(loss of trusted texts as good)
      + max(0, mean(loss of web texts as bad) - prior * mean(loss of trusted texts as bad))

with the logistic loss, where ``prior`` is the share of good texts in the web
text. The share is estimated first: among texts that a plain trusted-against-web
model scores highest, hardly any are bad, so the ratio of both kinds' shares
there bounds it from above.

The fit covers all web text: batches drawn at random from the whole table are
fitted side by side, each against the same trusted texts, and their weights are
averaged. Work grows with the table, the memory of a task doesn't.

Features are shares of character-class pairs and a few repetition measures, so
they describe how a text is written, not what it is about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.chunk_encoding import row_slices, text_bytes
from itemsim.llm.shingles import word_fingerprints

# Trusted texts that the model learns from, at most. Unlabelled texts have no such bound.
TRUSTED_ROWS = 20_000
# Unlabelled texts that one task fits at a time.
BATCH_ROWS = 20_000
BINS = 1000
STEPS = 200
KEPT_SCORE = 0.3
FEATURE_SCHEMA = "doc_id long, features binary"
AVERAGES_SCHEMA = "n long, averages array<double>"

# Classes of bytes: characters that a class lists, then ranges, then the rest.
CLASSES = (" ", "\n", "\t\r\v\f", ".", ",;:", "!", "?", "'\"`", "-_/\\", "()[]{}", "#*$%&", "|<>", "@=+~^")
RANGES = (("a", "z"), ("A", "Z"), ("0", "9"))
N_CLASSES = len(CLASSES) + len(RANGES) + 3
N_FEATURES = N_CLASSES**2 + 5


def _byte_classes() -> np.ndarray:
    out = np.full(256, N_CLASSES - 1, np.int64)
    for i, members in enumerate(CLASSES):
        out[list(members.encode())] = i
    for i, (first, last) in enumerate(RANGES, len(CLASSES)):
        out[ord(first) : ord(last) + 1] = i
    out[0x80:0xC0] = N_CLASSES - 2  # continuation bytes of other scripts
    out[0xC0:] = N_CLASSES - 3
    return out


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text of a large_string array without nulls.
    An empty text has zeros only."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(data):
        return out
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(n), sizes)
    kinds = _byte_classes()[data]
    inside = row[1:] == row[:-1]
    pairs = (row[1:] * N_CLASSES**2 + kinds[:-1] * N_CLASSES + kinds[1:])[inside]
    counts = np.bincount(pairs, minlength=n * N_CLASSES**2).reshape(n, -1)
    out[:, : N_CLASSES**2] = np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None])
    words, at = word_fingerprints(data, offsets)
    n_words = np.diff(at)
    of_word = np.repeat(np.arange(n), n_words)
    order = np.lexsort((words, of_word))
    again = (words[order][1:] == words[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])
    repeated = np.bincount(of_word[order][1:][again], minlength=n)
    twice = np.bincount(of_word[1:][(words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])], minlength=n)
    some = np.maximum(n_words, 1)
    out[:, -5:] = np.stack(
        [repeated / some, twice / some, np.log1p(sizes / some) / 5, np.log1p(n_words) / 10, n_words < 20], axis=1
    )
    return out


def feature_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` (half-precision numbers) of every whole ``text``; null texts are empty."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch.column("text")):
                rows = [x.tobytes() for x in text_features(texts).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows)), pa.array(rows, pa.binary())],
                    ["doc_id", "features"],
                )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(features, FEATURE_SCHEMA)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.float16).reshape(-1, N_FEATURES).astype(np.float32)


@dataclass(frozen=True)
class LinearModel:
    """Weights over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of a good text, from 0 to 1."""
        margin = ((features - self.mean) / self.scale).clip(-8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-margin.clip(-30, 30)))


def averages_row(n: int, averages: np.ndarray) -> dict[str, pa.Array]:
    """One row of AVERAGES_SCHEMA: averages over ``n`` rows."""
    return {"n": pa.array([n], pa.int64()), "averages": pa.array([averages.astype(np.float64)], pa.list_(pa.float64()))}


def overall_averages(parts: DataFrame) -> np.ndarray:
    """Averages over all rows, from those over disjoint parts of them (``n, averages``)."""
    rows = parts.select("n", F.posexplode("averages").alias("at", "average")).groupBy("at")
    return np.array([r[1] for r in rows.agg(F.sum(F.col("n") * F.col("average")) / F.sum("n")).orderBy("at").collect()])


def feature_scale(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each feature over all rows."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(2 * N_FEATURES)
        for batch in batches:
            x = _matrix(batch.column("features"))
            n += len(x)
            sums += np.concatenate((x.sum(axis=0, dtype=np.float64), np.einsum("ij,ij->j", x, x)))
        if n:
            yield pa.RecordBatch.from_pydict(averages_row(n, sums / n))

    mean, square = overall_averages(features.select("features").mapInArrow(moments, AVERAGES_SCHEMA)).reshape(2, -1)
    spread = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-2
    return mean.astype(np.float32), spread.astype(np.float32)


def fit_positive_unlabelled(
    trusted: np.ndarray,
    web: np.ndarray,
    prior: float,
    mean: np.ndarray,
    scale: np.ndarray,
    non_negative: bool = True,
    penalty: float = 1e-2,
) -> LinearModel:
    """Minimise the risk by full gradient steps (Adam). While the estimated
    loss of bad texts is negative, steps lead back out of that overfitting.
    With ``non_negative`` off, web texts count as bad: the plain model."""
    p, u = trusted - mean, web - mean
    for x in (p, u):  # in place: these are the largest arrays of the fit
        x /= scale
        np.clip(x, -8, 8, out=x)
    w, first, second = (np.zeros(len(mean) + 1, np.float32) for _ in range(3))
    for step in range(1, STEPS + 1):
        good_p, good_u = (1 / (1 + np.exp(-(x @ w[:-1] + w[-1]).clip(-30, 30))) for x in (p, u))
        # Slopes of log(1 + exp(-m)) and log(1 + exp(m)) are score - 1 and score.
        as_good = (good_p - 1) * prior / len(p)
        if non_negative:
            loss_u, loss_p = (-np.log1p(-np.minimum(g, 1 - 1e-6)).mean() for g in (good_u, good_p))
            if loss_u - prior * loss_p >= 0:
                on_p, on_u = as_good - prior * good_p / len(p), good_u / len(u)
            else:
                on_p, on_u = prior * good_p / len(p), -good_u / len(u)
        else:
            on_p, on_u = as_good, (1 - prior) * good_u / len(u)
        slope = np.append(p.T @ on_p + u.T @ on_u + penalty * w[:-1], on_p.sum() + on_u.sum()).astype(np.float32)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LinearModel(mean, scale, w[:-1], float(w[-1]))


def score_rows(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score`` to feature rows, and drop the features."""
    shared = features.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(_matrix(batch.column("features"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(score, "doc_id long, score double")


def class_prior(scored: DataFrame) -> float:
    """The share of good rows among all rows of ``scored`` (``score, trusted``).

    For every score limit the share of all rows above it is at least the
    prior times the trusted rows' share above it. The smallest ratio, with a
    margin for chance, is the estimate.
    """
    level = F.least(F.floor(F.col("score") * BINS), F.lit(BINS - 1)).alias("level")
    bins = scored.groupBy(level).agg(F.count("*").alias("n"), F.count_if("trusted").alias("good")).collect()
    n, good = np.zeros(BINS), np.zeros(BINS)
    for row in bins:
        n[row["level"]], good[row["level"]] = row["n"], row["good"]
    if not good.sum():
        return 0.5
    above, trusted_above = np.cumsum(n[::-1]) / n.sum(), np.cumsum(good[::-1]) / good.sum()
    margin = np.sqrt(1 / n.sum()) + np.sqrt(1 / good.sum())
    usable = trusted_above > 0.1
    ratio = (above[usable] / trusted_above[usable]) + margin / trusted_above[usable]
    at = int(ratio.argmin())
    return float(np.clip(above[usable][at] / trusted_above[usable][at], 0.05, 0.95))


def fit_quality_model(
    features: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS, batch_rows: int = BATCH_ROWS
) -> LinearModel | None:
    """Fit on feature rows and the ids of trusted good texts (``doc_id``).

    At most ``trusted_rows`` trusted texts, drawn by a hash of their id, are
    learned from. All feature rows are, in random batches of about
    ``batch_rows``. None if there is no trusted text to learn from.
    """
    spark = features.sparkSession
    trusted = trusted.select("doc_id").distinct()
    drawn = features.join(trusted, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    good = _matrix(drawn.select("features").toArrow()["features"])
    if not len(good):
        return None
    mean, scale = feature_scale(features)
    shared = spark.sparkContext.broadcast(good)
    batches = -(-features.count() // batch_rows)
    # Places of rows in the stored table, not ids, deal the batches: ids may repeat.
    batch = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches)).alias("batch")

    def fit(prior: float, non_negative: bool) -> LinearModel:
        def fit_batch(rows: pa.Table) -> pa.Table:
            web = _matrix(rows["features"])
            model = fit_positive_unlabelled(shared.value, web, prior, mean, scale, non_negative)
            return pa.table(averages_row(len(web), np.append(model.weights, model.bias)))

        fitted = features.select(batch, "features").groupBy("batch").applyInArrow(fit_batch, AVERAGES_SCHEMA)
        weights = overall_averages(fitted).astype(np.float32)
        return LinearModel(mean, scale, weights[:-1], float(weights[-1]))

    marked = score_rows(features, fit(0.5, False)).join(trusted.withColumn("known", F.lit(True)), "doc_id", "left")
    prior = class_prior(marked.select("score", F.coalesce("known", F.lit(False)).alias("trusted")))
    return fit(prior, True)


def held_out(folds: int = 5) -> Column:
    """Whether a document's label is kept for evaluation: one fold of five, by the id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def trusted_texts(labels: DataFrame) -> DataFrame:
    """Ids of the texts that ``labels`` calls good, outside the held-out fold."""
    return labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id")


def keep_good_texts(docs: DataFrame, labels: DataFrame, folder: str, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """The rows of ``docs`` whose score reaches KEPT_SCORE, with all their columns.

    The model is fitted as in ``score_quality`` and then applied to each row in
    place, so no text is shuffled. Without a trusted text all rows stay.
    """
    spark = docs.sparkSession
    feature_rows(docs).write.parquet(f"{folder}/features")
    features = spark.read.schema(FEATURE_SCHEMA).parquet(f"{folder}/features")
    model = fit_quality_model(features.where(~held_out()), trusted_texts(labels), trusted_rows)
    if model is None:
        return docs
    shared = spark.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in row_slices(batch.column("text")):
                good = shared.value.scores(text_features(texts)) >= KEPT_SCORE
                yield batch.slice(first, len(texts)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, labels: DataFrame, folder: str, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    Trusted texts are those that ``labels`` (``doc_id, quality``) gives quality
    1, outside the held-out fold; other labels are not used. Feature rows are
    stored under ``folder``, so texts are read once. Null and empty texts are
    scored like any other. Without a trusted text every score is 0.5. Repeated
    and null ids are scored row by row.
    """
    spark = docs.sparkSession
    feature_rows(docs).write.parquet(f"{folder}/features")
    features = spark.read.schema(FEATURE_SCHEMA).parquet(f"{folder}/features")
    model = fit_quality_model(features.where(~held_out()), trusted_texts(labels), trusted_rows)
    scored = score_rows(features, model) if model else features.select("doc_id", F.lit(0.5).alias("score"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted")
    )
