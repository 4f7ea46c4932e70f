"""Stupid-backoff language-model scores of whole documents.

A word after its context scores ``count(context, word) / count(context)``. If
the corpus never continues the context that way, the context loses its first
word and the score a factor ``backoff``. Counts come from the whole corpus
without the scored document, so no text vouches for itself.

Most longer n-grams occur once in the whole corpus, and such a one counts for
nothing: without its own document there is none. So documents are saved in chunks,
and their n-grams travel in two steps:

* Each chunk lists short codes of its word pairs and triples, about a byte each, and
  learns which of them another chunk has too.
* An n-gram whose pairs and triples all repeat is listed in full, with its count.
  Each hash bucket adds up the lists of all chunks and answers each list with
  corpus-wide counts, in the same order.

Equal short codes of different n-grams only let a few more through. An n-gram travels
once for each chunk, not for each occurrence, so even the commonest one makes no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.chunk_encoding import row_slices, text_bytes
from itemsim.llm.fingerprints import mix
from itemsim.llm.shingles import word_fingerprints
from itemsim.operators.tiles import read_tiles
from itemsim.session import scratch_path

ORDER = 5
BACKOFF = 0.4
CHUNK_BYTES = 16 << 20
WORD = "[^ \\t-\\r]+"
# Repeated short codes are looked up by this many of their last bits.
_MARK_BITS = 26
_ROWS_AT_ONCE = 4096
TEXT_SCHEMA = "chunk long, doc_id long, text string, n_words long"
LIST_SCHEMA = "chunk int, bucket int, n int, codes binary, counts binary"
ANSWER_SCHEMA = "chunk int, bucket int, n int, elsewhere binary, totals binary"
SCORE_SCHEMA = "doc_id long, n_words long, n_backoffs long, log_score double"


def gram_codes(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1 .. order the n-gram that ends at each word (0 where the text
    has fewer words before), and the index of each text's first word."""
    grams: list[list[np.ndarray]] = [[] for _ in range(order)]
    counts = []
    for _, part in row_slices(texts):
        words, at = word_fingerprints(*text_bytes(part))
        place = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
        code = words
        for n in range(order):
            if n:
                code = np.concatenate((np.zeros(1, np.uint64), code[:-1]))[: len(words)]
                code = np.where(place >= n, mix(code * np.uint64(3) + words), np.uint64(0))
            grams[n].append(code | np.uint64(1))
            grams[n][-1][place < n] = 0
        counts.append(np.diff(at))
    joined = [np.concatenate(g) if g else np.zeros(0, np.uint64) for g in grams]
    return joined, np.concatenate(([0], np.cumsum(np.concatenate(counts) if counts else [])))


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with their bytes regrouped by significance, so that the
    zeros of small numbers lie together."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def from_planes(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers that ``to_planes`` wrote."""
    size = np.dtype(kind).itemsize
    planes = pa.decompress(data, n * size, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(size, n).T.copy().view(kind).ravel()


def numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes in ascending order, each code's place among them and their
    counts. As ``np.unique``, but faster: leading bits are sorted together with the
    position, which leaves next to nothing for the slower sort by index."""
    bits = len(codes).bit_length()
    dropped = max(0, int(codes.max(initial=0)).bit_length() + bits - 64)
    packed = codes >> np.uint64(dropped) << np.uint64(bits) | np.arange(len(codes), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    if dropped:
        order = order[np.argsort(codes[order], kind="stable")]
    codes = codes[order]
    new = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return codes[starts], place, np.diff(np.append(starts, len(codes)))


def save_chunks(docs: DataFrame, folder: str) -> None:
    """Write ``doc_id, text`` rows with their numbers of words, about ``CHUNK_BYTES`` of
    text to each folder ``chunk=...``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for first, part in row_slices(batch.column("text")):
                size = len(text_bytes(part)[0])
                if held and held + size > CHUNK_BYTES:
                    chunk, held = chunk + 1, 0
                held += size
                ids = batch.column("doc_id").slice(first, len(part))
                n_words = pc.count_substring_regex(part, pattern=WORD).cast(pa.int64())
                columns = [pa.array(np.full(len(part), chunk)), ids, part.cast(pa.string()), n_words]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "doc_id", "text", "n_words"])

    docs.mapInArrow(cut, TEXT_SCHEMA).write.partitionBy("chunk").option("compression", "zstd").parquet(folder)


def bucket_starts(buckets: int) -> np.ndarray:
    """The smallest n-gram code of each bucket; buckets divide the codes evenly."""
    return np.array([b * (1 << 64) // buckets for b in range(buckets)], np.uint64)


def bucket_count(text_bytes: int) -> int:
    """Two buckets for each chunk of text, so that one bucket's share of all
    chunks stays about half the n-grams of one chunk, whatever the corpus size."""
    return 2 * max(1, -(-text_bytes // CHUNK_BYTES))


def short_codes(grams: list[np.ndarray], dropped: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of word pairs and triples without their last ``dropped`` bits, and their counts."""
    codes = np.concatenate([np.zeros(0, np.uint64), *(g[g > 0] for g in grams[1:3])])
    return np.unique(codes >> np.uint64(dropped), return_counts=True)


def may_repeat(grams: list[np.ndarray], elsewhere: np.ndarray, dropped: int) -> list[np.ndarray]:
    """For each list of n-grams, which of them may occur more than once in the corpus.
    ``elsewhere`` says which of the chunk's short codes other chunks have."""
    codes, counts = short_codes(grams, dropped)
    last = np.uint64((1 << _MARK_BITS) - 1)
    marked = np.zeros(1 << _MARK_BITS, bool)
    marked[codes[elsewhere | (counts > 1)] & last] = True
    masks = [grams[0] > 0]
    for n, g in enumerate(grams[1:], 2):
        # An n-gram repeats only if the shorter ones at its start and end do.
        some = (g > 0) & masks[-1] & np.append(False, masks[-1])[: len(g)]
        masks.append(some & marked[g >> np.uint64(dropped) & last] if n <= 3 else some)
    return masks


def code_lists(chunk: int, codes: np.ndarray, counts: np.ndarray | None, starts: np.ndarray) -> pa.RecordBatch:
    """Ascending codes by bucket, as steps from one to the next. A chunk without any has
    one empty list, so that it gets an answer too."""
    cuts = [*np.searchsorted(codes, starts).tolist(), len(codes)]
    parts = [(b, x, y) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x] or [(0, 0, 0)]
    columns = [
        pa.array([chunk] * len(parts), pa.int32()),
        pa.array([b for b, _, _ in parts], pa.int32()),
        pa.array([y - x for _, x, y in parts], pa.int32()),
        pa.array([to_planes(np.diff(codes[x:y], prepend=np.uint64(0))) for _, x, y in parts], pa.binary()),
        pa.array([None if counts is None else to_planes(counts[x:y].astype(np.uint32)) for _, x, y in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "bucket", "n", "codes", "counts"])


def listed_codes(lists: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(from_planes(c, n, np.uint64), dtype=np.uint64) for c, n in zip(lists["codes"].to_pylist(), lists["n"].to_pylist())]


def answers(lists: pa.Table, name: str, found: list[bytes]) -> pa.RecordBatch:
    """One answer for each list, in the column ``name``."""
    rows = lists.select(["chunk", "bucket", "n"])
    for column in ("elsewhere", "totals"):
        rows = rows.append_column(column, pa.array(found if column == name else [None] * len(found), pa.binary()))
    return rows.combine_chunks().to_batches()[0]


def codes_elsewhere(lists: pa.Table) -> pa.RecordBatch:
    """For each short code of each chunk's list, one bit: whether another chunk has it."""
    codes = listed_codes(lists)
    least = min((int(c[0]) for c in codes if len(c)), default=0)
    most = max((int(c[-1]) for c in codes if len(c)), default=0)
    places = [(c - np.uint64(least)).astype(np.int64) for c in codes]
    chunks = np.zeros(most - least + 1, np.uint8)
    for p in places:
        chunks[p] = np.minimum(chunks[p] + 1, 2)
    return answers(lists, "elsewhere", [to_planes(np.packbits(chunks[p] > 1)) for p in places])


def corpus_counts(lists: pa.Table) -> pa.RecordBatch:
    """For each list, the corpus-wide counts of its n-grams."""
    codes = listed_codes(lists)
    counts = [from_planes(c, len(x), np.uint32) for c, x in zip(lists["counts"].to_pylist(), codes)]
    _, place, _ = numbered(np.concatenate(codes))
    totals = np.bincount(place, np.concatenate(counts))[place].astype(np.uint64)
    parts = np.split(totals, np.cumsum([len(x) for x in codes])[:-1])
    return answers(lists, "totals", [to_planes(t) for t in parts])


def answered(rows: pa.Table, name: str) -> Iterator[tuple[bytes, int]]:
    """A chunk's answers in the order of its codes, with the number of codes."""
    rows = rows.filter(pc.is_valid(rows[name])).sort_by("bucket")
    return zip(rows[name].to_pylist(), rows["n"].to_pylist())


def elsewhere_flags(rows: pa.Table) -> np.ndarray:
    bits = [np.unpackbits(from_planes(x, -(-n // 8), np.uint8), count=n) for x, n in answered(rows, "elsewhere")]
    return np.concatenate(bits).astype(bool)


def for_each(rows: DataFrame, key: str, n: int, result: Callable[[int, pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """``result`` of all rows with the same ``key`` (0 .. n - 1), each in a task of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            for number in pc.unique(table[key]).to_pylist():
                yield result(number, table.filter(pc.equal(table[key], number)))

    return rows.repartitionById(n, F.col(key)).mapInArrow(run, schema)


def score_chunk(
    texts: pa.Array, elsewhere: np.ndarray, dropped: int, totals: np.ndarray, n_words: int, order: int, backoff: float
) -> np.ndarray:
    """Words, backoffs and log score of each text. ``totals`` has the corpus counts of
    the chunk's distinct n-grams that may repeat, in ascending order."""
    grams, at = gram_codes(texts, order)
    masks = may_repeat(grams, elsewhere, dropped)
    found, place, _ = numbered(np.concatenate([g[m] for g, m in zip(grams, masks)]))
    if len(found) != len(totals):
        raise ValueError("counts do not belong to these texts")
    sizes = np.diff(at)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # Codes of one document are counted as (document, n-gram) pairs.
    pair = np.concatenate([doc[m] for m in masks]) * len(found) + place
    _, back, own = numbered(pair.astype(np.uint64))
    rest = totals[place].astype(np.float64) - own[back]
    others = []  # how often each n-gram occurs in other documents
    for m, part in zip(masks, np.split(rest, np.cumsum([m.sum() for m in masks])[:-1])):
        others.append(np.zeros(len(doc)))
        others[-1][m] = part
    # Unknown words count as seen once among the other documents' words.
    score = np.log(np.maximum(others[0], 1) / np.maximum(n_words - sizes[doc], 1))
    levels = np.zeros(len(doc))
    for n in range(1, order):
        context = np.concatenate((np.zeros(1), others[n - 1][:-1]))[: len(doc)]
        seen = (others[n] > 0) & (context > 0)
        # A text's first words have no such context and stay as they are.
        missed = (grams[n] > 0) & ~seen
        score = np.where(seen, np.log(np.maximum(others[n], 1) / np.maximum(context, 1)), score + missed * np.log(backoff))
        levels = np.where(seen, 0, levels + missed)
    return np.column_stack((sizes, *(np.bincount(doc, x, minlength=len(sizes)) for x in (levels > 0, score))))


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_backoffs`` (words scored with a shortened
    context), ``log_score`` (sum of natural logarithms) and ``mean_log_score``.

    ``order`` is the length of the longest n-grams: a word is scored after up to
    ``order - 1`` words. A null or empty text has no words, score 0 and no mean. Repeated rows and
    null ids are scored row by row. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "ngram-scores")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    save_chunks(docs, f"{folder}/texts")
    saved = spark.read.schema(TEXT_SCHEMA).parquet(f"{folder}/texts")
    size = F.sum(F.octet_length("text").cast("long"))
    chunks = saved.groupBy("chunk").agg(F.sum("n_words").alias("n_words"), size.alias("size")).orderBy("chunk").collect()
    names, n_chunks = [c.chunk for c in chunks], max(1, len(chunks))
    n_words, n_bytes = sum(c.n_words for c in chunks), sum(c.size for c in chunks)
    starts, dropped = bucket_starts(bucket_count(n_bytes)), 64 - max(16, n_bytes.bit_length())

    def texts_of(chunk: int) -> tuple[pa.Table, pa.Array]:
        rows = pa.concat_tables(read_tiles(f"{folder}/texts/chunk={names[chunk]}", _ROWS_AT_ONCE))
        return rows, rows["text"].cast(pa.large_string()).combine_chunks()

    def list_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (x for batch in batches for x in batch.column(0).to_pylist()):
            codes, _ = short_codes(gram_codes(texts_of(chunk)[1], min(order, 3))[0], dropped)
            yield code_lists(chunk, codes, None, starts >> np.uint64(dropped))

    def list_full(chunk: int, rows: pa.Table) -> pa.RecordBatch:
        grams, _ = gram_codes(texts_of(chunk)[1], order)
        masks = may_repeat(grams, elsewhere_flags(rows), dropped)
        return code_lists(chunk, *np.unique(np.concatenate([g[m] for g, m in zip(grams, masks)]), return_counts=True), starts)

    def score(chunk: int, rows: pa.Table) -> pa.RecordBatch:
        members, texts = texts_of(chunk)
        totals = np.concatenate([from_planes(x, n, np.uint64) for x, n in answered(rows, "totals")])
        found = score_chunk(texts, elsewhere_flags(rows), dropped, totals, n_words, order, backoff)
        columns = [members["doc_id"].combine_chunks(), *(found[:, i].astype(np.int64) for i in (0, 1)), found[:, 2]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_words", "n_backoffs", "log_score"])

    short = spark.range(0, len(chunks), 1, n_chunks).mapInArrow(list_short, LIST_SCHEMA)
    for_each(short, "bucket", len(starts), lambda _, lists: codes_elsewhere(lists), ANSWER_SCHEMA).write.parquet(f"{folder}/elsewhere")
    elsewhere = spark.read.schema(ANSWER_SCHEMA).parquet(f"{folder}/elsewhere")
    full = for_each(elsewhere, "chunk", n_chunks, list_full, LIST_SCHEMA)
    totals = for_each(full, "bucket", len(starts), lambda _, lists: corpus_counts(lists), ANSWER_SCHEMA)
    scored = for_each(totals.union(elsewhere), "chunk", n_chunks, score, SCORE_SCHEMA)
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
