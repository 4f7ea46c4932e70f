"""Entry points over a folder of Parquet tables, one for each operator: they
read the whole table, run the operator and return its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.llm import (
    byte_pieces,
    chat_perspectives,
    cover_tree,
    near_dups,
    ngram_scores,
    packing,
    private_spans,
    quality_model,
    quality_rules,
    token_records,
    web_archive,
)
from itemsim.llm.chunk_encoding import read_vocabulary
from itemsim.session import scratch_path
from itemsim.sources.tables import read_table, table_path

WORD_BPE = "word_bpe_49k.json"
WORD_BPE_END = 2
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_END = 2
SEQUENCE_TOKENS = 1024
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def token_record_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as record files, read them back and digest them."""
    folder = scratch_path(spark, "token-records")
    docs = read_table(spark, table_path(sf_dir, "documents"))
    index = token_records.write_token_records(docs, folder, read_vocabulary(WORD_BPE), WORD_BPE_END)
    return token_records.record_digests(spark, index, folder)


def byte_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary and digest both."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    return byte_pieces.round_trip_digests(docs, read_vocabulary(BYTE_RANKS))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents' ids into sequences of at most SEQUENCE_TOKENS."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    pieces = packing.token_pieces(docs, read_vocabulary(BYTE_BPE), BYTE_BPE_END, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose five-word shingle sets are at least 85 % alike."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    return near_dups.near_duplicates(docs, width=5, percent=85)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with the positive-unlabelled quality classifier."""
    docs, labels = (read_table(spark, table_path(sf_dir, t)) for t in ("documents", "labels"))
    return quality_model.score_quality(docs, labels, scratch_path(spark, "quality-model"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base conditions and weakly supervised verdict of every document."""
    counted = quality_rules.text_counts(read_table(spark, table_path(sf_dir, "documents")))
    # The counts are read twice, the texts once.
    folder = scratch_path(spark, "quality-rules")
    counted.drop("text", "lang", "source", "n_chars").write.parquet(folder)
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept p_good"
    return quality_rules.judge(read_table(spark, folder)).select(*columns.split())


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as seekable web archives and read every record back."""
    folder = scratch_path(spark, "web-archive")
    index = web_archive.write_bundles(read_table(spark, table_path(sf_dir, "pages")), folder)
    return web_archive.read_records(spark, index, folder)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by the n-grams of all other documents."""
    return ngram_scores.backoff_scores(read_table(spark, table_path(sf_dir, "documents")))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    codes = cover_tree.whole_numbers(read_table(spark, table_path(sf_dir, "embeddings")), factor=64.0)
    return cover_tree.exact_top_k(codes, F.col("vec_id") % 20 == 0, k=20)


def chat_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations, rendered from every participant's perspective."""
    return chat_perspectives.render_perspectives(read_table(spark, table_path(sf_dir, "conversations")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    found = private_spans.find_private_spans(docs, scratch_path(spark, "private-spans"))

    def count_of(kind: int) -> Column:
        return F.size(F.filter("rules", lambda s: s.kind == kind)).cast("long").alias(f"n_{private_spans.KINDS[kind]}")

    counts = map(count_of, range(len(private_spans.KINDS)))
    by_place = lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.stop.alias("stop"))
    spans = F.array_sort(F.transform(F.concat("rules", "added"), by_place))
    digest = F.sha2(private_spans.as_text(F.col("rules")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, private_spans.as_text(spans).alias("spans"))
