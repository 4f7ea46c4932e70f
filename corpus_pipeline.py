"""Turn a table of raw documents into packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame
that is written as Parquet and read again as the next stage's documents, so a
failed run repeats one stage at most. All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemsim.llm import near_dups, packing, quality_model, quality_rules
from itemsim.llm.chunk_encoding import read_vocabulary
from itemsim.llm.queries import BYTE_BPE, BYTE_BPE_END, SEQUENCE_TOKENS
from itemsim.session import scratch_path
from itemsim.sources.tables import read_table, table_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    labels = read_table(spark, table_path(sf_dir, "labels"))
    return quality_model.keep_good_texts(docs, labels, scratch_path(spark, "quality-model"))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the weakly supervised rules accept."""
    return quality_rules.keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dups.keep_first_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.token_pieces(docs, read_vocabulary(BYTE_BPE), BYTE_BPE_END, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_poor_texts),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_table(spark, path)
    return docs
