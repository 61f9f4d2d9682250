"""Training-data jobs over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads its whole table with the
settings used in production and returns one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.mixing import mix_sources
from melodex.llm.neighbours import nearest_neighbours
from melodex.llm.packing import pack_documents
from melodex.llm.quality import classify_quality
from melodex.llm.ranking import rank_documents
from melodex.llm.repeats import remove_repeats
from melodex.llm.sharding import shard_documents
from melodex.llm.simhash import near_duplicates
from melodex.llm.surrogates import replace_personal_data
from melodex.llm.tokens import prefix_token_counts, tokenizer_file
from melodex.llm.vectors import similar_vectors
from melodex.sources.tables import read_table

SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
SHARDS = 40
TOKEN_LIMIT = 512
# Surrogates are only as secret as this key; a deployment passes its own to ``replace_personal_data``.
SURROGATE_KEY = "example key"


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), SURROGATE_KEY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), capacity=1024, with_ids=False)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by its id alone."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context limit."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(), TOKEN_LIMIT)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "budget_chars")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources, weighted 5, 2, 1 in turn, takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most_epochs=3)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 20 or more words that occurred before, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
