"""From raw documents to packed training sequences.

Five stages: low-quality documents go, one document of each group of
near-duplicates stays, personal data is replaced, sources are mixed to target
weights, and the texts are packed into sequences. Each stage is a function of
(spark, docs, data_dir) whose result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.jobs import FINGERPRINT_BITS, SHINGLE_WORDS, SURROGATE_KEY
from melodex.llm.mixing import take_mix
from melodex.llm.packing import pack_documents
from melodex.llm.quality import drop_rejected
from melodex.llm.simhash import keep_one_per_group
from melodex.llm.surrogates import replace_personal_data
from melodex.llm.tokens import tokenizer_file
from melodex.session import stored
from melodex.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return drop_rejected(docs, read_table(spark, data_dir, "labels")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs, SHINGLE_WORDS, FINGERPRINT_BITS).select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data; ``n_chars`` follows the new text."""
    replaced = replace_personal_data(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the weighted mix, once for every time that they are taken."""
    mixed = take_mix(docs, weights=(5, 2, 1), most_epochs=3)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all texts, packed into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=1024)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("personal data", replace_private_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_").replace("-", "_"))
    return docs
