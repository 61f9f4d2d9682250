"""Mixing sources to target weights by an exact token budget per source.

Every document gets a hash-random key. Sorted by it, the documents of a source
are in random order, and the source gives its mix from the front of that order
until its budget is spent, going through all of it again where the budget is
larger than the source. Sizes are counted in white-space separated words.

The order is cut into equal key ranges. A hash spreads documents evenly over
them, so the sizes before each range come from a small table of sums, and only
the rows of one range are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 1024


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its word number ``words``, white space as it is."""
    pieces = F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), words)
    return F.concat_ws("", pieces)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Adds ``target`` to (source, source_size): what each source gives to the mix.

    Sources in code-point order, the empty name last, carry the ``weights`` in turn and
    share the sum of all sizes by them. No source gives more than
    ``most_epochs`` times its size; what it can't give is shared again among
    the others by weight. The capped sources are those with the least size
    for their weight, so running sums in that order show where capping ends.
    """
    total = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.nullif("source", F.lit("")).asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))
    ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), "source")
    ahead = ratio.rowsBetween(Window.unboundedPreceding, -1)
    # What one unit of weight gets if this source and all after it share the rest.
    share = (F.sum("source_size").over(total) - F.coalesce(F.sum("_cap").over(ahead), F.lit(0))) / (
        F.sum("_weight").over(total) - F.coalesce(F.sum("_weight").over(ahead), F.lit(0.0))
    )
    level = F.min(F.when(F.col("_share") * F.col("_weight") <= F.col("_cap"), F.struct("_rank", "_share"))).over(total)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * most_epochs)
        .withColumn("_share", share)
        .withColumn("_rank", F.row_number().over(ratio))
        .withColumn("_level", level)
        .select(
            "source",
            "source_size",
            F.when(F.col("_rank") >= F.col("_level._rank"), F.col("_level._share") * F.col("_weight"))
            .otherwise(F.col("_cap"))
            .cast("double")
            .alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``id_col``, ``size``, ``source_size``, ``target`` and ``taken``,
    with the columns named in ``keep``, their names after ``prefix``. A source's taken words add up to its
    target, rounded to a whole word: each document is taken once for every
    full pass over its source, and the last pass stops at the exact word, so
    at most one document per source is taken in part. The order depends on
    ids, sizes and ``seed`` alone, so reruns agree; rows equal in all of them
    change places without effect. A NULL text has no words; a NULL source is
    a source. An empty table gives no rows.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
        word_count(text_col).alias("_size"),
        key.alias("_key"),
        F.shiftrightunsigned(key, 64 - (RANGES - 1).bit_length()).alias("_range"),
        F.struct(F.lit(0).alias("_"), *[F.col(c) for c in keep]).alias("_kept"),
    )
    ranges = sized.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
    targets = source_targets(ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("_sum").alias("source_size")), weights, most_epochs)
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    plan = ranges.select("_source", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")).join(
        targets.withColumnRenamed("source", "_source"), "_source"
    )
    order = Window.partitionBy("_source", "_range").orderBy("_key", "_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("_ahead")
    return (
        sized.join(plan, ["_source", "_range"])
        .withColumn("_ahead", F.coalesce(F.sum("_size").over(order), F.lit(0)) + F.col("_before"))
        .select(
            F.col("_id").alias(id_col),
            F.col("_size").alias("size"),
            "source_size",
            "target",
            (passes * F.col("_size") + F.greatest(F.lit(0), F.least(left, F.col("_size")))).cast("long").alias("taken"),
            *[F.col(f"_kept.`{c}`").alias(prefix + c) for c in keep],
        )
    )


def take_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` that make up the mix of ``mix_sources``, with all their columns.

    A document taken several times has as many rows. One taken in part ends
    after its last word that is taken. Texts without words are left out.
    """
    mixed = mix_sources(docs, weights, most_epochs, seed, id_col, text_col, source_col, keep=docs.columns, prefix="_kept_")
    again = mixed.where("taken > 0").withColumn("_pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_pass") - 1) * F.col("size")).cast("int")
    text = F.col(f"_kept_{text_col}")
    return again.select(
        *[F.when(words < F.col("size"), _first_words(text, words)).otherwise(text).alias(c) if c == text_col else F.col(f"`_kept_{c}`").alias(c) for c in docs.columns]
    )
