"""Stable assignment of documents to shards by jump consistent hashing.

A key jumps from shard to ever larger shard, each jump a pseudo-random number
seeded by the key, and stays where the next jump would leave the range. No
table of shards is kept, and appending a shard moves only the keys whose next
jump lands on it. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024
QUICK_JUMPS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of each key; a NULL key counts as a value of its own.

    The jump after shard b goes to floor((b + 1) / u) for the next uniform u
    of the key. Jumps number about ln(shards), so few steps nearly always do;
    keys not settled by then take as many as the range allows.
    """

    def steps(state: Column, first: int, last: int) -> Column:
        def step(s: Column, i: Column) -> Column:
            u = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + F.lit(1)) / F.lit(float(1 << 53))
            landed = F.least(F.floor((s["next"] + 1) / u), F.lit(shards)).cast("long")
            moved = F.struct(s["next"].alias("at"), landed.alias("next"))
            return F.when(s["next"] < shards, moved).otherwise(s)

        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, step)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    state = steps(start, 1, min(QUICK_JUMPS, shards))
    if shards > QUICK_JUMPS:
        state = F.when(state["next"] >= shards, state).otherwise(steps(state, QUICK_JUMPS + 1, shards))
    return state["at"].cast("int")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place of every document, decided by its id and the number of shards alone.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and 16 more),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard if
    there were one more. Slots count from 0 without gaps in each shard. A
    shard is numbered in ``SLICES`` slices by hash of the id, with the row
    counts of the slices (at most shards x slices rows) as offsets, so no
    task holds a whole shard. A NULL text counts as empty; rows with the same
    id share a shard and take slots of their own. Only the columns named are
    read.
    """
    key = F.col(id_col)
    sliced = docs.select(
        key.alias("_id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slice")), F.lit(SLICES)).alias("_slice"),
    )
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("shard", "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_slice").orderBy("_id", "size", "text_crc32")
    return (
        sliced.join(offsets, ["shard", "_slice"])
        .withColumn("slot", (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard")
    )
