"""Generic relational building blocks used by the star builders and reports.

All of them are declarative DataFrame plans; none collects data to the
driver except bounded scalars (a row count or a maximum id).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.session import stored


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Every row whose ``version`` equals the largest ``version`` of its key, ties kept.

    Rows with a NULL key or version never qualify. Written as ``rank() == 1``
    so Spark plans a partial window-group limit before the shuffle: each map
    task forwards only its own top-ranked rows per key, so a key holding a
    large share of all rows does not ship them all to one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (
        filter_not_null(df, [*keys, version])
        .withColumn("_version_rank", F.rank().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def with_neighbour(
    df: DataFrame, key: str, block: str, order: str, value: str, name: str, following: bool = False
) -> DataFrame:
    """Add ``name``: ``value`` of the row before each row of the same ``key``, or of the ``following`` one; NULL without one.

    ``block`` cuts the time line of a key into stretches in ``order``, such
    as days. A window holds one stretch; what lies across its edge comes from
    a second window over one row per stretch. ``value`` must not be NULL.
    """
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = df.groupBy(key, block).agg(edge(value, order).alias("_edge"))
    across = edges.select(key, block, step("_edge").over(Window.partitionBy(key).orderBy(block)).alias("_across"))
    inside = df.withColumn("_inside", step(value).over(Window.partitionBy(key, block).orderBy(order)))
    return inside.join(across, [key, block]).withColumn(name, F.coalesce("_inside", "_across")).drop("_inside", "_across")


def probably_in(df: DataFrame, keys: Sequence[str], other: DataFrame, other_keys: Sequence[str], bits: int = 1 << 25) -> DataFrame:
    """Every row of ``df`` whose ``keys`` occur as ``other_keys`` in ``other``, and few of the rest.

    Spares most rows of a large ``df`` the shuffle of an exact join that
    follows. Each task gets a map of ``bits`` bits with the hashes of
    ``other``, so its size is bounded; if ``other`` is large, more rows stay.
    Both keys must have the same types.
    """
    slot = F.col("_slot")
    word, bit = F.shiftright(slot, 6).alias("_word"), slot.bitwiseAND(63).cast("int")
    hashed = other.select(F.xxhash64(*other_keys).bitwiseAND(bits - 1).alias("_slot"))
    words = hashed.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    rows = df.withColumn("_slot", F.xxhash64(*keys).bitwiseAND(bits - 1)).withColumn("_word", word)
    return rows.join(F.broadcast(words), "_word").where(F.getbit("_bits", bit) == 1).select(*df.columns)


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, planned as a bounded top-k, not a full sort."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in tie_break]).limit(k)


def enforce_not_null(df: DataFrame, cols: Iterable[str], table: str = "table") -> DataFrame:
    """Fail the job that evaluates ``df`` if a listed column is NULL in any row.

    The check is part of each guarded column's expression, so a write of the
    result fails in its tasks and the aborted write commits no rows.
    """
    guarded = set(cols)
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in guarded:
            msg = f"NULL in required column {table}.{name}"
            c = F.when(c.isNull(), F.raise_error(F.lit(msg))).otherwise(c).alias(name)
        out.append(c)
    return df.select(*out)


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with the number of NULLs it holds (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)")


def audit_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with how many rows hold each."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)


def assign_surrogate_key(
    df: DataFrame, name: str, order_cols: Sequence[str], start: int | Column = 0, distinct: bool = False
) -> DataFrame:
    """Prepend a dense id ``start, start+1, ...`` in ascending ``order_cols`` order, NULLs last.

    The rows are range-partitioned and sorted by a distributed sort, and
    stored with their position inside their partition. A table of
    per-partition row counts (one row per partition) supplies the offset of
    each partition. No step moves all rows into one task. Ids equal a global
    row number when the ordering columns make rows unique.

    With ``distinct`` repeated rows get one id together. Equal rows meet in
    one range, so this takes no shuffle besides that of the sort.
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    ordered = df.repartitionByRange(*order).distinct().sortWithinPartitions(*order) if distinct else df.orderBy(*order)
    tagged = stored(ordered.withColumn("_row_tag", F.monotonically_increasing_id()), "ordered_rows")
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_row_tag"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_row_tag") - F.shiftleft(F.col("_part"), 33)
    ids = (start_col + F.col("_offset") + position).cast("bigint").alias(name)
    return tagged.join(F.broadcast(offsets), "_part").select(ids, *[F.col(c) for c in df.columns])
