"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random: signs flipped, then a fast Hadamard transform,
three times over. Its hash is the axis it then lies closest to, with the
direction. Two such hashes make a bucket. Besides the closest axis the next
ones are probed too, so vectors near each other hardly ever miss. Longer vectors
miss more often in one table, so the number of tables follows from their length
and the share of links that may be lost.

Exact copies count as one vector with a weight. Within buckets, vectors are
compared in blocks of bounded size by matrix products in double precision. A
block returns counts and one link per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.llm.groups import smallest_linked, whole_groups
from melodex.operators.components import connected_components
from melodex.session import stored

BLOCK_ROWS = 1_024
TRIAL_ROUNDS, TRIAL_PAIRS = 5, 1_000


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    step = 1
    while step < x.shape[1]:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def bucket_keys(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Keys of the ``tables`` x ``probes`` ** 2 buckets of each vector, ascending."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    random, keys = np.random.default_rng([seed, size]), []
    for table in range(tables):
        axes = []
        for _ in range(2):
            rotated = padded
            for _ in range(3):
                rotated = hadamard(rotated * random.choice([-1.0, 1.0], size))
            closest = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :probes]
            axes.append(2 * closest + (np.take_along_axis(rotated, closest, axis=1) > 0))
        keys += [(table * 2 * size + axes[0][:, i]) * 2 * size + axes[1][:, j] for i, j in product(range(min(probes, size)), repeat=2)]
    return np.sort(np.stack(keys, axis=1), axis=1)


def missed_share(length: int, cosine: float, probes: int, seed: int) -> float:
    """The share of random pairs of vectors at ``cosine`` that have no bucket of one table in common."""
    random, missed = np.random.default_rng([seed, length]), 0
    for trial in range(TRIAL_ROUNDS):
        a, b = random.normal(size=(2, TRIAL_PAIRS, length))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = cosine * a + np.sqrt(max(0.0, 1 - cosine**2)) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
        mine, theirs = np.split(bucket_keys(np.concatenate([a, b]), 1, probes, seed + trial), 2)
        missed += int((~(mine[:, :, None] == theirs[:, None, :]).any(axis=(1, 2))).sum())
    return missed / (TRIAL_ROUNDS * TRIAL_PAIRS)


def tables_needed(length: int, cosine: float, probes: int, seed: int, lost: float) -> int:
    """Tables in which at most the share ``lost`` of the pairs at ``cosine`` never meet."""
    trials = TRIAL_ROUNDS * TRIAL_PAIRS
    missed = min(max(missed_share(length, cosine, probes, seed), 1 / trials), 1 - 1 / trials)
    return int(np.ceil(np.log(lost) / np.log(missed)))


def _block_links(left: dict, right: dict | None, key: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector of a block pair: its id, the weight of its links first met here, and a vector it is connected to."""
    other = left if right is None else right
    a, b = np.nonzero(left["unit"] @ other["unit"].T >= least)
    if right is None:
        a, b = a[a < b], b[a < b]
    ids = left["id"] if right is None else np.concatenate([left["id"], right["id"]])
    weights = left["weight"] if right is None else np.concatenate([left["weight"], right["weight"]])
    # A pair that already met in a bucket with a smaller key was counted there.
    first = np.ones(len(a), dtype=bool)
    for i in range(0, len(a), 65_536):
        mine, theirs = left["keys"][a[i : i + 65_536]], other["keys"][b[i : i + 65_536]]
        for column in range(mine.shape[1]):
            earlier = mine[:, column]
            first[i : i + 65_536] &= ~((earlier < key) & (theirs == earlier[:, None]).any(axis=1))
    b = b if right is None else b + len(left["id"])
    counted = np.bincount(a[first], weights[b[first]], len(ids)) + np.bincount(b[first], weights[a[first]], len(ids))
    return ids, counted.astype(np.int64), smallest_linked(ids, a, b)


def _group_links(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of all block pairs in a table of whole groups; only linked vectors are returned."""
    table = table.combine_chunks()
    column = {name: np.asarray(table[name]) for name in ("length", "key", "low", "high", "own", "id", "weight")}
    flat, keys = (np.asarray(table[name].combine_chunks().flatten()) for name in ("vector", "keys"))
    key_at = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(table["keys"])))])
    changes = np.zeros(max(0, table.num_rows - 1), dtype=bool)
    for name in ("length", "key", "low", "high"):
        changes |= np.diff(column[name]) != 0
    cuts = np.concatenate([[0], np.flatnonzero(changes) + 1, [table.num_rows]])
    at = np.concatenate([[0], np.cumsum(column["length"])])
    found = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a < 2:
            continue
        unit = flat[at[a] : at[b]].reshape(b - a, -1)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        block = {"id": column["id"][a:b], "weight": column["weight"][a:b], "unit": unit, "keys": keys[key_at[a] : key_at[b]].reshape(b - a, -1)}
        left = column["own"][a:b] == column["low"][a]
        sides = (block, None) if left.all() else ({k: v[left] for k, v in block.items()}, {k: v[~left] for k, v in block.items()})
        ids, counts, roots = _block_links(*sides, int(column["key"][a]), least)
        linked = (roots != ids) | (counts > 0)
        found.append((ids[linked], counts[linked], roots[linked]))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))


def similar_vectors(
    vectors: DataFrame,
    least: float = 0.95,
    tables: int = 6,
    probes: int = 2,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lost: float = 1 / 50_000,
) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group what is linked.

    Returns ``id_col``, ``n_links`` (other vectors linked directly, copies
    counted one by one), ``component_id`` (smallest id reachable) and ``kept``
    (whether that is the row itself). Ids are longs. A vector that is NULL,
    zero, or holds a NULL or non-finite component links with nothing; vectors
    of different length neither. Other columns are ignored. Of the links at the
    cosine ``least`` about the share ``lost`` may be missed, of closer ones
    fewer; there are as many tables as that takes, and never below ``tables``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    classes = stored(
        rows.where(usable("vector")).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "distinct_vectors"
    )

    lengths = [r.length for r in classes.select(F.size("vector").alias("length")).distinct().collect()]
    tables_of = {n: max(tables, tables_needed(n, least, probes, seed, lost)) for n in lengths}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch.column(2).offsets))
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                keys = bucket_keys(np.asarray(part.column(2).flatten()).reshape(-1, length), tables_of[int(length)], probes, seed)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*part.schema.names, "keys"])

    hashed_rows = classes.select("id", "weight", "vector").mapInArrow(hashed, "id long, weight long, vector array<double>, keys array<long>")
    hashed_rows = stored(hashed_rows, "hashed_vectors")
    entries = hashed_rows.select(F.size("vector").alias("length"), F.explode("keys").alias("key"))
    blocks = entries.groupBy("length", "key").count().where("count > 1").select(
        "length", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = (
        hashed_rows.withColumn("length", F.size("vector"))
        .withColumn("key", F.explode("keys"))
        .join(blocks, ["length", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("length", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "weight", "vector", "keys")
    )
    group = ["length", "key", "low", "high"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, len(group)):
            ids, counts, roots = _group_links(table, least)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(roots)], ["id", "links", "root"])

    met = members.repartition(*group).sortWithinPartitions(*group).mapInArrow(compared, "id long, links long, root long")
    met = stored(met.where("id is not null"), "vector_links")
    components = connected_components(met, "id", "root").withColumnRenamed("node", "id")
    linked = (
        classes.join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return (
        rows.select("id", F.when(usable("vector"), F.col("vector")).alias("vector"))
        .join(linked, "vector", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
    )
