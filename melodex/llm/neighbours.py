"""Nearest neighbours of query vectors through an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, so two small
codebooks divide the space into the square of their size in cells. A query
visits cells in order of the summed distance of its halves to the two
centroids, taken from a heap, until they hold a set share of all vectors.
Those are ranked by exact cosine.

Codebooks are trained on a bounded sample; every vector is indexed. Data
without clusters, where all distances are nearly alike, needs a large share,
clustered data a small one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.llm.vectors import usable
from melodex.session import stored

TRAINING_ROWS = 10_000
BLOCK_ROWS = 4_096


def codebook(points: np.ndarray, size: int, seed: int, rounds: int = 20) -> np.ndarray:
    """k-means centroids of ``points``; at most one per distinct point."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre."""
    return (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells by summed half distance until they hold ``enough`` vectors; a cell is i * len(second) + j."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(second) + columns[j])
        if counts[cell]:
            cells.append(cell)
            seen += counts[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    centroids: int = 32,
    visited_share: float = 0.7,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of largest cosine for every row where ``is_query`` holds, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the exact
    cosine in double precision; ties go to the smaller id. A query visits at
    least ``visited_share`` of all vectors and never fewer than there are
    needed for ``k`` answers. Vectors that are NULL, zero, or hold a NULL or
    non-finite component take no part; all others have one length. No usable
    vector, no rows.
    """
    rows = stored(
        vectors.where(usable(vector_col)).select(
            F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
        ),
        "usable_vectors",
    )
    answer = f"query_id long, rank int, `{id_col}` long, score double"
    sample = rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(TRAINING_ROWS).select("vector").collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], answer)
    points = units(np.array([r.vector for r in sample]))
    half = max(1, points.shape[1] // 2)
    books = codebook(points[:, :half], centroids, seed), codebook(points[:, half:], centroids, seed + 1)

    def halves(batch_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = units(batch_vectors)
        return distances(unit[:, :half], books[0]), distances(unit[:, half:], books[1])

    def matrix(column: pa.Array) -> np.ndarray:
        return np.asarray(column.flatten()).reshape(len(column), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = halves(matrix(batch.column("vector")))
            cells = first.argmin(axis=1) * len(books[1]) + second.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], [*batch.schema.names, "cell"])

    index = stored(rows.mapInArrow(place, "id long, vector array<double>, query boolean, cell long"), "vector_index")
    # One row per cell: at most the square of the codebook size.
    sizes = {r.cell: r["count"] for r in index.groupBy("cell").count().collect()}
    counts = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    counts[list(sizes)] = list(sizes.values())
    enough = max(k + 1, int(np.ceil(visited_share * counts.sum())))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [visited_cells(a, b, counts, enough) for a, b in zip(*halves(matrix(batch.column("vector"))))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], ["id", "vector", "cells"])

    # Cells of more than BLOCK_ROWS vectors are dealt out in blocks, and their queries go to each.
    blocks = F.element_at(F.lit([int(-(-n // BLOCK_ROWS)) or 1 for n in counts]), (F.col("cell") + 1).cast("int"))
    entries = index.select("cell", F.pmod(F.xxhash64("id"), blocks).alias("block"), "id", "vector")
    asked = (
        index.where("query")
        .select("id", "vector")
        .mapInArrow(visit, "id long, vector array<double>, cells array<long>")
        .select("id", "vector", F.explode("cells").alias("cell"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
    )

    def rank(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(queries):
            found = found.sort_values("id")
            ids, near = found["id"].to_numpy(), units(np.stack(found["vector"]))
            for query, unit in zip(queries["id"], units(np.stack(queries["vector"]))):
                # Summed row by row, so that equal vectors have equal scores wherever they stand.
                scores = (near * unit).sum(axis=1)
                scores[ids == query] = -np.inf
                best = np.argsort(-scores, kind="stable")[:k]
                best = best[scores[best] > -np.inf]
                out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})

    ranked = entries.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInPandas(rank, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
