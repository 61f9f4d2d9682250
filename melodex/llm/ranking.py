"""Ranked search over whole texts by hashed max-sketches.

A document's score for a query sums, over the query's terms, a weight that
falls with the number of documents holding the term, times an impact that
grows with the term's occurrences and falls with the document's length. All
impacts of a document are folded into a sketch: each term is hashed to a slot,
and a slot keeps the largest impact that falls into it. What a sketch holds at
the slots of a query can only be too large, so one matrix product gives upper
bounds for a block of documents and all queries. Documents are then scored
exactly by descending bound, until the bound falls below the worst score among
the best found so far.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.llm.tokens import text_slices

SLOTS = 4_096
SKETCHED_DOCUMENTS = 1_000  # documents whose sketches a task holds at once
QUERIES_PER_PASS = 2_000  # more queries take further passes over the documents
# Every ASCII character but letters and digits separates terms; A to Z become lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


def impact(tf, length):
    """Whole-number impact of ``tf`` occurrences in a document of relative ``length`` (100: average)."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def relative_length(n, documents: int, total: int):
    """Length of a document of ``n`` terms against the average, drawn towards it by a quarter."""
    return 25 + 75 * n * documents // total


class Queries:
    """Term weights of a block of queries, and their places in sketches."""

    def __init__(self, queries: list[Counter], weights: dict[bytes, int]):
        self.terms = [[(t, weights[t] * n) for t, n in q.items() if weights[t]] for q in queries]
        slots = sorted({zlib.crc32(t) % SLOTS for q in self.terms for t, _ in q})
        self.column = np.full(SLOTS, -1)
        self.column[slots] = np.arange(len(slots))
        self.weights = np.zeros((len(slots), len(queries)))
        for i, query in enumerate(self.terms):
            for t, w in query:
                self.weights[self.column[zlib.crc32(t) % SLOTS], i] += w

    def bounds(self, counts: list[Counter], lengths: np.ndarray) -> np.ndarray:
        """No document's score for any query exceeds its bound (documents x queries)."""
        sizes = np.fromiter(map(len, counts), np.int64, len(counts))
        held = np.fromiter(map(zlib.crc32, chain.from_iterable(counts)), np.int64, sizes.sum()) % SLOTS
        tf = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, len(held))
        row, column = np.repeat(np.arange(len(counts)), sizes), self.column[held]
        used = column >= 0
        sketches = np.zeros((len(counts), len(self.weights)))
        np.maximum.at(sketches, (row[used], column[used]), impact(tf, lengths[row])[used].astype(float))
        return sketches @ self.weights

    def score(self, query: int, counts: Counter, length: int) -> int:
        return sum(w * impact(counts[t], length) for t, w in self.terms[query] if t in counts)


def term_statistics(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with any term, all their terms, and how many documents hold each of the ``wanted`` terms.

    ``docs`` has the text in its second column.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, total = Counter(), 0, 0
        for _, texts in text_slices(batches):
            for found in map(terms, texts):
                held.update(wanted.intersection(found))
                documents += bool(found)
                total += len(found)
        rows = [(b"", documents), (b" ", total), *held.items()]  # no term is empty or a blank
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["term", "n"])

    sums = docs.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(r.term): r.n for r in sums.collect()}
    return found.pop(b"", 0), found.pop(b" ", 0), found


def _search(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """(query, doc, score): the ``k`` best documents of each task for each of ``texts``."""
    counted = [Counter(terms(t or "")) for t in texts]
    wanted = set(chain.from_iterable(counted))
    documents, total, held = term_statistics(docs, wanted)
    queries = Queries(counted, {t: floor(1000 * log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in wanted})

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in texts]
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for i in range(0, batch.num_rows, SKETCHED_DOCUMENTS):
                for ids, slice_texts in text_slices([batch.slice(i, SKETCHED_DOCUMENTS)]):
                    found = list(map(terms, slice_texts))
                    lengths = relative_length(np.array(list(map(len, found)), dtype=object), documents, max(1, total)).astype(np.int64)
                    counts = list(map(Counter, found))
                    bounds = queries.bounds(counts, lengths)
                    for q, top in enumerate(best):
                        column = bounds[:, q]
                        possible = np.flatnonzero(column >= (-top[-1][0] if len(top) == k else 1))
                        for d in possible[np.argsort(-column[possible])].tolist():
                            if len(top) == k and column[d] < -top[-1][0]:
                                break
                            if score := queries.score(q, counts[d], int(lengths[d])):
                                insort(top, (-score, ids[d] is None, ids[d]))
                                del top[k:]
        rows = [(q, doc, -score) for q, top in enumerate(best) for score, _, doc in top]
        if rows:
            query, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())], ["query", "doc", "score"])

    return docs.mapInArrow(rank, f"query int, doc {docs.schema[0].dataType.simpleString()}, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each item, best first.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``. Equal
    scores rank by ascending document id, NULL last. Documents without a term
    of the item do not appear, so an item without terms, or an empty table on
    either side, gives no rows. Each row of ``docs`` is ranked on its own,
    repeated ids included. Rows of ``items`` that share an id are one query
    of all their different texts. NULL texts have no terms; other columns are
    ignored. Statistics and ranking read every text whole.
    """
    source = docs.select(id_col, text_col)
    queries = items.groupBy(F.col(item_col).alias("item")).agg(F.array_join(F.sort_array(F.collect_set(item_text_col)), " ").alias("text"))
    found = []
    for block in batched(queries.toLocalIterator(), QUERIES_PER_PASS):
        names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(block)], f"query int, item {queries.schema['item'].dataType.simpleString()}")
        found.append(_search(source, [r.text for r in block], k).join(names, "query"))
    if not found:
        nothing = items.select(F.col(item_col).alias("item")).limit(0)
        found.append(source.limit(0).crossJoin(nothing).select(F.lit(0).alias("query"), F.col(id_col).alias("doc"), F.lit(0).cast("long").alias("score"), "item"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
