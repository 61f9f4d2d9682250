"""Removal of passages that occurred before, by suffix trees partitioned by prefix.

A suffix is a document from one of its words on. Two suffixes that share their
first 20 words meet at an internal node of the suffix tree at least that deep,
and every suffix below the node but the earliest one begins a repeat. Runs of
such suffixes in a document are its maximal repeats.

One tree of all texts would fit nowhere, so suffixes are split by prefixes of
variable length into groups of bounded size, each with a subtree of its own.
A prefix has eight words. It starts at the place within the next words where
its hash is smallest, so neighbouring suffixes mostly share one prefix and
travel together with a single position. Prefixes that are too common for one
group are lengthened to the full depth. In the trees, paths are known by
64-bit hashes of their words; a path that two suffixes of one task share
leaves the task once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm.groups import whole_groups
from melodex.llm.tokens import text_slices

PREFIX_WORDS = 8
SLICE_CHARACTERS = 4_000_000
GROUPS_PER_PARTITION = 8
PREFIX_SAMPLE = 0.01  # share of documents that tells which prefixes are common; it moves work, not results
NO_ID = np.iinfo(np.int64).min
PIECE = "grp int, ids binary, marks binary, starts binary, counts binary, paths binary"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x7F4A7C15F39CC061))
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def path_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, joined from hashes of half the length."""
    if length == 1 or len(words) < length:
        return words[: max(0, len(words) - length + 1)]
    half = (length + 1) // 2
    part = path_hashes(words, half)
    return _mixed(part[: len(words) - length + 1], part[length - half :])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` neighbouring values from each place on."""
    if width == 1:
        return values
    half = (width + 1) // 2
    part = _smallest(values, half)
    return np.minimum(part[: len(values) - width + 1], part[width - half :])


def _runs(places: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first index, size) of each run of successive ``places`` whose other values stay the same."""
    new = np.diff(places) != 1
    for values in same:
        new |= values[1:] != values[:-1]
    first = np.concatenate([[0], np.flatnonzero(new) + 1]) if len(places) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(places)))


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indexes first, first + 1, ... of every run, one run after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class Suffixes:
    """All suffixes of a slice of documents that are at least ``length`` words long, earliest first.

    The order is by id, then by the checksum of the text, then by place. Rows
    equal in id and text are one document.
    """

    def __init__(self, ids: list, texts: list[str], length: int, common: np.ndarray):
        rows = {}
        for doc, text in zip(ids, texts):
            data = text.encode()
            rows.setdefault((NO_ID if doc is None else doc, zlib.crc32(data)), data)
        keys = sorted(rows)
        hashes = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in (rows[k].split() for k in keys)]
        sizes = np.array([len(h) for h in hashes], dtype=np.int64)
        ends = np.cumsum(sizes)
        words = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        paths = path_hashes(words, length)
        self.place = np.flatnonzero(np.repeat(ends, sizes)[: len(paths)] - np.arange(len(paths)) >= length)
        self.path = paths[self.place]
        prefix = min(PREFIX_WORDS, length)
        self.prefix = _smallest(path_hashes(words, prefix), length - prefix + 1)[self.place] if len(paths) else paths
        long = np.isin(self.prefix, common)
        self.prefix[long] = self.path[long]
        self.earliest = np.zeros(len(self.place), bool)
        self.earliest[np.unique(self.path, return_index=True)[1]] = True
        self.document = document = np.searchsorted(ends, self.place, side="right")
        self.id = np.array([k[0] for k in keys], dtype=np.int64)[document]
        self.mark = np.array([k[1] for k in keys], dtype=np.uint32)[document]
        self.start = (self.place - (ends - sizes)[document]).astype(np.uint32)

    def pieces(self, groups: int) -> pa.RecordBatch:
        """One row per group with its share of the suffixes, packed into runs that share prefix and position.

        A negative count stands for suffixes that repeat earlier ones of the slice; their paths stay here.
        """
        new, old = np.flatnonzero(self.earliest), np.flatnonzero(~self.earliest)
        first, size = _runs(self.place[new], self.prefix[new], self.document[new])
        known, known_size = _runs(self.place[old], self.document[old])
        head = np.concatenate([new[first], old[known]])
        group = (_mixed(self.prefix[head], self.prefix[head]) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        sent = np.concatenate([size, np.zeros_like(known_size)])[order]
        paths = self.path[new[_spread(np.concatenate([first, np.zeros_like(known)])[order], sent)]]
        head, counts = head[order], np.concatenate([size, -known_size]).astype(np.int32)[order]
        there, cuts = np.unique(group[order], return_index=True)
        cuts = np.append(cuts, len(order))

        def packed(values: np.ndarray, at: np.ndarray) -> pa.Array:
            offsets = pa.py_buffer((at * values.itemsize).astype(np.int32))
            return pa.Array.from_buffers(pa.binary(), len(there), [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])

        columns = [packed(v, cuts) for v in (self.id[head], self.mark[head], self.start[head], counts)]
        columns.append(packed(paths, np.append(0, np.cumsum(sent))[cuts]))
        return pa.RecordBatch.from_arrays([pa.array(there), *columns], [c.split()[0] for c in PIECE.split(", ")])


def common_prefixes(docs: DataFrame, length: int, groups: int) -> np.ndarray:
    """Prefixes of more than an even group's share of the sampled suffixes; fewer than ``groups``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, SLICE_CHARACTERS):
            found = Suffixes(ids, texts, length, np.zeros(0, np.uint64))
            prefix, n = np.unique(found.prefix[found.earliest], return_counts=True)
            prefix = pa.array([None, *prefix.view(np.int64).tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([prefix, pa.array([n.sum(), *n], pa.int64())], ["prefix", "n"])

    counts = docs.sample(PREFIX_SAMPLE, seed=1).mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    largest = {r.prefix: r.n for r in counts.orderBy(F.desc("n")).limit(groups).collect()}
    share = largest.pop(None, 0) / groups
    return np.array([p for p, n in largest.items() if n > share], dtype=np.int64).view(np.uint64)


def _subtree_repeats(table: pa.Table) -> pa.RecordBatch:
    """The spans that repeat earlier ones, from all pieces of one or more groups."""
    kinds = (np.int64, np.uint32, np.uint32, np.int32, np.uint64)
    doc, mark, start, count, path = (
        np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in column]) for column, kind in zip(table.columns[1:], kinds)
    )
    known = count < 0
    spans = [(doc[known], mark[known], start[known], start[known] - count[known])]
    # Leaves of the subtree: by path, then by position.
    size = np.maximum(count, 0).astype(np.int64)
    order = np.lexsort((start, mark, doc))
    leaf = _spread((np.cumsum(size) - size)[order], size[order])
    piece = np.repeat(order, size[order])
    at = start[piece] + (leaf - (np.cumsum(size) - size)[piece])
    path = path[leaf]
    by_path = np.argsort(path, kind="stable")
    new_node = np.append(True, np.diff(path[by_path]) != 0)[: len(path)]
    first = by_path[np.maximum.accumulate(np.where(new_node, np.arange(len(path)), 0))]
    same = (doc[piece[by_path]] == doc[piece[first]]) & (mark[piece[by_path]] == mark[piece[first]]) & (at[by_path] == at[first])
    repeats = np.sort(by_path[~same])
    run, length = _runs(at[repeats], piece[repeats])
    head = repeats[run]
    spans.append((doc[piece[head]], mark[piece[head]], at[head], at[head] + length))
    ids, marks, starts, ends = (np.concatenate(c).astype(np.int64) for c in zip(*spans))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, marks, starts, ends)], ["id", "mark", "start", "stop"])


def repeated_spans(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, mark, start, stop): suffixes from ``start`` up to ``stop``, without it, begin with ``length`` words that occur earlier.

    Earlier means in a document of smaller id, or before ``start`` in the same
    one. ``mark`` is the CRC-32 of the text; it tells rows that share an id
    apart and orders them.
    """
    source = docs.select(F.col(id_col).cast("long"), text_col)
    groups = GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_prefixes(source, length, groups)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, SLICE_CHARACTERS):
            yield Suffixes(ids, texts, length, common).pieces(groups)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_subtree_repeats, whole_groups(batches, 1))

    pieces = source.mapInArrow(split, PIECE).repartition("grp").sortWithinPartitions("grp")
    return pieces.mapInArrow(join, "id long, mark long, start long, stop long")


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words that lie in ``length`` successive words which occurred before.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single spaces. Words are runs of anything but ASCII white space.
    The first occurrence of a passage, in the document of smallest id, stays.
    All occurrences are judged on the given texts, not on what is left of
    them. Ids are whole numbers; a NULL id counts as the smallest. Rows equal
    in id and text are one document and get the same result; rows that only
    share an id are told apart by their texts. NULL and empty texts have no
    words. Other columns are ignored, and an empty table gives an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, starts, stops in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if starts.is_valid:
                    np.add.at(gone, np.asarray(starts.values), 1)
                    np.subtract.at(gone, np.asarray(stops.values) + length - 1, 1)
                keep = (np.cumsum(gone[:-1]) == 0).tolist()
                kept = list(compress(words, keep))
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])

    spans = repeated_spans(docs, length, id_col, text_col).groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    own = F.coalesce(F.col("doc").cast("long"), F.lit(NO_ID)) == F.col("id")
    joined = texts.join(spans, own & (F.crc32(F.coalesce("text", F.lit(""))) == F.col("mark")), "left").select("doc", "text", "starts", "stops")
    kind = texts.schema["doc"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
