"""Spelling variants: words that differ by one letter, grouped under their commonest form.

Two words of one edit share the first or the last half of the shorter one, so
only words with a common half are compared, in blocks of equal or adjacent
length. In a block each word is a vector of letter counts, and one matrix
product of such vectors gives all squared distances. One edit changes at most
two counts by one; pairs within a distance of two are then compared letter by
letter. A block returns the number of near words and the best of them for each
word, never its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm.groups import whole_groups
from melodex.llm.tokens import text_slices
from melodex.session import stored

LOWER = bytes(range(256)).lower()  # A to Z alone; other letters keep their case
HELD_WORDS = 300_000  # distinct words that a task counts before it hands them on
BLOCK_ROWS = 20_000  # larger blocks are compared in parts
COMPARED_ROWS = 256
LETTERS = 26 + 64  # a to z, U+00C0 to U+00FF


def word_counts(docs: DataFrame, least_length: int, text_col: str = "text") -> DataFrame:
    """(word, n) of all words of at least ``least_length`` letters."""
    word = re.compile(f"[A-Za-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        held = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                held.update(word.findall(text.encode().translate(LOWER).decode()))
            if len(held) > HELD_WORDS:
                yield rows()
                held.clear()
        yield rows()

    source = docs.select(F.lit(None).cast("int").alias("id"), text_col)
    return source.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word with the blocks in which it meets its near words.

    A block holds words of ``size`` letters and of one more that share the
    first (``front``) or the last half of ``size`` letters. Large blocks are
    cut into parts that meet pairwise; ``own`` is the word's part, and
    ``mixed`` tells that two different parts meet.
    """
    keys = []
    for size in (F.length("word"), F.length("word") - 1):
        half = F.floor(size / 2).cast("int")
        back = size - half
        keys.append(F.struct(size.alias("size"), F.lit(True).alias("front"), F.substring("word", F.lit(1), half).alias("half")))
        keys.append(F.struct(size.alias("size"), F.lit(False).alias("front"), F.substring("word", F.length("word") - back + 1, back).alias("half")))
    members = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.size", "key.front", F.xxhash64("key").alias("block"))
    large = members.groupBy("block").count().where(F.col("count") > BLOCK_ROWS).select("block", F.ceil(F.col("count") / BLOCK_ROWS).alias("parts"))
    dealt = (
        members.join(large, "block", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    low, high = F.least("own", "other"), F.greatest("own", "other")
    part = F.when(F.col("parts") == 1, F.col("block")).otherwise(F.xxhash64("block", low, high))
    return dealt.select("size", part.alias("block"), "front", "own", (low != high).alias("mixed"), "word", "n")


def _close(counts: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of rows of one block whose letter counts lie within a squared distance of two; rows are sorted by block."""
    square, found = (counts**2).sum(axis=1), [np.zeros((2, 0), np.int64)]
    for a in range(0, len(block), COMPARED_ROWS):
        b = min(a + COMPARED_ROWS, len(block))
        end = np.searchsorted(block, block[b - 1], side="right")
        distance = square[a:b, None] + square[a:end] - 2 * counts[a:b] @ counts[a:end].T
        i, j = np.nonzero((distance <= 2) & (block[a:b, None] == block[a:end]))
        found.append(np.stack([i, j])[:, i < j] + a)
    return tuple(np.concatenate(found, axis=1))


def near_pairs(words: np.ndarray, size: int, block: np.ndarray, front: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart that share a block, the shorter one of them with ``size`` letters.

    Where both halves are shared, the pair belongs to the half that its first difference leaves untouched.
    """
    width = words.dtype.itemsize // 4
    codes = np.ascontiguousarray(words).view(np.uint32).reshape(len(words), width)
    row, column = np.nonzero(codes)
    letters = codes[row, column].astype(np.int64)
    letters -= np.where(letters < 0xC0, ord("a"), 0xC0 - 26)
    counts = np.bincount(row * LETTERS + letters, minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    i, j = _close(counts.astype(np.float32), block)
    length = (codes > 0).sum(axis=1)
    i, j = np.where(length[i] <= length[j], i, j), np.where(length[i] <= length[j], j, i)
    fits = length[i] == size
    i, j = i[fits], j[fits]
    differs = codes[i] != codes[j]
    first = differs.argmax(axis=1)
    rest = np.arange(width) > first[:, None]
    # After the first difference the words agree again, the longer one a letter later.
    later = np.zeros_like(differs)
    later[:, 1:] = codes[i][:, :-1] != codes[j][:, 1:]
    other = np.where((length[i] == length[j])[:, None], differs, later)
    one_edit = differs.any(axis=1) & ~(other & rest).any(axis=1) & ((first >= size // 2) == front[i])
    return i[one_edit], j[one_edit]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of (word, n) rows with words at one edit; ``form`` is the near word of largest ``n``, then the smallest."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            sizes = np.asarray(table["size"])
            cuts = np.flatnonzero(np.diff(sizes)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                part = table.slice(start, end - start)
                block, front, own, mixed, n = (np.asarray(part[c]) for c in ("block", "front", "own", "mixed", "n"))
                words = np.array(part["word"].to_pylist())
                i, j = near_pairs(words, int(sizes[start]), block, front)
                apart = ~mixed[i] | (own[i] != own[j])
                i, j = np.concatenate([i[apart], j[apart]]), np.concatenate([j[apart], i[apart]])
                order = np.lexsort((words, -n))
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                best = np.full(len(words), len(words))
                np.minimum.at(best, i, place[j])
                near = np.bincount(i, minlength=len(words))
                at = np.flatnonzero(near)
                best = order[best[at]]
                columns = [pa.array(words[at].tolist(), pa.string()), pa.array(near[at]), pa.array(-n[best]), pa.array(words[best].tolist(), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "near", "less", "form"])

    compared = _blocks(words).repartition("block").sortWithinPartitions("size", "block")
    found = compared.mapInArrow(compare, "word string, near long, less long, form string")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form) rows: where following the forms ends. Each round doubles the steps taken."""
    state = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        state = stored(state.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2, text_col: str = "text") -> DataFrame:
    """Group the words of all texts with their commoner spellings.

    Words are runs of Latin letters (A to Z and U+00C0 to U+00FF), with A to Z
    in lower case, of at least ``least_length`` letters and ``least_count``
    occurrences (``n``) in all texts. Two are near if they differ by one
    inserted, deleted or replaced letter. A word's ``form`` is its near word
    of largest ``n``, the smallest of several, if that is at least ``times``
    its own; else it has none. ``root`` is where following the forms ends,
    the word itself without one. Also returns ``n_near`` (near words, 0 if
    none) and ``form_n``. NULL and empty texts have no words, repeated rows
    count as often as they occur, other columns are ignored, and an empty
    table gives no rows.
    """
    words = stored(word_counts(docs, least_length, text_col).where(F.col("n") >= least_count), "words")
    near = stored(words.join(near_words(words), "word", "left"), "near_words")
    has_form = F.col("form_n") >= times * F.col("n")
    roots = _roots(near.where(has_form).select("word", "form"))
    return near.join(roots, "word", "left").select(
        "word",
        F.when(has_form, F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    )
