"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, the majority vote of the hashes of a text's word
shingles. Two fingerprints within d bits agree up to d/2 bits in one of their
halves, so both hold a common value in the small Hamming balls around that
half. The balls of every fingerprint are the index; fingerprints that meet in
it are compared over all 64 bits, in blocks of bounded size that return one
link per fingerprint instead of its pairs.

Equal fingerprints are one entry of the index. Where very many different ones
meet at a value, comparing them all would take too long: fingerprints within d
bits also have a common value half way between them, and all fingerprints that
reach such a value are linked to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from melodex.llm.groups import smallest_linked, whole_groups
from melodex.llm.tokens import text_slices
from melodex.operators.components import connected_components
from melodex.session import stored, unique_name

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
COMPARED_MEMBERS = 50_000
BLOCK_ROWS = 1_024
SHINGLE_BLOCK = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words, one shingle with fewer words than that.

    Words are runs of anything but ASCII white space, A to Z in lower case.
    A bit is set when more than half of the shingle hashes (XXH64) have it.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, HASH_SEED)
    votes, count = np.zeros(64, dtype=np.int64), len(words) - shingle + 1
    for i in range(0, count, SHINGLE_BLOCK):
        spans = zip(starts[i : min(i + SHINGLE_BLOCK, count)], ends[i + shingle - 1 :])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, fp, mark) of every row.

    ``fp`` is the fingerprint as a signed long, 0 for a NULL text; ``mark`` is
    the text's own hash, the same as Spark's ``xxhash64`` gives.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
            marks = np.array([xxhash.xxh64_intdigest(t.encode(), HASH_SEED) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(prints), pa.array(marks)], [id_col, "fp", "mark"])

    source = docs.select(id_col, text_col)
    id_type = to_arrow_type(source.schema[0].dataType)
    return source.mapInArrow(compute, f"`{id_col}` {source.schema[0].dataType.simpleString()}, fp long, mark long")


def _flips(bits: int, radius: int) -> list[int]:
    """Every mask that flips up to ``radius`` of ``bits`` bits, as signed longs."""
    masks = [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int, compared_members: int = COMPARED_MEMBERS) -> DataFrame:
    """(a, b) links that connect all distinct ``fp`` within ``max_bits`` bits, and no others.

    Fingerprints that share a value with up to ``compared_members`` are
    compared with all of them; the members of larger values are linked through
    the values half way between them. Either way two fingerprints within the
    distance end up connected.
    """
    ball = _flips(32, (max_bits // 2 + 1) // 2)

    def around(half: int) -> Column:
        bits = F.shiftrightunsigned(F.col("fp"), 32 * half).bitwiseAND(0xFFFFFFFF)
        return F.transform(F.lit(ball), lambda mask: bits.bitwiseXOR(mask) + (half << 32))

    index = prints.select("fp", F.explode(F.concat(around(0), around(1))).alias("value"))
    met = index.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("value"))).where("members > 1")
    met = stored(met, "fingerprint_index")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    group = ["value", "low", "high"]
    few = (
        met.where(F.col("members") <= compared_members)
        .withColumn("own", F.pmod(F.xxhash64("fp"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "fp")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, len(group)):
            value, low, high, own, fp = (np.asarray(c) for c in table.columns)
            cuts = np.flatnonzero((np.diff(value) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(fp)]):
                prints = fp[start:end]
                near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= max_bits
                root = smallest_linked(prints, *np.nonzero(near))
                found.append(np.stack([prints, root])[:, prints != root])
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    pairs = few.repartition(*group).sortWithinPartitions(*group).mapInArrow(compared, "a long, b long")
    many = met.where(F.col("members") > compared_members).select("fp").distinct()
    if many.isEmpty():
        return pairs.distinct()
    inner = len(_flips(64, max_bits // 2))
    reached = many.select("fp", F.posexplode(F.lit(_flips(64, (max_bits + 1) // 2))).alias("place", "mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"), F.when(F.col("place") < inner, F.col("fp")).alias("near")
    )
    nearest = reached.groupBy("value").agg(F.min("near").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1 and b is not null")
    stars = reached.join(nearest, "value").where("fp != b").select(F.least("fp", "b").alias("a"), F.greatest("fp", "b").alias("b"))
    return pairs.unionByName(stars).distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str, compared_members: int) -> DataFrame:
    """(``id``, fp, mark, first) of every row; ``first`` is the group's row of smallest id, by (unnamed, id, mark).

    Groups are found on those rows themselves, one for each fingerprint, so
    the smallest one that a fingerprint reaches is the answer for it.
    """
    prints = stored(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle, "id"), "fingerprints")
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark")
    firsts = stored(prints.groupBy("fp").agg(F.min(row).alias("row")), "distinct_fingerprints")
    links = fingerprint_links(firsts.select("fp"), max_bits, compared_members)
    for end in ("a", "b"):
        links = links.join(firsts.select(F.col("fp").alias(end), F.col("row").alias(f"row_{end}")), end)
    groups = connected_components(links, "row_a", "row_b")
    reached = firsts.join(groups, F.col("row") == F.col("node"), "left").select("fp", F.coalesce("component", "row").alias("first"))
    return prints.join(reached, "fp")


def near_duplicates(
    docs: DataFrame,
    shingle: int,
    max_bits: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    compared_members: int = COMPARED_MEMBERS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group. Texts that are NULL, empty or white space
    share fingerprint 0 and with it a group. Every row is compared, repeated
    ids included; a row without an id gets a group but never names one. An
    empty table gives no rows.
    """
    groups = _grouped(docs, shingle, max_bits, id_col, text_col, compared_members)
    return groups.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row with the smallest id stays, unchanged.

    Rows that share an id, or have none, are told apart by their texts. A row
    without an id stays only if its whole group has none. The texts meet the
    list of dropped rows in one join; a second one is made only if rows equal
    in id and text are left.
    """
    doc, mark, place = (unique_name(n) for n in ("doc", "mark", "place"))  # no column of ``docs`` has these names
    groups = _grouped(docs, shingle, max_bits, id_col, text_col, COMPARED_MEMBERS)
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("mark") == F.col("first.mark"))
    rows = stored(groups.groupBy(F.col("id").alias(doc), F.col("mark").alias(mark)).agg(F.count(F.lit(1)).alias("n"), F.first(is_first).alias("stays")), "document_groups")
    same = F.col(id_col).eqNullSafe(F.col(doc)) & (F.xxhash64(F.coalesce(text_col, F.lit(""))) == F.col(mark))
    kept = docs.join(rows.where("not stays").select(doc, mark), same, "left_anti")
    repeated = rows.where("stays and n > 1").select(doc, mark)
    if repeated.isEmpty():
        return kept
    one = kept.join(repeated, same).withColumn(place, F.row_number().over(Window.partitionBy(doc, mark).orderBy(mark))).where(F.col(place) == 1)
    return kept.join(repeated, same, "left_anti").unionByName(one.drop(doc, mark, place))
