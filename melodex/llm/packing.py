"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows. What is
left of each document goes, longest first, into the open sequence that it
fills most tightly. A segment tree over the possible remaining capacities
finds that sequence in logarithmic time.

Each task packs its own documents in groups of bounded size, so packing needs
no shuffle. A group holds thousands of pieces, and short ones fill the gaps
that long ones leave, which keeps padding low; only the last sequences of a
group stay partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from melodex.llm.tokens import text_slices, token_ids

END_OF_DOCUMENT = np.zeros(1, dtype="<u4").tobytes()  # id 0 closes each document
GROUP_BYTES = 32_000_000  # token data that a task holds back for packing
BATCH_PIECES = 2_000


class OpenSequences:
    """Open sequences by remaining capacity; the tree counts them over capacity ranges."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.at[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the smallest room that holds ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything above lies in a later subtree
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece; every length is between 1 and ``capacity``."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, sequences = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take_tightest(lengths[i])
        if found is None:
            found, sequences = (sequences, capacity), sequences + 1
        sequence, room = found
        placed[i] = sequence, capacity - room
        if room > lengths[i]:
            tree.put(sequence, room - lengths[i])
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` tokens.

    A document is its token ids followed by id 0; a NULL or empty text is
    that id alone. One row per piece: ``id_col``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Pieces of a sequence lie side by side from
    offset 0; what remains up to ``capacity`` is padding. Each row of
    ``docs`` is packed on its own, repeated ids included; other columns are
    ignored. ``with_ids=False`` leaves ``ids`` out, where only the places matter.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        next_sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []
        held = 0

        def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(pieces), BATCH_PIECES):
                doc, start, ids, total, sequence, offset = zip(*pieces[i : i + BATCH_PIECES])
                numbers = [start, [len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids], total, sequence, offset]
                start, length, crc, total, sequence, offset = (pa.array(n, pa.int64()) for n in numbers)
                columns = [pa.array(doc, id_type), start, length, crc, total, sequence, offset]
                if with_ids:
                    columns.insert(3, pa.array(ids, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

        def close() -> Iterator[pa.RecordBatch]:
            placed = best_fit_decreasing([len(p[2]) // 4 for p in rest], capacity)
            yield from rows([(*p, next_sequence + s, at) for p, (s, at) in zip(rest, placed)])

        for docs_ids, texts in text_slices(batches):
            full = []
            for doc, ids in zip(docs_ids, encoder.joined(texts)):
                ids += END_OF_DOCUMENT
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    full.append((doc, start, ids[4 * start : 4 * (start + capacity)], total, next_sequence, 0))
                    next_sequence += 1
                if whole < total:
                    rest.append((doc, whole, ids[4 * whole :], total))
                    held += 4 * (total - whole)
            yield from rows(full)
            if held > GROUP_BYTES:
                yield from close()
                next_sequence += len(rest)
                rest, held = [], 0
        yield from close()

    source = docs.select(id_col, text_col)
    id_type = to_arrow_type(source.schema[0].dataType)
    names = [id_col, "start", "length", *["ids"] * with_ids, "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return source.mapInArrow(
        pack,
        f"`{id_col}` {source.schema[0].dataType.simpleString()}, start long, length long, {'ids binary, ' * with_ids}"
        "ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
