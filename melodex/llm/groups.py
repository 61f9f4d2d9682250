"""Work on groups of rows inside one task, without holding more than a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted rows again, cut so that rows equal in the first ``keys`` columns come together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(c) for c in batch.columns[:keys]]
        last = np.logical_and.reduce([c == c[-1] for c in columns])
        start = batch.num_rows - int(last.sum())
        if start or (rest and any(rest[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys))):
            yield pa.Table.from_batches([*rest, batch.slice(0, start)])
            rest = []
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest id that links between places ``a`` and ``b`` reach."""
    root = ids.copy()
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            return root
