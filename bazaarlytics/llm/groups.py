"""Groups of rows inside tasks: regrouping sorted batches, and linking a group's members."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_group(rows: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each key together, one key after the other, for ``whole_groups``."""
    return rows.repartition(key).sortWithinPartitions(key)


HELD_BYTES = 1 << 26


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 8192) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by their first column so that no group is cut.

    Yields tables of about ``rows`` rows or ``HELD_BYTES`` bytes, or one group if that is larger,
    and the groups' bounds in them.
    """
    held: list[pa.RecordBatch] = []
    size = held_bytes = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        held_bytes += batch.nbytes
        if size < rows and held_bytes < HELD_BYTES:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
        if last == 0 and (len(held) == 1 or held[-2].column(0)[-1].as_py() == keys[-1]):
            continue
        held[-1] = batch.slice(0, last)
        yield _bounded(held)
        held, size = [batch.slice(last)], batch.num_rows - last
        held_bytes = held[0].nbytes
    if size:
        yield _bounded(held)


def _bounded(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def stars(doc: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Walk the members' links; each component becomes links from its members to one of them.

    ``linked(k, left)`` tells which of the members ``left`` link with member ``k``.
    """
    left = np.arange(len(doc))
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            found = linked(queue.pop(), left)
            for k in left[found]:
                queue.append(k)
                yield doc[k], doc[root]
            left = left[~found]


def link_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
