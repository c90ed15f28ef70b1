"""Reading sorted partitions group by group inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a partition sorted by the integer column ``key`` so that no run of equal keys is split.

    Yields tables of one or more whole runs, each with the rows at which its
    runs begin and, last, its number of rows.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield _with_starts(held, key)
            held = []
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            last = int(changes[-1]) + 1
            yield _with_starts([*held, batch.slice(0, last)], key)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield _with_starts(held, key)


def _with_starts(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return table, np.concatenate([[0], changes, [len(keys)]])
