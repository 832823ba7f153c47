"""Work inside groups of rows that share a key, where no task may hold an unbounded group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def placed_by_group(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Rows placed and sorted by group key, so that one task sees each group as a run."""
    flat = rows.select(key, F.col("block_pair.low").alias("low"), F.col("block_pair.high").alias("high"), *columns)
    return flat.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """Runs of whole groups from a partition sorted by its first ``width`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = group_starts(batch, width)
        if held:
            joined = pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch.slice(0, 1)]).combine_chunks()
            if len(group_starts(joined.to_batches()[0], width)) > 1:
                yield pa.Table.from_batches(held)
                held = []
        if len(change) > 1:
            last = int(change[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_starts(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """First row of each group."""
    fresh = np.zeros(batch.num_rows, bool)
    fresh[:1] = True
    for k in range(width):
        values = batch.column(k).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch.column(k).to_numpy()
        fresh[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def reach(count: int, near: Callable) -> Iterator[tuple[int, np.ndarray]]:
    """Walk a group's links: yield (member, members newly reached from it) until all are seen.

    ``near(member, others)`` tells which of ``others`` are linked with ``member``.
    """
    unseen = np.arange(count)
    while len(unseen):
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            member = queue.pop()
            linked = near(member, unseen)
            if linked.any():
                reached, unseen = unseen[linked], unseen[~linked]
                yield member, reached
                queue.extend(reached.tolist())


def link_batch(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    joined = [np.concatenate([e[k] for e in edges]) if edges else np.zeros(0, np.int64) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in joined], names=["a", "b"])
