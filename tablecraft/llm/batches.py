"""Batched NumPy processing of many small groups, without splitting a group across batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GroupFunction = Callable[[pa.Table, np.ndarray], pa.RecordBatch]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with Arrow tables of complete groups and the row offsets of their boundaries.

    Keys must be non-null integers, and the caller must limit the group size. Unlike
    ``applyInArrow``, this makes one call per Arrow batch rather than one per group.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_complete_groups(batches, keys):
            yield func(table, bounds)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    buffer = None
    for batch in batches:
        if buffer is not None and len(bounds := _group_bounds(buffer, keys)) > 2:
            yield buffer.slice(0, bounds[-2]), bounds[:-1]
            buffer = buffer.slice(bounds[-2])
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
    if buffer:
        yield buffer, _group_bounds(buffer, keys)


def _group_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_columns = [table[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in key_columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])
