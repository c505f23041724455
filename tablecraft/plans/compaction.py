"""Compact the small files that appends create in a partitioned table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_length,
    input_file_block_start,
    input_file_name,
)

from tablecraft.catalog.editions import TableVersion
from tablecraft.catalog.publish import rewrite_table
from tablecraft.catalog.target import Target
from tablecraft.errors import RelationError
from tablecraft.functions.columns import column
from tablecraft.plans.run import running


def compact_partitions(target: Target, file_bytes: int = 8 * 2**20) -> None:
    """Rewrite the partitions whose file count exceeds ``1 + partition size / file_bytes``.

    Rows, load markers and the files of other partitions are unchanged. The new files are published
    atomically. Their size follows Spark's advisory partition size, so keep ``file_bytes`` well
    below that, or the next run will compact them again.
    """
    with running(target) as current_version:
        if not isinstance(current_version, TableVersion):
            raise RelationError(
                f"{target.name} was not published as a partitioned table"
            )
        columns = current_version.definition.partition_columns
        find_fragmented = partial(
            _find_fragmented_partitions, columns=columns, file_bytes=file_bytes
        )
        rewrite_table(target, current_version, lambda rows: rows, find_fragmented)


def _find_fragmented_partitions(
    rows: DataFrame, columns: Sequence[str], file_bytes: int
) -> DataFrame:
    """Return the partitions with too many files, without reading any data columns."""
    partition_cols = [column(name) for name in columns]
    split_end = input_file_block_start() + input_file_block_length()
    return (
        rows.select(
            *partition_cols, input_file_name().alias("_file"), split_end.alias("_end")
        )
        .groupBy(*partition_cols, "_file")
        .agg(F.max("_end").alias("_bytes"))
        .groupBy(*partition_cols)
        .agg(count("*").alias("_files"), F.sum("_bytes").alias("_bytes"))
        .filter((col("_files") - 1) * file_bytes > col("_bytes"))
    )
