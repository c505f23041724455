"""Build incremental loads from raw feeds: batching, deduplication and lookback windows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct, when

from tablecraft.functions.columns import all_of, column, filled
from tablecraft.functions.keys import Key, resolve_key_columns
from tablecraft.functions.times import timestamp_before


def get_latest_per_key(df: DataFrame, key: Key, sequence_col: str) -> DataFrame:
    """Return the latest record per key by ``sequence_col``, plus all records with a null key part.

    ``sequence_col`` identifies a record: rows that share it are duplicates and count once. Partial
    aggregation runs before the shuffle, so neither hot keys nor null keys cause skew.
    """
    key_cols = resolve_key_columns(df, key)
    null_key_sequence = when(
        ~all_of(key_col.isNotNull() for key_col in key_cols), column(sequence_col)
    )
    latest = max_by(struct("*"), struct(column(sequence_col)))
    return (
        df.groupBy(*key_cols, null_key_sequence)
        .agg(latest.alias("_entry"))
        .select("_entry.*")
    )


def split_batches(df: DataFrame, batch_col: str) -> list[tuple[Any, DataFrame]]:
    """Split ``df`` by ``batch_col`` into (batch ID, DataFrame) pairs, in ascending order.

    Only the batch IDs are collected to the driver, one for each run the caller will execute.
    """
    batch_expr = column(batch_col)
    batch_type = df.select(batch_expr).schema[0].dataType
    batch_ids = (
        df.select(batch_expr)
        .distinct()
        .select(batch_expr, batch_expr.cast("string"))
        .collect()
    )
    return [
        (batch_id, df.filter(batch_expr.eqNullSafe(lit(batch_id_str).cast(batch_type))))
        for batch_id, batch_id_str in sorted(
            batch_ids, key=lambda row: (row[0] is not None, row[0])
        )
    ]


def first_batch(df: DataFrame, batch_col: str) -> tuple[Any, DataFrame]:
    """Return the minimum ``batch_col`` and its rows, or None and no rows for an empty feed."""
    return _select_batch(df, batch_col, F.min(column(batch_col)))


def get_latest_batch(df: DataFrame, batch_col: str) -> tuple[Any, DataFrame]:
    """Return the maximum ``batch_col`` and its rows, or None and no rows for an empty feed."""
    return _select_batch(df, batch_col, F.max(column(batch_col)))


def filter_after_high_water_mark(
    source: DataFrame,
    target: DataFrame,
    time_col: str,
    lookback: int = 0,
    unit: str = "day",
) -> DataFrame:
    """Return source rows later than the target's maximum ``time_col`` minus ``lookback``.

    The lookback window catches late-arriving rows. If the target is empty, every row with a
    non-null ``time_col`` is returned.
    """
    cutoff, cutoff_lit = _collect_as_literal(
        target, timestamp_before(F.max(column(time_col)), lookback, unit)
    )
    return source.filter(
        column(time_col).isNotNull()
        if cutoff is None
        else column(time_col) > cutoff_lit
    )


def find_late_overwrites(
    feed: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    batch_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Find keys whose values differ between a batch-by-batch merge and a full refresh.

    This happens when an older record arrives in a later batch. The result identifies both records,
    as ``incremental_<sequence_col>`` and ``refresh_<sequence_col>``, and lists ``changed_columns``.
    """
    record = struct(column(sequence_col), *map(column, compare_cols))
    merged = col("_merged")
    refreshed = col("_fresh")
    changed_cols = [
        when(~merged[name].eqNullSafe(refreshed[name]), name)
        for name in sorted(compare_cols)
    ]
    return (
        feed.filter(filled(keys))
        .groupBy(*map(column, keys))
        .agg(
            max_by(record, struct(column(batch_col), column(sequence_col))).alias(
                "_merged"
            ),
            max_by(record, column(sequence_col)).alias("_fresh"),
        )
        .select(
            *map(column, keys),
            merged[sequence_col].alias(f"incremental_{sequence_col}"),
            refreshed[sequence_col].alias(f"refresh_{sequence_col}"),
            concat_ws(",", *changed_cols).alias("changed_columns"),
        )
        .filter(col("changed_columns") != "")
    )


def _select_batch(
    df: DataFrame, batch_col: str, agg_expr: Column
) -> tuple[Any, DataFrame]:
    batch_id, batch_lit = _collect_as_literal(df, agg_expr)
    return batch_id, df.filter(column(batch_col) == batch_lit)


def _collect_as_literal(df: DataFrame, agg_expr: Column) -> tuple[Any, Column]:
    """Collect an aggregate as both a Python value and a literal that allows predicate pushdown."""
    agg_df = df.agg(agg_expr.alias("value"))
    value, value_str = agg_df.select("value", col("value").cast("string")).first()
    return value, lit(value_str).cast(agg_df.schema[0].dataType)
