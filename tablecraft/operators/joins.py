"""Skew-tolerant joins that stay parallel when one key, or null, has a large share of the rows.

The library puts the potentially skewed side on the left, reduces the right side to one row per
key, and joins them with :func:`lookup`. It never forces a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from tablecraft.functions.columns import column, filled, quote
from tablecraft.operators.hot_keys import HotKeys
from tablecraft.session import estimate_size_bytes, can_broadcast

_SALT_COLUMN = "_lookup_salt"
_BYTES_NOT_WORTH_SAMPLING = 2**19
_TABLE_BYTES_PER_KEY_TASK = 2**23
_MAX_KEY_TASKS = 2**17


class LookupJoin:
    """A reusable join of ``rows``, which may be skewed, to ``lookup_df``, which is not.

    Spark broadcasts ``lookup_df`` if it is within the broadcast threshold. Otherwise ``rows`` is
    sampled eagerly, once for all later joins, and any hot keys are salted. The plan also lets
    adaptive query execution (AQE) split any remaining skew, unless ``num_partitions`` is set.
    """

    def __init__(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        num_partitions: int | None = None,
    ):
        lookup_df = lookup_df.filter(filled(keys))
        join_keys = list(keys)
        if hot_keys := _detect_hot_keys(rows, lookup_df, keys):
            rows, lookup_df = _salt_hot_keys(rows, lookup_df, hot_keys)
            join_keys.append(_SALT_COLUMN)
        self._renamed = {
            key: f"_entry_key_{index}" for index, key in enumerate(join_keys)
        }
        self._rows, self._entries = rows, lookup_df.withColumnsRenamed(self._renamed)
        if num_partitions and not can_broadcast(lookup_df):
            # Repartition only the lookup side; the left side is shuffled to match. Spark would
            # push a semi join below an explicit repartition of the left side.
            partition_exprs = (greatest(name, name) for name in self._renamed.values())
            self._entries = self._entries.repartition(num_partitions, *partition_exprs)

    def join(self, how: str = "left", condition: Column | None = None) -> DataFrame:
        """Join the two sides, keeping only the key columns of ``rows``. Null keys never match."""
        # greatest(k, k) equals k, but stops Spark from reusing the partitioning of an upstream
        # aggregate on the lookup side. AQE could not split a join fused with that aggregate.
        key_predicates = (
            f"{quote(left)} = greatest({right}, {right})"
            for left, right in self._renamed.items()
        )
        join_condition = expr(" AND ".join(key_predicates))
        if condition is not None:
            join_condition &= condition
        return self._rows.join(self._entries, join_condition, how).drop(
            _SALT_COLUMN, *self._renamed.values()
        )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df`` once; see :class:`LookupJoin`."""
    return LookupJoin(rows, lookup_df, keys).join(how, condition)


def estimate_key_tasks(table: DataFrame) -> int | None:
    """Estimate the task count for joining the keys of ``table``; None if small or of unknown size.

    AQE sizes tasks by shuffle bytes, but sorting key-only rows takes many times that much memory.
    Scaling the task count with the table size keeps memory per task steady.
    """
    num_tasks = estimate_size_bytes(table) // _TABLE_BYTES_PER_KEY_TASK
    if not 1 < num_tasks <= _MAX_KEY_TASKS:
        return None
    return max(
        num_tasks, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``rows``, excluding keys with a null part."""
    return rows.select(*map(column, keys)).filter(filled(keys)).distinct()


def intersect_keys(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present on both sides.

    If Spark can broadcast ``small_df``, it filters ``large_df`` before any shuffle.
    """
    return distinct_keys(large_df, keys).join(
        distinct_keys(small_df, keys), list(keys), "left_semi"
    )


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return LookupJoin(rows, distinct_keys(other, keys), keys, num_partitions).join(
        "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key has a null part or does not exist in ``other``."""
    return lookup(rows, distinct_keys(other, keys), keys, "left_anti")


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`anti_join`, but optimised for when ``existing`` is much the larger side."""
    return lookup(incoming, intersect_keys(existing, incoming, keys), keys, "left_anti")


def get_shuffle_key_types(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[str] | None:
    """Return the types Spark compares the join keys as, so equal keys hash the same on both sides.

    Return None if the join needs no large shuffle, or if a key is a collated string, for which no
    such type exists.
    """
    if estimate_size_bytes(rows) < _BYTES_NOT_WORTH_SAMPLING or can_broadcast(
        lookup_df
    ):
        return None

    def resolve_comparison_type(key: str) -> str:
        left = rows.select(column(key).alias("a"))
        right = lookup_df.select(column(key).alias("b"))
        join_plan = left.join(right, expr("a = b"))._jdf.queryExecution().analyzed()
        return join_plan.condition().get().left().dataType().asNullable().sql()

    key_types = list(map(resolve_comparison_type, keys))
    return None if "COLLATE" in "".join(key_types) else key_types


def _detect_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    """Return the keys to salt, if any. Skew in collated string keys is left to AQE."""
    key_types = get_shuffle_key_types(rows, lookup_df, keys)
    return HotKeys(rows, keys, key_types) if key_types else None


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows across salt buckets and replicate its lookup rows to each bucket.

    The salt is derived from the row's input partition ID. Unlike a row hash, this also spreads
    exact duplicates; unlike a random number, it is stable across task retries.
    """
    return (
        rows.withColumn(_SALT_COLUMN, spark_partition_id() % hot_keys.pieces),
        lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), hot_keys.pieces - 1))
        ),
    )
