"""Detect hot keys, which have too many rows for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from tablecraft.functions.columns import quote

HOT_KEY_ROWS_SETTING = "spark.tablecraft.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_SALT_BUCKETS = 4


class HotKeys:
    """The hot keys of ``rows``, estimated from a sample of the key columns. Falsy if there are none.

    A key is hot if its row count exceeds both half an average shuffle partition and
    ``spark.tablecraft.hotKeyRows``, so there are at most twice as many hot keys as partitions.
    The estimate only affects partitioning, never results. It is stored as literals, so a retried
    task partitions its rows the same way. Keys are cast to ``types``, if given, before hashing.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], types: Sequence[str] = ()):
        conf = rows.sparkSession.conf
        max_hot_keys = 2 * int(conf.get("spark.sql.shuffle.partitions"))
        min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        min_sampled_rows = min(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
        cast_exprs = [
            f"CAST({quote(key)} AS {data_type})" for key, data_type in zip(keys, types)
        ]
        self._hash = f"xxhash64({', '.join(cast_exprs or map(quote, keys))})"

        sample_counts = dict(
            rows.sample(min_sampled_rows / min_rows, seed=0)
            .selectExpr(f"{self._hash} AS key")
            .rollup("key")
            .count()
            .filter(f"count > {min_sampled_rows}")
            .orderBy(desc("count"))
            .limit(max_hot_keys + 1)
            .collect()
        )
        threshold = max(min_sampled_rows, sample_counts.pop(None, 0) / max_hot_keys)
        self._keys_by_pieces = defaultdict(list)
        for key_hash, count in sample_counts.items():
            if count > threshold:
                num_buckets = _MIN_SALT_BUCKETS << math.floor(
                    math.log2(count / threshold)
                )
                self._keys_by_pieces[num_buckets].append(f"{key_hash}L")

    def __bool__(self) -> bool:
        return bool(self._keys_by_pieces)

    @property
    def total_pieces(self) -> int:
        """The total number of salt buckets across all hot keys."""
        return sum(
            num_buckets * len(key_hashes)
            for num_buckets, key_hashes in self._keys_by_pieces.items()
        )

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's key, which is 1 unless the key is hot."""
        when_clauses = (
            f"WHEN {self._hash} IN ({', '.join(key_hashes)}) THEN {num_buckets}"
            for num_buckets, key_hashes in self._keys_by_pieces.items()
        )
        return expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")
