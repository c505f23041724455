"""Use a Bloom filter to find the table rows that an increment cannot match, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from tablecraft.functions.columns import filled, quote
from tablecraft.operators.joins import get_shuffle_key_types
from tablecraft.session import IntermediateTables, is_broadcast_enabled

_KEYS_PER_WORD = 8
_MAX_FILTER_WORDS = 2**20
# Each key sets three bits in its word, each selected by the six hash bits at one of these offsets.
_HASH_BIT_OFFSETS = (40, 46, 52)


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` of ``lookup_df``, for key sets too large to broadcast.

    The filter is broadcast instead, and its bit array is at most 8 MB. It has no false negatives
    and a false positive rate of a few percent, which rises once it is saturated. It therefore only
    affects which rows a join has to shuffle, never the result.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        intermediates: IntermediateTables,
    ):
        self._entries = lookup_df.filter(filled(keys))
        self._keys = keys
        self._steps = intermediates
        self._built: dict[str, tuple[DataFrame, int]] = {}

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not."""
        key_types = get_shuffle_key_types(df, self._entries, self._keys)
        if not key_types or not is_broadcast_enabled(df.sparkSession):
            return df, df.limit(0)
        hash_sql = (
            f"xxhash64({', '.join(map(_normalise_key_sql, self._keys, key_types))})"
        )
        filter_df, num_words = self._words(hash_sql)
        might_contain = (_word_index(hash_sql, num_words) == col("_filter_word")) & (
            _bit_mask(hash_sql).bitwiseAND(bitwise_not("_filter_bits")) == 0
        )
        filter_df = broadcast(filter_df)
        return df.join(filter_df, might_contain, "left_semi"), df.join(
            filter_df, might_contain, "left_anti"
        )

    def _words(self, hash_sql: str) -> tuple[DataFrame, int]:
        if hash_sql not in self._built:
            num_words = min(
                self._entries.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS
            )
            by_word = self._entries.groupBy(
                _word_index(hash_sql, num_words).alias("_filter_word")
            )
            filter_df = by_word.agg(bit_or(_bit_mask(hash_sql)).alias("_filter_bits"))
            self._built[hash_sql] = self._steps.store(filter_df), num_words
        return self._built[hash_sql]


def _normalise_key_sql(key: str, kind: str) -> str:
    # CHAR values compare equal regardless of trailing padding, so trim it before hashing.
    cast_sql = f"CAST({quote(key)} AS {kind})"
    return f"rtrim({cast_sql})" if kind == "STRING" else cast_sql


def _word_index(hash_sql: str, num_words: int) -> Column:
    return expr(f"pmod({hash_sql}, {num_words})")


def _bit_mask(hash_sql: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    return expr(" | ".join(bit_exprs))
