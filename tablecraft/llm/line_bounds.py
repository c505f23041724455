"""A linear-time lower bound on the edit distance between two lines, using Spark codegen.

A character n-gram that no edit touches also appears in the other line, at an offset limited by the
edit budget. Each missing n-gram therefore implies an edit, and non-overlapping n-grams imply one
each. One line of a pair is represented by :func:`encode_blocks`, the other by
:func:`build_ngram_filters`. Both are subject to collisions, which can only lower the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    expr,
    posexplode_outer,
    shiftright,
    sort_array,
)

_CODE_BITS, _RUN, _BLOCK = 5, 3, 12
_NGRAMS_PER_BLOCK = _BLOCK - _RUN + 1
# Each filter word has one bit per zone of the line, and stores its own index in the high bits.
_NUM_ZONES = 48
_MAX_FILTER_WORDS = 2 ** (63 - _NUM_ZONES)
_MIXERS, _HASH_BITS = (0x9E37, 0x6A09, 0xBB67), 16

# Shorter lines have too few blocks for a useful bound, and are cheap to compare directly.
MIN_LINE_LENGTH = 4 * _BLOCK


def encode_blocks(normalised_df: DataFrame) -> DataFrame:
    """Return each ``id`` with the complete ``blocks`` of its ``normal`` text, packed as longs."""
    starts_sql = f"sequence(0, size(codes) - {_BLOCK}, {_BLOCK})"
    blocks_sql = f"transform({starts_sql}, start -> {_pack_codes_sql(_BLOCK)})"
    return _encode_characters(normalised_df).selectExpr("id", f"{blocks_sql} AS blocks")


def build_ngram_filters(normalised_df: DataFrame) -> DataFrame:
    """Return each ``id`` with ``runs``: one n-gram Bloom filter per zone of its ``normal`` text.

    No shuffle is needed if ``normalised_df`` is already partitioned by id.
    """
    num_words = f"least(size(codes) DIV 2, {_MAX_FILTER_WORDS})"
    zone_bit = f"shiftleft(1L, {_zone_index_sql('start', 'size(codes)')})"
    hits = (
        f"shiftleft({index}, {_NUM_ZONES}) | {zone_bit}"
        for index in _word_indices_sql("run", num_words)
    )
    # Add placeholders so that filter words no n-gram hashes to keep their array position.
    entries = ", ".join([*hits, f"shiftleft(start % {num_words}, {_NUM_ZONES})"])
    return (
        _encode_characters(normalised_df)
        .withColumn("start", expr(f"explode(sequence(0, size(codes) - {_RUN}))"))
        .withColumn("run", expr(_pack_codes_sql(_RUN)))
        .selectExpr("id", f"explode(array({entries})) AS word")
        .groupBy("id", shiftright("word", _NUM_ZONES))
        .agg(bit_or("word").alias("word"))
        .groupBy("id")
        .agg(sort_array(collect_list("word")).alias("runs"))
    )


def prune_by_edit_bound(pairs_df: DataFrame) -> DataFrame:
    """Return the distinct pairs whose edit distance lower bound is within their ``budget``.

    Each row has the ``blocks`` and ``length`` of one line and the ``runs`` and ``other_length`` of
    another. Both lengths must be at least ``MIN_LINE_LENGTH`` and differ by at most the budget. The
    remaining columns form the pair's key and are returned. Partition the input by a subset of them
    to avoid a shuffle.
    """
    bound_cols = ("blocks", "length", "runs", "other_length", "budget")
    key_cols = [name for name in pairs_df.columns if name not in bound_cols]
    first_pos = (
        f"greatest(number * {_BLOCK} + (other_length - length - budget) DIV 2, 0)"
    )
    last_pos = f"number * {_BLOCK} + {_NGRAMS_PER_BLOCK - 1} + (other_length - length + budget) DIV 2"
    low_zone, high_zone = (
        _zone_index_sql(pos, "other_length")
        for pos in (first_pos, f"least({last_pos}, other_length - 1)")
    )
    return (
        # Use an outer explode, or Spark would recompute the blocks for an inferred non-empty filter.
        pairs_df.select("*", posexplode_outer("blocks").alias("number", "block"))
        .withColumn(
            "reach", expr(f"shiftleft(2L, {high_zone}) - shiftleft(1L, {low_zone})")
        )
        .groupBy(*key_cols, "budget")
        .agg(F.sum(_min_edits_in_block()).alias("edits"))
        .filter("edits <= budget")
        .select(*key_cols)
    )


def _min_edits_in_block() -> Column:
    """Count the non-overlapping n-grams of ``block`` missing from ``runs`` within ``reach``."""
    missing_flags = []
    for offset in range(_NGRAMS_PER_BLOCK):
        ngram = f"int(shiftright(block, {offset * _CODE_BITS}) & {2 ** (_RUN * _CODE_BITS) - 1})"
        zones = " & ".join(
            f"get(runs, {index})" for index in _word_indices_sql(ngram, "size(runs)")
        )
        # Repeating the subexpression makes codegen emit a separate method for it. A single method
        # for all n-grams would be too large to run efficiently.
        missing_flags.append(
            f"shiftleft(int(({zones} & ~reach) = ({zones})), {offset})"
        )
    edits_by_mask = [0]
    for mask in range(1, 2**_NGRAMS_PER_BLOCK):
        edits_by_mask.append(
            1 + edits_by_mask[mask >> _RUN] if mask & 1 else edits_by_mask[mask >> 1]
        )
    return expr(f"get(array{tuple(edits_by_mask)}, int({' | '.join(missing_flags)}))")


def _encode_characters(normalised_df: DataFrame) -> DataFrame:
    codes_sql = (
        f"transform(split(normal, ''), letter -> ascii(letter) & {2**_CODE_BITS - 1}L)"
    )
    return normalised_df.selectExpr("id", f"{codes_sql} AS codes")


def _pack_codes_sql(count: int) -> str:
    """Return SQL that packs ``count`` elements of ``codes``, from ``start``, into one long."""
    return " | ".join(
        f"shiftleft(codes[start + {n}], {n * _CODE_BITS})" for n in range(count)
    )


def _word_indices_sql(ngram: str, num_words: str) -> list[str]:
    """Return SQL for the word indices that an n-gram hashes to in a filter of ``num_words``."""
    hashes = (
        f"({ngram} * {multiplier} & {2**_HASH_BITS - 1})" for multiplier in _MIXERS
    )
    return [
        f"shiftright({hash_sql} * {num_words}, {_HASH_BITS})" for hash_sql in hashes
    ]


def _zone_index_sql(position: str, length: str) -> str:
    return f"int({position} * {_NUM_ZONES}L DIV {length})"
