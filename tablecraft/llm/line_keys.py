"""Character-based blocking keys for finding lines within a small edit distance.

Changing one word flips many SimHash bits but leaves most character n-grams intact. Lines too short
for n-grams are keyed by their deletion neighbourhood instead, which has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    concat,
    explode,
    expr,
    floor,
    length,
    lit,
    when,
    xxhash64,
)

_MAX_DELETIONS = 2
_NUM_MINHASH_BINS = 16
# Maps the minimum length of a pair's longer line to the n-gram width in bytes. Longer lines have
# more n-grams, so these must be wider to stay selective.
_NGRAM_WIDTHS = {0: 6, 32: 10, 64: 16, 128: 24}
_PADDING = " " * 2
# Looking up a row's aggregation group costs more than hashing an n-gram, so batch several per row.
_NGRAMS_PER_ROW = 6


def generate_blocking_keys(lines_df: DataFrame, similarity: float) -> DataFrame:
    """Return one row of line ``hash`` and ``bucket`` for each blocking key of each line.

    The input needs ``hash``, ``normal`` and ``length`` columns. A pair is blocked on the keys for
    its longer line, so each line also gets the keys for the length of its longest possible match.
    Duplicate lines may produce duplicate rows.
    """
    max_match_length = floor(col("length") / max(similarity, 1e-9) + 1e-9)
    lines_df = lines_df.withColumn("longest", max_match_length)
    min_budget, max_budget = (
        floor(col(name) * (1 - similarity) + 1e-9) for name in ("length", "longest")
    )
    deletion_keys_df = _generate_deletion_keys(
        lines_df.filter(min_budget <= _MAX_DELETIONS), similarity
    )
    return deletion_keys_df.union(
        _generate_minhash_keys(lines_df.filter(max_budget > _MAX_DELETIONS))
    )


def _generate_deletion_keys(lines_df: DataFrame, similarity: float) -> DataFrame:
    """Generate keys by hashing each variant of a line with up to ``_MAX_DELETIONS`` deletions.

    Two similar lines have a common subsequence of at least ``similarity`` times either length.
    """
    variant = col("normal")
    for _ in range(_MAX_DELETIONS):
        deletions = expr(
            "transform(sequence(1, length(normal)), n -> overlay(normal, '', n, 1))"
        )
        can_delete = length(variant) - 1 >= col("length") * similarity - 1e-9
        variants = when(can_delete, array_append(deletions, variant)).otherwise(
            array(variant)
        )
        lines_df = lines_df.select("hash", "length", explode(variants).alias("normal"))
    return lines_df.select("hash", xxhash64(variant).alias("bucket")).distinct()


def _generate_minhash_keys(lines_df: DataFrame) -> DataFrame:
    """Generate MinHash keys by binning a line's n-gram hashes and taking each bin's minimum."""
    min_lengths = list(_NGRAM_WIDTHS)
    widths = (
        when((col("longest") >= start) & (col("length") < end), _NGRAM_WIDTHS[start])
        for start, end in zip(min_lengths, [*min_lengths[1:], 2**31])
    )
    # Cast to binary, because indexing a string by character requires a linear scan.
    padded = (
        concat(lit(_PADDING), "normal", lit(_PADDING)).cast("binary").alias("bytes")
    )
    ngram_hashes = {
        f"run_{n}": expr(f"xxhash64(substring(bytes, least(start + {n}, last), width))")
        for n in range(_NGRAMS_PER_ROW)
    }
    bins = (
        ", ".join(
            f"if({hash_col} & {_NUM_MINHASH_BINS - 1} = {n}, {hash_col}, NULL)"
            for hash_col in ngram_hashes
        )
        for n in range(_NUM_MINHASH_BINS)
    )
    min_hashes = (expr(f"min(least({bin_hashes}))") for bin_hashes in bins)
    return (
        lines_df.select(
            "hash", padded, explode(array_compact(array(*widths))).alias("width")
        )
        .withColumn("last", expr("greatest(length(bytes) - width + 1, 1)"))
        .withColumn("start", expr(f"explode(sequence(1, last, {_NGRAMS_PER_ROW}))"))
        .withColumns(ngram_hashes)
        .groupBy("hash", "width")
        .agg(array(*min_hashes).alias("runs"))
        .select("hash", explode("runs").alias("bucket"))
        .filter("bucket IS NOT NULL")
    )
