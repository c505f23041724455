"""Compare two DataFrames, A and B. Columns are matched by name and comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    pmod,
    struct,
    theta_difference,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tablecraft.errors import SettingError
from tablecraft.functions.columns import (
    column,
    build_comparable_exprs,
    filled,
    find_missing_columns,
    build_comparable_struct,
)
from tablecraft.functions.keys import row_hash

# Each distinct row's contribution to the mismatch count, under EXCEPT and EXCEPT ALL semantics.
DIFF_MODES = {
    "distinct": "CAST(rows_a = 0 OR rows_b = 0 AS BIGINT)",
    "multiset": "abs(rows_a - rows_b)",
}


def count_rows_by_side(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each distinct row with its count on each side, as ``rows_a`` and ``rows_b``.

    A single pre-aggregated shuffle replaces two set differences and two counts. Map columns are
    returned as sorted arrays of entries.
    """
    column_names = columns or df_a.columns
    return (
        _union_with_side_flag(
            *(
                df.selectExpr(build_comparable_exprs(df, column_names)).toDF(
                    *column_names
                )
                for df in (df_a, df_b)
            )
        )
        .groupBy(*map(column, column_names))
        .agg(count_if("_in_a").alias("rows_a"), count_if(~col("_in_a")).alias("rows_b"))
    )


def find_differing_rows(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of :func:`count_rows_by_side` whose counts differ between A and B."""
    return count_rows_by_side(df_a, df_b, columns).filter("rows_a != rows_b")


def diff_summary(
    df_a: DataFrame,
    df_b: DataFrame,
    columns: Sequence[str] | None = None,
    modes: Sequence[str] = ("distinct",),
) -> DataFrame:
    """Return ``row_count_difference`` (A minus B) and ``num_mismatched`` for each ``diff_mode``.

    ``distinct`` counts the distinct rows present on only one side; ``multiset`` also counts
    missing and extra duplicates.
    """
    if unknown_modes := [mode for mode in modes if mode not in DIFF_MODES]:
        raise SettingError(
            f"Unknown modes {unknown_modes}; expected {' or '.join(DIFF_MODES)}"
        )
    summaries = [
        struct(
            lit(mode).alias("diff_mode"),
            F.expr("coalesce(sum(rows_a - rows_b), 0)").alias("row_count_difference"),
            F.expr(f"coalesce(sum({DIFF_MODES[mode]}), 0)").alias("num_mismatched"),
        )
        for mode in modes
    ]
    totals = count_rows_by_side(df_a, df_b, columns).agg(
        array(*summaries).alias("_summaries")
    )
    return totals.select(inline("_summaries"))


def diff_by_group(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Count the ``mismatched`` rows in each group, including duplicates."""
    mismatch_count = F.sum(F.expr(DIFF_MODES["multiset"])).alias("mismatched")
    return (
        count_rows_by_side(df_a, df_b)
        .groupBy(*map(column, group_by))
        .agg(mismatch_count)
    )


def compute_checksums(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's ``row_count`` and a ``checksum`` of ``columns`` in a single scan.

    The checksum is independent of row order. Different groups collide with probability 2**-64.
    """
    checksum = F.sum(row_hash(df, columns).cast("decimal(28,0)")).alias("checksum")
    return df.groupBy(*map(column, group_by)).agg(
        count("*").alias("row_count"), checksum
    )


def diff_by_column(df_a: DataFrame, df_b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each non-key column, count row ``pairs``, ``mismatched`` values and nulls on only one side.

    Rows are paired only if their key occurs exactly once on each side.
    """
    value_columns = find_missing_columns(df_a.columns, keys)

    def select_unique_key_rows(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(filled(keys))
            .groupBy(*map(column, keys))
            .agg(
                count("*").alias("_copies"),
                first(build_comparable_struct(df, value_columns)).alias(alias),
            )
            .filter("_copies = 1")
            .drop("_copies")
        )

    def build_column_stats(index: int, name: str):
        left = col(f"_a._{index}")
        right = col(f"_b._{index}")
        is_mismatch = ~left.eqNullSafe(right)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("pairs"),
            count_if(is_mismatch).alias("mismatched"),
            count_if(is_mismatch & left.isNull()).alias("null_in_a"),
            count_if(is_mismatch & right.isNull()).alias("null_in_b"),
        )

    joined_df = select_unique_key_rows(df_a, "_a").join(
        select_unique_key_rows(df_b, "_b"), list(keys)
    )
    column_stats = array(
        *(build_column_stats(index, name) for index, name in enumerate(value_columns))
    )
    return joined_df.agg(column_stats.alias("_tallies")).select(inline("_tallies"))


def estimate_diff(
    df_a: DataFrame, df_b: DataFrame, num_shards: int = 64, lg_nom_entries: int = 12
) -> DataFrame:
    """Return exact row counts and a ``mismatched_estimate`` of the distinct rows on only one side.

    Only theta sketches of row hashes are shuffled, and they are sharded so that no single task
    merges them all. The defaults retain 2**18 hashes, for a standard error of
    sqrt(mismatched * rows / 2**18). The estimate is exactly 0 for identical inputs.
    """
    hashes = _union_with_side_flag(
        *(df.select(row_hash(df, df_a.columns).alias("_hash")) for df in (df_a, df_b))
    )
    in_a = col("_in_a")
    sketches = hashes.groupBy(pmod("_hash", lit(num_shards))).agg(
        count_if(in_a).alias("rows_a"),
        count_if(~in_a).alias("rows_b"),
        theta_sketch_agg(when(in_a, col("_hash")), lg_nom_entries).alias("_a"),
        theta_sketch_agg(when(~in_a, col("_hash")), lg_nom_entries).alias("_b"),
    )
    only_in_a = theta_sketch_estimate(theta_difference("_a", "_b"))
    only_in_b = theta_sketch_estimate(theta_difference("_b", "_a"))
    metrics = {
        "rows_a": col("rows_a"),
        "rows_b": col("rows_b"),
        "row_count_difference": col("rows_a") - col("rows_b"),
        "mismatched_estimate": only_in_a + only_in_b,
    }
    return sketches.agg(
        *(coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items())
    )


def _union_with_side_flag(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    return df_a.withColumn("_in_a", lit(True)).unionByName(
        df_b.withColumn("_in_a", lit(False))
    )
