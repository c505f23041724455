"""Reconciliation of a replica table with its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tablecraft.catalog.publish import rewrite_table, staged
from tablecraft.catalog.target import Target
from tablecraft.errors import TablecraftError
from tablecraft.functions.columns import column, build_comparable_struct
from tablecraft.operators.diff import compute_checksums, diff_by_group
from tablecraft.operators.joins import lookup
from tablecraft.operators.strategies import append_by_name
from tablecraft.plans.run import running
from tablecraft.session import truncate_lineage


def repair_replica(
    target: Target, source_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Replace the groups in which the replica differs from ``source_df``, then verify the result.

    Checksums identify the drifted groups, so only their rows are shuffled for the exact diff.
    Returns one row per group: its ``mismatched`` row count, whether it was ``repaired``, and the
    replica's ``rows_before`` and ``rows_after``. A null group key is treated like any other.
    """
    group_cols = [column(name) for name in group_by]

    def summarise(df: DataFrame, alias: str) -> DataFrame:
        checksums_df = compute_checksums(df, group_by, source_df.columns)
        return checksums_df.select(
            *group_cols, struct("row_count", "checksum").alias(alias)
        )

    with running(target):
        expected_df = summarise(source_df, "wanted")
        report_df = _full_join_summaries(
            expected_df, summarise(target.read(), "before"), group_by
        )
        mismatched_df = report_df.filter("NOT wanted <=> before")
        drifted_keys_df = truncate_lineage(
            mismatched_df.select(
                build_comparable_struct(report_df, group_by).alias("_group")
            )
        )
        report_df = _full_join_summaries(
            report_df,
            _replace_groups(target, source_df, drifted_keys_df, group_by),
            group_by,
        )
        report_df = _full_join_summaries(
            report_df, summarise(target.read(), "after"), group_by
        )
        if not report_df.filter("NOT wanted <=> after").isEmpty():
            raise TablecraftError(f"{target.name} still differs from its original")

    return report_df.select(
        *group_cols,
        expr("coalesce(mismatched, 0) AS mismatched"),
        expr("mismatched IS NOT NULL AS repaired"),
        expr("coalesce(before.row_count, 0) AS rows_before"),
        expr("coalesce(after.row_count, 0) AS rows_after"),
    )


def _replace_groups(
    target: Target,
    source_df: DataFrame,
    drifted_keys_df: DataFrame,
    group_by: Sequence[str],
) -> DataFrame:
    """Replace the drifted groups and return the ``mismatched`` row count for each."""

    def join_drifted_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        keyed_df = df.withColumn("_group", build_comparable_struct(df, group_by))
        return lookup(keyed_df, drifted_keys_df, ["_group"], how).drop("_group")

    with staged(target, join_drifted_keys(source_df)) as replacement_df:
        mismatch_counts_df = truncate_lineage(
            diff_by_group(replacement_df, join_drifted_keys(target.read()), group_by)
        )
        if not drifted_keys_df.isEmpty():
            rewrite_table(
                target,
                target.stored_table(),
                lambda replica_df: append_by_name(
                    join_drifted_keys(replica_df, "left_anti"), replacement_df
                ),
                join_drifted_keys,
            )
    return mismatch_counts_df


def _full_join_summaries(
    left_df: DataFrame, right_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return the null-safe full outer join of two summaries, materialized eagerly."""
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    agg_exprs = (
        F.max(column(name)).alias(name) for name in combined_df.columns[len(group_by) :]
    )
    return truncate_lineage(combined_df.groupBy(*map(column, group_by)).agg(*agg_exprs))
