"""Preview a merge: its conflicts, row-level changes and effect on stored aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tablecraft.functions.columns import column, to_comparable_sql, filled
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import conform_to_schema
from tablecraft.operators.joins import lookup, filter_new_rows
from tablecraft.session import truncate_lineage

MERGE_EFFECTS = ("inserted", "changed", "unchanged", "untouched")


def find_merge_conflicts(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    sequence_col: str,
) -> DataFrame:
    """Find the keys in each batch for which multiple feed rows would match the same target row.

    ``source_rows`` counts the key's rows in the batch, ``source_entries`` their distinct
    ``sequence_col`` values and ``target_rows`` the rows they would match.
    """
    group_cols = [column(name) for name in (batch_col, *keys)]
    duplicate_keys = (
        feed.filter(filled(keys))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("source_rows"),
            count_distinct(column(sequence_col)).alias("source_entries"),
        )
        .filter("source_rows > 1")
    )
    target_counts = target.groupBy(*map(column, keys)).agg(
        count("*").alias("target_rows")
    )
    return duplicate_keys.join(target_counts, list(keys)).select(
        *group_cols, "source_rows", "source_entries", "target_rows"
    )


def compute_row_effects(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``effect`` and the ``before`` and ``after`` values of each row of the merged table.

    The source must have all of the target's columns and at most one row per non-null key.
    """
    source = conform_to_schema(source, get_declared_types(target))
    row_struct = struct(*map(column, target.columns))
    before_df = target.select(*map(column, keys), row_struct.alias("before"))
    after_df = truncate_lineage(
        source.select(*map(column, keys), row_struct.alias("after"))
    )
    is_unchanged = expr(
        " = ".join(
            to_comparable_sql(side, target.schema) for side in ("before", "after")
        )
    )
    effect = (
        when(isnull("after"), "untouched")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    existing = lookup(before_df, after_df, keys).select(
        effect.alias("effect"), "before", coalesce("after", "before").alias("after")
    )
    inserted = filter_new_rows(after_df, before_df, keys).select(
        lit("inserted").alias("effect"), "after"
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def dry_run_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], measure_col: str
) -> DataFrame:
    """Return the ``row_count`` and net change in ``measure_col`` for each of :data:`MERGE_EFFECTS`."""
    before, after = (
        coalesce(col(side)[measure_col], lit(0)) for side in ("before", "after")
    )
    deltas = compute_row_effects(target, source, keys).select(
        "effect", (after - before).alias("_change")
    )
    all_effects = target.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(MERGE_EFFECTS))).alias("effect")
    )
    return (
        deltas.unionByName(all_effects, allowMissingColumns=True)
        .groupBy("effect")
        .agg(
            count("_change").alias("row_count"),
            coalesce(F.sum("_change"), lit(0)).alias(f"{measure_col}_change"),
        )
    )


def compute_signed_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows a merge retracts, with ``sign`` -1, and the rows it adds, with ``sign`` 1.

    Counts and sums over the target change by exactly the signed counts and sums of these rows.
    """
    signed_rows = array(
        struct(col("before").alias("row"), lit(-1).alias("sign")),
        struct(col("after").alias("row"), lit(1).alias("sign")),
    )
    return (
        compute_row_effects(target, source, keys)
        .filter(col("effect").isin("inserted", "changed"))
        .select(inline(signed_rows))
        .filter(col("row").isNotNull())
        .select("row.*", "sign")
    )
