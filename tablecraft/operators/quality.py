"""Data quality tests that select failing rows, aggregate them and check severity thresholds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tablecraft.functions.columns import (
    Expression,
    as_column,
    column,
    filled,
    build_comparable_struct,
)
from tablecraft.operators.joins import anti_join


def severity_flags(
    warn_condition: Expression, error_condition: Expression
) -> dict[str, Column]:
    """Build ``should_warn`` and ``should_error``, each 1 if its own condition holds, else null."""
    return {
        "should_warn": when(as_column(warn_condition), 1),
        "should_error": when(as_column(error_condition), 1),
    }


@dataclass(frozen=True)
class DataTest:
    """A data quality test for a single relation.

    Attributes:
        name: The test name shown in reports.
        failing: A condition that matches failing rows, or a function that returns them.
        where: A filter applied before the test. An empty string keeps every row.
        limit: The maximum number of failing rows to aggregate. Zero means no rows, not unlimited.
        measure: The aggregate expression that computes ``failures`` from the failing rows.
        warn_if: The comparison on ``failures`` that triggers a warning, or None to disable it.
        error_if: The comparison on ``failures`` that triggers an error, or None to disable it.
    """

    name: str
    failing: Expression | Callable[[DataFrame], DataFrame]
    where: str = ""
    limit: int | None = None
    measure: str = "count(*)"
    warn_if: str | None = "!= 0"
    error_if: str | None = "!= 0"

    def tested_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the test's ``where`` filter."""
        return rows.filter(self.where) if self.where else rows

    def failing_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that fail the test, up to ``limit``."""
        tested_df = self.tested_rows(rows)
        check = self.failing
        failing_df = (
            tested_df.filter(check)
            if isinstance(check, Expression)
            else check(tested_df)
        )
        return failing_df if self.limit is None else failing_df.limit(self.limit)

    def judge(self, failing_df: DataFrame, **extra_metrics: str) -> DataFrame:
        """Return one row with ``failures``, extra metrics, ``should_warn`` and ``should_error``."""
        metrics = {"failures": self.measure, **extra_metrics}
        metrics_df = failing_df.agg(
            *(F.expr(expr).alias(name) for name, expr in metrics.items())
        )
        conditions = (
            f"failures {threshold}" if threshold else "false"
            for threshold in (self.warn_if, self.error_if)
        )
        return metrics_df.withColumns(severity_flags(*conditions))

    def verdict(self, rows: DataFrame) -> DataFrame:
        """Run the test on ``rows`` and return the result row from :meth:`judge`."""
        return self.judge(self.failing_rows(rows))


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_records``, ignoring keys that contain a null."""
    grouped = rows.filter(filled(keys)).groupBy(*map(column, keys))
    return grouped.agg(F.count("*").alias("n_records")).filter("n_records > 1")


def count_duplicate_keys_by_scope(
    rows: DataFrame, keys: Sequence[str], filters: Mapping[str, str]
) -> DataFrame:
    """Count rows (``tested_rows``) and duplicate keys (``failures``) for each ``filter_name``.

    An empty filter keeps every row. All filters share one scan and one shuffle of the keys.
    """
    count_cols = {name: col(f"_rows_{index}") for index, name in enumerate(filters)}
    count_exprs = (
        count_if(F.expr(condition or "true")).alias(f"_rows_{index}")
        for index, condition in enumerate(filters.values())
    )
    result_structs = (
        struct(
            lit(name).alias("filter_name"),
            coalesce(F.sum(count), lit(0)).alias("tested_rows"),
            count_if(filled(keys) & (count > 1)).alias("failures"),
        )
        for name, count in count_cols.items()
    )
    key_counts_df = rows.groupBy(*map(column, keys)).agg(*count_exprs)
    return key_counts_df.agg(array(*result_structs).alias("verdicts")).select(
        inline("verdicts")
    )


def find_conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return :func:`repeated_keys` plus an ``n_distinct`` row count; 1 means exact duplicates."""
    return (
        rows.filter(filled(keys))
        .groupBy(*map(column, keys), build_comparable_struct(rows, rows.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*map(column, keys))
        .agg(F.sum("_copies").alias("n_records"), F.count("*").alias("n_distinct"))
        .filter("n_records > 1")
    )


def count_nulls(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tested_rows`` and nulls (``failures``) per group and ``column_name`` in one scan."""
    count_structs = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("tested_rows"),
            (F.count("*") - F.count(column(name))).alias("failures"),
        )
        for name in columns
    ]
    counts_df = rows.groupBy(*map(column, by)).agg(
        array(*count_structs).alias("_counts")
    )
    return counts_df.select(*map(column, by), inline("_counts"))


def unaccepted_values(rows: DataFrame, accepted: Mapping[str, Sequence]) -> DataFrame:
    """Count ``n_records`` per ``column_name`` and unaccepted ``bad_value``, ignoring nulls."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(~column(name).isin(*values), column(name).cast("string")).alias(
                "bad_value"
            ),
        )
        for name, values in accepted.items()
    ]
    return (
        rows.select(inline(array(*checks)))
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("n_records"))
    )


def orphans(rows: DataFrame, parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is missing from ``parents``, ignoring keys that contain a null."""
    return anti_join(rows.filter(filled(keys)), parents, keys)


def find_orphan_keys(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str], is_current: Expression
) -> DataFrame:
    """Return keys with no current parent, with ``n_records`` and a ``reason``: 'closed' if no parent
    matches ``is_current``, 'unknown' if none exists. Both sides are aggregated before the join.
    """
    child_keys_df = (
        rows.filter(filled(keys))
        .groupBy(*map(column, keys))
        .agg(F.count("*").alias("n_records"))
    )
    parent_keys_df = parents.groupBy(*map(column, keys)).agg(
        count_if(as_column(is_current)).alias("_open")
    )
    reason = when(col("_open").isNull(), "unknown").otherwise("closed")
    return (
        child_keys_df.join(parent_keys_df, list(keys), "left")
        .filter("coalesce(_open, 0) = 0")
        .select(*map(column, keys), reason.alias("reason"), "n_records")
    )


def check_freshness(
    rows: DataFrame,
    by: Sequence[str],
    updated_at: str,
    loaded_at: str,
    *,
    checked_at: Column,
    late_after: timedelta,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return each group's total and late-arriving row counts, last update and staleness flags."""
    updated_col = column(updated_at)
    loaded_col = column(loaded_at)
    age = checked_at - col("last_updated_at")
    return (
        rows.groupBy(*map(column, by))
        .agg(
            F.count("*").alias("entries"),
            count_if(loaded_col - updated_col > _interval(late_after)).alias(
                "late_entries"
            ),
            F.max(updated_col).alias("last_updated_at"),
        )
        .withColumns(
            severity_flags(age > _interval(warn_after), age > _interval(error_after))
        )
    )


def _interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")
