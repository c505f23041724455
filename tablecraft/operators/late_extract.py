"""Backfill a late-arriving full extract into an SCD Type 2 history as if it had arrived in order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from tablecraft.functions.columns import column, build_comparable_struct
from tablecraft.functions.keys import get_key_column_names, with_key_columns
from tablecraft.functions.times import moment
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import conform_to_schema
from tablecraft.operators.joins import lookup
from tablecraft.operators.snapshot import (
    VALID_FROM,
    VALID_TO,
    SnapshotRule,
    build_versions,
)
from tablecraft.operators.strategies import append_by_name


class LateExtract:
    """A late-arriving ``source`` extract taken at ``run_at``, with one valid row per key.

    Only the interval from ``run_at`` to ``next_run_at`` changes. A version that conflicts with the
    extract is removed from that interval, and resumes afterwards if it was still valid then. A row
    missing from the history opens a new version, which absorbs the next run's version if their
    values match.
    """

    def __init__(
        self,
        source: DataFrame,
        rule: SnapshotRule,
        run_at: datetime,
        next_run_at: datetime,
    ):
        self._source, self._key = source, rule.key
        self._checked = rule.checked_among(source.columns)
        self._now = moment(run_at)
        self._next = moment(next_run_at)
        ends_after_run = col(VALID_TO).isNull() | (col(VALID_TO) > self._now)
        self._nearby = ends_after_run & (col(VALID_FROM) <= self._next)

    def affected(self, versions: DataFrame) -> DataFrame:
        """Return the ``versions`` that are valid at the late run or at the next run."""
        return versions.filter(self._nearby)

    def apply(self, versions: DataFrame) -> DataFrame:
        """Backfill the extract into ``versions``, which must include all :meth:`affected` ones."""
        join_keys = [*get_key_column_names(self._key), "_values"]
        history_cols = list(map(column, versions.columns))
        start = col(VALID_FROM)
        end = col(VALID_TO)
        run_at = self._now
        next_run_at = self._next
        extract_df = self._identified(
            conform_to_schema(self._source, get_declared_types(versions))
        )
        affected_df = self._identified(self.affected(versions))

        flagged_df = lookup(
            affected_df,
            extract_df.select(*join_keys, lit(True).alias("_confirmed")),
            join_keys,
        )
        is_matched = col("_confirmed").isNotNull()
        starts_before_run = start < run_at
        intervals = array(
            when(starts_before_run == is_matched, array(start, end)),
            when(starts_before_run & ~is_matched, array(start, run_at)),
            when(
                starts_before_run & ~is_matched & ~end.eqNullSafe(next_run_at),
                array(next_run_at, end),
            ),
        )
        intervals_df = flagged_df.select(
            *history_cols, explode(array_compact(intervals)).alias("_stretch")
        )
        retained_versions = build_versions(
            intervals_df, self._key, col("_stretch")[0], col("_stretch")[1]
        )

        earliest_df = affected_df.groupBy(*join_keys).agg(
            F.min(struct(start, end)).alias("_alike")
        )
        first_match = col("_alike")
        new_rows = lookup(extract_df, earliest_df, join_keys).filter(
            first_match.isNull() | (first_match[VALID_FROM] > run_at)
        )
        new_end = when(first_match.isNull(), next_run_at).otherwise(
            first_match[VALID_TO]
        )
        new_versions = build_versions(new_rows, self._key, run_at, new_end)
        return append_by_name(
            append_by_name(versions.filter(~self._nearby), retained_versions),
            new_versions,
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        return with_key_columns(df, self._key).withColumn(
            "_values", build_comparable_struct(df, self._checked)
        )
