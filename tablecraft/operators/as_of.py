"""As-of (point-in-time) join of facts to the history version valid at each fact's timestamp.

To avoid joining each fact to every version of its key, fact timestamps are sorted into one timeline
with the version starts and ends. A fact matches the most recently started version or, if that one
has ended, the older version that was still active at the most recent end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, expr, lit, struct

from tablecraft.functions.columns import column, filled, build_nulls_last_sort_key
from tablecraft.functions.times import epoch_microseconds
from tablecraft.operators.history import NON_EMPTY_INTERVAL
from tablecraft.operators.joins import lookup
from tablecraft.operators.snapshot import VALID_FROM, VALID_TO
from tablecraft.operators.timeline import Timeline
from tablecraft.session import truncate_lineage

# End time of an open-ended version. All times are in epoch microseconds.
_OPEN_END_SENTINEL = 1 << 62

# Decompose [_at, _end) into aligned blocks of 2**level microseconds (dyadic intervals). At each
# level, take the first block inside the range if its index is odd, and the last if its index is even.
_COVERING_BLOCKS_SQL = """
    inline(filter(
        flatten(transform(sequence(0, 62), level -> array(
            named_struct('_level', level, '_block', -shiftright(-_at, level), '_parity', 1),
            named_struct('_level', level, '_block', shiftright(_end, level) - 1, '_parity', 0)
        ))),
        b -> (b._block & 1) = b._parity
            AND b._block >= -shiftright(-_at, b._level)
            AND b._block < shiftright(_end, b._level)
    ))
"""


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return each fact once, with ``columns`` from the version valid at ``time_column``, or nulls.

    If versions overlap, the latest start takes precedence, with ties broken by the smallest
    ``columns`` values.
    """
    join_keys = [*keys, "_at"]
    timestamped_facts = facts.withColumn("_at", epoch_microseconds(column(time_column)))
    fact_times = timestamped_facts.select(*map(column, join_keys)).filter(
        filled(join_keys)
    )
    boundaries = truncate_lineage(
        _compute_version_boundaries(_rank_versions(history, keys, columns), keys)
    )
    events = boundaries.unionByName(fact_times, allowMissingColumns=True)

    time_points = events.groupBy(*map(column, join_keys)).agg(
        F.max("_started").alias("_started"), F.max("_ended").alias("_ended")
    )
    running_max_columns = {"_last_start": col("_started"), "_last_end": col("_ended")}
    effective_values = expr(
        "IF(_last_start.end > _at, _last_start.shown, _last_end.shown)"
    )
    matched_versions = (
        Timeline(events, keys, "_at")
        .with_running_maxima(time_points, running_max_columns)
        .select(*map(column, join_keys), effective_values.alias("_shown"))
    )
    return lookup(timestamped_facts, matched_versions, join_keys).select(
        *map(column, facts.columns), "_shown.*"
    )


def _rank_versions(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return versions with a non-empty interval as ``_version`` structs; the smallest takes precedence."""
    start = epoch_microseconds(VALID_FROM)
    end = coalesce(epoch_microseconds(VALID_TO), lit(_OPEN_END_SENTINEL))
    version = struct(
        (-start).alias("minus_start"),
        build_nulls_last_sort_key(columns).alias("tie"),
        (-end).alias("minus_end"),
        struct(*map(column, columns)).alias("shown"),
    )
    return (
        history.filter(filled([*keys, VALID_FROM]))
        .filter(NON_EMPTY_INTERVAL)
        .withColumns({"_at": start, "_end": end, "_version": version})
        .select(*map(column, keys), "_at", "_end", "_version")
    )


def _compute_version_boundaries(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each time at which versions ``_started`` or ``_ended``, with the version then in effect."""
    key_columns = [column(key) for key in keys]
    starts = versions.select(*key_columns, "_at", col("_version").alias("_starting"))
    ends = versions.filter(col("_end") != _OPEN_END_SENTINEL).select(
        *key_columns, col("_end").alias("_at")
    )
    resumed_versions = _find_active_versions(
        _find_superseded_versions(versions, keys), ends.distinct(), keys
    )
    started_sql = (
        "struct(_at, -min(_starting).minus_end AS end, min(_starting).shown AS shown)"
    )
    ended_sql = "struct(_at, min(_version).shown AS shown)"
    return (
        starts.unionByName(ends, allowMissingColumns=True)
        .unionByName(resumed_versions, allowMissingColumns=True)
        .groupBy(*key_columns, "_at")
        .agg(
            expr(f"IF(count(_starting) > 0, {started_sql}, NULL)").alias("_started"),
            expr(f"IF(count(_starting) < count(*), {ended_sql}, NULL)").alias("_ended"),
        )
    )


def _find_superseded_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return versions that may end after one that supersedes them. A well-formed history has none."""
    starts = versions.groupBy(*map(column, keys), "_at").agg(
        F.min("_end").alias("_first_end"), F.max("_end").alias("_last_end")
    )
    overlapping_starts = (
        Timeline(versions, keys, "_at")
        .with_next_time(starts, "_next")
        .filter("_last_end > least(_first_end, _next)")
    )
    return lookup(versions, overlapping_starts, [*keys, "_at"], "left_semi")


def _find_active_versions(
    versions: DataFrame, time_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a few versions active at each time point, including the one that takes precedence.

    Every interval decomposes into at most two aligned blocks per power of two, and a time point
    falls in one block per power. Keeping only the top-ranked version per block turns the range join
    into an equi-join whose size is linear in its inputs, however many intervals overlap.
    """
    key_columns = [column(key) for key in keys]
    blocks = truncate_lineage(
        versions.select(*key_columns, "_version", expr(_COVERING_BLOCKS_SQL))
        .groupBy(*key_columns, "_level", "_block")
        .agg(F.min("_version").alias("_version"))
    )
    levels = blocks.groupBy(*key_columns).agg(collect_set("_level").alias("_levels"))
    probes = (
        lookup(time_points, levels, keys, "inner")
        .select(*key_columns, "_at", explode("_levels").alias("_level"))
        .withColumn("_block", expr("shiftright(_at, _level)"))
    )
    matches = lookup(probes, blocks, [*keys, "_level", "_block"], "inner")
    return matches.select(*key_columns, "_at", "_version")
