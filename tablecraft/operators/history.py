"""Query, validate and repair SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from tablecraft.functions.columns import column, filled, build_nulls_last_sort_key
from tablecraft.functions.keys import surrogate_key
from tablecraft.functions.times import moment
from tablecraft.operators.feeds import get_latest_per_key
from tablecraft.operators.snapshot import VALID_FROM, VALID_TO, VERSION_ID
from tablecraft.operators.timeline import Timeline
from tablecraft.session import truncate_lineage

NON_EMPTY_INTERVAL = f"({VALID_TO} IS NULL OR {VALID_TO} > {VALID_FROM})"


def get_versions_at(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, added as ``as_of``, in a single scan."""
    valid_from = col(VALID_FROM)
    valid_to = col(VALID_TO)

    def overlaps_range(range_start, range_end):
        return (valid_from <= range_end) & (
            valid_to.isNull() | (valid_to > range_start)
        )

    return (
        history.filter(overlaps_range(moment(min(timestamps)), moment(max(timestamps))))
        .select(explode(array(*map(moment, timestamps))).alias("as_of"), "*")
        .filter(overlaps_range(col("as_of"), col("as_of")))
    )


def find_attribute_changes(
    history: DataFrame, keys: Sequence[str], attribute_col: str
) -> DataFrame:
    """Return one row each time a key appears, disappears or changes its ``attribute_col`` value.

    ``movement`` is 'arrived', 'left' or 'moved' respectively, and ``moved_at`` is the time of the
    change from ``old_value`` to ``new_value``. The history must have no integrity violations.
    """
    value = struct(column(attribute_col).alias("value"))
    boundaries = array(
        struct(col(VALID_FROM).alias("moved_at"), lit(True).alias("_opens")),
        struct(col(VALID_TO).alias("moved_at"), lit(False).alias("_opens")),
    )
    old, new = col("_old"), col("_new")
    change_type = (
        when(old.isNull(), "arrived").when(new.isNull(), "left").otherwise("moved")
    )
    return (
        history.select("*", inline(boundaries))
        .filter("moved_at IS NOT NULL")
        .groupBy(*map(column, keys), "moved_at")
        .agg(
            F.max(when(~col("_opens"), value)).alias("_old"),
            F.max(when(col("_opens"), value)).alias("_new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *map(column, keys),
            "moved_at",
            change_type.alias("movement"),
            old["value"].alias("old_value"),
            new["value"].alias("new_value"),
        )
    )


def merge_adjacent_versions(
    history: DataFrame, keys: Sequence[str], attribute_col: str
) -> DataFrame:
    """Project a valid history onto one attribute, merging adjacent versions with the same value."""
    changes = truncate_lineage(find_attribute_changes(history, keys, attribute_col))
    return (
        Timeline(changes, keys, "moved_at")
        .with_next_time(changes, VALID_TO)
        .filter("movement != 'left'")
        .select(*map(column, keys), "new_value", "moved_at", VALID_TO)
        .toDF(*keys, attribute_col, VALID_FROM, VALID_TO)
    )


def find_integrity_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with multiple open versions, duplicate version IDs, empty intervals or overlaps.

    Overlapping pairs are counted without a self-join: versions that start at the same time overlap
    each other and every version still active then, and the active count is a running sum.
    """
    versions = history.filter(filled(keys))
    key_cols = [column(key) for key in keys]
    version_counts = versions.groupBy(*key_cols).agg(
        count("*").alias("versions"),
        count_if(col(VALID_TO).isNull()).alias("open_versions"),
        (count("*") - count_distinct(VERSION_ID)).alias("repeated_ids"),
        count_if(~expr(NON_EMPTY_INTERVAL)).alias("empty_intervals"),
    )
    boundaries = (
        versions.filter(NON_EMPTY_INTERVAL)
        .select(
            *key_cols, posexplode(array(VALID_FROM, VALID_TO)).alias("_is_end", "_at")
        )
        .filter("_at IS NOT NULL")
    )
    boundary_counts = boundaries.groupBy(*key_cols, "_at").agg(
        F.sum(1 - col("_is_end")).alias("_starts"), F.sum("_is_end").alias("_ends")
    )
    pair_count = expr("_starts * (_running - _ends) + _starts * (_starts - 1) DIV 2")
    overlaps = (
        Timeline(boundaries, keys, "_at")
        .with_earlier_sums(boundary_counts, {"_running": expr("_starts - _ends")})
        .groupBy(*key_cols)
        .agg(F.sum(pair_count).alias("overlapping_pairs"))
        .filter("overlapping_pairs > 0")
    )
    return (
        version_counts.join(overlaps, list(keys), "left")
        .fillna({"overlapping_pairs": 0})
        .filter(
            "open_versions > 1 OR repeated_ids + empty_intervals + overlapping_pairs > 0"
        )
    )


def deduplicate_versions(
    history: DataFrame, keys: Sequence[str], tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Keep the longest version per key and start time, breaking ties by lowest ``tiebreak_cols``.

    Versions with a null key part or an empty validity interval are dropped.
    """
    # Start minus end is smallest for the longest version. Open versions give null, which sorts first.
    sort_key = struct(
        col(VALID_FROM) - col(VALID_TO), build_nulls_last_sort_key(tiebreak_cols)
    )
    return (
        history.filter(filled(keys))
        .filter(NON_EMPTY_INTERVAL)
        .groupBy(*map(column, keys), VALID_FROM)
        .agg(min_by(struct("*"), sort_key).alias("_row"))
        .select("_row.*")
    )


def trim_overlaps(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cap each version's end time at the start of the next version, preserving gaps.

    Start times must be distinct within a key.
    """
    return (
        Timeline(versions, keys, VALID_FROM)
        .with_next_time(versions, "_next")
        .withColumn(VALID_TO, least(VALID_TO, "_next"))
        .select(*map(column, versions.columns))
    )


def build_scd2_history(
    changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Build an SCD Type 2 history from change records with non-null keys and ``scd_valid_from``.

    For each key and start time, the record with the highest ``sequence_col`` is kept. It is valid
    until the key's next start time.
    """
    versions = get_latest_per_key(changes, [*keys, VALID_FROM], sequence_col)
    payload_cols = [column(name) for name in changes.columns if name != VALID_FROM]
    version_id = surrogate_key(*map(column, keys), VALID_FROM).alias(VERSION_ID)
    return (
        Timeline(changes, keys, VALID_FROM)
        .with_next_time(versions, VALID_TO)
        .select(*payload_cols, version_id, VALID_FROM, VALID_TO)
    )
