"""SCD Type 2 snapshots: detect and record changes between a source and its open versions.

A history table has the source columns plus four SCD metadata columns. A version is valid from
``scd_valid_from`` (inclusive) to ``scd_valid_to`` (exclusive), which is null while it is open.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    get,
    lag,
    lead,
    least,
    lit,
    when,
)

from tablecraft.errors import SettingError
from tablecraft.functions.columns import (
    Expression,
    all_of,
    as_column,
    column,
    filled,
    find_missing_columns,
    require_columns,
    build_comparable_struct,
)
from tablecraft.functions.keys import (
    Key,
    resolve_key_columns,
    get_key_column_names,
    surrogate_key,
    with_key_columns,
)
from tablecraft.functions.times import moment
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import conform_to_schema, evolve_types
from tablecraft.operators.joins import lookup, filter_new_rows
from tablecraft.operators.key_filter import KeyBloomFilter
from tablecraft.operators.strategies import append_by_name
from tablecraft.session import IntermediateTables

VERSION_ID = "scd_id"
UPDATED_AT = "scd_updated_at"
VALID_FROM = "scd_valid_from"
VALID_TO = "scd_valid_to"
HISTORY_COLUMNS = (VERSION_ID, UPDATED_AT, VALID_FROM, VALID_TO)
CHANGE_TYPE = "change_type"

IS_OPEN_CONDITION = f"{VALID_TO} IS NULL"
IS_CLOSED_CONDITION = f"{VALID_TO} IS NOT NULL"


@dataclass(frozen=True)
class SnapshotRule:
    """The unique key and change detection settings for a snapshot.

    Attributes:
        key: Columns or expressions that identify a row.
        strategy: ``check`` compares values using null-safe equality. ``timestamp`` opens a new
            version whenever ``updated_at`` is later than the start of the open version.
        check_columns: The columns that ``check`` compares, or ``"all"``. With ``"all"``, a column
            that is new to the history marks every source row as changed.
        updated_at: The source's update timestamp. If omitted, versions start at the run time.
        close_missing: Whether to close the open versions of keys deleted from the source.
    """

    key: Key
    strategy: str = "check"
    check_columns: Sequence[str] | str = "all"
    updated_at: Expression | None = None
    close_missing: bool = False

    def __post_init__(self) -> None:
        if self.strategy not in ("check", "timestamp"):
            raise SettingError(
                f"Unknown strategy {self.strategy!r}; expected check or timestamp"
            )
        if not get_key_column_names(self.key):
            raise SettingError("A snapshot needs a key")
        if self.strategy == "timestamp" and self.updated_at is None:
            raise SettingError("The timestamp strategy needs updated_at")
        has_column_list = (
            not isinstance(self.check_columns, str) and len(self.check_columns) > 0
        )
        if not has_column_list and self.check_columns != "all":
            raise SettingError(
                "check_columns must be 'all' or a list of at least one column"
            )

    def checked_among(self, columns: Sequence[str]) -> Sequence[str]:
        """Return the columns to compare, raising if any is missing from the source ``columns``."""
        check_columns = columns if self.check_columns == "all" else self.check_columns
        require_columns(check_columns, columns, "The source")
        return check_columns

    def usable(self, source: DataFrame) -> Column:
        """Return a condition that all key columns and ``updated_at``, if set, are non-null."""
        required_cols = resolve_key_columns(source, self.key) + resolve_key_columns(
            source, self.updated_at
        )
        return all_of(col.isNotNull() for col in required_cols)


def build_open_versions(
    source: DataFrame, rule: SnapshotRule, run_at: datetime
) -> DataFrame:
    """Convert each source row to an open version, with an ID hashed from its key and start time."""
    valid_from = (
        moment(run_at) if rule.updated_at is None else as_column(rule.updated_at)
    )
    return build_versions(source, rule.key, valid_from, lit(None))


def build_history_from_extracts(
    extracts_df: DataFrame,
    rule: SnapshotRule,
    time_column: str,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Backfill the history in a single pass, equivalent to running one snapshot per extract.

    ``extracts_df`` must have one valid row per key and ``time_column``, so a key's window holds at
    most one row per run. ``run_times`` must list every extract's time, including empty extracts.
    """
    if rule.updated_at is not None:
        raise SettingError(
            "Only histories by the runs' own times can be built in one pass"
        )
    check_columns = rule.checked_among(
        find_missing_columns(extracts_df.columns, [time_column])
    )
    tracked_values = build_comparable_struct(extracts_df, check_columns)
    extracted_at = column(time_column)
    key_window = Window.partitionBy(
        *resolve_key_columns(extracts_df, rule.key)
    ).orderBy(extracted_at)
    schedule = array(*map(moment, sorted(run_times))).cast("array<timestamp_ntz>")
    next_run_at = get(schedule, array_position(schedule, extracted_at).cast("int"))

    is_deleted_next_run = ~lead(extracted_at).over(key_window).eqNullSafe(
        next_run_at
    ) & lit(rule.close_missing)
    is_reinserted = lag("_left_at").over(key_window).isNotNull()
    next_deleted_at = F.min("_left_at").over(key_window.orderBy(extracted_at.desc()))
    version_starts_df = (
        extracts_df.withColumn("_left_at", when(is_deleted_next_run, next_run_at))
        .withColumn(
            "_opens",
            is_reinserted
            | ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window)),
        )
        .withColumn("_left_at", next_deleted_at)
        .filter("_opens")
    )
    valid_to = least(lead(extracted_at).over(key_window), F.col("_left_at"))
    return build_versions(version_starts_df, rule.key, extracted_at, valid_to).drop(
        time_column, "_left_at", "_opens"
    )


class SnapshotRun:
    """A single comparison of ``history_df`` with a ``source`` that has one valid row per key.

    The history may contain null keys, multiple open versions per key, and IDs shared by different
    versions. Each open version is evaluated independently. ``previous_run_times`` lists the runs
    before ``run_at`` that are known to have been recorded in this history.

    Attributes:
        types: The history schema after the run, with types widened and new source columns
            added before the four SCD metadata columns.
    """

    def __init__(
        self,
        history_df: DataFrame,
        source: DataFrame,
        rule: SnapshotRule,
        run_at: datetime,
        previous_run_times: Sequence[datetime] = (),
    ):
        history_types = get_declared_types(history_df)
        source_types = get_declared_types(source)
        self.types = evolve_types(history_types, source_types, "append_new_columns")
        if added_columns := find_missing_columns(source_types, history_types):
            self.types = dict(
                sorted(self.types.items(), key=lambda item: item[0] in HISTORY_COLUMNS)
            )
        self._history = conform_to_schema(history_df, self.types)
        self._versions = conform_to_schema(
            build_open_versions(source, rule, run_at), self.types
        )
        self._source_columns = source.columns
        self._rule = rule
        self._keys = get_key_column_names(rule.key)
        self._run_at = moment(run_at)
        self._earlier_runs = previous_run_times
        self._checked = rule.checked_among(source.columns)
        self._all_changed = rule.check_columns == "all" and bool(added_columns)

    def pending_changes(self) -> DataFrame:
        """Return one row per changed key: its new version, or only the key if it was deleted.

        Each key's open versions are first aggregated to their min and max tracked value, making the
        join one-to-one. If any version is outdated, so is one of those two. ``_closes`` flags the
        keys with a version to close; the other keys need not be joined to the history again.
        """
        keys = self._keys
        current_df = (
            with_key_columns(self._history.filter(IS_OPEN_CONDITION), self._rule.key)
            .filter(filled(keys))
            .groupBy(*keys)
            .agg(
                F.min(self._watched()).alias("_least"),
                F.max(self._watched()).alias("_greatest"),
            )
        )
        incoming_df = with_key_columns(self._versions, self._rule.key)
        min_value = F.col("_least")
        max_value = F.col("_greatest")
        is_new = min_value.isNull()
        is_deleted = F.col(VALID_FROM).isNull()
        is_changed = self._outdated(min_value, self._watched()) | self._outdated(
            max_value, self._watched()
        )
        return (
            incoming_df.join(
                current_df, keys, "full" if self._rule.close_missing else "left"
            )
            .filter(is_new | is_deleted | is_changed)
            .withColumn("_closes", is_deleted | ~is_new)
            .drop("_least", "_greatest")
        )

    def change_set(self, pending_df: DataFrame) -> DataFrame:
        """Convert pending changes to a version-level change set for :func:`apply_change_set`.

        An ``insert`` is a new version. An ``update`` has the source values with the ID and end time
        of the version it replaces. A ``delete`` has only the ID and end time.
        """
        outdated_df = self._meet(self._history, pending_df).filter(
            "_closed_at IS NOT NULL"
        )
        change_type = when(column(VALID_FROM, "new").isNull(), "delete").otherwise(
            "update"
        )
        closing_df = outdated_df.select(
            change_type.alias(CHANGE_TYPE),
            *(column(name, "new") for name in self._source_columns),
            column(VERSION_ID, "old"),
            *(
                F.col("_closed_at").alias(name)
                for name in (UPDATED_AT, VALID_FROM, VALID_TO)
            ),
        )
        inserts_df = pending_df.filter(filled([VALID_FROM])).withColumn(
            CHANGE_TYPE, lit("insert")
        )
        return append_by_name(closing_df, inserts_df)

    def affected(
        self,
        versions_df: DataFrame,
        pending_df: DataFrame,
        open_in_one_partition: bool = False,
    ) -> DataFrame:
        """Return the versions that the pending changes close.

        Set ``open_in_one_partition`` if all open versions share a partition. Closing any of them
        then affects them all, so all are returned and the join is skipped.
        """
        if open_in_one_partition and not pending_df.filter("_closes").isEmpty():
            return versions_df.filter(IS_OPEN_CONDITION)
        closing_df = self._meet(versions_df, pending_df).filter(
            "_closed_at IS NOT NULL"
        )
        return closing_df.select(*(column(name, "old") for name in versions_df.columns))

    def apply(
        self,
        versions_df: DataFrame,
        pending_df: DataFrame,
        intermediates: IntermediateTables | None = None,
    ) -> DataFrame:
        """Apply the pending changes to ``versions_df``, which may be all or part of the history.

        Closed versions are not shuffled. If ``intermediates`` is given to store a Bloom filter of
        the keys being closed, most versions that stay open also skip the shuffle. New versions
        whose ID is already in the history are skipped, so reruns are idempotent.
        """
        candidates_df = with_key_columns(
            versions_df.filter(IS_OPEN_CONDITION), self._rule.key
        )
        unmatched_df = candidates_df.limit(0)
        if intermediates:
            key_filter = KeyBloomFilter(
                pending_df.filter("_closes"), self._keys, intermediates
            )
            candidates_df, unmatched_df = key_filter.split(candidates_df)
        unmatched_df = unmatched_df.withColumn(
            "_closed_at", when(self._ends_keyless(), self._run_at)
        )
        output_cols = [
            (
                F.col("_closed_at").alias(name)
                if name.lower() == VALID_TO
                else column(name, "old")
            )
            for name in versions_df.columns
        ]
        updated_df = self._meet(candidates_df, pending_df).select(output_cols)
        updated_df = updated_df.unionByName(
            unmatched_df.alias("old").select(output_cols)
        )
        new_versions_df = filter_new_rows(
            pending_df.filter(filled([VALID_FROM])), self._rivals(), [VERSION_ID]
        )
        return append_by_name(
            versions_df.filter(IS_CLOSED_CONDITION).unionByName(updated_df),
            new_versions_df,
        )

    def _rivals(self) -> DataFrame:
        """Return the stored versions whose ID could collide with that of a new version.

        The ID hash includes the version's start time. When that is the run time, versions opened by
        earlier runs cannot collide, which leaves only versions written by other means, if any.
        """
        if self._rule.updated_at is not None or not self._earlier_runs:
            return self._history
        is_from_earlier_run = column(VALID_FROM).isin(*map(moment, self._earlier_runs))
        candidates_df = self._history.filter(~is_from_earlier_run.eqNullSafe(True))
        # Check eagerly: Spark would only detect the empty side after shuffling the new versions.
        return candidates_df.limit(0) if candidates_df.isEmpty() else candidates_df

    def _ends_keyless(self) -> Column:
        return ~filled(self._keys) & lit(self._rule.close_missing)

    def _watched(self, table_alias: str | None = None) -> Column:
        if self._rule.strategy == "timestamp":
            return column(VALID_FROM, table_alias)
        return build_comparable_struct(self._history, self._checked, table_alias)

    def _outdated(self, old_value: Column, new_value: Column) -> Column:
        if self._rule.strategy == "timestamp":
            return new_value > old_value
        return lit(True) if self._all_changed else old_value != new_value

    def _meet(self, versions_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        """Left join open versions (``old``) to their changes (``new``) and add ``_closed_at``."""
        old_df = with_key_columns(
            versions_df.filter(IS_OPEN_CONDITION), self._rule.key
        ).alias("old")
        new_df = (
            pending_df.filter("_closes")
            .withColumn("_left", F.col(VALID_FROM).isNull())
            .alias("new")
        )
        is_deleted = F.col("_left") | self._ends_keyless()
        is_outdated = self._outdated(self._watched("old"), self._watched("new"))
        closed_at = when(is_deleted, self._run_at).when(
            is_outdated, column(VALID_FROM, "new")
        )
        return lookup(old_df, new_df, self._keys).withColumn("_closed_at", closed_at)


def apply_change_set(
    versions_df: DataFrame, changes_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Apply a change set to ``versions_df`` by version ID. This operation is idempotent.

    Updates and deletes only close open versions, at the earliest end time given. Inserts are
    deduplicated and skipped if their ID already exists. Pass the full ``history_df`` if
    ``versions_df`` is a subset of it.
    """
    end_times_df = (
        get_closing_changes(changes_df)
        .groupBy(VERSION_ID)
        .agg(F.min(VALID_TO).alias("_closed_at"))
    )
    updated_df = (
        lookup(versions_df.filter(IS_OPEN_CONDITION), end_times_df, [VERSION_ID])
        .withColumn(VALID_TO, F.col("_closed_at"))
        .drop("_closed_at")
    )
    inserts_df = (
        changes_df.filter(F.col(CHANGE_TYPE) == "insert")
        .withColumn("_row", build_comparable_struct(changes_df, changes_df.columns))
        .dropDuplicates(["_row"])
    )
    new_versions_df = filter_new_rows(
        inserts_df, versions_df if history_df is None else history_df, [VERSION_ID]
    )
    return append_by_name(
        versions_df.filter(IS_CLOSED_CONDITION).unionByName(updated_df), new_versions_df
    )


def get_closing_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes that close a version: updates and deletes."""
    return changes_df.filter(F.col(CHANGE_TYPE).isin("update", "delete"))


def build_versions(
    df: DataFrame, key: Key, valid_from: Column, valid_to: Column
) -> DataFrame:
    """Add the SCD metadata columns for versions valid from ``valid_from`` to ``valid_to``."""
    valid_from = valid_from.cast("timestamp_ntz")
    valid_to = valid_to.cast("timestamp_ntz")
    version_id = surrogate_key(*resolve_key_columns(df, key), valid_from)
    return df.withColumns(
        dict(zip(HISTORY_COLUMNS, (version_id, valid_from, valid_from, valid_to)))
    )
