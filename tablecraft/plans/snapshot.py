"""SCD Type 2 history tables maintained from periodic snapshots of a source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tablecraft.catalog.publish import rewrite_table, recover, replace_table, staged
from tablecraft.catalog.relations import RelationDefinition, Relation
from tablecraft.catalog.target import Target
from tablecraft.errors import (
    DuplicateKeyError,
    OutOfOrderLoadError,
    RelationError,
    SettingError,
)
from tablecraft.functions.columns import find_missing_columns, require_columns
from tablecraft.functions.keys import get_key_column_names, with_key_columns
from tablecraft.functions.times import (
    datetime_to_micros,
    resolve_run_time,
    micros_to_datetime,
)
from tablecraft.operators.diff import find_differing_rows
from tablecraft.operators.feeds import get_latest_per_key
from tablecraft.operators.history import deduplicate_versions, trim_overlaps
from tablecraft.operators.joins import semi_join
from tablecraft.operators.late_extract import LateExtract
from tablecraft.operators.quality import repeated_keys
from tablecraft.operators.snapshot import (
    HISTORY_COLUMNS,
    IS_OPEN_CONDITION,
    VALID_TO,
    VERSION_ID,
    SnapshotRule,
    SnapshotRun,
    apply_change_set,
    build_open_versions,
    get_closing_changes,
)
from tablecraft.plans.loads import quarantine
from tablecraft.plans.run import LoadMark, Model, resolve_model, running
from tablecraft.session import IntermediateTables, in_background

# History partition specs: a run rewrites only the open versions and appends those it closes.
PARTITION_BY_CLOSE_DAY = {"scd_closed_on": f"CAST({VALID_TO} AS DATE)"}
PARTITION_BY_CLOSE_MONTH = {"scd_closed_in": f"trunc({VALID_TO}, 'month')"}

_MISSING_KEY_OR_TIME_REASON = "no key or change time"

# Metadata key for the number of completed repairs on a history table.
_REPAIRS_KEY = "repairs"


def take_snapshot(
    target: Target,
    model: Model,
    rule: SnapshotRule,
    *,
    run_at: datetime | None = None,
    newest_by: str | None = None,
) -> None:
    """Record the model's rows in the target history table as of ``run_at`` (default: now).

    Rows missing a key or change time are quarantined. Duplicate keys raise an error, unless
    ``newest_by`` names a column whose highest value selects the row; that column is not stored.
    An already recorded run is skipped, so a backlog can be replayed safely. Any other run that
    predates a recorded one is rejected; see :func:`insert_late_extract`.
    """
    run_at = resolve_run_time(target.spark, run_at)
    mark = _create_load_mark(run_at)
    with running(target) as relation:
        if relation:
            _require_history(relation)
        if mark.held_by(relation):
            return
        if next_run_at := _get_next_run_time(relation, mark):
            raise OutOfOrderLoadError(
                f"{target.name} has the run of {next_run_at}, after that of {run_at}"
            )
        input_df = resolve_model(target, model)
        rule.checked_among(input_df.columns)
        is_valid = rule.usable(input_df)
        quarantine_invalid = partial(
            quarantine,
            target,
            input_df.filter(~is_valid),
            mark.load_id,
            _MISSING_KEY_OR_TIME_REASON,
        )
        source_df = _deduplicate_by_key(input_df.filter(is_valid), rule, newest_by)
        if relation is None:
            quarantine_invalid()
            versions_df = build_open_versions(source_df, rule, run_at)
            replace_table(
                target, versions_df, RelationDefinition(notes=mark.notes_for(None))
            )
            return

        with in_background(target.spark, quarantine_invalid) as quarantine_future:
            run = SnapshotRun(
                target.read(),
                source_df,
                rule,
                run_at,
                _get_recorded_run_times(relation, mark),
            )
            is_partitioned_by_close = target.partition_by in (
                PARTITION_BY_CLOSE_DAY,
                PARTITION_BY_CLOSE_MONTH,
            )
            with staged(
                target, run.pending_changes()
            ) as changes_df, IntermediateTables() as intermediates:
                quarantine_future.result()
                rewrite_table(
                    target,
                    relation,
                    lambda versions_df: run.apply(
                        versions_df, changes_df, intermediates
                    ),
                    lambda versions_df: run.affected(
                        versions_df, changes_df, is_partitioned_by_close
                    ),
                    types=run.types,
                    notes=mark.notes_for(relation),
                )


def insert_late_extract(
    target: Target,
    model: Model,
    rule: SnapshotRule,
    *,
    run_at: datetime,
    newest_by: str | None = None,
) -> None:
    """Like :func:`take_snapshot`, but backfill the extract if the history already has later runs.

    The history must capture the state of every key at each run, so it must be built from full
    extracts and versioned by run time. A version that has to resume at the next run reuses its
    original values for columns that are not tracked for changes.
    """
    if not rule.close_missing or rule.updated_at is not None:
        raise SettingError(
            "Only a rule with close_missing and without updated_at can go back"
        )
    mark = _create_load_mark(run_at := resolve_run_time(target.spark, run_at))
    if not (next_run_at := _get_next_run_time(recover(target), mark)):
        take_snapshot(target, model, rule, run_at=run_at, newest_by=newest_by)
        return
    with running(target) as relation:
        if mark.held_by(relation):
            return
        input_df = resolve_model(target, model)
        is_valid = rule.usable(input_df)
        quarantine(
            target,
            input_df.filter(~is_valid),
            mark.load_id,
            _MISSING_KEY_OR_TIME_REASON,
        )
        with staged(
            target, _deduplicate_by_key(input_df.filter(is_valid), rule, newest_by)
        ) as source_df:
            require_columns(source_df.columns, relation.definition.types, target.name)
            late_extract = LateExtract(source_df, rule, run_at, next_run_at)
            rewrite_table(
                target,
                relation,
                late_extract.apply,
                late_extract.affected,
                notes=mark.notes_for(relation),
            )


def apply_changes(target: Target, changes_df: DataFrame) -> None:
    """Idempotently apply a stored change set to a history table, even if already partly applied."""
    with running(target):
        relation = _require_history(target.stored_table())
        history_df = target.read()
        rewrite_table(
            target,
            relation,
            lambda versions_df: apply_change_set(versions_df, changes_df, history_df),
            lambda versions_df: semi_join(
                versions_df.filter(IS_OPEN_CONDITION),
                get_closing_changes(changes_df),
                [VERSION_ID],
            ),
        )


def repair_history(
    target: Target, keys: Sequence[str], tie_break_cols: Sequence[str]
) -> None:
    """Deduplicate versions and trim overlaps so each key has at most one valid version at a time.

    Each removed row is quarantined with its ``removed_copies`` count. A retried repair
    overwrites the rows quarantined by its earlier attempt.
    """
    with running(target):
        relation = _require_history(target.stored_table())
        history_df = target.read()
        with staged(
            target, deduplicate_versions(history_df, keys, tie_break_cols)
        ) as deduplicated_df:
            removed_df = find_differing_rows(history_df, deduplicated_df).selectExpr(
                "* EXCEPT (rows_a, rows_b)", "rows_a - rows_b AS removed_copies"
            )
            metadata = relation.definition.notes
            repair_number = metadata.get(_REPAIRS_KEY, 0) + 1
            quarantine(
                target, removed_df, f"repair_{repair_number}", "removed by a repair"
            )
            updated_definition = replace(
                relation.definition, notes={**metadata, _REPAIRS_KEY: repair_number}
            )
            replace_table(
                target, trim_overlaps(deduplicated_df, keys), updated_definition
            )


def _create_load_mark(run_at: datetime) -> LoadMark:
    return LoadMark("snapshot", datetime_to_micros(run_at))


def _get_recorded_run_times(relation: Relation, mark: LoadMark) -> list[datetime]:
    return [
        micros_to_datetime(position)
        for load_range in mark.applied_to(relation)
        for position in load_range
    ]


def _get_next_run_time(relation: Relation | None, mark: LoadMark) -> datetime | None:
    """Return the time of the first recorded run after ``mark``, or None if there is none."""
    later_positions = [
        load_range.start
        for load_range in mark.applied_to(relation)
        if load_range.start > mark.position
    ]
    return micros_to_datetime(min(later_positions)) if later_positions else None


def _require_history(relation: Relation) -> Relation:
    if relation.is_view:
        raise RelationError(f"{relation.name} is a view and cannot hold a history")
    if missing_columns := find_missing_columns(
        HISTORY_COLUMNS, relation.definition.types
    ):
        raise RelationError(
            f"{relation.name} lacks the history columns {', '.join(missing_columns)}"
        )
    return relation


def _deduplicate_by_key(
    df: DataFrame, rule: SnapshotRule, newest_by: str | None
) -> DataFrame:
    if newest_by:
        return get_latest_per_key(df, rule.key, newest_by).drop(newest_by)
    if duplicate := repeated_keys(
        with_key_columns(df, rule.key), get_key_column_names(rule.key)
    ).first():
        *key, count = duplicate
        raise DuplicateKeyError(
            f"The source repeats keys, for instance {key} in {count} rows"
        )
    return df
