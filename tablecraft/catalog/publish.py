"""Crash-safe writes to file-based tables: a run can stop at any point without losing data.

File-based tables have no transactions, so new rows are always fully written before the target is
modified. A single statement then commits them together with their metadata:

- A partitioned table advances to its next version, which contains only the changed partitions.
- Any other table is swapped with two renames. Until the second, recovery restores the old rows.

A run that fails before the commit leaves the old rows intact. After the commit the run has
succeeded, and any remaining cleanup is left to the next :func:`recover`. Work tables are named
``<target>__<role>_<8 hex digits>``; no other relation is ever dropped. An external table's files
are never modified or deleted: it is replaced by a managed table.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame

from tablecraft.catalog import editions, partitions, relations
from tablecraft.catalog.editions import TableVersion
from tablecraft.catalog.partitions import Partition
from tablecraft.catalog.relations import RelationDefinition, Relation
from tablecraft.catalog.target import Target
from tablecraft.functions.columns import resolve_column_name, find_missing_columns
from tablecraft.functions.types import get_declared_types, strip_length_limits
from tablecraft.operators.evolve import conform_to_schema, apply_type_overrides
from tablecraft.operators.strategies import append_by_name
from tablecraft.session import resolve_hadoop_path, list_file_names

logger = logging.getLogger(__name__)

_REBUILD, _BACKUP, _STAGED, _STORAGE = _ROLES = ("tmp", "backup", "staged", "rows")

# Metadata keys: a rename is in progress; the named staging table's files belong to this table.
_MOVING, _APPENDED = "moving", "appended"

Transform = Callable[[DataFrame], DataFrame]


def list_leftover_tables(target: Target) -> list[str]:
    """List the target's work tables that hold incomplete or superseded writes."""
    existing = target.describe()
    active_storage = (
        existing.storage
        if isinstance(existing, TableVersion) and not existing.interrupted
        else None
    )
    return [name for name in _list_work_tables(target) if name != active_storage]


def recover(target: Target) -> Relation | None:
    """Roll back or complete an interrupted run, drop its work tables, and describe the target.

    Also drops the partitions replaced by the last commit. They are retained until this point so
    that queries started before that commit can finish.
    """
    spark, existing = target.spark, target.describe()
    work_tables = _list_work_tables(target)
    backups = [
        name for name in work_tables if name.startswith(f"{target.name}__{_BACKUP}")
    ]
    if backups and existing is None:
        logger.warning("Restoring %s from %s", target.name, backups[0])
        _rename_relation(target, backups[0], target.name)
        return recover(target)
    if existing and _MOVING in existing.definition.notes:
        _finalize_rename(target, target.name)
        return recover(target)

    if isinstance(existing, TableVersion):
        editions.drop_inactive_partitions(spark, existing)
        work_tables = find_missing_columns(work_tables, [existing.storage])
    elif existing and not existing.is_view:
        if (staging_table := existing.definition.notes.get(_APPENDED)) in work_tables:
            _move_staged_files(target, staging_table)
        spark.catalog.refreshTable(target.name)
    for name in work_tables:
        logger.info("Dropping the leftover %s", name)
        relations.drop(spark, name)
    return existing


@contextmanager
def staged(target: Target, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a staging table that is dropped when the context exits.

    Downstream steps all read the same rows, and Spark has an accurate size for join planning.
    """
    name = _generate_work_table_name(target, _STAGED)
    types = {
        column: strip_length_limits(dtype)
        for column, dtype in get_declared_types(rows).items()
    }
    relations.create_catalog_table(target.spark, name, RelationDefinition(types))
    try:
        rows.write.insertInto(name)
        # Micro-batches write from their own session, so this one may have cached an empty listing.
        target.spark.catalog.refreshTable(name)
        yield target.spark.table(name)
    except Exception:
        target.spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise
    with tidying(target):
        target.spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def tidying(target: Target) -> Iterator[None]:
    """Log and suppress errors in post-commit cleanup so that they do not fail the run."""
    try:
        yield
    except Exception:
        logger.exception(
            "%s is published, but the next run must tidy up after it", target.name
        )


def replace_table(
    target: Target,
    rows: DataFrame,
    definition: RelationDefinition = RelationDefinition(),
) -> None:
    """Publish ``rows`` as the target table, replacing any existing relation with that name.

    Column types come from ``definition`` where specified, otherwise from ``rows``.
    """
    spark, existing = target.spark, target.describe()
    rows = partitions.with_partition_values(rows, target.partition_by)
    definition = _apply_target_layout(
        target,
        definition,
        apply_type_overrides(get_declared_types(rows), definition.types),
    )
    with _recover_on_error(target):
        if definition.partition_columns:
            storage = _generate_work_table_name(target, _STORAGE)
            initial_version = TableVersion(
                name=target.name, definition=definition, storage=storage
            )
            with target.monitor("build"):
                editions.write(spark, initial_version, rows)
            _publish_as_view(
                target,
                existing,
                replace(definition, notes={}),
                editions.build_version_query(initial_version),
            )
        else:
            _swap_in_staging_table(
                target, existing, _write_staging_table(target, rows, definition)
            )


def replace_view(target: Target, query: str) -> None:
    """Publish ``query`` as the target view, replacing any existing relation with that name."""
    types = get_declared_types(target.spark.sql(f"({query}\n)"))
    with _recover_on_error(target):
        _publish_as_view(
            target,
            target.describe(),
            target.docs.applied_to(RelationDefinition(types)),
            query,
        )


def rewrite_table(
    target: Target,
    existing: Relation,
    transform: Transform,
    select_affected: Transform | None = None,
    *,
    types: Mapping[str, str] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite the ``existing`` table with ``transform`` of its rows. Call :func:`recover` first.

    Args:
        select_affected: Selects rows from every partition that ``transform`` may change. If given,
            only those partitions are passed to ``transform`` and rewritten. Any other partition
            that receives rows keeps its files and has new ones appended.
        types: The table's new schema.
        notes: Metadata to commit atomically with the new rows.
    """
    new_def = _build_updated_definition(target, existing, types, notes)
    current_df = conform_to_schema(target.read(), types or existing.definition.types)
    if (
        select_affected
        and isinstance(existing, TableVersion)
        and _is_layout_unchanged(existing, new_def)
    ):
        affected_partitions = partitions.get_distinct_partitions(
            select_affected(current_df), new_def.partition_columns
        )
        updated_df = transform(
            current_df.filter(
                partitions.build_partition_predicate(new_def, affected_partitions)
            )
        )
        _publish_version(target, existing, new_def, updated_df, affected_partitions)
    else:
        replace_table(target, transform(current_df), new_def)


def append_rows(
    target: Target,
    existing: Relation,
    rows: DataFrame,
    *,
    types: Mapping[str, str] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Append ``rows`` to the ``existing`` table by column name. Call :func:`recover` first.

    Existing rows are not read or rewritten unless the schema or layout changes. For an
    unpartitioned table, the new files are moved in one at a time after all are written; if
    ``notes`` is given, recovery moves any that remain.
    """
    spark = target.spark
    new_def = _build_updated_definition(target, existing, types, notes)
    prepared_df = partitions.with_partition_values(
        conform_to_schema(rows, new_def.types), target.partition_by
    )
    is_unversioned_partitioned = new_def.partition_columns and not isinstance(
        existing, TableVersion
    )
    if not _is_layout_unchanged(existing, new_def) or (
        notes and is_unversioned_partitioned
    ):
        replace_table(
            target,
            append_by_name(conform_to_schema(target.read(), new_def.types), rows),
            new_def,
        )
    elif isinstance(existing, TableVersion):
        _publish_version(target, existing, new_def, prepared_df, ())
    elif notes:
        with _recover_on_error(target):
            staging_table = _write_staging_table(target, prepared_df, new_def)
            commit_def = replace(
                new_def, notes={**new_def.notes, _APPENDED: staging_table}
            )
            with target.monitor("publish"):
                relations.sync_table_metadata(spark, existing, commit_def)
        with tidying(target), target.monitor("cleanup"), _recover_on_error(target):
            _move_staged_files(target, staging_table)
            relations.drop(spark, staging_table)
    else:
        relations.sync_table_metadata(spark, existing, new_def)
        with target.monitor("build"):
            relations.insert_into(
                spark,
                target.name,
                partitions.repartition_for_write(prepared_df, new_def),
            )


def _list_work_tables(target: Target) -> list[str]:
    pattern = re.compile(
        rf"{re.escape(target.name)}__({'|'.join(_ROLES)})_[0-9a-f]{{8}}"
    )
    names = relations.list_relations(target.spark, target.schema, f"{target.table}__*")
    return [name for name in names if pattern.fullmatch(name)]


def _generate_work_table_name(target: Target, role: str) -> str:
    target.open_schema()
    return f"{target.name}__{role}_{uuid.uuid4().hex[:8]}"


@contextmanager
def _recover_on_error(target: Target) -> Iterator[None]:
    try:
        yield
    except Exception:
        recover(target)
        raise


def _build_updated_definition(
    target: Target,
    existing: Relation,
    types: Mapping[str, str] | None,
    notes: Mapping | None,
) -> RelationDefinition:
    old_def = existing.definition
    return _apply_target_layout(
        target,
        replace(old_def, notes={**old_def.notes, **(notes or {})}),
        types or old_def.types,
    )


def _apply_target_layout(
    target: Target, definition: RelationDefinition, types: Mapping[str, str]
) -> RelationDefinition:
    """Return ``definition`` with the given schema and the target's layout and descriptions."""
    requested_columns = target.partition_by or definition.partition_columns
    partition_columns = tuple(
        resolve_column_name(name, types) or name for name in requested_columns
    )
    column_order = find_missing_columns(types, partition_columns) + [
        name for name in partition_columns if name in types
    ]
    ordered_types = {name: types[name] for name in column_order}
    if buckets := target.buckets or definition.buckets:
        buckets = replace(
            buckets,
            columns=tuple(resolve_column_name(c, types) or c for c in buckets.columns),
        )
    new_def = replace(
        definition,
        types=ordered_types,
        partition_columns=partition_columns,
        buckets=buckets,
    )
    return target.docs.applied_to(new_def)


def _is_layout_unchanged(existing: Relation, new_def: RelationDefinition) -> bool:
    get_layout = attrgetter("types", "partition_columns", "buckets")
    return existing.is_managed and get_layout(existing.definition) == get_layout(
        new_def
    )


def _write_staging_table(
    target: Target, rows: DataFrame, definition: RelationDefinition
) -> str:
    staging_table = _generate_work_table_name(target, _REBUILD)
    relations.create_catalog_table(target.spark, staging_table, definition)
    with target.monitor("build"):
        partitions.repartition_for_write(rows, definition).write.insertInto(
            staging_table
        )
    return staging_table


def _publish_version(
    target: Target,
    existing: TableVersion,
    new_def: RelationDefinition,
    rows: DataFrame,
    replaced: Collection[Partition],
) -> None:
    spark = target.spark
    next_version = replace(existing, definition=new_def, number=existing.number + 1)
    prepared_df = partitions.with_partition_values(rows, target.partition_by)
    with _recover_on_error(target):
        # The next version only filters out the partitions it replaces, so drop older ones first.
        editions.drop_inactive_partitions(spark, existing)
        with target.monitor("build"):
            editions.write(spark, next_version, prepared_df)
        with target.monitor("publish"):
            relations.sync_table_metadata(
                spark,
                replace(existing, name=existing.storage),
                replace(new_def, notes={}),
            )
            query = editions.build_version_query(
                replace(next_version, replaced=replaced)
            )
            relations.alter_view(spark, target.name, query)
    _clean_up(target, None)


def _publish_as_view(
    target: Target,
    existing: Relation | None,
    definition: RelationDefinition,
    query: str,
) -> None:
    """Publish the target as a view, in a single statement unless it replaces a regular table."""
    spark = target.spark
    if existing and not (existing.is_view or isinstance(existing, TableVersion)):
        staging_view = _generate_work_table_name(target, _REBUILD)
        relations.create_or_replace_view(spark, staging_view, definition, query)
        _swap_in_staging_table(target, existing, staging_view)
        return
    with target.monitor("publish"):
        if isinstance(existing, TableVersion) and definition.partition_columns:
            relations.alter_view(spark, target.name, query)
        else:
            relations.create_or_replace_view(spark, target.name, definition, query)
    _clean_up(target, existing)


def _swap_in_staging_table(
    target: Target, existing: Relation | None, staging_table: str
) -> None:
    backup = _generate_work_table_name(target, _BACKUP)
    with target.monitor("publish"):
        if existing:
            _rename_relation(target, target.name, backup)
            # A view that references the table it replaces fails here, while rollback is possible.
            target.spark.table(staging_table)
        _rename_relation(target, staging_table, target.name)
    _clean_up(target, existing, backup if existing else None)


def _clean_up(
    target: Target, previous: Relation | None, backup: str | None = None
) -> None:
    with tidying(target), target.monitor("cleanup"):
        if backup:
            relations.drop(target.spark, backup)
        if isinstance(previous, TableVersion):
            relations.drop(target.spark, previous.storage)


def _rename_relation(target: Target, name: str, new_name: str) -> None:
    """Rename a relation.

    Renaming a managed table moves its directory, but the catalog may keep the old partition
    locations, making the table read as empty. The table is flagged until they are repaired.
    """
    relation = relations.describe(target.spark, name)
    needs_repair = relation.is_managed and relation.definition.partition_columns
    if needs_repair:
        relations.set_metadata_properties(target.spark, name, {_MOVING: True})
    relations.rename(target.spark, relation, new_name)
    if needs_repair:
        _finalize_rename(target, new_name)


def _finalize_rename(target: Target, name: str) -> None:
    target.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    relations.unset_metadata_property(target.spark, name, _MOVING)


def _move_staged_files(target: Target, staging_table: str) -> None:
    spark = target.spark
    source_dir, target_dir = (
        relations.describe(spark, name).location
        for name in (staging_table, target.name)
    )
    for name in list_file_names(spark, source_dir, "part-*"):
        fs, path = resolve_hadoop_path(spark, f"{source_dir}/{name}")
        if not fs.rename(path, resolve_hadoop_path(spark, f"{target_dir}/{name}")[1]):
            raise OSError(f"Could not move {name} into {target_dir}")
    spark.catalog.refreshTable(target.name)
