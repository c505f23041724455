"""Append-only tables with idempotent loads, and the quarantine tables built on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tablecraft.catalog.partitions import drop_partitions, list_catalog_partitions
from tablecraft.catalog.relations import (
    RelationDefinition,
    create_catalog_table,
    insert_into,
)
from tablecraft.catalog.target import Target
from tablecraft.errors import RelationError
from tablecraft.functions.columns import column, find_missing_columns
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import conform_to_schema

LOAD_ID = "load_id"
REJECT_REASON = "reject_reason"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def ensure_load_table(target: Target, types: Mapping[str, str]) -> RelationDefinition:
    """Create the target with the given columns, partitioned by ``load_id``, unless it exists."""
    if relation := target.describe():
        if not relation.is_managed or relation.definition.partition_columns != (
            LOAD_ID,
        ):
            raise RelationError(
                f"{target.name} is not a managed table partitioned by {LOAD_ID}"
            )
        return relation.definition
    definition = target.docs.applied_to(
        RelationDefinition({**types, LOAD_ID: "string"}, (LOAD_ID,))
    )
    create_catalog_table(target.spark, target.name, definition)
    return definition


def append_load(target: Target, rows: DataFrame, load_id: str) -> None:
    """Write ``rows`` to the ``load_id`` partition, overwriting any earlier attempt at that load."""
    definition = ensure_load_table(target, get_declared_types(rows))
    drop_partitions(target.spark, target.name, [LOAD_ID], [(load_id,)])
    load_df = conform_to_schema(
        rows.withColumn(LOAD_ID, lit(load_id)), definition.types
    )
    insert_into(target.spark, target.name, load_df)


def drop_loads(target: Target, should_drop: Callable[[str], bool]) -> None:
    """Drop every partition whose load ID satisfies ``should_drop``."""
    partitions = [
        partition
        for partition in list_catalog_partitions(target.spark, target.name)
        if should_drop(*partition)
    ]
    drop_partitions(target.spark, target.name, [LOAD_ID], partitions)


def quarantine_of(target: Target) -> Target:
    """Return the quarantine table for rows rejected from ``target``.

    It stores the ``reject_reason``, the ``load_id`` and the full ``record`` as JSON, so it is
    unaffected by source schema changes.
    """
    return target.beside("quarantine")


def quarantine(
    target: Target, rows: DataFrame, load_id: str, reason: str | None = None
) -> None:
    """Write ``rows`` to the quarantine table. ``reason`` defaults to each row's ``reject_reason``."""
    reason_col = col(REJECT_REASON) if reason is None else lit(reason)
    record_json = to_json(
        struct(*map(column, find_missing_columns(rows.columns, [REJECT_REASON]))),
        _LOSSLESS_JSON_OPTIONS,
    )
    rejected_df = rows.select(
        reason_col.alias(REJECT_REASON), record_json.alias("record")
    )
    append_load(quarantine_of(target), rejected_df, load_id)
