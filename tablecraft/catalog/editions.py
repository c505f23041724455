"""Versioned partitioned tables with atomic commits.

A file-based table cannot replace several partitions atomically, but a view's query can be replaced
atomically. Rows are therefore kept in a storage table that is also partitioned by the version that
wrote them, and the public table name is a view over the active partitions. A change is written
once, as the next version, which the view does not yet expose. A single ``ALTER VIEW`` then exposes
that version, filters out the partitions it replaces, and commits the table's metadata.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablecraft.catalog import partitions, relations
from tablecraft.catalog.partitions import Partition
from tablecraft.catalog.relations import Relation
from tablecraft.functions.columns import column, find_missing_columns, quote
from tablecraft.session import changed_setting

VERSION_COLUMN = "table_edition"

# Storage table metadata key that tracks the last version a run started writing.
_STARTED_KEY = "begun"
_VERSION_STATE_PATTERN = re.compile(r"SELECT /\* edition:([0-9a-f]+) \*/")
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@dataclass(frozen=True, kw_only=True)
class TableVersion(Relation):
    """A version of a partitioned table. Its definition is the one exposed to readers.

    Attributes:
        storage: Name of the underlying table that stores the rows.
        replaced: Partitions whose rows from earlier versions are superseded.
        interrupted: Whether a later version was started but never published.
    """

    is_view: bool = False
    is_managed: bool = True
    storage: str
    number: int = 0
    replaced: Collection[Partition] = ()
    interrupted: bool = False


def describe(spark: SparkSession, name: str) -> Relation | None:
    """Return the named relation, or None. A versioned table's view is reported as a table."""
    view = relations.describe(spark, name)
    if not (
        view and view.is_view and (match := _VERSION_STATE_PATTERN.match(view.query))
    ):
        return view
    state = json.loads(bytes.fromhex(match[1]))
    if not (storage := relations.describe(spark, state["storage"])):
        return view
    storage_def = storage.definition
    definition = replace(
        storage_def,
        types={
            name: dtype
            for name, dtype in storage_def.types.items()
            if name != VERSION_COLUMN
        },
        partition_columns=storage_def.partition_columns[1:],
        notes=state["notes"],
    )
    return TableVersion(
        name=name,
        definition=definition,
        owner=view.owner,
        created_at=view.created_at,
        storage=storage.name,
        number=state["number"],
        replaced=set(map(tuple, state["replaced"])),
        interrupted=storage_def.notes.get(_STARTED_KEY, 0) > state["number"],
    )


def write(spark: SparkSession, version: TableVersion, df: DataFrame) -> None:
    """Write a version's rows without publishing them. Version 0 creates the storage table."""
    definition = version.definition
    partition_columns = (VERSION_COLUMN, *definition.partition_columns)
    column_order = [
        *find_missing_columns(definition.types, partition_columns),
        *partition_columns,
    ]
    if version.number:
        relations.set_metadata_properties(
            spark, version.storage, {_STARTED_KEY: version.number}
        )
    else:
        types = {name: definition.types.get(name, "bigint") for name in column_order}
        storage_def = replace(
            definition, types=types, partition_columns=partition_columns, notes={}
        )
        relations.create_catalog_table(spark, version.storage, storage_def)
    versioned_df = partitions.repartition_for_write(df, definition).withColumn(
        VERSION_COLUMN, lit(version.number)
    )
    # Each file has a fixed write overhead, so avoid coalescing small partitions into a single task.
    with changed_setting(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "1k"):
        relations.insert_into(
            spark, version.storage, versioned_df.select(*map(column, column_order))
        )


def build_version_query(version: TableVersion) -> str:
    """Build the view query for ``version``, embedding the state that :func:`describe` parses."""
    state = {
        "storage": version.storage,
        "number": version.number,
        "replaced": list(version.replaced),
        "notes": version.definition.notes,
    }
    replaced_predicate = partitions.build_partition_predicate(
        version.definition, version.replaced
    )
    return (
        f"SELECT /* edition:{json.dumps(state).encode().hex()} */"
        f" {', '.join(map(quote, version.definition.types))} FROM {version.storage}"
        f" WHERE {VERSION_COLUMN} <= {version.number}"
        f" AND ({VERSION_COLUMN} = {version.number} OR ({replaced_predicate}) IS NOT TRUE)"
    )


def drop_inactive_partitions(spark: SparkSession, version: TableVersion) -> None:
    """Drop the partitions that the published ``version`` replaced, and any written after it."""
    spark.catalog.refreshTable(version.storage)
    if not (version.replaced or version.interrupted):
        return
    if version.interrupted:
        # A killed write may have left partition directories that are not registered in the catalog.
        spark.catalog.recoverPartitions(version.storage)

    def is_inactive(partition: Partition) -> bool:
        age = version.number - int(partition[0])
        return age < 0 or (age > 0 and partition[1:] in version.replaced)

    inactive = list(
        filter(is_inactive, partitions.list_catalog_partitions(spark, version.storage))
    )
    partition_columns = (VERSION_COLUMN, *version.definition.partition_columns)
    partitions.drop_partitions(spark, version.storage, partition_columns, inactive)
    if version.interrupted:
        relations.set_metadata_properties(
            spark, version.storage, {_STARTED_KEY: version.number}
        )
