"""Catalog lookups and DDL for tables and views. Relations are named ``schema.name``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablecraft.catalog import records
from tablecraft.functions.columns import resolve_column_name, quote, sql_literal
from tablecraft.functions.types import get_declared_types
from tablecraft.session import isolated_write_options

_METADATA_PREFIX = "tablecraft."
_REDACTED_MARKER = "(redacted)"


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing spec. Joins on exactly these columns do not shuffle the table.

    Each bucket is read by a single task, so this works best for keys without skew.
    """

    count: int
    columns: Sequence[str]


@dataclass(frozen=True)
class RelationDefinition:
    """The schema, layout and metadata of a relation, excluding its name and data.

    Attributes:
        types: Ordered mapping of column name to SQL type. Partition columns come last.
        notes: Metadata managed by this library, such as labels and load markers.
        properties: All other table properties.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    partition_columns: Sequence[str] = ()
    buckets: Buckets | None = None
    comment: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Relation:
    """The catalog entry for a table or view. The catalog owns a managed table's files."""

    name: str
    is_view: bool
    is_managed: bool
    definition: RelationDefinition
    owner: str | None = None
    created_at: str | None = None
    location: str | None = None
    query: str | None = None

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Relation:
        """Deserialize a relation from a persisted catalog record."""
        raw_def = record["definition"]
        buckets = raw_def["buckets"] and Buckets(**raw_def["buckets"])
        return cls(
            **record
            | {"definition": RelationDefinition(**raw_def | {"buckets": buckets})}
        )

    @property
    def kind(self) -> str:
        """The relation type: 'table' or 'view'."""
        return "view" if self.is_view else "table"


def list_relations(spark: SparkSession, schema: str, pattern: str = "*") -> list[str]:
    """List non-temporary relations matching ``pattern``; empty if the schema does not exist."""
    if not spark.catalog.databaseExists(quote(schema)):
        return []
    tables = spark.sql(
        f"SHOW TABLES IN {quote(schema)} LIKE {sql_literal(pattern)}"
    ).collect()
    return sorted(
        f"{schema}.{row.tableName}".lower() for row in tables if not row.isTemporary
    )


def describe(spark: SparkSession, name: str) -> Relation | None:
    """Return the named relation, or None. A view's types are left blank, as it may not resolve."""
    if not spark.catalog.tableExists(name):
        return None
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
    is_view = details["type"] == "VIEW"
    blank_types = {column["name"]: "" for column in details["columns"]}
    types = blank_types if is_view else get_declared_types(spark.table(name))
    return Relation(
        name,
        is_view,
        is_managed=details["type"] == "MANAGED",
        definition=_parse_definition(details, types),
        owner=details.get("owner"),
        created_at=details.get("created_time"),
        location=details.get("location"),
        query=details.get("view_text"),
    )


def schema_location(spark: SparkSession, schema: str) -> str:
    """Return the directory that contains the schema's managed tables."""
    return spark.catalog.getDatabase(quote(schema)).locationUri


def build_create_table_sql(
    name: str, definition: RelationDefinition, location: str | None = None
) -> str:
    """Build the DDL for an empty table, or an external table over the files at ``location``."""
    columns = ", ".join(
        f"{quote(column)} {dtype} {_build_column_comment_clause(definition, column)}"
        for column, dtype in definition.types.items()
    )
    clauses = [f"CREATE TABLE {name} ({columns}) USING {definition.file_format}"]
    if definition.file_options:
        clauses.append(f"OPTIONS {_format_properties(definition.file_options)}")
    if definition.partition_columns:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote, definition.partition_columns))})"
        )
    if buckets := definition.buckets:
        bucket_columns = ", ".join(map(quote, buckets.columns))
        clauses.append(f"CLUSTERED BY ({bucket_columns}) INTO {buckets.count} BUCKETS")
    if location:
        clauses.append(f"LOCATION {sql_literal(location)}")
    return " ".join(clauses + _build_metadata_clauses(definition))


def build_create_view_sql(name: str, definition: RelationDefinition, query: str) -> str:
    """Build the DDL that creates or replaces a view."""
    columns = ", ".join(
        f"{quote(c)} {_build_column_comment_clause(definition, c)}"
        for c in definition.types
    )
    clauses = " ".join(_build_metadata_clauses(definition))
    return f"CREATE OR REPLACE VIEW {name} ({columns}) {clauses} AS {query}"


def create_catalog_table(
    spark: SparkSession,
    name: str,
    definition: RelationDefinition,
    location: str | None = None,
) -> None:
    """Create an empty table, or an external table over the files at ``location``."""
    _change(spark, name, build_create_table_sql(name, definition, location))


def create_or_replace_view(
    spark: SparkSession, name: str, definition: RelationDefinition, query: str
) -> None:
    """Create or replace a view, including its descriptions."""
    _change(spark, name, build_create_view_sql(name, definition, query))


def alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Update a view's query. Unlike replacing the view, this never leaves it briefly missing."""
    _change(spark, name, f"ALTER VIEW {name} AS {query}")


def rename(spark: SparkSession, relation: Relation, new_name: str) -> None:
    """Rename a table or view."""
    spark.sql(f"ALTER {relation.kind} {relation.name} RENAME TO {new_name}")
    if not relation.is_managed:
        _persist_catalog_entry(spark, new_name)
        _persist_catalog_entry(spark, relation.name)


def insert_into(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append ``df`` to a live table by column position. ``df`` may belong to another session."""
    statement = f"INSERT INTO {table} WITH {_format_properties(isolated_write_options())} SELECT * FROM {{rows}}"
    df.sparkSession.sql(statement, rows=df)
    spark.catalog.refreshTable(table)


def sync_table_metadata(
    spark: SparkSession, table: Relation, desired: RelationDefinition
) -> None:
    """Apply the comments and metadata in ``desired`` that differ from the table's current ones."""
    current = table.definition
    if desired.comment != current.comment:
        statement = f"COMMENT ON TABLE {table.name} IS {sql_literal(desired.comment)}"
        _change(spark, table.name, statement)
    for column in current.types:
        comment = _build_column_comment_clause(desired, column)
        if comment and comment != _build_column_comment_clause(current, column):
            statement = (
                f"ALTER TABLE {table.name} ALTER COLUMN {quote(column)} {comment}"
            )
            _change(spark, table.name, statement)
    changed = {
        key: value
        for key, value in desired.notes.items()
        if current.notes.get(key) != value
    }
    set_metadata_properties(spark, table.name, changed)


def set_metadata_properties(
    spark: SparkSession, table: str, metadata: Mapping[str, Any]
) -> None:
    """Store ``metadata`` as table properties in a single statement."""
    if metadata:
        _change(
            spark,
            table,
            f"ALTER TABLE {table} SET {_build_properties_clause(metadata, {})}",
        )


def unset_metadata_property(spark: SparkSession, table: str, key: str) -> None:
    """Remove a metadata property from a table."""
    name = sql_literal(_METADATA_PREFIX + key)
    _change(spark, table, f"ALTER TABLE {table} UNSET TBLPROPERTIES ({name})")


def drop(spark: SparkSession, name: str) -> None:
    """Drop the named table or view if it exists."""
    if relation := describe(spark, name):
        spark.sql(f"DROP {relation.kind} {name}")
        if not relation.is_managed:
            _persist_catalog_entry(spark, name)


def _change(spark: SparkSession, name: str, statement: str) -> None:
    spark.sql(statement)
    _persist_catalog_entry(spark, name)


def _persist_catalog_entry(spark: SparkSession, name: str) -> None:
    """Persist the catalog entry for ``name`` for later processes if the catalog is in-memory."""
    if not records.is_catalog_ephemeral(spark):
        return
    relation, (schema, _, unqualified_name) = describe(spark, name), name.partition(".")
    if relation and relation.is_managed:
        record_dir = relation.location
    else:
        record_dir = records.get_unmanaged_record_dir(
            schema_location(spark, schema), unqualified_name
        )
    records.write(spark, record_dir, asdict(relation) if relation else {})


def _parse_definition(
    details: Mapping[str, Any], types: Mapping[str, str]
) -> RelationDefinition:
    def get_unredacted(section: str) -> dict[str, str]:
        return {
            k: v
            for k, v in details.get(section, {}).items()
            if not v.endswith(_REDACTED_MARKER)
        }

    properties = get_unredacted("table_properties")
    metadata = {
        key.removeprefix(_METADATA_PREFIX): json.loads(
            bytes.fromhex(properties.pop(key))
        )
        for key in list(properties)
        if key.startswith(_METADATA_PREFIX)
    }
    num_buckets = details.get("num_buckets")
    is_native = details.get("provider", "hive") != "hive"
    return RelationDefinition(
        types,
        partition_columns=tuple(details.get("partition_columns", ())),
        buckets=(
            Buckets(num_buckets, tuple(details["bucket_columns"]))
            if num_buckets
            else None
        ),
        comment=details.get("comment"),
        column_comments={
            c["name"]: c["comment"] for c in details["columns"] if "comment" in c
        },
        notes=metadata,
        properties=properties,
        file_format=details["provider"] if is_native else "parquet",
        file_options=get_unredacted("storage_properties") if is_native else {},
    )


def _build_column_comment_clause(definition: RelationDefinition, column: str) -> str:
    comment = definition.column_comments.get(
        resolve_column_name(column, definition.column_comments)
    )
    return f"COMMENT {sql_literal(comment)}" if comment else ""


def _build_metadata_clauses(definition: RelationDefinition) -> list[str]:
    clauses = (
        [f"COMMENT {sql_literal(definition.comment)}"] if definition.comment else []
    )
    if definition.notes or definition.properties:
        clauses.append(
            _build_properties_clause(definition.notes, definition.properties)
        )
    return clauses


def _build_properties_clause(
    metadata: Mapping[str, Any], properties: Mapping[str, str]
) -> str:
    # Metadata is hex-encoded because Spark redacts any property containing a word such as "token"
    # or "url", which can easily appear in a label or column name.
    encoded = {
        _METADATA_PREFIX + key: json.dumps(value).encode().hex()
        for key, value in metadata.items()
    }
    return f"TBLPROPERTIES {_format_properties({**properties, **encoded})}"


def _format_properties(properties: Mapping[str, str]) -> str:
    return f"({', '.join(f'{sql_literal(k)} = {sql_literal(v)}' for k, v in properties.items())})"
