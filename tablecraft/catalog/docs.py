"""Relation and column documentation, and the catalog report that exposes it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tablecraft.catalog.editions import TableVersion, describe
from tablecraft.catalog.relations import RelationDefinition, Relation, list_relations
from tablecraft.session import create_report_df

_LABEL_KEY = "label"
_COLUMN_LABELS_KEY = "column_labels"

_REPORT_SCHEMA = """
    table_schema string, table_name string, table_type string, table_comment string,
    table_label string, table_owner string, created_at string, column_count int,
    column_name string, column_index int, column_type string, column_comment string,
    column_label string
"""


@dataclass(frozen=True)
class Description:
    """A long description, stored as the comment, and a short one, stored as a label."""

    long: str | None = None
    short: str | None = None


@dataclass(frozen=True)
class Docs:
    """Descriptions of a relation and its columns, with a flag to enable each level."""

    relation: Description = Description()
    columns: Mapping[str, Description] = field(default_factory=dict)
    for_relation: bool = True
    for_columns: bool = True

    def applied_to(self, definition: RelationDefinition) -> RelationDefinition:
        """Return ``definition`` with the enabled descriptions merged over its existing ones."""
        relation_doc = self.relation if self.for_relation else Description()
        column_docs = self.columns if self.for_columns else {}
        metadata = dict(definition.notes)
        comments = {
            name.lower(): text for name, text in definition.column_comments.items()
        }
        comments |= {
            name.lower(): doc.long for name, doc in column_docs.items() if doc.long
        }
        if relation_doc.short:
            metadata[_LABEL_KEY] = relation_doc.short
        if labels := {
            name.lower(): doc.short for name, doc in column_docs.items() if doc.short
        }:
            metadata[_COLUMN_LABELS_KEY] = metadata.get(_COLUMN_LABELS_KEY, {}) | labels
        comment = relation_doc.long or definition.comment
        return replace(
            definition, comment=comment, column_comments=comments, notes=metadata
        )


def live_catalog_report(spark: SparkSession, schemas: Sequence[str]) -> DataFrame:
    """Return one row per column of every catalog table and view in ``schemas``."""
    names = sorted(name for schema in schemas for name in list_relations(spark, schema))
    relations = [describe(spark, name) for name in names]
    storage_tables = {rel.storage for rel in relations if isinstance(rel, TableVersion)}
    rows = [
        row
        for rel in relations
        if rel.name not in storage_tables
        for row in _iter_column_metadata(spark, rel)
    ]
    return create_report_df(spark, rows, _REPORT_SCHEMA)


def _iter_column_metadata(spark: SparkSession, relation: Relation) -> Iterator[tuple]:
    name = relation.storage if isinstance(relation, TableVersion) else relation.name
    metadata = relation.definition.notes
    columns = spark.sql(f"DESCRIBE TABLE {name}").collect()
    if not relation.is_view:
        visible_columns = relation.definition.types
        columns = [row for row in columns if row.col_name in visible_columns][
            : len(visible_columns)
        ]
    for index, (column, data_type, comment) in enumerate(columns, start=1):
        yield (
            *relation.name.split("."),
            relation.kind,
            relation.definition.comment,
            metadata.get(_LABEL_KEY),
            relation.owner,
            relation.created_at,
            len(columns),
            column,
            index,
            data_type,
            comment,
            metadata.get(_COLUMN_LABELS_KEY, {}).get(column.lower()),
        )
