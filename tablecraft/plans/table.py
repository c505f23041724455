"""Full builds of tables and views, and one-off operations on existing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablecraft.catalog.publish import (
    append_rows,
    rewrite_table,
    replace_table,
    replace_view,
)
from tablecraft.catalog.relations import RelationDefinition, create_catalog_table
from tablecraft.catalog.target import Target
from tablecraft.errors import RelationError, SchemaMismatchError
from tablecraft.functions.columns import require_columns
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import apply_type_overrides
from tablecraft.plans.run import Model, resolve_model, running


def create_table(
    target: Target, model: Model, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`build_table`, but raise an error if the target already exists."""
    with running(target) as relation:
        if relation:
            raise RelationError(f"{target.name} already exists")
        replace_table(
            target, resolve_model(target, model), RelationDefinition(types or {})
        )
    return target.read()


def build_table(
    target: Target, model: Model, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Write the model to a table, replacing any table or view of that name, and return its rows.

    The old relation remains until the new one is complete. ``types`` overrides the model's types.
    """
    with running(target):
        replace_table(
            target, resolve_model(target, model), RelationDefinition(types or {})
        )
    return target.read()


def publish_view(target: Target, query: str) -> DataFrame:
    """Create a persistent view, replacing any table or view of that name, and return its rows.

    An invalid query leaves the existing relation unchanged.
    """
    with running(target):
        replace_view(target, query)
    return target.read()


def adopt_files(target: Target, path: str, schema: str | None = None) -> Target:
    """Register existing Parquet files as the target's first version, without copying them.

    The table is external, so later runs never modify or delete the files.
    """
    spark = target.spark
    source_df = spark.read.load(path, "parquet", schema)
    definition = target.docs.applied_to(
        RelationDefinition(get_declared_types(source_df))
    )
    target.open_schema()
    create_catalog_table(spark, target.name, definition, path)
    return target


def insert_by_position(target: Target, model: Model) -> None:
    """Append the model's rows, matching columns by position rather than by name."""
    with running(target):
        relation = target.stored_table()
        source_df = resolve_model(target, model)
        column_names = list(relation.definition.types)
        if len(source_df.columns) != len(column_names):
            raise SchemaMismatchError(
                f"{target.name} has {len(column_names)} columns, but the source has {len(source_df.columns)}"
            )
        append_rows(target, relation, source_df.toDF(*column_names))


def alter_column_types(target: Target, types: Mapping[str, str]) -> None:
    """Cast columns of an existing table in a single rewrite. Fails if a value cannot be cast."""
    with running(target):
        relation = target.stored_table()
        require_columns(types, relation.definition.types, target.name)
        new_types = apply_type_overrides(relation.definition.types, types)
        rewrite_table(target, relation, lambda df: df, types=new_types)
