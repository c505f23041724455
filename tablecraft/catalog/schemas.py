"""Schema initialization, including registration of relations persisted by earlier processes."""

from __future__ import annotations

import logging
import threading
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tablecraft.catalog import records, relations
from tablecraft.catalog.relations import Relation
from tablecraft.functions.columns import quote, sql_literal
from tablecraft.session import new_temp_path

logger = logging.getLogger(__name__)

_open_schema_lock = threading.Lock()


def open_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """If the schema is not in the catalog, create it and register its persisted relations."""
    with _open_schema_lock:
        if spark.catalog.databaseExists(quote(schema)):
            return
        location_clause = f"LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)} {location_clause}")
        location = relations.schema_location(spark, schema)
        persisted = [
            replace(Relation.from_record(record), name=f"{schema}.{name}")
            for name, record in records.read_latest_records(spark, location)
        ]
        if persisted:
            logger.info(
                "Registering %d relations found in %s", len(persisted), location
            )
            _register_tables(
                spark, schema, location, [r for r in persisted if not r.is_view]
            )
            _register_views(spark, [r for r in persisted if r.is_view])


def _register_tables(
    spark: SparkSession, schema: str, location: str, tables: list[Relation]
) -> None:
    # Spark cannot create a managed table in a non-empty directory. Create each one in a temporary
    # location, then point it at its existing directory, so no data files have to move.
    set_location_sql = f"ALTER SCHEMA {quote(schema)} SET LOCATION"
    spark.sql(f"{set_location_sql} {sql_literal(new_temp_path(spark))}")
    try:
        for table in tables:
            external_path = None if table.is_managed else table.location
            spark.sql(
                relations.build_create_table_sql(
                    table.name, table.definition, external_path
                )
            )
            if table.is_managed:
                table_path = f"{location}/{table.name.partition('.')[2]}"
                spark.sql(
                    f"ALTER TABLE {table.name} SET LOCATION {sql_literal(table_path)}"
                )
            if table.definition.partition_columns:
                spark.catalog.recoverPartitions(table.name)
    finally:
        spark.sql(f"{set_location_sql} {sql_literal(location)}")


def _register_views(spark: SparkSession, views: list[Relation]) -> None:
    """Register views in dependency order, skipping broken views with a warning."""
    while views:
        unresolved = []
        for view in views:
            try:
                spark.sql(
                    relations.build_create_view_sql(
                        view.name, view.definition, view.query
                    )
                )
            except AnalysisException:
                unresolved.append(view)
        if len(unresolved) == len(views):
            logger.warning(
                "Broken views: %s", ", ".join(view.name for view in unresolved)
            )
            return
        views = unresolved
