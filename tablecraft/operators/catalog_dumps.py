"""Reports built from database catalog dumps, which can be large tables for a whole warehouse.

The ``info_`` dumps follow the SQL information schema. The ``sys_`` dumps add the owner, comment,
short names and statistics. Names are compared exactly as dumped, including any padding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    trim,
    when,
)

from tablecraft.operators.graph import find_reachable_nodes
from tablecraft.operators.joins import distinct_keys, anti_join, lookup

RELATION_KEYS = ["table_schema", "table_name"]

# Label and description of each statistic in the catalog report.
STATISTICS = {
    "file_type": ("File Type", "Type of file"),
    "system_table_name": (
        "System Table Name",
        "A 10-character name that is generated by the system automatically when not defined",
    ),
    "column_count": ("Column Count", "Number of columns in the table"),
    "last_altered_timestamp": (
        "Last Altered Timestamp",
        "Last time table was modified",
    ),
}

# String types that are declared with a length.
TEXT_TYPES = ("char", "nchar", "varchar", "nvarchar")

# Name pattern for each kind of work table that a run creates alongside its target table.
WORK_TABLE_PATTERNS = {
    "backup": r"(?s)\A(.+)__BACKUP\z",
    "rebuild": r"(?s)\A(.+)__TMP\z",
    "staging": r"(?s)\ATMP__(.+)\z",
}


def build_column_report(
    sys_tables: DataFrame,
    info_tables: DataFrame,
    sys_columns: DataFrame,
    info_columns: DataFrame,
    schemas: Sequence[str],
) -> DataFrame:
    """List, in order, the table and view columns in ``schemas`` that appear in all four dumps."""
    schema_filter = col("table_schema").isin([name.upper() for name in schemas])
    column_keys = [*RELATION_KEYS, "column_name"]
    relation_type = when(_is_table(), "table").when(col("table_type") == "VIEW", "view")
    relations = (
        sys_tables.filter(schema_filter)
        .join(info_tables.withColumn("table_type", relation_type), RELATION_KEYS)
        .filter("table_type IS NOT NULL")
    )
    columns = sys_columns.filter(schema_filter).join(
        info_columns.select(*column_keys, "table_catalog"), column_keys
    )
    return (
        lookup(columns, relations, ["table_catalog", *RELATION_KEYS], "inner")
        .select(
            trim("table_catalog").alias("table_database"),
            *(trim(name).alias(name) for name in RELATION_KEYS),
            "table_type",
            col("table_text").alias("table_comment"),
            col("table_definer").alias("table_owner"),
            *(
                stat_column
                for name in STATISTICS
                for stat_column in _statistic_columns(name)
            ),
            lower(trim("column_name")).alias("column_name"),
            col("ordinal_position").alias("column_index"),
            col("data_type").alias("column_type"),
            lit(None).cast("string").alias("column_comment"),
            trim("system_column_name").alias("system_column_name"),
        )
        .orderBy(*RELATION_KEYS, "column_index")
    )


def find_leftover_work_tables(info_tables: DataFrame) -> DataFrame:
    """Find work tables left by interrupted runs, with ``advice`` to 'drop' or 'restore' each one.

    A backup whose target table is missing may be the only copy of the data, so it should be restored.
    """
    pattern_matches = [
        when(
            col("table_name").rlike(pattern),
            struct(
                lit(kind).alias("kind"), _target_table_name(kind).alias("target_name")
            ),
        )
        for kind, pattern in WORK_TABLE_PATTERNS.items()
    ]
    classified_tables = info_tables.select(
        *RELATION_KEYS, coalesce(*pattern_matches).alias("_form")
    )
    targets = info_tables.selectExpr(
        "table_schema", "table_name AS target_name", "true AS _found"
    )
    target_exists = col("_found").isNotNull()
    advice = when((col("kind") == "backup") & ~target_exists, "restore").otherwise(
        "drop"
    )
    return (
        classified_tables.filter("_form IS NOT NULL")
        .select(*RELATION_KEYS, "_form.*")
        .join(targets, ["table_schema", "target_name"], "left")
        .withColumns({"target_exists": target_exists, "advice": advice})
        .select(*RELATION_KEYS, "kind", "target_name", "target_exists", "advice")
    )


def detect_staged_schema_drift(info_columns: DataFrame) -> DataFrame:
    """Find columns 'added', 'removed', 'widened' or 'retyped' in staging tables versus their targets."""
    columns = info_columns.select(
        *RELATION_KEYS, "column_name", _declared_type().alias("_type")
    )
    staged_columns = columns.withColumn(
        "table_name", _target_table_name("staging")
    ).filter("table_name != ''")
    matched_tables = distinct_keys(staged_columns, RELATION_KEYS).intersect(
        distinct_keys(columns, RELATION_KEYS)
    )

    def prepare_join_side(df: DataFrame, type_alias: str) -> DataFrame:
        return lookup(df, matched_tables, RELATION_KEYS, "left_semi").withColumnRenamed(
            "_type", type_alias
        )

    old_type, new_type = col("_old"), col("_new")
    change_kind = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .when(new_type["width"] > old_type["width"], "widened")
        .when(new_type["width"] <= old_type["width"], None)
        .when(new_type["name"] != old_type["name"], "retyped")
    )
    return (
        prepare_join_side(columns, "_old")
        .join(
            prepare_join_side(staged_columns, "_new"),
            [*RELATION_KEYS, "column_name"],
            "full",
        )
        .select(
            *RELATION_KEYS,
            "column_name",
            change_kind.alias("change_kind"),
            old_type["name"].alias("target_type"),
            new_type["name"].alias("staged_type"),
        )
        .filter("change_kind IS NOT NULL")
    )


def find_dependent_views(info_tables: DataFrame, view_deps: DataFrame) -> DataFrame:
    """Return each table's direct and transitive dependent views, with the shortest ``distance``."""
    tables = info_tables.filter(_is_table()).select(
        _relation_struct("table").alias("origin")
    )
    return (
        _find_downstream_views(tables, view_deps)
        .select("origin.*", "node.*", "distance")
        .toDF(*RELATION_KEYS, "view_schema", "view_name", "distance")
    )


def broken_views(info_tables: DataFrame, view_deps: DataFrame) -> DataFrame:
    """Find views that depend on a missing relation, directly or through other views.

    A relation is missing if it is neither in ``info_tables`` nor a view in ``view_deps``. Each view
    is returned with the nearest missing relation and its ``distance``.
    """
    existing_relations = info_tables.select(_relation_struct("table")).union(
        view_deps.select(_relation_struct("view"))
    )
    referenced_relations = view_deps.select(
        _relation_struct("object").alias("origin")
    ).distinct()
    missing_relations = anti_join(
        referenced_relations, existing_relations.toDF("origin"), ["origin"]
    )
    return (
        _find_downstream_views(missing_relations, view_deps, nearest_only=True)
        .select("node.*", "origin.*", "distance")
        .toDF("view_schema", "view_name", "missing_schema", "missing_name", "distance")
    )


def _relation_struct(prefix: str) -> Column:
    return expr(f"struct({prefix}_schema AS schema, {prefix}_name AS name)")


def _find_downstream_views(
    origins: DataFrame, view_deps: DataFrame, nearest_only: bool = False
) -> DataFrame:
    edges = view_deps.select(_relation_struct("object"), _relation_struct("view")).toDF(
        "node", "successor"
    )
    return find_reachable_nodes(origins, edges, nearest_only)


def _is_table() -> Column:
    return col("table_type").contains("TABLE")


def _target_table_name(kind: str) -> Column:
    return regexp_extract("table_name", WORK_TABLE_PATTERNS[kind], 1)


def _statistic_columns(name: str) -> list[Column]:
    label, description = STATISTICS[name]
    return [
        lit(label).alias(f"stats_{name}_label"),
        lit(description).alias(f"stats_{name}_description"),
        col(name).alias(f"stats_{name}_value"),
        col(name).isNotNull().cast("int").alias(f"stats_{name}_include"),
    ]


def _declared_type() -> Column:
    """Return a struct of the type ``name``, including its size, and the ``width`` of sized string types."""
    base_type = lower(trim("data_type"))
    width = when(base_type.isin(*TEXT_TYPES), col("character_maximum_length"))
    precision_and_scale = when(
        base_type == "decimal", expr("numeric_precision || ',' || numeric_scale")
    )
    size_suffix = concat(
        lit("("), coalesce(width.cast("string"), precision_and_scale), lit(")")
    )
    return struct(
        concat_ws("", base_type, size_suffix).alias("name"), width.alias("width")
    )
