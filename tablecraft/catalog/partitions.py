"""Helpers for computing, filtering and dropping table partitions.

A partition is identified by its values cast to strings. Partition lists are bounded by the number
of partitions in the catalog, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error, when

from tablecraft.catalog.relations import RelationDefinition
from tablecraft.functions.columns import column, quote, sql_literal
from tablecraft.functions.types import strip_length_limits
from tablecraft.operators.evolve import conform_to_schema

Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_partition_values(df: DataFrame, partition_by: Mapping[str, str]) -> DataFrame:
    """Recompute the partition columns so that updated rows land in the correct partition."""
    if not partition_by:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in partition_by.items()})


def repartition_for_write(df: DataFrame, definition: RelationDefinition) -> DataFrame:
    """Conform ``df`` to the table schema and rebalance it by partition and bucket.

    This avoids small files. Spark splits large partitions across multiple tasks.
    """
    df = conform_to_schema(df, definition.types)
    shuffle_keys = [column(name) for name in definition.partition_columns]
    for name, value in zip(definition.partition_columns, shuffle_keys):
        if strip_length_limits(definition.types[name]) == "string":
            error = raise_error(
                f"Empty text in partition column {name} would become null"
            )
            df = df.withColumn(name, when(value == "", error).otherwise(value))
    if buckets := definition.buckets:
        bucket_id = pmod(F.hash(*map(column, buckets.columns)), lit(buckets.count))
        df = df.withColumn("_bucket", bucket_id)
        shuffle_keys = [*shuffle_keys, "_bucket"]
    return df.hint("rebalance", *shuffle_keys).drop("_bucket") if shuffle_keys else df


def get_distinct_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Return the distinct partition values in ``df``."""
    distinct_df = df.select(*map(column, columns)).distinct()
    return set(
        map(
            tuple,
            distinct_df.select([column(c).cast("string") for c in columns]).collect(),
        )
    )


def list_catalog_partitions(spark: SparkSession, table: str) -> list[Partition]:
    """List the partitions registered in the catalog for ``table``."""

    def parse_value(segment: str) -> str | None:
        raw_value = segment.partition("=")[2]
        return None if raw_value == _NULL_PARTITION else unquote(raw_value)

    paths = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [tuple(map(parse_value, path.split("/"))) for (path,) in paths]


def build_partition_predicate(
    definition: RelationDefinition, partitions: Collection[Partition]
) -> str:
    """Build a SQL predicate that matches exactly ``partitions`` and allows metastore pruning."""
    if not partitions:
        return "false"
    columns = definition.partition_columns
    conditions = []
    for name, values in zip(columns, zip(*partitions), strict=True):
        dtype = strip_length_limits(definition.types[name])
        literals = [
            f"CAST({sql_literal(value)} AS {dtype})"
            for value in sorted(set(values) - {None})
        ]
        or_terms = [f"{quote(name)} IN ({', '.join(literals)})"] if literals else []
        or_terms += [f"{quote(name)} IS NULL"] if None in values else []
        conditions.append(f"({' OR '.join(or_terms)})")
    if len(columns) > 1:
        key_exprs = ", ".join(f"string({quote(name)})" for name in columns)
        key_literals = sorted(
            f"array({', '.join(map(sql_literal, p))})" for p in partitions
        )
        conditions.append(f"array({key_exprs}) IN ({', '.join(key_literals)})")
    return " AND ".join(conditions)


def drop_partitions(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    partitions: Collection[Partition],
) -> None:
    """Drop ``partitions`` from the table, ignoring any that do not exist."""

    def format_spec(partition: Partition) -> str:
        pairs = zip(columns, partition, strict=True)
        return f"PARTITION ({', '.join(f'{quote(k)} = {sql_literal(v)}' for k, v in pairs)})"

    if partitions:
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(format_spec, partitions))}"
        )
