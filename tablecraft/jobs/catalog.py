"""Metadata reports built from dumps of the source database's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.jobs.warehouse import Warehouse
from tablecraft.operators.catalog_dumps import (
    broken_views,
    build_column_report,
    find_dependent_views,
    find_leftover_work_tables,
    detect_staged_schema_drift,
)
from tablecraft.operators.grants import compute_grant_changes

DOCUMENTED_SCHEMAS = ("finance", "marts")
RUNNING_USER_SETTING = "spark.tablecraft.runningUser"


def document_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column in the finance and mart schemas, with its table's owner and statistics."""
    warehouse = Warehouse(spark, data_dir)
    catalog_dfs = map(
        warehouse.read, ("sys_tables", "info_tables", "sys_columns", "info_columns")
    )
    return build_column_report(*catalog_dfs, DOCUMENTED_SCHEMAS)


def find_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List work tables left by interrupted runs, and whether to drop or restore each one."""
    return find_leftover_work_tables(Warehouse(spark, data_dir).read("info_tables"))


def pending_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema changes that staged incremental loads would require in their targets."""
    return detect_staged_schema_drift(Warehouse(spark, data_dir).read("info_columns"))


def views_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's dependent views, which would need republishing if it were dropped."""
    warehouse = Warehouse(spark, data_dir)
    return find_dependent_views(
        warehouse.read("info_tables"), warehouse.read("view_deps")
    )


def find_broken_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views that can no longer be queried, each with its nearest missing dependency."""
    warehouse = Warehouse(spark, data_dir)
    return broken_views(warehouse.read("info_tables"), warehouse.read("view_deps"))


def plan_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grants and revokes needed to match the grant settings, without applying them."""
    warehouse = Warehouse(spark, data_dir)
    user = spark.conf.get(RUNNING_USER_SETTING, "LOADER")
    return compute_grant_changes(
        warehouse.read("sys_privileges"), warehouse.read("grant_settings"), user
    )
