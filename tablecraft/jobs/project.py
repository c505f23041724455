"""The nightly warehouse build, defined as a ``Project`` DAG."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.jobs.seeds import PRICE_TYPES, uploaded_files
from tablecraft.jobs.warehouse import (
    MONTHLY_PARTITIONING,
    POSTING_COLUMNS,
    POSTING_DOCS,
    Warehouse,
)
from tablecraft.operators.feeds import get_latest_batch
from tablecraft.operators.quality import DataTest, orphans
from tablecraft.operators.snapshot import SnapshotRule
from tablecraft.operators.strategies import Merge
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.project import Project
from tablecraft.plans.snapshot import PARTITION_BY_CLOSE_DAY
from tablecraft.session import truncate_lineage


def declare_nodes(project: Project, data_dir: str) -> None:
    """Register the warehouse's prices, postings, accounts, balances and data test on ``project``."""
    warehouse = Warehouse(project.spark, data_dir)

    def build_postings(existing_df: DataFrame | None) -> DataFrame:
        entries_df = (
            warehouse.newest_postings()
            .filter("posting_id IS NOT NULL")
            .select(*POSTING_COLUMNS)
        )
        if existing_df is None:
            return Merge("posting_id").apply(
                warehouse.read("ledger"), truncate_lineage(entries_df)
            )
        return entries_df

    def read_latest_extract() -> DataFrame:
        _, extract_df = get_latest_batch(
            warehouse.read("account_extracts"), "extracted_at"
        )
        return extract_df.drop("extracted_at")

    def build_balances() -> DataFrame:
        postings_df = project.read("postings").filter("account_id IS NOT NULL")
        return postings_df.groupBy("account_id").agg(F.sum("amount").alias("balance"))

    def find_orphan_balances(balances_df: DataFrame) -> DataFrame:
        return orphans(balances_df, project.read("accounts"), ["account_id"])

    get_price_files = partial(
        uploaded_files, warehouse, "price_list", list(PRICE_TYPES)
    )
    overdrawn_sql = f"SELECT * FROM {project.schema}.balances WHERE balance < 0"
    known_account_test = DataTest("known_account", find_orphan_balances, error_if=None)

    project.seed("prices", get_price_files, {"sku": "string"})
    upsert = Incremental(key="posting_id")
    snapshot_rule = SnapshotRule("account_id")
    project.incremental(
        "postings",
        build_postings,
        upsert,
        partition_by=MONTHLY_PARTITIONING,
        docs=POSTING_DOCS,
    )
    project.snapshot(
        "accounts",
        read_latest_extract,
        snapshot_rule,
        newest_by="row_id",
        partition_by=PARTITION_BY_CLOSE_DAY,
    )
    project.table("balances", build_balances, reads=["postings"])
    project.view("overdrawn", overdrawn_sql, reads=["balances"])
    project.test(known_account_test, of="balances", reads=["accounts"])


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every node in a new schema, and report each one's status and row count."""
    workspace = Warehouse(spark, data_dir).workspace
    project = Project(spark, workspace.schema, workspace.schema_location)
    declare_nodes(project, data_dir)
    return project.build(resume=True).drop("message")
