"""Jobs that transfer tables to and from an external database over JDBC.

The session config ``spark.tablecraft.jdbc.url`` identifies the database. ``.readers`` and
``.writers`` set its connection limits, and any other ``spark.tablecraft.jdbc.<name>`` is passed as
a connection property. Without a URL, the jobs use an in-process embedded database, which works
only in local mode.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablecraft.jobs.warehouse import Warehouse, deduplicate_accounts
from tablecraft.operators.feeds import first_batch
from tablecraft.operators.snapshot import VALID_FROM
from tablecraft.plans.table import build_table
from tablecraft.sources.jdbc import Database, embedded_database

_JDBC_CONF_PREFIX = "spark.tablecraft.jdbc."


def pull_recent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger and read back postings that are undated or booked from July 2023 onward."""
    warehouse = Warehouse(spark, data_dir)
    with _temporary_external_table(warehouse) as (database, table):
        database.load(table, warehouse.read("ledger"))
        date_col = database.quote("booked_on")
        query = f"SELECT * FROM {table} WHERE {date_col} >= CAST('2023-07-01' AS DATE) OR {date_col} IS NULL"
        recent_df = database.read(query, split_by=["account_id", "posting_id"])
        return build_table(warehouse.target("recent_postings"), recent_df)


def export_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the account history table in the external database, reload it, and read it back."""
    warehouse = Warehouse(spark, data_dir)
    with _temporary_external_table(warehouse) as (database, table):
        for _ in ("create", "reload"):
            database.load(table, warehouse.read("account_history"))
        # A skewed account's versions have different start times, so also partition reads on those.
        minute_sql = (
            "{fn TIMESTAMPDIFF(SQL_TSI_MINUTE, {ts '2000-01-01 00:00:00'}, "
            f"{database.quote(VALID_FROM)})}}"
        )
        query = f"SELECT v.*, {minute_sql} AS {database.quote('start_minute')} FROM {table} v"
        exported_df = database.read(query, split_by=["account_id", "start_minute"])
        return build_table(
            warehouse.target("exported_history"), exported_df.drop("start_minute")
        )


def merge_accounts_externally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current accounts into an external copy of the first extract, and read it back."""
    warehouse = Warehouse(spark, data_dir)
    _, first_extract_df = first_batch(
        warehouse.read("account_extracts"), "extracted_at"
    )
    with _temporary_external_table(warehouse) as (database, table):
        database.load(table, deduplicate_accounts(first_extract_df))
        key_col = database.quote("account_id")
        database.execute(f"CREATE UNIQUE INDEX {table}_key ON {table} ({key_col})")
        database.merge(table, warehouse.current_accounts(), ["account_id"])
        merged_df = database.read(f"SELECT * FROM {table}", split_by=["account_id"])
        return build_table(warehouse.target("merged_accounts"), merged_df)


@contextmanager
def _temporary_external_table(house: Warehouse) -> Iterator[tuple[Database, str]]:
    """Yield the database and a table name that is unique to this run."""
    spark, table = house.spark, house.workspace.schema
    settings = spark.conf.getAll.items()
    properties = {
        k.removeprefix(_JDBC_CONF_PREFIX): v
        for k, v in settings
        if k.startswith(_JDBC_CONF_PREFIX)
    }
    limits = {
        name: int(properties.pop(name))
        for name in {"readers", "writers"} & set(properties)
    }
    if url := properties.pop("url", None):
        yield Database(spark, url, properties, **limits), table
    else:
        with embedded_database(spark) as database:
            yield replace(database, **limits), table
