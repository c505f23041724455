"""Jobs that query, validate and repair the SCD Type 2 account history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablecraft.jobs.warehouse import ACCOUNT_COLUMNS, Warehouse
from tablecraft.operators.as_of import join_as_of
from tablecraft.operators.history import (
    find_integrity_violations,
    deduplicate_versions,
    merge_adjacent_versions,
    get_versions_at,
    trim_overlaps,
)
from tablecraft.operators.snapshot import UPDATED_AT, VALID_FROM, VALID_TO, VERSION_ID
from tablecraft.plans.snapshot import repair_history
from tablecraft.plans.table import build_table
from tablecraft.session import truncate_lineage

QUARTER_STARTS = (
    datetime(2023, 4, 1),
    datetime(2023, 7, 1),
    datetime(2023, 10, 1),
    datetime(2024, 1, 1),
)

# Tiebreakers, in priority order, for versions with the same validity interval.
_TIEBREAK_COLUMNS = (VERSION_ID, *ACCOUNT_COLUMNS[1:], "legacy_code", UPDATED_AT)


def accounts_at_quarter_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the account master at the start of each quarter."""
    versions_df = get_versions_at(
        Warehouse(spark, data_dir).read("account_history"), QUARTER_STARTS
    )
    output_columns = ("account_id", "account_name", "segment", "credit_limit")
    return versions_df.select("as_of", VERSION_ID, *output_columns)


def postings_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each posting with its account's segment as of the posting's last update."""
    warehouse = Warehouse(spark, data_dir)
    postings_df = warehouse.read("ledger").select(
        "posting_id", "account_id", "amount", "updated_at"
    )
    history_df = warehouse.read("account_history")
    history_columns = [VERSION_ID, VALID_FROM, "segment"]
    joined_df = join_as_of(
        postings_df, history_df, ["account_id"], "updated_at", history_columns
    )
    return build_table(warehouse.target("postings_by_segment"), joined_df)


def damaged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts whose history fails integrity checks, along with their violations."""
    warehouse = Warehouse(spark, data_dir)
    violations_df = find_integrity_violations(
        warehouse.read("account_history"), ["account_id"]
    )
    return build_table(warehouse.target("damaged_accounts"), violations_df)


def repair_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history table so that each account has at most one valid version at any time."""
    target = Warehouse(spark, data_dir).target_from("account_history", "accounts")
    repair_history(target, ["account_id"], _TIEBREAK_COLUMNS)
    return target.read()


def segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's contiguous periods in a segment, as a smaller table for report joins."""
    warehouse = Warehouse(spark, data_dir)
    versions_df = deduplicate_versions(
        warehouse.read("account_history"), ["account_id"], _TIEBREAK_COLUMNS
    )
    segments_df = truncate_lineage(
        versions_df.select("account_id", "segment", VALID_FROM, VALID_TO)
    )
    trimmed_df = trim_overlaps(segments_df, ["account_id"])
    return build_table(
        warehouse.target("segment_spells"),
        merge_adjacent_versions(trimmed_df, ["account_id"], "segment"),
    )
