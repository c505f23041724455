"""Table schemas of the accounting warehouse, and helpers shared by its jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablecraft.catalog.docs import Description, Docs
from tablecraft.catalog.publish import recover
from tablecraft.catalog.target import Hooks, Target, Workspace
from tablecraft.operators.feeds import get_latest_batch, get_latest_per_key
from tablecraft.plans.table import adopt_files, create_table
from tablecraft.streaming.micro_batches import BYTES_PER_MICRO_BATCH

_POSTING_SCHEMA = """
    posting_id bigint, document_id bigint, line_no int, account_id bigint, booked_on date,
    amount decimal(15,2), currency string, status string, memo string, updated_at timestamp_ntz
"""
_ACCOUNT_SCHEMA = """
    account_id bigint, account_name string, segment string, credit_limit decimal(13,2),
    parent_id bigint, updated_at timestamp_ntz
"""
_ACCOUNT_HISTORY_SCHEMA = f"""
    {_ACCOUNT_SCHEMA}, legacy_code string, scd_id string, scd_updated_at timestamp_ntz,
    scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz
"""
_RELATION_SCHEMA = "table_schema string, table_name string"

SCHEMAS = {
    "ledger": _POSTING_SCHEMA,
    "ledger_mirror": _POSTING_SCHEMA,
    "ledger_feed": f"""
        entry_id bigint, batch_no int, loaded_at timestamp_ntz, {_POSTING_SCHEMA}, channel string
    """,
    "account_extracts": f"row_id bigint, extracted_at timestamp_ntz, {_ACCOUNT_SCHEMA}, risk_grade string",
    "account_history": _ACCOUNT_HISTORY_SCHEMA,
    "staged_changes": f"change_type string, {_ACCOUNT_HISTORY_SCHEMA}",
    "csv_lines": "file_id bigint, line_no int, folder string, line string",
    "csv_files": "file_id bigint, content string",
    "sys_tables": f"""
        {_RELATION_SCHEMA}, table_definer string, column_count int, table_text string,
        system_table_name string, file_type string, last_altered_timestamp timestamp_ntz
    """,
    "info_tables": f"{_RELATION_SCHEMA}, table_catalog string, table_type string",
    "sys_columns": f"""
        {_RELATION_SCHEMA}, column_name string, system_column_name string, data_type string,
        ordinal_position int
    """,
    "info_columns": f"""
        {_RELATION_SCHEMA}, column_name string, table_catalog string, ordinal_position int,
        data_type string, character_maximum_length int, numeric_precision int, numeric_scale int
    """,
    "view_deps": "view_schema string, view_name string, object_schema string, object_name string",
    "sys_privileges": f"{_RELATION_SCHEMA}, grantee string, privilege_type string, grantor string",
    "grant_settings": f"{_RELATION_SCHEMA}, quoted boolean, privilege_type string, grantee string",
}

POSTING_COLUMNS = (
    "posting_id",
    "document_id",
    "line_no",
    "account_id",
    "booked_on",
    "amount",
    "currency",
    "status",
    "memo",
    "updated_at",
)
ACCOUNT_COLUMNS = (
    "account_id",
    "account_name",
    "segment",
    "credit_limit",
    "parent_id",
    "updated_at",
)
DOCUMENT_LINE_KEY = ("document_id", "line_no")
BOOKED_MONTH_EXPR = "trunc(booked_on, 'month')"
MONTHLY_PARTITIONING = {"booked_month": BOOKED_MONTH_EXPR}

POSTING_DOCS = Docs(
    Description("The general ledger, one row per posting", "Postings"),
    {"amount": Description("Signed; a sound document sums to zero", "Amount")},
)

# Record the table size in the catalog so that queries can be planned without listing its files.
COMPUTE_STATS_HOOKS = Hooks(post=["ANALYZE TABLE {storage} COMPUTE STATISTICS NOSCAN"])

WORKSPACE_SETTING = "spark.tablecraft.workspace"


class Warehouse:
    """Provides the source tables in ``data_dir`` and a workspace for one job's output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace for the job's tables and files; new unless the session config sets one."""
        return Workspace(self.spark, self.spark.conf.get(WORKSPACE_SETTING, None))

    def read(self, table: str) -> DataFrame:
        """Read a source table."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a source table as a file stream with size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # Use a glob because a plain path must be a directory, and the table may be a single file.
        path_glob = f"{self._data_dir}/{{{table}}}.parquet"
        return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(
            path_glob
        )

    def target(self, name: str, **options) -> Target:
        """Return a target relation in the workspace."""
        return self.workspace.target(name, **options)

    def target_from(self, table: str, name: str, **options) -> Target:
        """Return a workspace table initialized from a source table without copying its files."""
        target = self.target(name, **options)
        return (
            target
            if recover(target)
            else adopt_files(target, self._path(table), SCHEMAS[table])
        )

    def target_with(self, df: DataFrame, name: str, **options) -> Target:
        """Return a workspace table initialized by writing ``df`` to the table's own files."""
        target = self.target(name, **options)
        if not recover(target):
            create_table(target, df)
        return target

    def monthly_ledger(self, table: str = "ledger", name: str = "postings") -> Target:
        """Return a month-partitioned workspace table initialized from the ledger or its mirror."""
        return self.target_with(
            self.read(table), name, partition_by=MONTHLY_PARTITIONING
        )

    def newest_postings(self) -> DataFrame:
        """Return the latest feed entry per posting, plus entries with a null ``posting_id``."""
        return get_latest_entries(self.read("ledger_feed"))

    def current_accounts(self) -> DataFrame:
        """Return the deduplicated accounts from the latest extract."""
        _, extract_df = get_latest_batch(self.read("account_extracts"), "extracted_at")
        return deduplicate_accounts(extract_df)

    def _path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest journal entry per posting, plus entries with a null ``posting_id``."""
    return get_latest_per_key(entries_df, "posting_id", "entry_id")


def deduplicate_accounts(extract_df: DataFrame) -> DataFrame:
    """Return the last ingested row for each non-null ``account_id`` in an extract."""
    keyed_df = extract_df.filter("account_id IS NOT NULL").drop("extracted_at")
    return get_latest_per_key(keyed_df, "account_id", "row_id").drop("row_id")


def read_target_rows(target: Target) -> DataFrame:
    """Read the target without its derived partition columns."""
    derived_columns = (
        name for name, expr in target.partition_by.items() if name != expr
    )
    return target.read().drop(*derived_columns)


def total(amount_col: str = "amount") -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({amount_col}), 0) AS DECIMAL(38,2))")


def prepend_labels(df: DataFrame, **labels) -> DataFrame:
    """Prepend a literal column to ``df`` for each label."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union reports that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, reports)
