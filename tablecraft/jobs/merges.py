"""Jobs that apply the journal to the ledger in a single load, covering each load strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.jobs.warehouse import (
    BOOKED_MONTH_EXPR,
    DOCUMENT_LINE_KEY,
    POSTING_COLUMNS,
    Warehouse,
    read_target_rows,
)
from tablecraft.operators.feeds import get_latest_per_key
from tablecraft.operators.merge_effects import dry_run_merge, find_merge_conflicts
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.table import insert_by_position

# The open period starts on the first of a month, so the predicate can use the partition column.
OPEN_PERIOD_PREDICATE = "target.booked_month >= DATE '2024-02-01'"


def merge_by_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each posting's latest entry into the ledger."""
    warehouse = Warehouse(spark, data_dir)
    return _load_into_ledger(
        warehouse, Incremental(key="posting_id"), warehouse.newest_postings()
    )


def merge_by_document_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each document line's latest entry, which may change the line's ``posting_id``."""
    warehouse = Warehouse(spark, data_dir)
    lines_df = get_latest_per_key(
        warehouse.read("ledger_feed"), DOCUMENT_LINE_KEY, "entry_id"
    )
    return _load_into_ledger(warehouse, Incremental(key=DOCUMENT_LINE_KEY), lines_df)


def merge_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new postings, and update only ``status`` and ``updated_at`` on existing ones."""
    warehouse = Warehouse(spark, data_dir)
    loader = Incremental(key="posting_id", update_columns=["status", "updated_at"])
    return _load_into_ledger(warehouse, loader, warehouse.newest_postings())


def merge_open_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update open-period postings unless the source row is older; insert all other source rows."""
    warehouse = Warehouse(spark, data_dir)
    predicates = [OPEN_PERIOD_PREDICATE, "source.updated_at >= target.updated_at"]
    loader = Incremental(key="posting_id", predicates=predicates)
    return _load_into_ledger(warehouse, loader, warehouse.newest_postings())


def append_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw journal to an unkeyed ledger by column name, without rewriting existing data."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.target_with(warehouse.read("ledger"), "postings")
    Incremental().load(postings, warehouse.read("ledger_feed"))
    return postings.read()


def append_journal_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each entry as a new posting, with its channel as memo and load time as update time."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.target_with(warehouse.read("ledger"), "postings")
    column_mapping = {
        "posting_id": "entry_id",
        "memo": "channel",
        "updated_at": "loaded_at",
    }
    entries_df = warehouse.read("ledger_feed").select(
        [column_mapping.get(c, c) for c in POSTING_COLUMNS]
    )
    insert_by_position(postings, entries_df)
    return postings.read()


def replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and reinsert each document in the journal, dropping lines it no longer contains."""
    warehouse = Warehouse(spark, data_dir)
    loader = Incremental("delete_insert", key="document_id")
    return _load_into_ledger(warehouse, loader, warehouse.newest_postings())


def replace_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document line in the journal with all of its entries, without deduplicating."""
    warehouse = Warehouse(spark, data_dir)
    loader = Incremental("delete_insert", key=DOCUMENT_LINE_KEY)
    return _load_into_ledger(warehouse, loader, warehouse.read("ledger_feed"))


def replace_mirror_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the mirror's partitions from October 2023 on with the ledger's unreversed postings."""
    warehouse = Warehouse(spark, data_dir)
    mirror = warehouse.monthly_ledger("ledger_mirror", "mirror")
    recent_df = warehouse.read("ledger").filter(
        "booked_on >= DATE '2023-10-01' AND status IS DISTINCT FROM 'REVERSED'"
    )
    Incremental("delete_insert", key=BOOKED_MONTH_EXPR).load(mirror, recent_df)
    return read_target_rows(mirror)


def overwrite_open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the open period's ``OPEN`` postings and insert the journal's latest entries."""
    warehouse = Warehouse(spark, data_dir)
    predicates = [OPEN_PERIOD_PREDICATE, "status = 'OPEN'"]
    loader = Incremental("insert_overwrite", predicates=predicates)
    return _load_into_ledger(warehouse, loader, warehouse.newest_postings())


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per raw batch, the postings that would fail a merge by matching multiple source rows."""
    warehouse = Warehouse(spark, data_dir)
    ledger_df = warehouse.read("ledger")
    feed_df = warehouse.read("ledger_feed")
    return find_merge_conflicts(
        ledger_df, feed_df, ["posting_id"], "batch_no", "entry_id"
    )


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run :func:`merge_by_posting` and report its effect on row counts and amounts."""
    warehouse = Warehouse(spark, data_dir)
    effects_df = dry_run_merge(
        warehouse.read("ledger"), warehouse.newest_postings(), ["posting_id"], "amount"
    )
    return effects_df.withColumn(
        "amount_change", col("amount_change").cast("decimal(38,2)")
    )


def _load_into_ledger(
    warehouse: Warehouse, loader: Incremental, source_df: DataFrame
) -> DataFrame:
    postings = warehouse.monthly_ledger()
    loader.load(postings, source_df.select(*POSTING_COLUMNS))
    return read_target_rows(postings)
