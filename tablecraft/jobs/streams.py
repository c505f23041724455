"""Streaming jobs that ingest the journal and uploaded files until all available data is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.catalog.target import Target
from tablecraft.jobs.seeds import PRICE_TYPES, uploaded_files
from tablecraft.jobs.warehouse import (
    MONTHLY_PARTITIONING,
    POSTING_COLUMNS,
    Warehouse,
    read_target_rows,
)
from tablecraft.operators.snapshot import VALID_FROM
from tablecraft.plans.loads import LOAD_ID
from tablecraft.sources.uploads import extract_upload_id
from tablecraft.streaming import sinks
from tablecraft.streaming.micro_batches import Sink, process_available


def land_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each journal entry to an archive exactly once, deduplicating redelivered entries."""
    warehouse = Warehouse(spark, data_dir)
    archive = warehouse.target("journal")
    sink = sinks.append_deduplicated(
        warehouse.stream("ledger_feed"), archive, "entry_id"
    )
    return _stream_journal_to_target(warehouse, archive, sink)


def follow_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the journal into the ledger. Late-arriving entries never overwrite newer ones."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()
    entries_df = warehouse.stream("ledger_feed").select(*POSTING_COLUMNS, "entry_id")
    sink = sinks.upsert_latest(entries_df, postings, ["posting_id"], "entry_id")
    return _stream_journal_to_target(warehouse, postings, sink)


def follow_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the lines from the latest batch of each document."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.target("documents", partition_by=MONTHLY_PARTITIONING)
    entries_df = warehouse.stream("ledger_feed").select(
        "entry_id", "batch_no", *POSTING_COLUMNS
    )
    sink = sinks.keep_latest_delivery(
        entries_df, documents, ["document_id"], "batch_no", "entry_id"
    )
    return _stream_journal_to_target(warehouse, documents, sink)


def follow_posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of each posting's amount and status by ``updated_at``."""
    warehouse = Warehouse(spark, data_dir)
    partitioning = {"edit_month": f"trunc({VALID_FROM}, 'month')"}
    history = warehouse.target("posting_history", partition_by=partitioning)
    entries_df = warehouse.stream("ledger_feed").select(
        "posting_id", "entry_id", "amount", "status", "updated_at"
    )
    sink = sinks.track_history(
        entries_df, history, ["posting_id"], "updated_at", "entry_id"
    )
    return _stream_journal_to_target(warehouse, history, sink)


def watch_incomplete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries with a null account or amount per hour. Warn on any, and error above 5%."""
    warehouse = Warehouse(spark, data_dir)
    hourly_failures = warehouse.target("hourly_failures")
    sink = sinks.monitor_failures(
        warehouse.stream("ledger_feed"),
        hourly_failures,
        "updated_at",
        "entry_id",
        "account_id IS NULL OR amount IS NULL",
        error_if="20 * failures > entries",
    )
    return _stream_journal_to_target(warehouse, hourly_failures, sink)


def land_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file of the new price list exactly once, as it arrives."""
    warehouse = Warehouse(spark, data_dir)
    prices = warehouse.target("prices")
    files = uploaded_files(warehouse, "price_list_new")
    file_id = extract_upload_id(col("file")).alias("file_id")
    return _stream_journal_to_target(
        warehouse, prices, sinks.load_files(files, prices, PRICE_TYPES, file_id)
    )


def _stream_journal_to_target(
    warehouse: Warehouse, target: Target, sink: Sink
) -> DataFrame:
    process_available(sink, warehouse.workspace.folder(f"{target.table}_checkpoint"))
    return read_target_rows(target).drop(LOAD_ID)
