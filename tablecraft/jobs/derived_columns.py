"""Derived ledger columns: surrogate keys, timestamp offsets, memo markers and run timestamps."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tablecraft.functions.keys import surrogate_key
from tablecraft.functions.text import concat_literal
from tablecraft.functions.times import moment, resolve_run_time, timestamp_before
from tablecraft.jobs.warehouse import (
    DOCUMENT_LINE_KEY,
    Warehouse,
    prepend_labels,
    union_reports,
)
from tablecraft.plans.table import build_table
from tablecraft.session import run_concurrently

# The source database hashes each value as varchar(128), and the keys generated here must match.
HASHED_LENGTH = 128
COPY_MARKER = "[clerk's copy]"
SCHEDULED_RUN_TIME = datetime(2024, 3, 7, 2)


def hash_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic surrogate key for each version of a document line."""
    key_columns = (*DOCUMENT_LINE_KEY, "memo", "updated_at")
    key = surrogate_key(*key_columns, max_length=HASHED_LENGTH)
    return (
        Warehouse(spark, data_dir)
        .read("ledger")
        .select(*key_columns, key.alias("surrogate_key"))
    )


def edit_cut_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard lookback cutoffs and a deadline relative to each posting's last update."""
    before_update = partial(timestamp_before, "updated_at")
    updates_df = (
        Warehouse(spark, data_dir).read("ledger").select("posting_id", "updated_at")
    )
    return updates_df.withColumns(
        {
            "hour_before": before_update(),
            "minutes_before": before_update(90, "minute"),
            "days_before": before_update(3, "day"),
            "month_before": before_update(1, "month"),
            "year_before": before_update(1, "year"),
            "days_after": before_update(-2, "day"),
        }
    )


def mark_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each memo with the copy marker appended and, separately, prepended."""
    ledger_df = Warehouse(spark, data_dir).read("ledger")
    return ledger_df.select(
        "posting_id",
        "memo",
        concat_literal("memo", COPY_MARKER).alias("appended"),
        concat_literal("memo", COPY_MARKER, "prepend").alias("prepended"),
    )


def stamp_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ledger and its feed in two runs, one with a fixed and one with the current time.

    The report reads the written tables to show that each run used a single timestamp for both.
    """
    warehouse = Warehouse(spark, data_dir)

    def copy_tables(run_name: str, run_time: datetime | None) -> DataFrame:
        run_at = moment(resolve_run_time(spark, run_time))
        copies = {}
        for table in ("ledger", "ledger_feed"):
            timestamped_df = warehouse.read(table).withColumn("run_at", run_at)
            copies[table] = build_table(
                warehouse.target(f"{run_name}_{table}"), timestamped_df
            )
        run_times_df = union_reports(
            df.select("run_at") for df in copies.values()
        ).distinct()
        summary_df = run_times_df.agg(
            struct(count("*").alias("stamps"), F.max("run_at").alias("run_at"))
        )
        counts_df = union_reports(
            prepend_labels(
                df.agg(count("*").alias("row_count")),
                run_name=run_name,
                table_name=table,
            )
            for table, df in copies.items()
        )
        return counts_df.withColumn("found", summary_df.scalar()).select(
            *counts_df.columns, "found.*"
        )

    runs = [
        partial(copy_tables, "given", SCHEDULED_RUN_TIME),
        partial(copy_tables, "clock", None),
    ]
    return union_reports(run_concurrently(spark, runs))
