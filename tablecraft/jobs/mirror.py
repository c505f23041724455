"""Jobs that reconcile the ledger with its replica in another system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.jobs.warehouse import (
    POSTING_COLUMNS,
    Warehouse,
    prepend_labels,
    union_reports,
)
from tablecraft.operators.diff import (
    DIFF_MODES,
    diff_by_column,
    diff_summary,
    find_differing_rows,
    estimate_diff,
)
from tablecraft.plans.mirror import repair_replica
from tablecraft.plans.table import build_table

COLUMN_SETS = {"all": POSTING_COLUMNS, "money": ("posting_id", "amount", "currency")}


def summarise_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatched rows on all columns and on the monetary ones, with and without duplicates."""
    ledger_df, mirror_df = _read_ledger_and_mirror(Warehouse(spark, data_dir))
    summaries_df = union_reports(
        prepend_labels(
            diff_summary(ledger_df, mirror_df, columns, list(DIFF_MODES)),
            column_set=name,
        )
        for name, columns in COLUMN_SETS.items()
    )
    return summaries_df.select(
        "diff_mode", "column_set", "row_count_difference", "num_mismatched"
    )


def drifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the rows whose occurrence counts differ between the ledger and the mirror."""
    warehouse = Warehouse(spark, data_dir)
    return build_table(
        warehouse.target("drifted_rows"),
        find_differing_rows(*_read_ledger_and_mirror(warehouse)),
    )


def drifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replication mismatches per column, for postings that occur exactly once on each side."""
    return diff_by_column(
        *_read_ledger_and_mirror(Warehouse(spark, data_dir)), ["posting_id"]
    )


def estimate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mismatched row count in a single scan, to decide if an exact diff is needed."""
    return estimate_diff(*_read_ledger_and_mirror(Warehouse(spark, data_dir)))


def repair_drifted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the mirror's ``booked_on`` partitions that differ from the ledger.

    The mirror is partitioned by day, so files for the other days are not rewritten.
    """
    warehouse = Warehouse(spark, data_dir)
    ledger_df, mirror_df = _read_ledger_and_mirror(warehouse)
    mirror_target = warehouse.target_with(
        mirror_df, "mirror", partition_by={"booked_on": "booked_on"}
    )
    return repair_replica(mirror_target, ledger_df, ["booked_on"])


def _read_ledger_and_mirror(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read("ledger"), warehouse.read("ledger_mirror")
