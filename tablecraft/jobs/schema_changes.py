"""Schema evolution jobs for the ledger table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, length, lit, struct

from tablecraft.errors import SchemaMismatchError
from tablecraft.functions.types import text_width, with_declared_types
from tablecraft.jobs.warehouse import (
    POSTING_COLUMNS,
    Warehouse,
    prepend_labels,
    union_reports,
)
from tablecraft.operators.evolve import SCHEMA_CHANGE_POLICIES, profile_cast_losses
from tablecraft.operators.profile import infer_varchar_types
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.table import alter_column_types, build_table

logger = logging.getLogger(__name__)

PROPOSED_TYPES = {
    "posting_id": "int",
    "line_no": "tinyint",
    "amount": "decimal(9,0)",
    "currency": "varchar(3)",
    "memo": "varchar(255)",
    "updated_at": "date",
}

_TEXT_COLUMNS = ("currency", "status", "memo")


def widen_for_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the journal to a ledger with minimal varchar widths and report how they widened."""
    warehouse = Warehouse(spark, data_dir)
    ledger_df = warehouse.read("ledger")
    feed_df = warehouse.read("ledger_feed")
    old_types, source_types = (
        infer_varchar_types(df, _TEXT_COLUMNS) for df in (ledger_df, feed_df)
    )
    postings = warehouse.target("postings")
    build_table(postings, ledger_df, old_types)
    Incremental().load(postings, with_declared_types(feed_df, source_types))
    new_types = postings.stored_table().definition.types

    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(text_width(old_types[name])).alias("old_width"),
            lit(text_width(source_types[name])).alias("source_width"),
            lit(text_width(new_types[name])).alias("new_width"),
            count(name).alias("non_null"),
            coalesce(F.sum(length(name)), lit(0)).alias("total_length"),
        )
        for name in _TEXT_COLUMNS
    ]
    return (
        postings.read()
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def compare_schema_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a journal that drops ``memo`` and adds ``channel`` under each schema change policy."""
    warehouse = Warehouse(spark, data_dir)

    def evaluate_policy(policy: str) -> DataFrame:
        postings = warehouse.target_from("ledger", f"postings_{policy}")
        outcome = "loaded"
        try:
            Incremental(key="posting_id", on_schema_change=policy).load(
                postings, _read_schema_drifted_journal(warehouse)
            )
        except SchemaMismatchError as exc:
            logger.info("%s", exc)
            outcome = "refused"
        postings_df = postings.read()
        non_null_counts = [
            (count(name) if name in postings_df.columns else lit(None)).alias(
                f"{name}_values"
            )
            for name in ("memo", "channel")
        ]
        counts_df = postings_df.agg(count("*").alias("row_count"), *non_null_counts)
        column_names = ",".join(sorted(name.lower() for name in postings_df.columns))
        return prepend_labels(
            counts_df, change_mode=policy, outcome=outcome, column_names=column_names
        )

    return union_reports(map(evaluate_policy, SCHEMA_CHANGE_POLICIES))


def merge_with_new_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a journal that drops ``memo`` and adds ``channel``, preserving existing memos."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.target_from("ledger", "postings")
    loader = Incremental(key="posting_id", on_schema_change="append_new_columns")
    loader.load(postings, _read_schema_drifted_journal(warehouse))
    return postings.read()


def retype_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alter the types of five ledger columns in a single table rewrite."""
    postings = Warehouse(spark, data_dir).target_from("ledger", "postings")
    new_types = {
        "posting_id": "string",
        "line_no": "bigint",
        "booked_on": "timestamp_ntz",
        "amount": "decimal(20,4)",
        "updated_at": "date",
    }
    alter_column_types(postings, new_types)
    return postings.read()


def preview_narrower_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the proposed narrowing casts would reject or alter, as a dry run."""
    return profile_cast_losses(
        Warehouse(spark, data_dir).read("ledger"), PROPOSED_TYPES
    )


def _read_schema_drifted_journal(warehouse: Warehouse) -> DataFrame:
    return warehouse.newest_postings().select(*POSTING_COLUMNS, "channel").drop("memo")
