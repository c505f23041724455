"""Data quality tests for the ledger and its journal."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablecraft.jobs.warehouse import (
    DOCUMENT_LINE_KEY,
    POSTING_COLUMNS,
    Warehouse,
    prepend_labels,
    union_reports,
)
from tablecraft.operators.profile import profile_keys, percentile_bounds
from tablecraft.operators.quality import (
    DataTest,
    find_conflicting_keys,
    severity_flags,
    check_freshness,
    find_orphan_keys,
    count_nulls,
    orphans,
    repeated_keys,
    count_duplicate_keys_by_scope,
    unaccepted_values,
)
from tablecraft.operators.snapshot import IS_OPEN_CONDITION
from tablecraft.plans.data_tests import run_tests
from tablecraft.plans.table import build_table

STATUSES = ("OPEN", "POSTED", "CLEARED", "REVERSED")
CURRENCIES = ("EUR", "USD", "GBP", "CHF", "SEK", "PLN", "JPY")

_ledger_test = partial(DataTest, warn_if="> 0", error_if="> 100")


def run_ledger_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger's standard test suite. Each test warns on any failure and errors above 100."""
    warehouse = Warehouse(spark, data_dir)
    accounts_df = warehouse.read("account_history")
    suite = [
        _ledger_test("not_null_posting_id", "posting_id IS NULL"),
        _ledger_test("unique_posting_id", partial(repeated_keys, keys=["posting_id"])),
        _ledger_test(
            "accepted_status", partial(unaccepted_values, accepted={"status": STATUSES})
        ),
        _ledger_test(
            "known_account", partial(orphans, parents=accounts_df, keys=["account_id"])
        ),
        _ledger_test("positive_line_no", "line_no < 1"),
        _ledger_test(
            "posted_has_amount", "amount IS NULL", where="status = 'POSTED'", limit=50
        ),
    ]
    return run_tests(warehouse.read("ledger"), suite).drop("error")


def judge_unbalanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the count, total imbalance and maximum imbalance of documents that do not sum to zero."""
    ledger_df = Warehouse(spark, data_dir).read("ledger")
    tests = [
        DataTest("count", _find_unbalanced_documents, warn_if="> 0", error_if="> 1000"),
        DataTest(
            "total",
            _find_unbalanced_documents,
            measure="sum(gap)",
            warn_if="> 0",
            error_if="> 1000000",
        ),
        DataTest(
            "largest",
            _find_unbalanced_documents,
            measure="max(gap)",
            warn_if="< 100",
            error_if=">= 100",
        ),
    ]
    results_df = union_reports(
        prepend_labels(test.verdict(ledger_df), measure=test.name) for test in tests
    )
    return results_df.withColumn("failures", col("failures").cast("decimal(38,2)"))


def judge_uniqueness_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``posting_id`` is unique in the full ledger and in its most important subsets."""
    ledger_df = Warehouse(spark, data_dir).read("ledger")
    scopes = {
        "none": "",
        "posted": "status = 'POSTED'",
        "live": "status != 'REVERSED'",
        "recent": "booked_on >= DATE '2024-02-01'",
    }
    duplicate_counts_df = count_duplicate_keys_by_scope(
        ledger_df, ["posting_id"], scopes
    )
    return duplicate_counts_df.withColumns(
        severity_flags("failures > 0", "failures > 100")
    )


def judge_missing_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings with a null memo under several row limits; a limit lets the scan stop early."""
    ledger_df = Warehouse(spark, data_dir).read("ledger")
    limits = {"unlimited": None, "zero": 0, "ten": 10, "thousand": 1000}

    def run_variant(name: str) -> DataFrame:
        test = DataTest(
            name, "memo IS NULL", limit=limits[name], warn_if="> 0", error_if="> 10"
        )
        return prepend_labels(
            test.verdict(ledger_df), variant=name, row_limit=lit(test.limit).cast("int")
        )

    return union_reports(map(run_variant, limits))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist duplicate document lines, distinguishing exact duplicates from conflicting rows."""
    warehouse = Warehouse(spark, data_dir)
    duplicates_df = find_conflicting_keys(warehouse.read("ledger"), DOCUMENT_LINE_KEY)
    return build_table(warehouse.target("repeated_lines"), duplicates_df)


def nulls_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and batch. Warn on any null and error above 1%."""
    feed_df = Warehouse(spark, data_dir).read("ledger_feed")
    null_counts_df = count_nulls(
        feed_df, [*POSTING_COLUMNS, "channel"], by=["batch_no"]
    )
    return null_counts_df.withColumns(
        severity_flags("failures > 0", "100 * failures > tested_rows")
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the ledger's statuses and currencies that are not among the accepted values."""
    warehouse = Warehouse(spark, data_dir)
    invalid_codes_df = unaccepted_values(
        warehouse.read("ledger"), {"status": STATUSES, "currency": CURRENCIES}
    )
    return build_table(warehouse.target("unknown_codes"), invalid_codes_df)


def accounts_without_open_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the accounts that have postings but are closed in, or missing from, the history."""
    warehouse = Warehouse(spark, data_dir)
    ledger_df = warehouse.read("ledger")
    history_df = warehouse.read("account_history")
    orphans_df = find_orphan_keys(
        ledger_df, history_df, ["account_id"], IS_OPEN_CONDITION
    )
    return build_table(warehouse.target("orphaned_accounts"), orphans_df)


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each channel's freshness and count its late-arriving entries, as of the latest load."""
    feed_df = Warehouse(spark, data_dir).read("ledger_feed")
    return check_freshness(
        feed_df.select("entry_id", "channel", "updated_at", "loaded_at").distinct(),
        ["channel"],
        "updated_at",
        "loaded_at",
        checked_at=feed_df.agg(F.max("loaded_at")).scalar(),
        late_after=timedelta(hours=48),
        warn_after=timedelta(hours=12),
        error_after=timedelta(hours=48),
    )


def profile_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of each ledger column, and of the document line, as a candidate key."""
    candidate_keys = [*([name] for name in POSTING_COLUMNS), DOCUMENT_LINE_KEY]
    return profile_keys(Warehouse(spark, data_dir).read("ledger"), candidate_keys)


def suggest_amount_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bounds for range tests from the amount percentiles of each currency."""
    ledger_df = Warehouse(spark, data_dir).read("ledger")
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    bounds_df = percentile_bounds(ledger_df, "amount", ["currency"], percentiles)
    return bounds_df.withColumnRenamed("measured", "amounts")


def _find_unbalanced_documents(postings: DataFrame) -> DataFrame:
    by_document = postings.filter("document_id IS NOT NULL").groupBy("document_id")
    return by_document.agg(F.abs(F.sum("amount")).alias("gap")).filter("gap != 0")
