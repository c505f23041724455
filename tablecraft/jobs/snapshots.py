"""Snapshot jobs that maintain SCD Type 2 history for accounts and document lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tablecraft.catalog.docs import Description, Docs
from tablecraft.catalog.target import Target
from tablecraft.functions.times import resolve_run_time
from tablecraft.jobs.warehouse import (
    ACCOUNT_COLUMNS,
    DOCUMENT_LINE_KEY,
    COMPUTE_STATS_HOOKS,
    Warehouse,
    deduplicate_accounts,
    read_target_rows,
)
from tablecraft.operators.feeds import (
    split_batches,
    first_batch,
    get_latest_batch,
    get_latest_per_key,
)
from tablecraft.operators.history import find_attribute_changes
from tablecraft.operators.joins import lookup
from tablecraft.operators.snapshot import (
    HISTORY_COLUMNS,
    VALID_TO,
    VERSION_ID,
    SnapshotRule,
    SnapshotRun,
    build_history_from_extracts,
)
from tablecraft.plans.snapshot import (
    PARTITION_BY_CLOSE_DAY,
    PARTITION_BY_CLOSE_MONTH,
    apply_changes,
    insert_late_extract,
    take_snapshot,
)
from tablecraft.plans.table import build_table
from tablecraft.session import truncate_lineage

_MASTER_DATA_COLUMNS = ("account_name", "segment", "credit_limit", "parent_id")
_TERMS_COLUMNS = ("segment", "credit_limit")
_COLUMNS_WITH_RISK_GRADE = (*ACCOUNT_COLUMNS, "risk_grade")
_FIRST_RISK_GRADE_RUN = 4
_LATE_RUN = 3

_HISTORY_DOCS = Docs(
    Description("Every version of every account", "Account history"),
    {
        VALID_TO: Description(
            "The first moment at which the version no longer holds", "Valid to"
        )
    },
)


def start_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history from the latest extract, with an open version for every account."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.target("accounts")
    batch = get_latest_batch(warehouse.read("account_extracts"), "extracted_at")
    _snapshot_extract(
        history, SnapshotRule("account_id"), *batch, _COLUMNS_WITH_RISK_GRADE
    )
    return history.read()


def track_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every extract, opening a version when name, segment, limit or parent changes."""
    rule = SnapshotRule("account_id", check_columns=_MASTER_DATA_COLUMNS)
    return _replay_extracts(Warehouse(spark, data_dir), rule, hooks=COMPUTE_STATS_HOOKS)


def track_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every extract, comparing all columns, with ``risk_grade`` added in a later run."""

    def get_run_columns(run_no: int) -> Sequence[str]:
        return (
            _COLUMNS_WITH_RISK_GRADE
            if run_no >= _FIRST_RISK_GRADE_RUN
            else ACCOUNT_COLUMNS
        )

    history_df = _replay_extracts(
        Warehouse(spark, data_dir), SnapshotRule("account_id"), get_run_columns
    )
    if "risk_grade" not in history_df.columns:
        history_df = history_df.withColumn("risk_grade", lit(None).cast("string"))
    return history_df.select(*_COLUMNS_WITH_RISK_GRADE, *HISTORY_COLUMNS)


def track_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every extract, detecting changes by ``updated_at`` instead of comparing values."""
    rule = SnapshotRule("account_id", "timestamp", updated_at="updated_at")
    return _replay_extracts(Warehouse(spark, data_dir), rule)


def track_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every extract's terms, closing deleted accounts and reopening any that reappear."""
    rule = SnapshotRule("account_id", check_columns=_TERMS_COLUMNS, close_missing=True)
    return _replay_extracts(Warehouse(spark, data_dir), rule)


def backfill_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill master data and risk grade history, including deletes, from all extracts at once.

    Use this to bootstrap from an archive: it writes the history once instead of once per extract.
    """
    warehouse = Warehouse(spark, data_dir)
    extracts_df = warehouse.read("account_extracts")
    run_times = [
        extracted_at for extracted_at, _ in split_batches(extracts_df, "extracted_at")
    ]
    keyed_df = extracts_df.filter("account_id IS NOT NULL")
    accounts_df = get_latest_per_key(
        keyed_df, ["account_id", "extracted_at"], "row_id"
    ).drop("row_id")
    check_columns = (*_MASTER_DATA_COLUMNS, "risk_grade")
    rule = SnapshotRule("account_id", check_columns=check_columns, close_missing=True)
    history_df = build_history_from_extracts(
        accounts_df, rule, "extracted_at", run_times
    )
    return build_table(warehouse.target("accounts", docs=_HISTORY_DOCS), history_df)


def segment_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts added, removed or moved between segments per extract after the first."""
    warehouse = Warehouse(spark, data_dir)
    rule = SnapshotRule("account_id", check_columns=["segment"], close_missing=True)
    history_df = _replay_extracts(warehouse, rule, lambda _: ("account_id", "segment"))
    first_extracted_at = (
        warehouse.read("account_extracts").agg(F.min("extracted_at")).scalar()
    )
    return (
        find_attribute_changes(history_df, ["account_id"], "segment")
        .filter(col("moved_at") > first_extracted_at)
        .groupBy("moved_at", "movement", "old_value", "new_value")
        .count()
        .toDF("extracted_at", "movement", "old_segment", "new_segment", "accounts")
    )


def track_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the amount and status of the document lines in each journal batch."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.target("lines", partition_by=PARTITION_BY_CLOSE_DAY)
    feed_df = warehouse.read("ledger_feed")
    rule = SnapshotRule(
        "document_id || '-' || line_no", check_columns=["amount", "status"]
    )
    for loaded_at, batch_df in split_batches(feed_df, "loaded_at") or [(None, feed_df)]:
        lines_df = batch_df.select("entry_id", *DOCUMENT_LINE_KEY, "amount", "status")
        take_snapshot(history, lines_df, rule, run_at=loaded_at, newest_by="entry_id")
    return read_target_rows(history)


def record_changed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first extract to the existing history, tracking only segment and credit limit."""
    warehouse = Warehouse(spark, data_dir)
    history = _stored(warehouse, warehouse.read("account_history").drop("legacy_code"))
    batch = first_batch(warehouse.read("account_extracts"), "extracted_at")
    _snapshot_extract(
        history,
        SnapshotRule("account_id", check_columns=_TERMS_COLUMNS),
        *batch,
        ACCOUNT_COLUMNS,
    )
    return read_target_rows(history)


def record_with_risk_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the history with an extract that adds ``risk_grade`` and drops ``legacy_code``."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.target_from("account_history", "accounts")
    rule = SnapshotRule("account_id", check_columns=["account_name", "segment"])
    batch = get_latest_batch(warehouse.read("account_extracts"), "extracted_at")
    _snapshot_extract(history, rule, *batch, _COLUMNS_WITH_RISK_GRADE)
    return history.read()


def plan_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the change set for the first extract without modifying the history."""
    warehouse = Warehouse(spark, data_dir)
    extracted_at, extract_df = first_batch(
        warehouse.read("account_extracts"), "extracted_at"
    )
    accounts_df = deduplicate_accounts(extract_df).select(*ACCOUNT_COLUMNS)
    rule = SnapshotRule(
        "account_id", check_columns=_MASTER_DATA_COLUMNS, close_missing=True
    )
    run = SnapshotRun(
        warehouse.read("account_history"),
        accounts_df,
        rule,
        resolve_run_time(spark, extracted_at),
    )
    return build_table(
        warehouse.target("changes"), run.change_set(run.pending_changes())
    )


def finish_stopped_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes staged by an interrupted run, some of which may already be applied."""
    warehouse = Warehouse(spark, data_dir)
    history = _stored(warehouse, warehouse.read("account_history"))
    apply_changes(history, warehouse.read("staged_changes"))
    return read_target_rows(history)


def mend_with_late_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the third extract last, as late-arriving data, and label its effect on each version."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.target(
        "accounts", partition_by=PARTITION_BY_CLOSE_DAY, docs=_HISTORY_DOCS
    )
    rule = SnapshotRule(
        "account_id", check_columns=_MASTER_DATA_COLUMNS, close_missing=True
    )
    columns = ("account_id", *_MASTER_DATA_COLUMNS)
    extracts_df = warehouse.read("account_extracts")
    batches = split_batches(extracts_df, "extracted_at") or [(None, extracts_df)]
    for batch in batches[: _LATE_RUN - 1] + batches[_LATE_RUN:]:
        _snapshot_extract(history, rule, *batch, columns)

    before_df = truncate_lineage(
        history.read().select(VERSION_ID, struct(VALID_TO).alias("_before"))
    )
    for extracted_at, extract_df in batches[_LATE_RUN - 1 : _LATE_RUN]:
        source_df = extract_df.select("row_id", *columns)
        insert_late_extract(
            history, source_df, rule, run_at=extracted_at, newest_by="row_id"
        )
    effect_expr = f"""CASE WHEN _before IS NULL THEN 'added'
        WHEN _before.{VALID_TO} <=> {VALID_TO} THEN 'kept' ELSE 'shortened' END AS effect"""
    return lookup(read_target_rows(history), before_df, [VERSION_ID]).selectExpr(
        "* EXCEPT (_before)", effect_expr
    )


def _stored(warehouse: Warehouse, history_df: DataFrame) -> Target:
    return warehouse.target_with(
        history_df, "accounts", partition_by=PARTITION_BY_CLOSE_MONTH
    )


def _replay_extracts(
    warehouse: Warehouse,
    rule: SnapshotRule,
    get_run_columns: Callable[[int], Sequence[str]] = lambda _: ACCOUNT_COLUMNS,
    **target_options,
) -> DataFrame:
    """Snapshot each extract and return the history, creating it empty if there are no extracts."""
    history = warehouse.target(
        "accounts",
        partition_by=PARTITION_BY_CLOSE_DAY,
        docs=_HISTORY_DOCS,
        **target_options,
    )
    extracts_df = warehouse.read("account_extracts")
    for run_no, batch in enumerate(
        split_batches(extracts_df, "extracted_at") or [(None, extracts_df)], 1
    ):
        _snapshot_extract(history, rule, *batch, get_run_columns(run_no))
    return read_target_rows(history)


def _snapshot_extract(
    history: Target,
    rule: SnapshotRule,
    extracted_at: datetime | None,
    extract_df: DataFrame,
    columns: Sequence[str],
) -> None:
    source_df = extract_df.select("row_id", *columns)
    take_snapshot(history, source_df, rule, run_at=extracted_at, newest_by="row_id")
