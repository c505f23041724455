"""Incremental load jobs that keep tables up to date across runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, expr, lit

from tablecraft.catalog.publish import recover
from tablecraft.catalog.target import Target
from tablecraft.functions.columns import filled
from tablecraft.jobs.warehouse import (
    BOOKED_MONTH_EXPR,
    MONTHLY_PARTITIONING,
    COMPUTE_STATS_HOOKS,
    POSTING_COLUMNS,
    POSTING_DOCS,
    Warehouse,
    read_target_rows,
    prepend_labels,
    get_latest_entries,
    union_reports,
    total,
)
from tablecraft.operators.feeds import (
    filter_after_high_water_mark,
    split_batches,
    find_late_overwrites,
)
from tablecraft.operators.joins import semi_join, estimate_key_tasks
from tablecraft.operators.merge_effects import compute_signed_changes
from tablecraft.operators.quality import severity_flags
from tablecraft.plans.compaction import compact_partitions
from tablecraft.plans.drills import interrupt_run
from tablecraft.plans.incremental import Incremental, add_to_totals
from tablecraft.plans.run import LoadMark
from tablecraft.plans.table import build_table
from tablecraft.session import truncate_lineage, create_report_df

_BALANCE_KEY = ("account_id", "booked_month")
_FULL_JOURNAL_MARK = LoadMark("whole journal", 0)
_PHASE_BY_STOP_POINT = {
    "build": "writing",
    "publish": "written",
    "cleanup": "published",
}
_QUALITY_GATE_REPORT_SCHEMA = """
    batch_no int, source_rows bigint, failures bigint, should_warn int, should_error int,
    published boolean, rows_after bigint
"""


def merge_nightly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the postings table from the first batch and merge each later batch into it."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.target(
        "postings",
        partition_by=MONTHLY_PARTITIONING,
        docs=POSTING_DOCS,
        hooks=COMPUTE_STATS_HOOKS,
    )
    feed_df = warehouse.read("ledger_feed").select(
        "entry_id", "batch_no", *POSTING_COLUMNS
    )
    loader = Incremental(key="posting_id")
    for batch_no, batch_df in split_batches(feed_df, "batch_no") or [(0, feed_df)]:
        loader.load(
            postings, get_latest_entries(batch_df), mark=LoadMark("journal", batch_no)
        )
    return read_target_rows(postings)


def rebuild_from_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the journal with a full refresh, adding the journal's extra columns."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.target_from("ledger", "postings")
    source_df = warehouse.newest_postings().select(
        "entry_id", *POSTING_COLUMNS, "channel"
    )
    Incremental(key="posting_id", on_schema_change="fail").load(
        postings, source_df, full_refresh=True
    )
    return postings.read()


def merge_recent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entries updated after the ledger's high-water mark, with a three-day lookback."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()

    def read_recent_entries() -> DataFrame:
        feed_df = warehouse.read("ledger_feed").select("entry_id", *POSTING_COLUMNS)
        return get_latest_entries(
            filter_after_high_water_mark(
                feed_df, postings.read(), "updated_at", 3, "day"
            )
        )

    Incremental(key="posting_id").load(postings, read_recent_entries)
    return read_target_rows(postings)


def catch_up_through_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace documents batch by batch, injecting two failures to exercise recovery.

    The first failure occurs while the first batch is being written, the second just after the last
    is published. Each restart receives the full backlog and resumes from persisted state alone.
    """
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()
    backlog = split_batches(warehouse.read("ledger_feed"), "batch_no")
    if backlog:
        interrupt_run(postings, "build", partial(_replace_documents, backlog))
        _replace_documents(backlog[:-1], postings)
        interrupt_run(postings, "cleanup", partial(_replace_documents, backlog))
    _replace_documents(backlog, postings)
    return read_target_rows(postings)


def update_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize balances per account and month, then apply the journal's changes as deltas."""
    warehouse = Warehouse(spark, data_dir)
    input_columns = ("posting_id", "account_id", "booked_on", "amount")
    ledger_df = warehouse.read("ledger").select(*input_columns)
    balances = warehouse.target(
        "balances", partition_by={"booked_month": "booked_month"}
    )
    build_table(
        balances, _aggregate_monthly_balances(prepend_labels(ledger_df, sign=1))
    )
    feed_df = (
        warehouse.read("ledger_feed")
        .filter("posting_id IS NOT NULL")
        .select("entry_id", *input_columns)
    )
    deltas_df = _aggregate_monthly_balances(
        compute_signed_changes(ledger_df, get_latest_entries(feed_df), ["posting_id"])
    )
    add_to_totals(balances, deltas_df, _BALANCE_KEY, count="postings")
    return balances.read().select(*_BALANCE_KEY, "postings", "total")


def merge_into_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into a ledger partitioned by month, and report each partition before and after."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()
    target_df = postings.read()
    source_df = warehouse.newest_postings().select(*POSTING_COLUMNS)

    matched_df = semi_join(
        target_df,
        warehouse.read("ledger_feed"),
        ["posting_id"],
        estimate_key_tasks(target_df),
    )
    matched_months_df = matched_df.select("booked_month")
    affected_months_df = matched_months_df.union(
        source_df.selectExpr(BOOKED_MONTH_EXPR)
    ).withColumn("_touched", lit(True))
    before_df = truncate_lineage(
        target_df.select("booked_month", lit(False).alias("_touched"))
        .unionByName(affected_months_df)
        .groupBy("booked_month")
        .agg(
            count_if(~col("_touched")).alias("_rows"),
            bool_or("_touched").alias("_touched"),
        )
    )

    Incremental(key="posting_id").load(postings, source_df, mark=_FULL_JOURNAL_MARK)
    recover(postings)
    after_df = postings.read().select("booked_month", "amount")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("booked_month")
        .agg(
            coalesce(F.sum("_rows"), lit(0)).alias("rows_before"),
            count_if(col("_rows").isNull()).alias("rows_after"),
            total().alias("total_after"),
            (count_if("_touched") > 0).alias("touched"),
        )
    )


def merge_through_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a merge into the current year's partitions at each stage; report what readers see.

    After each interruption, and before any recovery, a separate session reads the table by name.
    """
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()
    source_df = warehouse.newest_postings().select(*POSTING_COLUMNS)
    loader = Incremental(
        key="posting_id", predicates="target.booked_month >= DATE '2024-01-01'"
    )
    merge = partial(loader.load, model=source_df, mark=_FULL_JOURNAL_MARK)

    def capture_visible_totals(phase: str) -> DataFrame:
        by_month = spark.newSession().table(postings.name).groupBy("booked_month")
        totals_df = by_month.agg(count("*").alias("row_count"), total().alias("total"))
        return spark.createDataFrame(prepend_labels(totals_df, phase=phase).toArrow())

    phase_reports = []
    for stage, phase in _PHASE_BY_STOP_POINT.items():
        interrupt_run(postings, stage, merge)
        phase_reports.append(capture_visible_totals(phase))
    merge(postings)
    return union_reports([*phase_reports, capture_visible_totals("finished")])


def merge_tested_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch unless over 3% of its rows have a null ``account_id``; warn above 1%."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()
    loader = Incremental(key="posting_id")

    def check_null_account_ids(increment_df: DataFrame) -> DataFrame:
        counts_df = increment_df.selectExpr(
            "count(*) AS source_rows", "count_if(account_id IS NULL) AS failures"
        )
        return counts_df.withColumns(
            severity_flags(
                "100 * failures > source_rows", "100 * failures > 3 * source_rows"
            )
        )

    report_rows = []
    for batch_no, batch_df in split_batches(warehouse.read("ledger_feed"), "batch_no"):
        mark = LoadMark("journal", batch_no)
        check_result = loader.load_if_sound(
            postings, get_latest_entries(batch_df), check_null_account_ids, mark
        )
        report_rows.append((batch_no, *check_result, postings.read().count()))
    return create_report_df(spark, report_rows, _QUALITY_GATE_REPORT_SCHEMA)


def append_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the journal to the monthly ledger batch by batch, then compact the small files."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.monthly_ledger()
    for batch_no, batch_df in split_batches(warehouse.read("ledger_feed"), "batch_no"):
        Incremental().load(postings, batch_df, mark=LoadMark("journal", batch_no))
    compact_partitions(postings)
    return read_target_rows(postings)


def postings_overwritten_by_late_entries(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find where :func:`merge_nightly_batches` ends up with other values than a full refresh."""
    feed_df = Warehouse(spark, data_dir).read("ledger_feed")
    return find_late_overwrites(
        feed_df, ["posting_id"], "entry_id", "batch_no", POSTING_COLUMNS[1:]
    )


def _replace_documents(backlog: list[tuple[int, DataFrame]], postings: Target) -> None:
    loader = Incremental("delete_insert", key="document_id")
    for batch_no, batch_df in backlog:
        lines_df = get_latest_entries(batch_df).select(*POSTING_COLUMNS)
        loader.load(postings, lines_df, mark=LoadMark("journal", batch_no))


def _aggregate_monthly_balances(signed_postings_df: DataFrame) -> DataFrame:
    return (
        signed_postings_df.withColumn("booked_month", expr(BOOKED_MONTH_EXPR))
        .filter(filled(_BALANCE_KEY))
        .groupBy(*_BALANCE_KEY)
        .agg(F.sum("sign").alias("postings"), total("sign * amount").alias("total"))
    )
