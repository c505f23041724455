"""Jobs that materialize ledger models as tables and views."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablecraft.catalog.docs import Description, Docs, live_catalog_report
from tablecraft.catalog.publish import list_leftover_tables, recover
from tablecraft.catalog.target import Hooks, Target
from tablecraft.jobs.warehouse import (
    MONTHLY_PARTITIONING,
    COMPUTE_STATS_HOOKS,
    Warehouse,
    total,
)
from tablecraft.operators.graph import resolve_roots
from tablecraft.operators.joins import lookup
from tablecraft.plans.drills import STAGES, interrupt_run
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.table import build_table, create_table, publish_view
from tablecraft.session import create_report_df, run_concurrently

_AUDIT_SCHEMA = "step_no int, hook string, row_count bigint, total decimal(38,2)"
_RECOVERY_REPORT_SCHEMA = """
    stop_point string, phase string, row_count bigint, total decimal(38,2), leftovers int
"""


def create_named_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of postings enriched with the account's current name and segment."""
    warehouse = Warehouse(spark, data_dir)
    accounts_df = warehouse.current_accounts().select(
        "account_id", "account_name", "segment"
    )
    postings_df = warehouse.read("ledger").select(
        "posting_id", "account_id", "booked_on", "amount"
    )
    return create_table(
        warehouse.target("named_postings"),
        lookup(postings_df, accounts_df, ["account_id"]),
    )


def rebuild_as_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a published postings table with a summary by account, month and currency."""
    warehouse = Warehouse(spark, data_dir)
    docs = Docs(
        Description("Postings per account, month and currency", "Monthly summary"),
        {
            "total": Description(
                "The exact sum of the amounts; null if there are none", "Total"
            )
        },
    )
    postings = warehouse.target_from("ledger", "postings")
    hooks = Hooks(
        pre=[f"REFRESH TABLE {postings.name}"],
        header="DECLARE OR REPLACE VARIABLE summary_period = 'month'",
        post=COMPUTE_STATS_HOOKS.post,
    )
    model_sql = f"""
        SELECT account_id, trunc(booked_on, summary_period) AS booked_month, currency,
               count(*) AS postings, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
               max(updated_at) AS last_updated_at
        FROM {postings.name}
        GROUP BY ALL
    """
    return build_table(
        warehouse.target_from("ledger", "summary", docs=docs, hooks=hooks), model_sql
    )


def rebuild_through_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure at each stage of a partitioned ledger rebuild, then recover and rerun.

    Reports the table's state after recovery alone and after the rerun.
    """
    warehouse = Warehouse(spark, data_dir)
    ledger_df = warehouse.read("ledger")
    rebuild = partial(build_table, model=ledger_df.filter("status = 'POSTED'"))

    def collect_metrics(postings: Target) -> tuple:
        return *postings.read().agg(count("*"), total()).first(), len(
            list_leftover_tables(postings)
        )

    def simulate_failure(stage: str) -> list[tuple]:
        postings = warehouse.target(
            f"postings_{stage}", partition_by=MONTHLY_PARTITIONING
        )
        build_table(postings, ledger_df)
        interrupt_run(postings, stage, rebuild)
        recover(postings)
        recovered_metrics = collect_metrics(postings)
        rebuild(postings)
        return [
            (stage, "recovered", *recovered_metrics),
            (stage, "rerun", *collect_metrics(postings)),
        ]

    results = run_concurrently(
        spark, [partial(simulate_failure, stage) for stage in STAGES]
    )
    return create_report_df(
        spark, (row for rows in results for row in rows), _RECOVERY_REPORT_SCHEMA
    )


def flatten_account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each account's root account and depth, flagging cycles in the hierarchy."""
    warehouse = Warehouse(spark, data_dir)
    roots_df = resolve_roots(warehouse.current_accounts(), "account_id", "parent_id")
    return build_table(
        warehouse.target("account_roots"), roots_df.withColumnRenamed("root", "root_id")
    )


def publish_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table with a view of open postings, and read it after an incremental load."""
    warehouse = Warehouse(spark, data_dir)
    postings = warehouse.target_with(warehouse.read("ledger"), "postings")
    docs = Docs(
        Description(
            "Open postings per account and currency, always current", "Open items"
        ),
        {
            "oldest_booked_on": Description(
                "The earliest booking that is still open", "Oldest"
            )
        },
    )
    hooks = Hooks(
        pre=[f"ANALYZE TABLE {postings.name} COMPUTE STATISTICS NOSCAN"],
        header=f"REFRESH TABLE {postings.name}",
        post=["ALTER VIEW {this} SET TBLPROPERTIES ('audience' = 'receivables')"],
    )
    open_items = warehouse.target_from("ledger", "open_items", docs=docs, hooks=hooks)
    publish_view(
        open_items,
        f"""
        SELECT account_id, currency, count(*) AS postings,
               CAST(sum(amount) AS DECIMAL(38,2)) AS total, min(booked_on) AS oldest_booked_on
        FROM {postings.name}
        WHERE status = 'OPEN'
        GROUP BY account_id, currency
        """,
    )
    Incremental().load(postings, warehouse.read("ledger_feed"))
    return open_items.read()


def audited_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the journal, logging its row count and total from each hook."""
    warehouse = Warehouse(spark, data_dir)
    audit = warehouse.target_with(create_report_df(spark, [], _AUDIT_SCHEMA), "audit")

    def audit_sql(hook_name: str) -> str:
        return f"""
            INSERT INTO {audit.name}
            SELECT (SELECT count(*) + 1 FROM {audit.name}), '{hook_name}', row_count, total
            FROM (SELECT count(*) AS row_count, coalesce(sum(amount), 0) AS total FROM {{this}})
        """

    hooks = Hooks(
        [audit_sql("pre_1"), audit_sql("pre_2")],
        audit_sql("header"),
        [audit_sql("post_1"), audit_sql("post_2")],
    )
    build_table(
        warehouse.target_from("ledger", "postings", hooks=hooks),
        warehouse.read("ledger_feed"),
    )
    return audit.read()


def publish_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish documented tables and a view, rebuild them, and report their catalog metadata."""
    warehouse = Warehouse(spark, data_dir)
    table_description = Description("Finance's ledger", "Ledger")
    column_descriptions = {
        "amount": Description("Signed; debits are positive", "Amount"),
        "memo": Description("100% free text", "Erläuterung"),
    }
    table = warehouse.target(
        "postings", docs=Docs(table_description, column_descriptions)
    )
    plain_table = warehouse.target(
        "postings_plain",
        docs=Docs(table_description, column_descriptions, for_columns=False),
    )
    view = warehouse.target(
        "postings_view", docs=Docs(table_description, column_descriptions)
    )
    model_df = warehouse.read("ledger").select("posting_id", "amount", "memo")
    for _ in ("build", "rebuild"):
        run_concurrently(
            spark,
            [partial(build_table, target, model_df) for target in (table, plain_table)],
        )
        publish_view(view, f"SELECT * FROM {plain_table.name}")
    report_df = live_catalog_report(spark, [warehouse.workspace.schema])
    return report_df.drop("table_schema", "table_owner", "created_at", "column_count")
