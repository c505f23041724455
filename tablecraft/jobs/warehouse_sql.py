"""DuckDB SQL fragments shared by the jobs' reference queries."""

POSTING_COLUMNS = (
    "posting_id, document_id, line_no, account_id, booked_on, amount, currency, status, memo,"
    " updated_at"
)
ACCOUNT_COLUMNS = (
    "account_id, account_name, segment, credit_limit, parent_id, updated_at"
)
MONTH_EXPR = "date_trunc('month', booked_on)::DATE"
TOTAL_AMOUNT_EXPR = "coalesce(sum(amount), 0)::DECIMAL(38,2)"

LATEST_ENTRIES = """(
    SELECT * FROM (SELECT DISTINCT * FROM ledger_feed)
    QUALIFY posting_id IS NULL OR entry_id = max(entry_id) OVER (PARTITION BY posting_id)
)"""

LATEST_ENTRIES_PER_BATCH = """(
    SELECT * FROM (SELECT DISTINCT * FROM ledger_feed)
    QUALIFY posting_id IS NULL OR entry_id = max(entry_id) OVER (PARTITION BY batch_no, posting_id)
)"""

EXTRACTED_ACCOUNTS = """(
    SELECT * FROM account_extracts WHERE account_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY extracted_at, account_id)
)"""

INITIAL_ACCOUNTS = f"""(
    FROM {EXTRACTED_ACCOUNTS} WHERE extracted_at = (SELECT min(extracted_at) FROM account_extracts)
)"""

CURRENT_ACCOUNTS = f"""(
    FROM {EXTRACTED_ACCOUNTS} WHERE extracted_at = (SELECT max(extracted_at) FROM account_extracts)
)"""


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Format ``template`` with each of the comma-separated ``columns`` and join the results."""
    return separator.join(template.format(name) for name in columns.split(", "))


def severity_flags_sql(warn_condition: str, error_condition: str) -> str:
    """Build the SQL for a data test's ``should_warn`` and ``should_error`` columns."""
    return f"CASE WHEN {warn_condition} THEN 1 END AS should_warn, CASE WHEN {error_condition} THEN 1 END AS should_error"


def merged_ledger_sql(
    source: str = LATEST_ENTRIES,
    match: str = "t.posting_id = s.posting_id",
    updated: str = POSTING_COLUMNS,
) -> str:
    """Build a query for the result of upserting journal entries (``s``) into the ledger (``t``)."""
    return f"""
        SELECT t.* REPLACE ({format_columns("s.{0} AS {0}", updated)})
        FROM ledger t JOIN {source} s ON {match}
        UNION ALL SELECT * FROM ledger t WHERE NOT EXISTS (FROM {source} s WHERE {match})
        UNION ALL SELECT {POSTING_COLUMNS} FROM {source} s WHERE NOT EXISTS (FROM ledger t WHERE {match})
    """


LEDGER_WITH_KEYED_ENTRIES = merged_ledger_sql(
    f"(FROM {LATEST_ENTRIES} WHERE posting_id IS NOT NULL)"
)
