"""DuckDB reference queries for the jobs in ``external``."""

from tablecraft.jobs.warehouse_sql import (
    ACCOUNT_COLUMNS,
    CURRENT_ACCOUNTS,
    INITIAL_ACCOUNTS,
)

PULL_RECENT_POSTINGS = (
    "FROM ledger WHERE booked_on >= '2023-07-01' OR booked_on IS NULL"
)

EXPORT_ACCOUNT_HISTORY = f"""
    SELECT {ACCOUNT_COLUMNS}, legacy_code, scd_id, scd_updated_at, scd_valid_from, scd_valid_to
    FROM account_history
"""

MERGE_ACCOUNTS_EXTERNALLY = f"""
    SELECT {ACCOUNT_COLUMNS}, risk_grade FROM (
        FROM {CURRENT_ACCOUNTS}
        UNION ALL FROM {INITIAL_ACCOUNTS} ANTI JOIN {CURRENT_ACCOUNTS} USING (account_id)
    )
"""
