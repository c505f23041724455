"""DuckDB reference queries for the exact (non-approximate) jobs in ``quality``."""

from tablecraft.jobs.warehouse_sql import (
    POSTING_COLUMNS,
    format_columns,
    severity_flags_sql,
)

_STATUSES = "('OPEN', 'POSTED', 'CLEARED', 'REVERSED')"


def _build_duplicate_count_sql(predicate: str) -> str:
    return f"""(
        SELECT count(posting_id)
        FROM (SELECT posting_id FROM ledger WHERE {predicate} GROUP BY ALL HAVING count(*) > 1)
    )"""


def _build_scope_result_sql(filter_name: str, predicate: str) -> str:
    return f"('{filter_name}', (SELECT count(*) FROM ledger WHERE {predicate}), {_build_duplicate_count_sql(predicate)})"


RUN_LEDGER_SUITE = f"""
    SELECT *, {severity_flags_sql("failures > 0", "failures > 100")} FROM (VALUES
        ('not_null_posting_id', (SELECT count(*) - count(posting_id) FROM ledger)),
        ('unique_posting_id', {_build_duplicate_count_sql("true")}),
        ('accepted_status', (
            SELECT count(DISTINCT status) FROM ledger WHERE status NOT IN {_STATUSES}
        )),
        ('known_account', (
            SELECT count(account_id) FROM ledger ANTI JOIN account_history USING (account_id)
        )),
        ('positive_line_no', (SELECT count(*) FROM ledger WHERE line_no < 1)),
        ('posted_has_amount', (
            SELECT least(count(*), 50) FROM ledger WHERE status = 'POSTED' AND amount IS NULL
        ))
    ) t(test_name, failures)
"""

JUDGE_UNBALANCED_DOCUMENTS = f"""
    WITH gaps AS (
        SELECT abs(sum(amount)) AS gap FROM ledger WHERE document_id IS NOT NULL
        GROUP BY document_id HAVING gap > 0
    )
    SELECT 'count' AS measure, count(*)::DECIMAL(38,2) AS failures,
           {severity_flags_sql("count(*) > 0", "count(*) > 1000")}
    FROM gaps
    UNION ALL SELECT 'total', sum(gap), {severity_flags_sql("sum(gap) > 0", "sum(gap) > 1000000")} FROM gaps
    UNION ALL SELECT 'largest', max(gap), {severity_flags_sql("max(gap) < 100", "max(gap) >= 100")} FROM gaps
"""

JUDGE_UNIQUENESS_BY_SCOPE = f"""
    SELECT *, {severity_flags_sql("failures > 0", "failures > 100")} FROM (VALUES
        {_build_scope_result_sql("none", "true")},
        {_build_scope_result_sql("posted", "status = 'POSTED'")},
        {_build_scope_result_sql("live", "status != 'REVERSED'")},
        {_build_scope_result_sql("recent", "booked_on >= '2024-02-01'")}
    ) t(filter_name, tested_rows, failures)
"""

JUDGE_MISSING_MEMOS = f"""
    SELECT *, {severity_flags_sql("failures > 0", "failures > 10")} FROM (
        SELECT *, least(row_limit, (SELECT count(*) - count(memo) FROM ledger)) AS failures
        FROM (VALUES ('unlimited', NULL), ('zero', 0), ('ten', 10), ('thousand', 1000))
            t(variant, row_limit)
    )
"""

REPEATED_DOCUMENT_LINES = """
    SELECT document_id, line_no, count(*) AS n_records, count(DISTINCT ledger) AS n_distinct
    FROM ledger WHERE document_id IS NOT NULL AND line_no IS NOT NULL
    GROUP BY document_id, line_no HAVING count(*) > 1
"""

_TESTED_COLUMNS = f"{POSTING_COLUMNS}, channel"

NULLS_BY_BATCH = f"""
    SELECT batch_no, column_name, count(*) AS tested_rows, count(*) FILTER (missing) AS failures,
           {severity_flags_sql("failures > 0", "100 * failures > tested_rows")}
    FROM (
        SELECT batch_no, unnest([{format_columns("'{0}'", _TESTED_COLUMNS)}]) AS column_name,
               unnest([{format_columns("{0} IS NULL", _TESTED_COLUMNS)}]) AS missing
        FROM ledger_feed
    )
    GROUP BY batch_no, column_name
"""

UNKNOWN_CODES = f"""
    SELECT 'status' AS column_name, status AS bad_value, count(*) AS n_records
    FROM ledger WHERE status NOT IN {_STATUSES} GROUP BY status
    UNION ALL
    SELECT 'currency', currency, count(*) FROM ledger
    WHERE currency NOT IN ('EUR', 'USD', 'GBP', 'CHF', 'SEK', 'PLN', 'JPY') GROUP BY currency
"""

ACCOUNTS_WITHOUT_OPEN_VERSION = """
    SELECT account_id,
           if(account_id IN (SELECT account_id FROM account_history), 'closed', 'unknown')
               AS reason,
           count(*) AS n_records
    FROM ledger ANTI JOIN (FROM account_history WHERE scd_valid_to IS NULL) USING (account_id)
    WHERE account_id IS NOT NULL GROUP BY account_id
"""

CHANNEL_FRESHNESS = f"""
    SELECT * EXCLUDE (age), {severity_flags_sql("age > INTERVAL 12 HOUR", "age > INTERVAL 48 HOUR")} FROM (
        SELECT channel, count(DISTINCT entry_id) AS entries,
               count(DISTINCT entry_id) FILTER (loaded_at > updated_at + INTERVAL 48 HOUR)
                   AS late_entries,
               max(updated_at) AS last_updated_at,
               max(max(loaded_at)) OVER () - max(updated_at) AS age
        FROM ledger_feed GROUP BY channel
    )
"""
