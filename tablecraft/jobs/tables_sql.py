"""DuckDB reference queries for the jobs in ``tables``."""

from tablecraft.jobs.warehouse_sql import (
    CURRENT_ACCOUNTS,
    MONTH_EXPR,
    TOTAL_AMOUNT_EXPR,
)

CREATE_NAMED_POSTINGS = f"""
    SELECT posting_id, account_id, booked_on, amount, account_name, segment
    FROM ledger LEFT JOIN {CURRENT_ACCOUNTS} USING (account_id)
"""

REBUILD_AS_MONTHLY_SUMMARY = f"""
    SELECT account_id, {MONTH_EXPR} AS booked_month, currency, count(*) AS postings,
           sum(amount) AS total, max(updated_at) AS last_updated_at
    FROM ledger GROUP BY ALL
"""

REBUILD_THROUGH_STOPS = f"""
    WITH contents AS (
        SELECT false AS rebuilt, count(*) AS row_count, {TOTAL_AMOUNT_EXPR} AS total FROM ledger
        UNION ALL SELECT true, count(*), {TOTAL_AMOUNT_EXPR} FROM ledger WHERE status = 'POSTED'
    )
    SELECT stop_point, phase, row_count, total, 0 AS leftovers
    FROM (VALUES ('build', 'recovered', false), ('build', 'rerun', true),
                 ('publish', 'recovered', false), ('publish', 'rerun', true),
                 ('cleanup', 'recovered', true), ('cleanup', 'rerun', true)
         ) t(stop_point, phase, rebuilt)
    JOIN contents USING (rebuilt)
"""

FLATTEN_ACCOUNT_HIERARCHY = f"""
    WITH RECURSIVE accounts AS {CURRENT_ACCOUNTS},
    tree AS (
        SELECT account_id, account_id AS root_id, 0 AS depth
        FROM accounts child ANTI JOIN accounts parent ON child.parent_id = parent.account_id
        UNION ALL
        SELECT child.account_id, root_id, depth + 1
        FROM tree JOIN accounts child ON child.parent_id = tree.account_id
    )
    SELECT account_id, root_id, depth, depth IS NULL AS looped
    FROM accounts LEFT JOIN tree USING (account_id)
"""

PUBLISH_OPEN_ITEMS = """
    SELECT account_id, currency, count(*) AS postings, sum(amount) AS total,
           min(booked_on) AS oldest_booked_on
    FROM (FROM ledger UNION ALL BY NAME FROM ledger_feed) WHERE status = 'OPEN' GROUP BY ALL
"""

AUDITED_REBUILD = f"""
    SELECT unnest([1, 2, 3]) AS step_no, unnest(['pre_1', 'pre_2', 'header']) AS hook,
           count(*) AS row_count, {TOTAL_AMOUNT_EXPR} AS total
    FROM ledger
    UNION ALL
    SELECT unnest([4, 5]), unnest(['post_1', 'post_2']), count(*), {TOTAL_AMOUNT_EXPR} FROM ledger_feed
"""

PUBLISH_WITH_DESCRIPTIONS = """
    SELECT table_name, table_type, 'Finance''s ledger' AS table_comment, 'Ledger' AS table_label,
           unnest(['posting_id', 'amount', 'memo']) AS column_name,
           unnest([1, 2, 3]) AS column_index,
           unnest(['bigint', 'decimal(15,2)', 'string']) AS column_type,
           unnest(if(described, [NULL, 'Signed; debits are positive', '100% free text'], []))
               AS column_comment,
           unnest(if(described, [NULL, 'Amount', 'Erläuterung'], [])) AS column_label
    FROM (VALUES ('postings', 'table', true), ('postings_view', 'view', true),
                 ('postings_plain', 'table', false)) t(table_name, table_type, described)
"""
