"""DuckDB reference queries for the jobs in ``schema_changes``."""

from tablecraft.jobs.warehouse_sql import LATEST_ENTRIES, POSTING_COLUMNS

WIDEN_FOR_JOURNAL = """
    WITH texts AS (
        SELECT stored, unnest(['currency', 'status', 'memo']) AS column_name,
               length(unnest([currency, status, memo])) AS size
        FROM (SELECT true AS stored, * FROM ledger UNION ALL BY NAME FROM ledger_feed)
    )
    SELECT column_name, greatest(max(size) FILTER (stored), 1)::INT AS old_width,
           greatest(max(size) FILTER (stored IS NULL), 1)::INT AS source_width,
           greatest(max(size), 1)::INT AS new_width, count(size) AS non_null,
           coalesce(sum(size), 0)::BIGINT AS total_length
    FROM unnest(['currency', 'status', 'memo']) c(column_name) LEFT JOIN texts USING (column_name)
    GROUP BY column_name
"""

MERGE_WITH_NEW_CHANNEL = f"""
    WITH s AS (SELECT * EXCLUDE (memo) FROM {LATEST_ENTRIES})
    SELECT {POSTING_COLUMNS}, channel FROM (
        SELECT s.*, t.memo FROM s LEFT JOIN ledger t USING (posting_id)
        UNION ALL BY NAME FROM ledger ANTI JOIN s USING (posting_id)
    )
"""

_SHARED_COLUMNS = POSTING_COLUMNS.replace(" memo,", "").split(", ")

COMPARE_SCHEMA_POLICIES = f"""
    WITH before AS (SELECT count(*) AS n, count(memo) AS memos FROM ledger),
    after AS (
        SELECT count(*) AS n, count(memo) AS memos, count(channel) AS channels
        FROM ({MERGE_WITH_NEW_CHANNEL})
    )
    SELECT change_mode, outcome,
           array_to_string(list_sort({_SHARED_COLUMNS} || own_names), ',') AS column_names,
           row_count, memo_values, channel_values
    FROM (
        SELECT unnest(['ignore', 'fail']), 'refused', ['memo'], n, memos, NULL FROM before
        UNION ALL
        SELECT 'append_new_columns', 'loaded', ['memo', 'channel'], n, memos, channels FROM after
        UNION ALL SELECT 'sync_all_columns', 'loaded', ['channel'], n, NULL, channels FROM after
    ) t(change_mode, outcome, own_names, row_count, memo_values, channel_values)
"""

RETYPE_LEDGER = """
    SELECT * REPLACE (
        posting_id::VARCHAR AS posting_id, line_no::BIGINT AS line_no,
        booked_on::TIMESTAMP AS booked_on, amount::DECIMAL(20,4) AS amount,
        updated_at::DATE AS updated_at
    )
    FROM ledger
"""

# (column, proposed type, predicate for rejected values, predicate for accepted but altered values)
_NARROWING_CHECKS = (
    ("posting_id", "int", "posting_id NOT BETWEEN -2147483648 AND 2147483647", "false"),
    ("line_no", "tinyint", "line_no NOT BETWEEN -128 AND 127", "false"),
    ("amount", "decimal(9,0)", "abs(amount) >= 999999999.5", "amount % 1 != 0"),
    ("currency", "varchar(3)", "length(currency) > 3", "false"),
    ("memo", "varchar(255)", "length(memo) > 255", "false"),
    ("updated_at", "date", "false", "updated_at::TIME != '00:00:00'"),
)

PREVIEW_NARROWER_TYPES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{new_type}' AS new_type, count({name}) AS non_null,
           count(*) FILTER ({rejected_predicate}) AS refused,
           count(*) FILTER (NOT ({rejected_predicate}) AND {altered_predicate}) AS altered
    FROM ledger
    """ for name, new_type, rejected_predicate, altered_predicate in _NARROWING_CHECKS)
