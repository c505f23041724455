"""DuckDB reference queries for the jobs in ``merges``."""

from tablecraft.jobs.warehouse_sql import (
    LATEST_ENTRIES,
    POSTING_COLUMNS,
    format_columns,
    merged_ledger_sql,
)

_LINE_JOIN_CONDITION = "t.document_id = s.document_id AND t.line_no = s.line_no"

MERGE_BY_POSTING = merged_ledger_sql()

MERGE_BY_DOCUMENT_LINE = merged_ledger_sql(
    """(
        SELECT * FROM (SELECT DISTINCT * FROM ledger_feed)
        QUALIFY document_id IS NULL OR line_no IS NULL
            OR entry_id = max(entry_id) OVER (PARTITION BY document_id, line_no)
    )""",
    _LINE_JOIN_CONDITION,
)

MERGE_STATUSES = merged_ledger_sql(updated="status, updated_at")

MERGE_OPEN_PERIOD = merged_ledger_sql(
    match="""t.posting_id = s.posting_id AND t.booked_on >= '2024-02-01'
        AND s.updated_at >= t.updated_at"""
)

APPEND_JOURNAL = f"FROM ledger UNION ALL SELECT {POSTING_COLUMNS} FROM ledger_feed"

APPEND_JOURNAL_BY_POSITION = """
    FROM ledger UNION ALL
    SELECT entry_id, document_id, line_no, account_id, booked_on, amount, currency, status,
           channel, loaded_at
    FROM ledger_feed
"""

REPLACE_DOCUMENTS = f"""
    WITH s AS {LATEST_ENTRIES}
    FROM ledger ANTI JOIN s USING (document_id) UNION ALL SELECT {POSTING_COLUMNS} FROM s
"""

REPLACE_DOCUMENT_LINES = f"""
    FROM ledger t ANTI JOIN ledger_feed s ON {_LINE_JOIN_CONDITION}
    UNION ALL SELECT {POSTING_COLUMNS} FROM ledger_feed
"""

REPLACE_MIRROR_MONTHS = """
    WITH s AS (FROM ledger WHERE booked_on >= '2023-10-01' AND coalesce(status != 'REVERSED', true))
    FROM ledger_mirror t ANTI JOIN s ON last_day(t.booked_on) = last_day(s.booked_on)
    UNION ALL FROM s
"""

OVERWRITE_OPEN_POSTINGS = f"""
    FROM ledger WHERE (booked_on >= '2024-02-01' AND status = 'OPEN') IS NOT TRUE
    UNION ALL SELECT {POSTING_COLUMNS} FROM {LATEST_ENTRIES}
"""

CONFLICTING_ENTRIES = """
    SELECT batch_no, posting_id, count(*) AS source_rows,
           count(DISTINCT entry_id) AS source_entries,
           (SELECT count(*) FROM ledger t WHERE t.posting_id = s.posting_id) AS target_rows
    FROM ledger_feed s WHERE posting_id IN (SELECT posting_id FROM ledger)
    GROUP BY batch_no, posting_id HAVING count(*) > 1
"""

PREVIEW_MERGE = f"""
    WITH pairs AS (
        SELECT CASE WHEN t.stored IS NULL THEN 'inserted'
                    WHEN s.entry_id IS NULL THEN 'untouched'
                    WHEN {format_columns("t.{0} IS DISTINCT FROM s.{0}", POSTING_COLUMNS, " OR ")} THEN 'changed'
                    ELSE 'unchanged' END AS effect,
               if(s.entry_id IS NULL, 0, coalesce(s.amount, 0) - coalesce(t.amount, 0)) AS added
        FROM (SELECT *, true AS stored FROM ledger) t
        FULL JOIN {LATEST_ENTRIES} s ON t.posting_id = s.posting_id
    )
    SELECT effect, count(added) AS row_count,
           coalesce(sum(added), 0)::DECIMAL(38,2) AS amount_change
    FROM unnest(['inserted', 'changed', 'unchanged', 'untouched']) e(effect)
    LEFT JOIN pairs USING (effect) GROUP BY effect
"""
