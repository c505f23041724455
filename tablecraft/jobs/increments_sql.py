"""DuckDB reference queries for the jobs in ``increments``."""

from tablecraft.jobs.warehouse_sql import (
    LEDGER_WITH_KEYED_ENTRIES,
    MONTH_EXPR,
    LATEST_ENTRIES,
    LATEST_ENTRIES_PER_BATCH,
    POSTING_COLUMNS,
    TOTAL_AMOUNT_EXPR,
    format_columns,
    severity_flags_sql,
    merged_ledger_sql,
)

MERGE_NIGHTLY_BATCHES = f"""
    SELECT entry_id, batch_no, {POSTING_COLUMNS} FROM {LATEST_ENTRIES_PER_BATCH}
    QUALIFY posting_id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY posting_id)
"""

REBUILD_FROM_JOURNAL = (
    f"SELECT entry_id, {POSTING_COLUMNS}, channel FROM {LATEST_ENTRIES}"
)

MERGE_RECENT_EDITS = merged_ledger_sql("""(
        SELECT * FROM (SELECT DISTINCT * FROM ledger_feed)
        WHERE updated_at > (
            SELECT coalesce(max(updated_at) - INTERVAL 3 DAY, '-infinity') FROM ledger
        )
        QUALIFY posting_id IS NULL OR entry_id = max(entry_id) OVER (PARTITION BY posting_id)
    )""")

CATCH_UP_THROUGH_STOPS = f"""
    SELECT {POSTING_COLUMNS}
    FROM (
        SELECT 0 AS era, * FROM ledger
        UNION ALL BY NAME SELECT 1 AS era, * FROM {LATEST_ENTRIES_PER_BATCH}
    )
    QUALIFY document_id IS NULL
        OR rank() OVER (PARTITION BY document_id ORDER BY era DESC, batch_no DESC) = 1
"""

UPDATE_MONTHLY_BALANCES = f"""
    SELECT account_id, {MONTH_EXPR} AS booked_month, count(*) AS postings, {TOTAL_AMOUNT_EXPR} AS total
    FROM ({LEDGER_WITH_KEYED_ENTRIES})
    WHERE account_id IS NOT NULL AND booked_on IS NOT NULL GROUP BY ALL
"""

MERGE_INTO_MONTHS = f"""
    WITH s AS {LATEST_ENTRIES},
    seen AS (
        SELECT 'before' AS phase, booked_on, NULL AS amount,
               posting_id IN (SELECT posting_id FROM s) AS touched
        FROM ledger
        UNION ALL SELECT 'source', booked_on, NULL, true FROM s
        UNION ALL SELECT 'after', booked_on, amount, false FROM ({merged_ledger_sql()})
    )
    SELECT {MONTH_EXPR} AS booked_month, count(*) FILTER (phase = 'before') AS rows_before,
           count(*) FILTER (phase = 'after') AS rows_after, {TOTAL_AMOUNT_EXPR} AS total_after,
           coalesce(bool_or(touched), false) AS touched
    FROM seen GROUP BY ALL
"""

MERGE_TESTED_BATCHES = f"""
    WITH s AS {LATEST_ENTRIES_PER_BATCH},
    tested AS (
        SELECT batch_no, count(*) AS source_rows, count(*) - count(account_id) AS failures,
               {severity_flags_sql("failures > 0.01 * source_rows", "failures > 0.03 * source_rows")},
               should_error IS NULL AS published
        FROM s GROUP BY batch_no
    ),
    inserted AS (
        SELECT min(batch_no) AS first_batch
        FROM s JOIN tested USING (batch_no) ANTI JOIN ledger USING (posting_id)
        WHERE published GROUP BY posting_id, if(posting_id IS NULL, entry_id, 0)
    )
    SELECT *, (SELECT count(*) FROM ledger)
              + (SELECT count(*) FROM inserted WHERE first_batch <= batch_no) AS rows_after
    FROM tested
"""

APPEND_AND_COMPACT = f"SELECT {POSTING_COLUMNS} FROM ledger UNION ALL SELECT {POSTING_COLUMNS} FROM ledger_feed"

_COLUMN_DIFF_TEMPLATE = "CASE WHEN merged.{0} IS DISTINCT FROM fresh.{0} THEN '{0}' END"

POSTINGS_OVERWRITTEN_BY_LATE_ENTRIES = f"""
    SELECT posting_id, merged.entry_id AS incremental_entry_id, fresh.entry_id AS refresh_entry_id,
           list_aggregate(list_sort([{format_columns(_COLUMN_DIFF_TEMPLATE, POSTING_COLUMNS)}]), 'string_agg', ',')
               AS changed_columns
    FROM ({MERGE_NIGHTLY_BATCHES}) merged JOIN {LATEST_ENTRIES} fresh USING (posting_id)
    WHERE changed_columns != ''
"""

_CURRENT_YEAR_MERGE_SQL = merged_ledger_sql(
    match="t.posting_id = s.posting_id AND t.booked_on >= '2024-01-01'"
)

MERGE_THROUGH_STOPS = f"""
    SELECT phase, {MONTH_EXPR} AS booked_month, count(*) AS row_count, {TOTAL_AMOUNT_EXPR} AS total
    FROM (
        SELECT unnest(['writing', 'written']) AS phase, booked_on, amount FROM ledger
        UNION ALL
        SELECT unnest(['published', 'finished']), booked_on, amount FROM ({_CURRENT_YEAR_MERGE_SQL})
    )
    GROUP BY ALL
"""
