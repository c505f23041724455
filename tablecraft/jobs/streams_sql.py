"""DuckDB reference queries for the jobs in ``streams``, run over the whole feed as one batch."""

from tablecraft.jobs.seeds_sql import PRICE_COLUMNS, VALID_NEW_PRICE_LINES
from tablecraft.jobs.snapshots_sql import build_version_id_sql
from tablecraft.jobs.warehouse_sql import (
    LATEST_ENTRIES,
    POSTING_COLUMNS,
    format_columns,
    severity_flags_sql,
)

LAND_JOURNAL = "SELECT DISTINCT * FROM ledger_feed"

FOLLOW_POSTINGS = f"""
    SELECT {format_columns("s.{0}", POSTING_COLUMNS)}, entry_id
    FROM {LATEST_ENTRIES} s LEFT JOIN ledger USING (posting_id) WHERE posting_id IS NOT NULL
    UNION ALL SELECT *, NULL FROM ledger ANTI JOIN ledger_feed USING (posting_id)
"""

FOLLOW_DOCUMENTS = f"""
    SELECT DISTINCT entry_id, batch_no, {POSTING_COLUMNS} FROM ledger_feed WHERE document_id IS NOT NULL
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY document_id)
"""

FOLLOW_POSTING_HISTORY = f"""
    SELECT posting_id, entry_id, amount, status, {build_version_id_sql("posting_id", "updated_at")} AS scd_id,
           updated_at AS scd_valid_from,
           lead(updated_at) OVER (PARTITION BY posting_id ORDER BY updated_at) AS scd_valid_to
    FROM (
        SELECT DISTINCT * FROM ledger_feed WHERE posting_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY posting_id, updated_at)
    )
"""

WATCH_INCOMPLETE_ENTRIES = f"""
    SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS entries,
           count(*) FILTER (account_id IS NULL OR amount IS NULL) AS failures,
           {severity_flags_sql("failures > 0", "20 * failures > entries")}
    FROM (SELECT DISTINCT * FROM ledger_feed) WHERE updated_at IS NOT NULL GROUP BY hour_start
"""

LAND_NEW_PRICES = f"SELECT file_id, {PRICE_COLUMNS} FROM {VALID_NEW_PRICE_LINES}"
