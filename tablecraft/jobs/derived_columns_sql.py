"""DuckDB reference queries for ``derived_columns``, except the clock-dependent ``stamp_runs``."""

HASH_LINE_KEYS = """
    SELECT document_id, line_no, memo, updated_at,
           upper(md5(concat(document_id, '|', line_no, '|', left(memo, 128), '|',
                            strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')))) AS surrogate_key
    FROM ledger
"""

EDIT_CUT_OFFS = """
    SELECT posting_id, updated_at,
           updated_at - INTERVAL 1 HOUR AS hour_before,
           updated_at - INTERVAL 90 MINUTE AS minutes_before,
           updated_at - INTERVAL 3 DAY AS days_before,
           updated_at - INTERVAL 1 MONTH AS month_before,
           updated_at - INTERVAL 1 YEAR AS year_before,
           updated_at + INTERVAL 2 DAY AS days_after
    FROM ledger
"""

MARK_MEMOS = """
    SELECT posting_id, memo, memo || '[clerk''s copy]' AS appended,
           '[clerk''s copy]' || memo AS prepended
    FROM ledger
"""
