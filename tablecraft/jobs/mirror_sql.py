"""DuckDB reference queries for the jobs in ``mirror`` that return exact results."""

from tablecraft.jobs.warehouse_sql import POSTING_COLUMNS, format_columns


def _build_symmetric_diff_sql(columns: str = "*", operator: str = "EXCEPT ALL") -> str:
    ledger_sql = f"SELECT {columns} FROM ledger"
    mirror_sql = f"SELECT {columns} FROM ledger_mirror"
    return f"(({ledger_sql} {operator} {mirror_sql}) UNION ALL ({mirror_sql} {operator} {ledger_sql}))"


SUMMARISE_DRIFT = " UNION ALL ".join(
    f"""
    SELECT '{mode}' AS diff_mode, '{name}' AS column_set,
           (SELECT count(*) FROM ledger) - (SELECT count(*) FROM ledger_mirror)
               AS row_count_difference,
           count(*) AS num_mismatched
    FROM {_build_symmetric_diff_sql(columns, operator)}
    """
    for mode, operator in (("distinct", "EXCEPT"), ("multiset", "EXCEPT ALL"))
    for name, columns in (("all", "*"), ("money", "posting_id, amount, currency"))
)

DRIFTED_ROWS = f"""
    SELECT *, (SELECT count(*) FROM ledger a WHERE a IS NOT DISTINCT FROM d) AS rows_a,
           (SELECT count(*) FROM ledger_mirror b WHERE b IS NOT DISTINCT FROM d) AS rows_b
    FROM (SELECT DISTINCT * FROM {_build_symmetric_diff_sql()}) d
"""

_COLUMN_DIFF_COUNTS_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) AS pairs,
           count(*) FILTER (a.{0} IS DISTINCT FROM b.{0}) AS mismatched,
           count(b.{0}) FILTER (a.{0} IS NULL) AS null_in_a,
           count(a.{0}) FILTER (b.{0} IS NULL) AS null_in_b
    FROM a JOIN b USING (posting_id)
"""

DRIFTED_COLUMNS = f"""
    WITH a AS (FROM ledger QUALIFY count(*) OVER (PARTITION BY posting_id) = 1),
    b AS (FROM ledger_mirror QUALIFY count(*) OVER (PARTITION BY posting_id) = 1)
    {format_columns(_COLUMN_DIFF_COUNTS_TEMPLATE, POSTING_COLUMNS.removeprefix("posting_id, "), " UNION ALL ")}
"""

REPAIR_DRIFTED_DAYS = f"""
    SELECT booked_on, count(*) FILTER (side = 'either') AS mismatched, mismatched > 0 AS repaired,
           count(*) FILTER (side = 'mirror') AS rows_before,
           count(*) FILTER (side = 'ledger') AS rows_after
    FROM (
        SELECT 'ledger' AS side, booked_on FROM ledger
        UNION ALL SELECT 'mirror', booked_on FROM ledger_mirror
        UNION ALL SELECT 'either', booked_on FROM {_build_symmetric_diff_sql()}
    )
    GROUP BY booked_on
"""
