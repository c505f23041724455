"""DuckDB reference queries for the jobs in ``snapshots``.

Where a job runs one snapshot per extract, its query processes all extracts at once.
"""

from tablecraft.jobs.warehouse_sql import (
    ACCOUNT_COLUMNS,
    CURRENT_ACCOUNTS,
    EXTRACTED_ACCOUNTS,
    INITIAL_ACCOUNTS,
    format_columns,
)

_MASTER_DATA_COLUMNS = "account_name, segment, credit_limit, parent_id"
_SCD_COLUMNS = "scd_id, scd_updated_at, scd_valid_from, scd_valid_to"

_RUNS = """(
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no,
           lead(extracted_at) OVER (ORDER BY extracted_at) AS next_run
    FROM (SELECT DISTINCT extracted_at FROM account_extracts)
)"""
_ACCOUNTS_BY_RUN = f"(FROM {EXTRACTED_ACCOUNTS} JOIN {_RUNS} USING (extracted_at))"


def build_version_id_sql(key: str, valid_from: str) -> str:
    """Build the SQL expression that hashes ``key`` and ``valid_from`` into a version ID."""
    return f"upper(md5({key} || '|' || strftime({valid_from}, '%Y-%m-%d %H:%M:%S.%f')))"


def _version(key: str, valid_from: str, valid_to: str = "NULL::TIMESTAMP") -> str:
    return f"""
        {build_version_id_sql(key, valid_from)} AS scd_id, {valid_from} AS scd_updated_at, {valid_from} AS scd_valid_from,
        {valid_to} AS scd_valid_to
    """


def _history(
    source: str,
    columns: str,
    check_columns: str,
    key: str,
    time_column: str,
    forced: str = "false",
) -> str:
    """Build SQL that opens a version on each key's first row, on change, or if ``forced`` holds."""
    over_clause = f"OVER (PARTITION BY {key} ORDER BY {time_column})"
    return f"""
        SELECT {columns}, {_version(key, time_column, f"lead({time_column}) {over_clause}")}
        FROM (
            FROM {source}
            QUALIFY {forced} OR row(1, {check_columns}) IS DISTINCT FROM lag(row(1, {check_columns})) {over_clause}
        )
    """


def _build_history_with_deletes_sql(columns: str, check_columns: str) -> str:
    """Build SQL that collapses an account's consecutive unchanged runs into a single version."""
    over_clause = "OVER (PARTITION BY account_id ORDER BY run_no)"
    return f"""
        WITH marked AS (
            SELECT *, row(run_no - 1, {check_columns})
                      IS DISTINCT FROM lag(row(run_no, {check_columns})) {over_clause} AS opens
            FROM {_ACCOUNTS_BY_RUN}
        ),
        spells AS (SELECT *, sum(opens::INT) {over_clause} AS spell FROM marked),
        ended AS (
            SELECT *, first(next_run) OVER latest_first AS ends FROM spells
            WINDOW latest_first AS (PARTITION BY account_id, spell ORDER BY run_no DESC)
        )
        SELECT {columns}, {_version("account_id", "extracted_at", "ends")} FROM ended WHERE opens
    """


def _build_change_predicate(columns: str) -> str:
    return f"({format_columns('h.{0} IS DISTINCT FROM s.{0}', columns, ' OR ')})"


def _build_new_versions_sql(source: str, check_columns: str) -> str:
    return f"""
        SELECT DISTINCT s.*, {_version("s.account_id", "s.extracted_at")}
        FROM {source} s
        LEFT JOIN account_history h ON h.account_id = s.account_id AND h.scd_valid_to IS NULL
        WHERE h.scd_id IS NULL OR {_build_change_predicate(check_columns)}
    """


def _build_updated_history_sql(source: str, check_columns: str, columns: str) -> str:
    return f"""
        SELECT {columns}, {_SCD_COLUMNS} FROM (
            SELECT h.* REPLACE (coalesce(h.scd_valid_to, s.extracted_at) AS scd_valid_to)
            FROM account_history h
            LEFT JOIN {source} s ON h.account_id = s.account_id AND {_build_change_predicate(check_columns)}
            UNION ALL BY NAME
            FROM ({_build_new_versions_sql(source, check_columns)}) ANTI JOIN account_history USING (scd_id)
        )
    """


START_ACCOUNT_HISTORY = f"""
    SELECT {ACCOUNT_COLUMNS}, risk_grade, {_version("account_id", "extracted_at")} FROM {CURRENT_ACCOUNTS}
"""

TRACK_MASTER_DATA = _history(
    _ACCOUNTS_BY_RUN,
    ACCOUNT_COLUMNS,
    _MASTER_DATA_COLUMNS,
    "account_id",
    "extracted_at",
)

TRACK_ALL_COLUMNS = _history(
    f"(SELECT * REPLACE (if(run_no >= 4, risk_grade, NULL) AS risk_grade) FROM {_ACCOUNTS_BY_RUN})",
    f"{ACCOUNT_COLUMNS}, risk_grade",
    f"{ACCOUNT_COLUMNS}, risk_grade",
    "account_id",
    "extracted_at",
    forced="run_no = 4",
)

TRACK_SAVES = _history(
    """(
        FROM (
            FROM account_extracts WHERE account_id IS NOT NULL AND updated_at IS NOT NULL
            QUALIFY row_id = max(row_id) OVER (PARTITION BY extracted_at, account_id)
        )
        QUALIFY (updated_at <= max(updated_at) OVER (
            PARTITION BY account_id ORDER BY extracted_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) IS NOT TRUE
    )""",
    ACCOUNT_COLUMNS,
    "updated_at",
    "account_id",
    "updated_at",
)

TRACK_DEPARTURES = _build_history_with_deletes_sql(
    ACCOUNT_COLUMNS, "segment, credit_limit"
)

BACKFILL_ACCOUNT_HISTORY = _build_history_with_deletes_sql(
    f"{ACCOUNT_COLUMNS}, risk_grade", f"{_MASTER_DATA_COLUMNS}, risk_grade"
)

SEGMENT_MOVEMENTS = f"""
    SELECT coalesce(s.extracted_at, h.next_run) AS extracted_at,
           CASE WHEN h.row_id IS NULL THEN 'arrived' WHEN s.row_id IS NULL THEN 'left'
                ELSE 'moved' END AS movement,
           h.segment AS old_segment, s.segment AS new_segment, count(*) AS accounts
    FROM (FROM {_ACCOUNTS_BY_RUN} WHERE next_run IS NOT NULL) h
    FULL JOIN (FROM {_ACCOUNTS_BY_RUN} WHERE run_no > 1) s
        ON h.account_id = s.account_id AND h.next_run = s.extracted_at
    WHERE movement != 'moved' OR {_build_change_predicate("segment")}
    GROUP BY ALL
"""

TRACK_DOCUMENT_LINES = _history(
    """(
        SELECT DISTINCT * FROM ledger_feed WHERE document_id IS NOT NULL AND line_no IS NOT NULL
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY loaded_at, document_id, line_no)
    )""",
    "document_id, line_no, amount, status",
    "amount, status",
    "document_id || '-' || line_no",
    "loaded_at",
)

RECORD_CHANGED_TERMS = _build_updated_history_sql(
    INITIAL_ACCOUNTS, "segment, credit_limit", ACCOUNT_COLUMNS
)

RECORD_WITH_RISK_GRADE = _build_updated_history_sql(
    CURRENT_ACCOUNTS,
    "account_name, segment",
    f"{ACCOUNT_COLUMNS}, legacy_code, risk_grade",
)

PLAN_HISTORY_CHANGES = f"""
    WITH h AS (
        SELECT *, (SELECT min(extracted_at) FROM account_extracts) AS run_at FROM account_history
    )
    SELECT if(s.row_id IS NULL, 'delete', 'update') AS change_type, {format_columns("s.{0}", ACCOUNT_COLUMNS)},
           h.scd_id, run_at AS scd_updated_at, run_at AS scd_valid_from, run_at AS scd_valid_to
    FROM h LEFT JOIN {INITIAL_ACCOUNTS} s ON h.account_id = s.account_id
    WHERE h.scd_valid_to IS NULL AND (s.row_id IS NULL OR {_build_change_predicate(_MASTER_DATA_COLUMNS)})
    UNION ALL
    SELECT 'insert', {ACCOUNT_COLUMNS}, {_SCD_COLUMNS} FROM ({_build_new_versions_sql(INITIAL_ACCOUNTS, _MASTER_DATA_COLUMNS)})
"""

FINISH_STOPPED_SNAPSHOT = f"""
    SELECT {ACCOUNT_COLUMNS}, legacy_code, {_SCD_COLUMNS} FROM (
        SELECT * REPLACE (coalesce(scd_valid_to, (
            SELECT min(c.scd_valid_to) FROM staged_changes c
            WHERE c.scd_id = h.scd_id AND change_type IN ('update', 'delete')
        )) AS scd_valid_to)
        FROM account_history h
        UNION ALL BY NAME
        SELECT DISTINCT * FROM staged_changes ANTI JOIN account_history USING (scd_id)
        WHERE change_type = 'insert'
    )
"""

_MASTER_DATA_HISTORY = _build_history_with_deletes_sql(
    f"account_id, {_MASTER_DATA_COLUMNS}", _MASTER_DATA_COLUMNS
)

MEND_WITH_LATE_EXTRACT = f"""
    WITH on_time AS (FROM account_extracts QUALIFY dense_rank() OVER (ORDER BY extracted_at) != 3)
    SELECT mended.*,
           CASE WHEN earlier.scd_id IS NULL THEN 'added'
                WHEN earlier.scd_valid_to IS DISTINCT FROM mended.scd_valid_to THEN 'shortened'
                ELSE 'kept' END AS effect
    FROM ({_MASTER_DATA_HISTORY}) mended
    LEFT JOIN ({_MASTER_DATA_HISTORY.replace("account_extracts", "on_time")}) earlier
        ON earlier.scd_id = mended.scd_id
"""
