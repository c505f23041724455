"""DuckDB reference queries for the jobs in ``history``, using brute-force pairwise joins."""

from tablecraft.jobs.warehouse_sql import ACCOUNT_COLUMNS

_VALID_TO_OR_INFINITY = "coalesce(scd_valid_to, 'infinity')"

ACCOUNTS_AT_QUARTER_STARTS = f"""
    SELECT as_of, scd_id, account_id, account_name, segment, credit_limit
    FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2024-01-01', INTERVAL 3 MONTH) t(as_of)
    JOIN account_history ON scd_valid_from <= as_of AND as_of < {_VALID_TO_OR_INFINITY}
"""

POSTINGS_WITH_ACCOUNT_VERSION = f"""
    SELECT posting_id, p.account_id, amount, p.updated_at, scd_id, scd_valid_from, segment
    FROM (SELECT *, row_number() OVER () AS row_no FROM ledger) p
    LEFT JOIN account_history h
        ON h.account_id = p.account_id AND scd_valid_from <= p.updated_at AND p.updated_at < {_VALID_TO_OR_INFINITY}
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY scd_valid_from DESC, scd_id, segment NULLS LAST
    ) = 1
"""

DAMAGED_ACCOUNTS = f"""
    WITH intervals AS MATERIALIZED (
        SELECT account_id, scd_valid_from AS starts, {_VALID_TO_OR_INFINITY} AS ends, row_number() OVER () AS row_no
        FROM account_history WHERE ends > starts
    )
    FROM (
        SELECT account_id, count(*) AS versions, count(*) - count(scd_valid_to) AS open_versions,
               count(*) - count(DISTINCT scd_id) AS repeated_ids,
               count(*) FILTER (scd_valid_to <= scd_valid_from) AS empty_intervals,
               (SELECT count(*) FROM intervals a JOIN intervals b USING (account_id)
                WHERE account_id = h.account_id AND a.row_no < b.row_no
                    AND a.starts < b.ends AND b.starts < a.ends) AS overlapping_pairs
        FROM account_history h WHERE account_id IS NOT NULL GROUP BY account_id
    )
    WHERE open_versions > 1 OR repeated_ids > 0 OR empty_intervals > 0 OR overlapping_pairs > 0
"""

REPAIR_ACCOUNT_HISTORY = f"""
    SELECT {ACCOUNT_COLUMNS}, legacy_code, scd_id, scd_updated_at, scd_valid_from,
           least(scd_valid_to, lead(scd_valid_from) OVER (
               PARTITION BY account_id ORDER BY scd_valid_from
           )) AS scd_valid_to
    FROM (
        FROM account_history WHERE account_id IS NOT NULL AND {_VALID_TO_OR_INFINITY} > scd_valid_from
        QUALIFY row_number() OVER (
            PARTITION BY account_id, scd_valid_from
            ORDER BY {_VALID_TO_OR_INFINITY} DESC, scd_id, {ACCOUNT_COLUMNS}, legacy_code, scd_updated_at
        ) = 1
    )
"""

SEGMENT_SPELLS = f"""
    WITH marked AS (
        SELECT *, row(scd_valid_from, segment) IS DISTINCT FROM lag(row(scd_valid_to, segment))
                  OVER (PARTITION BY account_id ORDER BY scd_valid_from) AS opens
        FROM ({REPAIR_ACCOUNT_HISTORY})
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY scd_valid_from) AS spell
        FROM marked
    )
    SELECT account_id, segment, min(scd_valid_from) AS scd_valid_from,
           nullif(max({_VALID_TO_OR_INFINITY}), 'infinity') AS scd_valid_to
    FROM numbered GROUP BY account_id, segment, spell
"""
