"""DuckDB reference query for the build report in ``project``."""

from tablecraft.jobs.seeds_sql import LOAD_PRICES
from tablecraft.jobs.warehouse_sql import CURRENT_ACCOUNTS, LEDGER_WITH_KEYED_ENTRIES

BUILD_WAREHOUSE = f"""
    WITH postings AS ({LEDGER_WITH_KEYED_ENTRIES}),
    accounts AS {CURRENT_ACCOUNTS},
    balances AS (
        SELECT account_id, sum(amount) AS balance FROM postings
        WHERE account_id IS NOT NULL GROUP BY account_id
    )
    SELECT 'prices' AS node, 'seed' AS kind, 'success' AS status, count(*) AS row_count
    FROM ({LOAD_PRICES})
    UNION ALL SELECT 'postings', 'incremental', 'success', count(*) FROM postings
    UNION ALL SELECT 'accounts', 'snapshot', 'success', count(*) FROM accounts
    UNION ALL SELECT 'balances', 'table', 'success', count(*) FROM balances
    UNION ALL SELECT 'overdrawn', 'view', 'success', count(*) FROM balances WHERE balance < 0
    UNION ALL SELECT 'known_account', 'test', if(count(*) = 0, 'pass', 'warn'), count(*)
    FROM balances ANTI JOIN accounts USING (account_id)
"""
