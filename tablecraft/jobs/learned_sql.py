"""DuckDB reference queries for the two jobs in ``learned`` that have a closed-form solution."""

from tablecraft.jobs.warehouse_sql import severity_flags_sql

_LOG_AMOUNT_EXPR = "ln(1 + abs(amount)::DOUBLE)"

UNUSUAL_AMOUNTS = f"""
    WITH sizes AS (SELECT account_id, {_LOG_AMOUNT_EXPR} AS size FROM ledger WHERE amount IS NOT NULL),
    own AS (
        SELECT account_id, avg(size) AS mean, stddev_samp(size) AS deviation FROM sizes
        GROUP BY account_id HAVING count(*) >= 30 AND count(DISTINCT size) > 1
    ),
    modelled AS (
        SELECT entry_id, if(mean IS NULL, 'pooled', 'account') AS model, {_LOG_AMOUNT_EXPR} AS size,
               coalesce(mean, (SELECT avg(size) FROM sizes)) AS expected,
               coalesce(deviation, (SELECT stddev_samp(size) FROM sizes)) AS spread
        FROM (SELECT DISTINCT * FROM ledger_feed) LEFT JOIN own USING (account_id)
        WHERE amount IS NOT NULL
    )
    SELECT entry_id, model, expected, spread, (size - expected) / nullif(spread, 0) AS score,
           {severity_flags_sql("abs(score) > 3", "abs(score) > 5")}
    FROM modelled
"""

UNUSUAL_VOLUMES = f"""
    WITH days AS (
        SELECT currency, unnest(range(425)) AS x FROM ledger
        WHERE year(booked_on) = 2023 AND currency IS NOT NULL
        GROUP BY currency HAVING count(*) >= 100
    ),
    series AS (
        SELECT d.currency, x, x % 7 AS weekday, count(booked_on) AS actual
        FROM days d
        LEFT JOIN ledger l ON l.currency = d.currency AND booked_on = DATE '2023-01-01' + x::INT
        GROUP BY ALL
    ),
    fits AS (
        SELECT currency, weekday, avg(x) AS mean_x, avg(actual) AS mean_y,
               sum(regr_sxy(actual, x)) OVER (PARTITION BY currency)
                   / sum(regr_sxx(actual, x)) OVER (PARTITION BY currency) AS slope
        FROM series WHERE x < 365 GROUP BY currency, weekday
    ),
    fitted AS (
        SELECT *, mean_y + slope * (x - mean_x) AS expected, abs(actual - expected) AS miss,
               sqrt(avg(miss ** 2) FILTER (x < 365) OVER (PARTITION BY currency)) AS spread
        FROM series JOIN fits USING (currency, weekday)
    )
    SELECT currency, DATE '2023-01-01' + x::INT AS booked_on, actual, expected, spread,
           {severity_flags_sql("miss > 3 * spread", "miss > 5 * spread")}
    FROM fitted WHERE x >= 365
"""
