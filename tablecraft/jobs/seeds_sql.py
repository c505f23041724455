"""DuckDB reference queries for the jobs in ``seeds``."""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_INTEGER_PATTERN = "-?[0-9]+"
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = "(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Each CSV line with its parsed fields in ``f``, which is null if the quoting is malformed.
PARSED_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN [
        nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
        FOR text IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)
    ] END AS f
    FROM csv_lines
)"""


def _build_try_cast_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


_PRICE_COLUMN_EXPRS = {
    "sku": "f[1]",
    "title": "f[2]",
    "price": _build_try_cast_sql("f[3]", _NUMBER_PATTERN, "DOUBLE"),
    "stock": _build_try_cast_sql("f[4]", _INTEGER_PATTERN, "INT"),
    "barcode": _build_try_cast_sql("f[5]", _INTEGER_PATTERN, "BIGINT"),
    "active": _build_try_cast_sql("lower(f[6])", "true|false", "BOOLEAN"),
    "valid_on": _build_try_cast_sql("f[7]", _DATE_PATTERN, "DATE"),
    "changed_at": _build_try_cast_sql(
        "f[8]", f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP"
    ),
    "cutoff": _build_try_cast_sql("f[9]", _TIME_PATTERN, "VARCHAR"),
    "note": "f[10]",
}
PRICE_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _PRICE_COLUMN_EXPRS.items()
)
_CAST_FAILURE_CONDITIONS = [
    f"f[{index}] IS NOT NULL AND {expr} IS NULL"
    for index, expr in enumerate(_PRICE_COLUMN_EXPRS.values(), 1)
]
_NEW_PRICE_LINES = f"{PARSED_LINES} WHERE folder = 'price_list_new' AND line_no != 1"
VALID_NEW_PRICE_LINES = f"{_NEW_PRICE_LINES} AND len(f) = 10 AND NOT ({' OR '.join(_CAST_FAILURE_CONDITIONS)})"

LOAD_PRICES = f"""
    SELECT {PRICE_COLUMNS} FROM {PARSED_LINES}
    WHERE folder = 'price_list' AND line_no != 1 AND len(f) = 10
"""

_RENT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"

LOAD_BRANCHES = f"""
    SELECT {_build_try_cast_sql("f[1]", _INTEGER_PATTERN, "BIGINT")} AS branch_no, f[2] AS postal_code, f[3] AS sort_order,
           {_build_try_cast_sql("f[4]", _NUMBER_PATTERN, "DOUBLE")} AS area,
           {_build_try_cast_sql("f[5]", _RENT_PATTERN, "DECIMAL(12,2)")} AS rent,
           {_build_try_cast_sql("f[6]", _DATE_PATTERN, "DATE")} AS opened_on,
           {_build_try_cast_sql("lower(f[7])", "true|false", "BOOLEAN")} AS staffed
    FROM {PARSED_LINES}
    WHERE folder = 'branches' AND line_no != 1 AND len(f) = 7
        AND (f[1] IS NULL OR branch_no IS NOT NULL) AND (f[2] IS NULL OR length(f[2]) <= 5)
        AND (f[5] IS NULL OR rent IS NOT NULL)
"""

RELOAD_PRICES = f"SELECT {PRICE_COLUMNS} FROM {VALID_NEW_PRICE_LINES}"

NEW_PRICE_FAULTS = f"""
    SELECT file_id, line_no, '(line)' AS column_name, line AS bad_value
    FROM {_NEW_PRICE_LINES} AND len(f) IS DISTINCT FROM 10
    UNION ALL
    SELECT * EXCLUDE (unfit) FROM (
        SELECT file_id, line_no, unnest({list(_PRICE_COLUMN_EXPRS)}), unnest(f),
               unnest([{", ".join(_CAST_FAILURE_CONDITIONS)}]) AS unfit
        FROM {_NEW_PRICE_LINES} AND len(f) = 10
    )
    WHERE unfit
"""


def _build_all_castable_sql(pattern: str, sql_type: str) -> str:
    return f"count({_build_try_cast_sql('text', pattern, sql_type)}) = count(text)"


_COLUMN_SUMMARIES = f"""(
    WITH lines AS {PARSED_LINES},
    headers AS (
        SELECT folder, len(f) AS width, generate_subscripts(f, 1)::INT AS column_index,
               unnest(f) AS column_name
        FROM lines WHERE line_no = 1 QUALIFY file_id = min(file_id) OVER (PARTITION BY folder)
    ),
    texts AS (
        SELECT h.*, line_no, f[column_index] AS text
        FROM headers h LEFT JOIN lines l ON l.folder = h.folder AND len(f) = width AND line_no != 1
    )
    SELECT folder, column_index, column_name, count(line_no) AS row_count, count(text) AS non_null,
           CASE WHEN count(text) = 0 THEN 'varchar(64)'
                WHEN {_build_all_castable_sql("(?i)true|false", "BOOLEAN")} THEN 'decimal(1)'
                WHEN {_build_all_castable_sql(_INTEGER_PATTERN, "INT")} THEN 'int'
                WHEN {_build_all_castable_sql(_INTEGER_PATTERN, "BIGINT")} THEN 'bigint'
                WHEN {_build_all_castable_sql(_INTEGER_PATTERN, "DECIMAL(38,0)")} THEN 'decimal(38,0)'
                WHEN {_build_all_castable_sql(_NUMBER_PATTERN, "VARCHAR")} THEN 'float'
                WHEN {_build_all_castable_sql(_DATE_PATTERN, "DATE")} THEN 'date'
                WHEN {_build_all_castable_sql(f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")} THEN 'timestamp'
                WHEN {_build_all_castable_sql(_TIME_PATTERN, "VARCHAR")} THEN 'time'
                ELSE 'varchar(' || greatest(max(strlen(text)), 16) || ')' END AS sql_type
    FROM texts GROUP BY folder, column_index, column_name
)"""

SUGGEST_UPLOAD_TYPES = f"""
    SELECT folder, column_index, column_name, sql_type, non_null FROM {_COLUMN_SUMMARIES}
"""

REFRESH_PRICES = f"""
    SELECT column_index, column_name,
           CASE WHEN sql_type = 'decimal(1)' THEN 'boolean' WHEN sql_type = 'float' THEN 'double'
                WHEN sql_type = 'timestamp' THEN 'timestamp_ntz'
                WHEN sql_type = 'time' OR sql_type LIKE 'varchar%' THEN 'string'
                ELSE sql_type END AS stored_type,
           row_count, non_null
    FROM {_COLUMN_SUMMARIES} WHERE folder = 'price_list_new'
"""

HOLD_PRICES_TO_WIDTHS = f"""
    WITH lines AS (
        SELECT folder, [strlen(f[1]), strlen(f[2]), strlen(f[10])] AS bytes
        FROM {PARSED_LINES} WHERE line_no != 1 AND len(f) = 10
    ),
    widths AS (
        SELECT [greatest(coalesce(most, 64), 16)
                FOR most IN [max(bytes[1]), max(bytes[2]), max(bytes[3])]] AS width
        FROM lines WHERE folder = 'price_list'
    ),
    judged AS (
        SELECT folder, bytes,
               list_bool_and([coalesce(bytes[n], 0) <= width[n] FOR n IN [1, 2, 3]]) AS fits
        FROM lines, widths
    )
    SELECT phase, column_name, 'varchar(' || width[place] || ')' AS stored_type,
           count(*) FILTER (bytes[place] > width[place]) AS too_long,
           count(*) FILTER (fits) AS row_count, count(bytes[place]) FILTER (fits) AS non_null
    FROM (VALUES ('load', 'price_list'), ('reload', 'price_list_new')) phases(phase, folder)
    LEFT JOIN judged USING (folder),
         (VALUES ('sku', 1), ('title', 2), ('note', 3)) fields(column_name, place), widths
    GROUP BY ALL
"""
