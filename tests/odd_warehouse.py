"""Helpers for copying the warehouse tables and injecting synthetic edge cases."""

import duckdb

from tablecraft.jobs.warehouse import SCHEMAS

_VALID_FIELDS = (
    "7,title,1.5,2,3,true,2024-02-29,2024-03-10 02:30:00,23:59:59,note".split(",")
)

# Malformed and boundary values for the price list fields, keyed by column index.
_EDGE_CASE_FIELDS = {
    0: ['""', '"0,1"', " 7 ", "#7", "NULL"],
    1: [
        '"say ""hi"""',
        'in"side',
        '"closed"late',
        '"open',
        "back\\",
        '"\\""',
        "a\rb",
        "😀",
        '""""',
    ],
    2: ["1.", ".5", "1e3", "+1", " 1", "NaN", "-0.10", '"12"', "1.5\u0085", "١"],
    3: ["2147483647", "-2147483648", "2147483648", "007", "1.0"],
    4: ["9223372036854775807", "9223372036854775808", "9" * 39],
    5: ["TRUE", "fAlSe", "t", "1", "yes"],
    6: ["2023-02-29", "2024-1-1", "0000-01-01", "1500-03-01", "2024-01-01 00:00:00"],
    7: [
        "2024-01-01T00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01",
    ],
    8: ["24:00:00", "7:00:00", "12:60:00"],
    9: ["too,many", '"' + 'x""' * 20_000 + '"'],
}
_EDGE_CASE_PRICE_LINES = [
    *(
        ",".join([*_VALID_FIELDS[:index], value, *_VALID_FIELDS[index + 1 :]])
        for index, values in _EDGE_CASE_FIELDS.items()
        for value in values
    ),
    "sku,title,price,stock,barcode,active,valid_on,changed_at,cutoff,note",
    ",,,,,,,,,",
    "  ",
    "",
]
_EDGE_CASE_UPLOADS = {
    "price_list": _EDGE_CASE_PRICE_LINES,
    "price_list_new": _EDGE_CASE_PRICE_LINES,
    "branches": [
        "1,ééééé,NULL,wide,1.5,2024-02-30,no",
        "1,123456,,,,,",
        "1,,,,1.234,,",
        "x,,,,,,",
    ],
    "headerless": ["1,2"],
}

_EDGE_CASE_SQL = """
    INSERT INTO ledger SELECT * FROM ledger WHERE rowid % 17 = 0;
    UPDATE ledger SET posting_id = (SELECT min(posting_id) FROM ledger_feed) WHERE rowid % 3 = 0;
    UPDATE ledger SET updated_at = '2023-03-12 02:30:00.5' WHERE rowid % 97 = 0;
    UPDATE ledger SET booked_on = NULL, amount = NULL, status = NULL WHERE rowid % 29 = 0;
    UPDATE ledger SET posting_id = NULL, account_id = NULL, line_no = NULL WHERE rowid % 31 = 0;
    INSERT INTO ledger DEFAULT VALUES;
    INSERT INTO ledger_mirror (booked_on) VALUES ('2030-01-01'), (NULL), (NULL);
    UPDATE ledger_feed SET posting_id = NULL, document_id = NULL WHERE entry_id % 11 = 0;
    UPDATE ledger_feed SET updated_at = '2024-03-10 02:30:00' WHERE entry_id % 13 = 0;
    UPDATE ledger_feed SET updated_at = NULL, booked_on = NULL WHERE entry_id % 19 = 0;
    INSERT INTO ledger_feed SELECT * FROM ledger_feed WHERE entry_id % 5 = 0;
    UPDATE account_extracts SET segment = NULL, updated_at = NULL WHERE row_id % 7 = 0;
    UPDATE account_extracts SET account_id = NULL WHERE row_id % 23 = 0;
    UPDATE account_extracts SET parent_id = account_id WHERE row_id % 41 = 0;
    INSERT INTO account_history SELECT * FROM account_history WHERE rowid % 9 = 0;
    UPDATE account_history SET scd_valid_to = NULL WHERE rowid % 8 = 0;
    UPDATE account_history SET segment = NULL WHERE rowid % 5 = 0;
    UPDATE account_history SET account_id = NULL WHERE rowid % 37 = 0;
    INSERT INTO staged_changes SELECT * REPLACE ('Insert' AS change_type) FROM staged_changes;
    INSERT INTO view_deps
        SELECT object_schema, object_name, view_schema, view_name FROM view_deps WHERE rowid % 3 = 0
        EXCEPT FROM view_deps;
    INSERT INTO view_deps
        SELECT view_schema, view_name, 'ODD', 'GONE' || rowid FROM view_deps WHERE rowid % 4 = 0;
    INSERT INTO info_tables (table_schema, table_name)
        SELECT 'ODD', unnest(['__BACKUP', 'TMP__', 'TMP____TMP', 'A__TMP__BACKUP', 'AXXTMP']);
    INSERT INTO csv_lines VALUES (1, 1, 'only_a_header', 'a,,"b,c"');
"""


def load_tables(folder):
    """Load the warehouse tables from ``folder`` into a new DuckDB connection and return it."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE TABLE {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def save_tables(connection, folder):
    for table in SCHEMAS:
        connection.execute(f"COPY {table} TO '{folder}/{table}.parquet'")


def inject_edge_cases(connection):
    """Add nulls, duplicates, a hot key, cycles, timestamps in DST gaps, and malformed CSV lines."""
    connection.execute(_EDGE_CASE_SQL)
    for file_id, (folder, lines) in enumerate(_EDGE_CASE_UPLOADS.items(), start=2):
        rows = [
            (file_id, line_no, folder, line)
            for line_no, line in enumerate(lines, start=2)
        ]
        connection.executemany("INSERT INTO csv_lines VALUES (?, ?, ?, ?)", rows)
