"""Test reports on small tables against hand-computed expected rows."""

from datetime import timedelta

from tablecraft.functions.times import moment
from tablecraft.jobs.warehouse import SCHEMAS
from tablecraft.operators.catalog_dumps import (
    broken_views,
    build_column_report,
    find_leftover_work_tables,
    detect_staged_schema_drift,
)
from tablecraft.operators.diff import diff_by_column
from tablecraft.operators.evolve import profile_cast_losses
from tablecraft.operators.feeds import find_late_overwrites
from tablecraft.operators.grants import compute_grant_changes
from tablecraft.operators.history import find_attribute_changes, merge_adjacent_versions
from tablecraft.operators.merge_effects import find_merge_conflicts
from tablecraft.operators.quality import check_freshness
from tests.helpers import assert_rows_equal, day


def test_column_report_includes_only_columns_in_all_four_dumps(frame):
    types = {
        "T ": "BASE TABLE",
        "M": "MATERIALIZED QUERY TABLE",
        "V": "VIEW",
        "A": "ALIAS",
    }
    types |= {"ELSEWHERE": "VIEW", "UNLISTED": "VIEW"}
    catalogs = dict.fromkeys(types, "DB ") | {"ELSEWHERE": "DB"}
    listed_tables = types.keys() - {"UNLISTED"}
    dumps = {
        "sys_tables": [
            ("S", n, "ME", 1, "Text", None, "D", None) for n in listed_tables
        ],
        "info_tables": [
            ("S", name, "DB ", table_type) for name, table_type in types.items()
        ],
        "sys_columns": [
            ("S", n, c, "C1 ", "INT ", 1) for n in types for c in ("ID ", "NEW")
        ],
        "info_columns": [
            ("S", n, "ID ", catalogs[n], 1, "INTEGER", None, 9, 0) for n in types
        ],
    }
    report = build_column_report(
        *(frame(SCHEMAS[name], *rows) for name, rows in dumps.items()), ["s"]
    )
    rows = report.collect()
    expected = [("M", "table"), ("T", "table"), ("V", "view")]
    assert [row[:6] for row in rows] == [
        ("DB", "S", *table, "Text", "ME") for table in expected
    ]
    assert {row[-5:] for row in rows} == {("id", 1, "INT ", None, "C1")}
    for suffix, values in [("value", ["D", None, 1, None]), ("include", [1, 0, 1, 0])]:
        assert [
            rows[0][name] for name in report.columns if name.endswith(suffix)
        ] == values


def test_only_orphaned_backups_are_marked_for_restore(frame):
    names = [
        "A",
        "A__BACKUP",
        "B__BACKUP",
        "B__TMP",
        "TMP__A",
        "TMP__A__TMP",
        "__TMP",
        "AXXTMP",
    ]
    rows = [("S", name, None, None) for name in names] + [("OTHER", "B", None, None)]
    assert_rows_equal(
        find_leftover_work_tables(frame(SCHEMAS["info_tables"], *rows)).drop(
            "table_schema"
        ),
        [
            ("A__BACKUP", "backup", "A", True, "drop"),
            ("B__BACKUP", "backup", "B", False, "restore"),
            ("B__TMP", "rebuild", "B", False, "drop"),
            ("TMP__A", "staging", "A", True, "drop"),
            ("TMP__A__TMP", "rebuild", "TMP__A", True, "drop"),
        ],
    )


def test_schema_drift_reports_added_removed_widened_and_retyped_columns(frame):
    columns = [
        ("T", "GONE", "DATE", None, None, None),
        ("T", "WIDER", "CHAR ", 3, None, None),
        ("T", "NARROWER", "VARCHAR", 9, None, None),
        ("T", "MONEY", "DECIMAL", None, 9, 2),
        ("TMP__T", "NEW", "INTEGER", None, 10, 0),
        ("TMP__T", "WIDER", "VARCHAR", 4, None, None),
        ("TMP__T", "NARROWER", "CHAR", 8, None, None),
        ("TMP__T", "MONEY", "DECIMAL", None, 11, 2),
        ("TMP__ALONE", "ANY", "DATE", None, None, None),
    ]
    rows = (
        ("S", table, name, None, 1, *type_info) for table, name, *type_info in columns
    )
    assert_rows_equal(
        detect_staged_schema_drift(frame(SCHEMAS["info_columns"], *rows)),
        [
            ("S", "T", "GONE", "removed", "date", None),
            ("S", "T", "NEW", "added", None, "integer"),
            ("S", "T", "WIDER", "widened", "char(3)", "varchar(4)"),
            ("S", "T", "MONEY", "retyped", "decimal(9,2)", "decimal(11,2)"),
        ],
    )


def test_broken_views_follows_transitive_dependencies(frame):
    edges = [
        ("A", "GONE"),
        ("B", "A"),
        ("B", "LOST"),
        ("C", "B"),
        ("SOUND", "T"),
        ("TOP", "SOUND"),
    ]
    dependencies = frame(
        SCHEMAS["view_deps"], *(("S", view, "S", dep) for view, dep in edges)
    )
    broken_df = broken_views(
        frame(SCHEMAS["info_tables"], ("S", "T", None, None)), dependencies
    )
    assert_rows_equal(
        broken_df.drop("view_schema", "missing_schema"),
        [("A", "GONE", 1), ("B", "LOST", 1), ("C", "LOST", 2)],
    )


def test_grant_changes_apply_only_to_managed_relations(frame):
    current_grants = frame(
        SCHEMAS["sys_privileges"],
        ("S ", "T ", "zoë", "select", "A"),
        ("S", "T", "OLD", "DELETE", "A"),
        ("S", "T", "OLD", "DELETE", "B"),
        ("S", "T", "Me", "ALTER", None),
        ("S", "T", None, "ALTER", None),
        ("S", "t", "ANY", "SELECT", None),
        ("S", "UNMANAGED", "ANY", "SELECT", None),
    )
    grant_settings = frame(
        SCHEMAS["grant_settings"],
        ("s", "t", None, "SELECT ", "ZOË"),
        ("s", "t", False, "insert", "new"),
        ("s", "t", False, "alter", "me"),
        ("S", "t", True, "select", " "),
    )
    assert_rows_equal(
        compute_grant_changes(current_grants, grant_settings, "me").drop(
            "table_schema"
        ),
        [
            ("T", "DELETE", "OLD", "revoke"),
            ("T", "INSERT", "NEW", "grant"),
            ("T", "ALTER", "ME", "grant"),
            ("t", "SELECT", "ANY", "revoke"),
        ],
    )


def test_history_reports_collapse_adjacent_versions_with_equal_values(frame):
    versions = [("a", 1, 2), ("a", 2, 3), (None, 3, 4), (None, 6, None)]
    history = frame(
        "id int, v string, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz",
        *((1, value, day(start), day(end)) for value, start, end in versions),
    )
    assert_rows_equal(
        find_attribute_changes(history, ["id"], "v").drop("id"),
        [
            (day(1), "arrived", None, "a"),
            (day(3), "moved", "a", None),
            (day(4), "left", None, None),
            (day(6), "arrived", None, None),
        ],
    )
    assert_rows_equal(
        merge_adjacent_versions(history, ["id"], "v").drop("id"),
        [("a", day(1), day(3)), (None, day(3), day(4)), (None, day(6), None)],
    )


def test_cast_loss_profile_counts_rejected_and_altered_values(frame):
    df = frame(
        "n double, t string", (1.0, "ab"), (1.25, "éé"), (100.0, "abc"), (None, None)
    )
    assert_rows_equal(
        profile_cast_losses(df, {"n": "decimal(3,1)", "t": "varchar(2)"}),
        [("n", "decimal(3,1)", 3, 1, 1), ("t", "varchar(2)", 3, 1, 0)],
    )


def test_late_record_is_reported_only_if_values_differ(frame):
    late = [(1, 9, 1, 5, 5), (1, 8, 2, None, 6)]
    unchanged = [(2, 7, 1, 5, 5), (2, 6, 2, 5, 5)]
    in_order = [(3, 4, 1, 0, 0), (3, 5, 2, 1, 1)]
    null_key = [(None, 3, 1, 0, 0), (None, 2, 2, 1, 1)]
    feed = frame(
        "id int, no int, batch int, b int, a int",
        *late,
        *unchanged,
        *in_order,
        *null_key,
    )
    assert_rows_equal(
        find_late_overwrites(feed, ["id"], "no", "batch", ["b", "a"]),
        [(1, 8, 9, "a,b")],
    )


def test_channel_is_late_or_stale_only_above_thresholds(frame):
    times = [
        ("fresh", 9, 10),
        ("fresh", 1, 4),
        ("quiet", 8, 10),
        (None, 7, 7),
        ("blank", None, 9),
    ]
    df = frame(
        "channel string, updated timestamp_ntz, loaded timestamp_ntz",
        *((channel, day(updated), day(loaded)) for channel, updated, loaded in times),
    )
    thresholds = {
        "late_after": timedelta(2),
        "warn_after": timedelta(1),
        "error_after": timedelta(2),
    }
    assert_rows_equal(
        check_freshness(
            df,
            ["channel"],
            "updated",
            "loaded",
            checked_at=moment(day(10)),
            **thresholds,
        ),
        [
            ("fresh", 2, 1, day(9), None, None),
            ("quiet", 1, 0, day(8), 1, None),
            (None, 1, 0, day(7), 1, 1),
            ("blank", 1, 0, None, None, None),
        ],
    )


def test_column_diff_compares_only_one_to_one_key_matches(frame):
    schema = "id int, v string, same int"
    a = [
        (1, "x"),
        (2, None),
        (3, "x"),
        (4, None),
        (5, "x"),
        (5, "x"),
        (6, "x"),
        (None, "x"),
    ]
    b = [(1, "x "), (2, "x"), (3, None), (4, None), (5, "y"), (7, "y"), (None, "y")]
    dfs = (frame(schema, *((*row, 0) for row in rows)) for rows in (a, b))
    assert_rows_equal(
        diff_by_column(*dfs, ["id"]), [("v", 4, 3, 1, 1), ("same", 4, 0, 0, 0)]
    )


def test_merge_conflict_requires_duplicate_key_present_in_target(frame):
    records = [(1, 1, 10), (1, 1, 10), (1, 1, 11), (2, 1, 12), (1, 2, 13), (1, 2, 14)]
    feed = frame("batch int, id int, no int", *records, (1, None, 15), (1, None, 16))
    conflicts = find_merge_conflicts(
        frame("id int", (1,), (1,), (None,)), feed, ["id"], "batch", "no"
    )
    assert_rows_equal(conflicts, [(1, 1, 3, 2, 2)])
