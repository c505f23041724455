import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablecraft import (
    DataTest,
    Incremental,
    LoadMark,
    create_table,
    publish_view,
    quarantine_of,
)
from tablecraft.catalog.publish import list_leftover_tables, recover
from tablecraft.errors import DuplicateKeyError, SchemaMismatchError, SettingError
from tablecraft.functions.types import with_declared_types
from tablecraft.plans.incremental import add_to_totals
from tablecraft.plans.mirror import repair_replica
from tests.helpers import assert_rows_equal, failing

SCHEMA = "id int, v int"


def list_partition_files(target, partition=""):
    paths = target.read().selectExpr("input_file_name()").collect()
    return {path for (path,) in paths if partition in path}


def test_first_load_creates_table_and_later_loads_upsert(workspace, frame):
    target = workspace.target("t")
    loader = Incremental(key="id")
    loader.load(target, frame(SCHEMA, (1, 1), (2, 2)))
    loader.load(target, frame("V int, ID int, extra int", (None, 2, 0), (3, 3, 0)))
    assert_rows_equal(target.read(), [(1, 1), (2, None), (3, 3)])
    assert list_leftover_tables(target) == []


def test_existing_view_or_full_refresh_triggers_rebuild(workspace, frame):
    target = workspace.target("t")
    loader = Incremental(key="id", on_schema_change="fail")
    publish_view(target, "SELECT 'x' AS other")
    loader.load(target, frame(SCHEMA, (1, 1)))
    assert not target.describe().is_view
    loader.load(target, frame("id int", (2,)), full_refresh=True)
    assert_rows_equal(target.read(), [(2,)])


@pytest.mark.parametrize("partition_by", [{}, {"tens": "v DIV 10"}])
@pytest.mark.parametrize("loader", [Incremental(), Incremental(key="id")])
def test_failed_load_leaves_target_unchanged(workspace, frame, loader, partition_by):
    target = workspace.target("t", partition_by=partition_by)
    rows_before = create_table(target, frame(SCHEMA, (1, 1))).collect()
    with pytest.raises(Exception, match="broken model"):
        loader.load(target, frame(SCHEMA, (2, 2)).union(failing(frame(SCHEMA, (3, 3)))))
    assert_rows_equal(target.read(), rows_before)
    assert list_leftover_tables(target) == []


def test_merge_with_duplicate_keys_leaves_target_unchanged(workspace, frame):
    target = workspace.target("t")
    create_table(target, frame(SCHEMA, (1, 1)))
    with pytest.raises(DuplicateKeyError):
        Incremental(key="id").load(target, frame(SCHEMA, (1, 2), (1, 3)))
    assert_rows_equal(target.read(), [(1, 1)])
    assert list_leftover_tables(target) == []


@pytest.mark.parametrize("partition_by", [{}, {"v": "v"}])
@pytest.mark.parametrize("mark", [None, LoadMark("feed", 1)])
def test_append_does_not_rewrite_existing_files(workspace, frame, mark, partition_by):
    target = workspace.target("t", partition_by=partition_by)
    create_table(target, frame(SCHEMA, (1, 1)))
    files_before = list_partition_files(target)
    Incremental().load(target, frame(SCHEMA, (1, 1)), mark=mark)
    assert files_before < list_partition_files(target)


def test_load_marks_make_loads_idempotent_per_feed(workspace, frame):
    target = workspace.target("t")
    for feed, position in [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("a", 1), ("a", 2)]:
        Incremental().load(
            target, frame(SCHEMA, (position, 0)), mark=LoadMark(feed, position)
        )
    assert_rows_equal(target.read(), [(1, 0), (2, 0), (1, 0)])


@pytest.mark.parametrize(
    "loader",
    [
        Incremental(key="id"),
        Incremental("delete_insert", key="id"),
        Incremental("insert_overwrite", predicates="id <= 2"),
    ],
)
def test_only_affected_partitions_are_rewritten(workspace, frame, loader):
    target = workspace.target(
        "t", partition_by={"tens": "v DIV 10", "tag": "'a/b c=\"'"}
    )
    create_table(target, frame(SCHEMA, (1, 10), (2, None), (3, 30), (4, 40)))
    untouched_files = list_partition_files(target, "tens=3")
    pre_append_files = list_partition_files(target, "tens=4")
    loader.load(target, frame(SCHEMA, (1, 41), (2, 50)))
    assert_rows_equal(
        target.read().drop("tag"), [(1, 41, 4), (2, 50, 5), (3, 30, 3), (4, 40, 4)]
    )
    assert untouched_files and list_partition_files(target, "tens=3") == untouched_files
    assert pre_append_files < list_partition_files(target, "tens=4")
    storage_df = target.spark.table(recover(target).storage)
    assert len(storage_df.inputFiles()) == len(list_partition_files(target)) == 4


@pytest.mark.parametrize(
    "policy", ["ignore", "fail", "append_new_columns", "sync_all_columns"]
)
def test_new_partitioning_is_applied_on_next_load(workspace, frame, policy):
    create_table(workspace.target("t"), frame(SCHEMA, (1, 10)))
    target = workspace.target("t", partition_by={"tens": "v DIV 10"})
    for row in ((2, 20), (1, 30)):
        Incremental(key="id", on_schema_change=policy).load(target, frame(SCHEMA, row))
    assert target.describe().definition.partition_columns == ("tens",)
    assert_rows_equal(target.read(), [(1, 30, 3), (2, 20, 2)])


def test_append_ignores_orphan_files_from_killed_write(workspace, frame):
    target = workspace.target("t")
    create_table(target, frame(SCHEMA, (1, 1)).coalesce(1))
    [data_file] = (Path(urlparse(uri).path) for uri in list_partition_files(target))
    committed_task_dir = (
        data_file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    (committed_task_dir / "part-left-behind.parquet").write_bytes(
        data_file.read_bytes()
    )
    Incremental().load(target, frame(SCHEMA, (2, 2)))
    assert_rows_equal(target.read(), [(1, 1), (2, 2)])


@pytest.fixture
def drift(workspace, frame):
    """Return a target and a function that loads a source with a dropped, an added and a widened column."""
    target = workspace.target("t")
    existing_df = frame("id int, name string, old int", (1, "a", 7), (2, "b", 8))
    create_table(target, existing_df, {"name": "varchar(4)"})
    source_df = frame(
        "ID int, NAME string, extra double", (2, "much longer", 0.5), (3, "c", None)
    )
    source_df = with_declared_types(source_df, {"NAME": "varchar(12)"})
    return target, lambda policy: Incremental("merge", policy, key="id").load(
        target, source_df
    )


@pytest.mark.parametrize(
    ("policy", "message"),
    [
        ("ignore", "missing columns old$"),
        ("fail", "missing columns old; new columns extra$"),
    ],
)
def test_schema_mismatch_error_lists_columns(drift, policy, message):
    target, load = drift
    with pytest.raises(SchemaMismatchError, match=message):
        load(policy)
    assert_rows_equal(target.read(), [(1, "a", 7), (2, "b", 8)])
    assert target.describe().definition.types["name"] == "varchar(4)"


def test_append_new_columns_adds_new_and_retains_missing_columns(drift):
    target, load = drift
    load("append_new_columns")
    expected = [(1, "a", 7, None), (2, "much longer", 8, 0.5), (3, "c", None, None)]
    assert_rows_equal(target.read(), expected)
    assert target.describe().definition.types["name"] == "varchar(12)"


def test_sync_all_columns_matches_source_schema(drift):
    target, load = drift
    load("sync_all_columns")
    assert target.read().columns == ["id", "name", "extra"]
    assert_rows_equal(
        target.read(), [(1, "a", None), (2, "much longer", 0.5), (3, "c", None)]
    )


def test_numeric_types_widen_and_other_type_changes_require_sync(workspace, frame):
    target = workspace.target("t")
    create_table(target, frame(SCHEMA, (1, 1)))
    source_df = frame("id bigint, v string", (2**40, "2"))
    with pytest.raises(SchemaMismatchError, match="retyped columns v"):
        Incremental(on_schema_change="fail").load(target, source_df)
    Incremental().load(target, source_df)
    assert_rows_equal(target.read(), [(1, 1), (2**40, 2)])
    Incremental(key="id", on_schema_change="sync_all_columns").load(target, source_df)
    assert_rows_equal(target.read(), [(1, "1"), (2**40, "2")])


def test_constructor_rejects_unknown_strategy_and_policy():
    with pytest.raises(SettingError, match="strategy"):
        Incremental("upsert")
    with pytest.raises(SettingError, match="policy"):
        Incremental(on_schema_change="guess")


def test_failed_validation_quarantines_entire_batch(workspace, frame):
    target = workspace.target("t")
    loader = Incremental(key="id")
    validate = DataTest("filled", "v IS NULL").verdict
    for batch_id, rows in enumerate([[(1, 1)], [(1, 2), (2, None)], [(3, 3)]]):
        loader.load_if_sound(
            target, frame(SCHEMA, *rows), validate, LoadMark("feed", batch_id)
        )
    assert_rows_equal(target.read(), [(1, 1), (3, 3)])
    quarantined = sorted(row.record for row in quarantine_of(target).read().collect())
    assert list(map(json.loads, quarantined)) == [
        {"id": 1, "v": 2},
        {"id": 2, "v": None},
    ]


def test_corrected_batch_loads_exactly_once_after_later_batches(workspace, frame):
    target = workspace.target("t")
    validate = DataTest("filled", "v IS NULL").verdict
    incoming_rows = [
        (1, 1),
        (2, None),
        (3, 3),
        (2, 2),
        (2, 2),
        (2, None),
        (4, 4),
        (3, 3),
    ]
    results = [
        Incremental().load_if_sound(
            target, frame(SCHEMA, row), validate, LoadMark("feed", row[0])
        )
        for row in incoming_rows
    ]
    assert [result.published for result in results] == [True, False, *[True] * 6]
    assert_rows_equal(target.read(), [(1, 1), (2, 2), (3, 3), (4, 4)])


@pytest.mark.parametrize("partition_by", [{}, {"k": "k"}])
def test_add_to_totals_applies_deltas_idempotently(workspace, frame, partition_by):
    schema = "n bigint, total bigint, k int"
    target = workspace.target("t", partition_by=partition_by)
    create_table(target, frame(schema, (1, 5, 1), (2, 6, 2), (1, 7, None)))
    deltas_df = frame(schema, (-1, -5, 1), (1, 1, None), (1, 4, 3))
    for _ in ("first attempt", "repeat"):
        add_to_totals(target, deltas_df, ["k"], "n", LoadMark("feed", 1))
    assert_rows_equal(target.read(), [(2, 6, 2), (2, 8, None), (1, 4, 3)])


def test_repair_replica_rewrites_only_mismatched_partitions(workspace, frame):
    source_df = frame(SCHEMA, (1, 1), (2, 2), (2, 2), (3, None), (5, 5))
    replica = workspace.target("t", partition_by={"v": "v"})
    create_table(replica, frame(SCHEMA, (1, 1), (2, 2), (9, None), (4, 4)))
    untouched_files = list_partition_files(replica, "v=1")
    assert_rows_equal(
        repair_replica(replica, source_df, ["v"]),
        [
            (1, 0, False, 1, 1),
            (2, 1, True, 1, 2),
            (None, 2, True, 1, 1),
            (4, 1, True, 1, 0),
            (5, 1, True, 0, 1),
        ],
    )
    assert_rows_equal(replica.read(), source_df.collect())
    assert list_partition_files(replica, "v=1") == untouched_files
    assert repair_replica(replica, source_df, ["v"]).filter("repaired").isEmpty()
