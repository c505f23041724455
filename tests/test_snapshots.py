import random
from unittest.mock import patch

import pytest

from tablecraft import (
    SnapshotRule,
    build_table,
    publish_view,
    quarantine_of,
    take_snapshot,
)
from tablecraft.catalog.publish import list_leftover_tables
from tablecraft.errors import (
    DuplicateKeyError,
    OutOfOrderLoadError,
    RelationError,
    SchemaMismatchError,
    SettingError,
)
from tablecraft.operators.history import find_integrity_violations
from tablecraft.operators.snapshot import (
    HISTORY_COLUMNS,
    SnapshotRun,
    apply_change_set,
    build_open_versions,
    build_history_from_extracts,
)
from tablecraft.plans.drills import STAGES, interrupt_run
from tablecraft.plans.snapshot import (
    PARTITION_BY_CLOSE_DAY,
    apply_changes,
    insert_late_extract,
    repair_history,
)
from tests.helpers import assert_rows_equal, day

SCHEMA = "id int, v string"


def versions(target, *columns):
    return target.read().select(
        *(columns or ("id", "v")), "scd_valid_from", "scd_valid_to"
    )


def compute_expected_history(extracts, close_missing):
    closed, current = [], {}
    for run_day, extract in enumerate(extracts, start=1):
        for key, (value, start) in list(current.items()):
            if extract[key] != value if key in extract else close_missing:
                closed.append((key, value, start, day(run_day)))
                del current[key]
        for key, value in extract.items():
            current.setdefault(key, (value, day(run_day)))
    return closed + [
        (key, value, start, None) for key, (value, start) in current.items()
    ]


def make_random_extracts(*sizes):
    rng = random.Random(2)
    values = [None, "a", "A", "a "]
    return [
        {key: rng.choice(values) for key in rng.sample(range(60), size)}
        for size in sizes
    ]


@pytest.mark.parametrize("close_missing", [False, True])
def test_single_pass_history_matches_reference_implementation(frame, close_missing):
    extracts = make_random_extracts(40, 45, 50, 0, 30, 55, 55, 20)
    run_times = [day(index + 1) for index in range(len(extracts))]
    rows = [
        (*row, run_at)
        for run_at, extract in zip(run_times, extracts)
        for row in extract.items()
    ]
    rule = SnapshotRule("id", close_missing=close_missing)
    history_df = build_history_from_extracts(
        frame(f"{SCHEMA}, at timestamp_ntz", *rows), rule, "at", run_times
    )
    assert_rows_equal(
        history_df.drop("scd_id", "scd_updated_at"),
        compute_expected_history(extracts, close_missing),
    )


@pytest.mark.parametrize("partition_by", [{}, PARTITION_BY_CLOSE_DAY])
@pytest.mark.parametrize("close_missing", [False, True])
def test_snapshot_history_matches_reference_implementation(
    workspace, frame, close_missing, partition_by
):
    extracts = make_random_extracts(40, 45, 0, 50)
    target = workspace.target("h", partition_by=partition_by)
    rule = SnapshotRule("id", check_columns=["v"], close_missing=close_missing)
    for run_day, extract in enumerate(extracts, start=1):
        source_df = frame(SCHEMA, *extract.items(), (None, "x"))
        take_snapshot(target, source_df, rule, run_at=day(run_day))
    assert_rows_equal(
        versions(target), compute_expected_history(extracts, close_missing)
    )
    assert target.read().columns == ["id", "v", *HISTORY_COLUMNS, *partition_by]
    assert quarantine_of(target).read().count() == len(extracts)
    assert find_integrity_violations(target.read(), ["id"]).isEmpty()
    assert list_leftover_tables(target) == []


def test_late_extracts_are_rejected_by_snapshot_but_can_be_backfilled(workspace, frame):
    extracts = make_random_extracts(45, 50, 45, 50, 40)
    rule = SnapshotRule("id", close_missing=True)
    target = workspace.target("h", partition_by=PARTITION_BY_CLOSE_DAY)
    for run_day in (2, 5, 4, 3, 1, 3):
        source_df = frame(SCHEMA, *extracts[run_day - 1].items(), (None, "x"))
        if run_day == 4:
            with pytest.raises(OutOfOrderLoadError):
                take_snapshot(target, source_df, rule, run_at=day(run_day))
        insert_late_extract(target, source_df, rule, run_at=day(run_day))
    assert_rows_equal(
        versions(target), compute_expected_history(extracts, close_missing=True)
    )
    assert quarantine_of(target).read().count() == len(extracts)


def test_retried_repair_quarantines_rejected_rows_once(workspace, frame):
    target = workspace.target("h")
    source_df = frame(SCHEMA, (1, "a"), (1, "b"))
    build_table(target, build_open_versions(source_df, SnapshotRule("id"), day(1)))
    interrupt_run(
        target,
        "publish",
        lambda history_target: repair_history(history_target, ["id"], ["v"]),
    )
    for _ in ("retry", "later repair"):
        repair_history(target, ["id"], ["v"])
        assert (target.read().count(), quarantine_of(target).read().count()) == (1, 1)


def test_new_partitioning_is_applied_on_next_snapshot(workspace, frame):
    for run_day, partition_by in enumerate(
        [{}, PARTITION_BY_CLOSE_DAY, PARTITION_BY_CLOSE_DAY], start=1
    ):
        target = workspace.target("h", partition_by=partition_by)
        source_df = frame(SCHEMA, (1, str(run_day)))
        take_snapshot(target, source_df, SnapshotRule("id"), run_at=day(run_day))
    expected_close_dates = [(day(2).date(),), (day(3).date(),), (None,)]
    assert_rows_equal(
        target.read().select(*PARTITION_BY_CLOSE_DAY), expected_close_dates
    )


def test_versions_closed_on_earlier_days_are_not_rewritten(workspace, frame):
    target = workspace.target("h", partition_by=PARTITION_BY_CLOSE_DAY)
    files_per_run = []
    for run_day, value in enumerate("abc", start=1):
        take_snapshot(
            target, frame(SCHEMA, (1, value)), SnapshotRule("id"), run_at=day(run_day)
        )
        files_per_run.append(
            {path for path in target.read().inputFiles() if "2024-01-02" in path}
        )
    assert files_per_run[1] and files_per_run[1] == files_per_run[2]


def test_snapshot_does_not_rewrite_files_when_no_versions_are_closed(workspace, frame):
    target = workspace.target("h", partition_by=PARTITION_BY_CLOSE_DAY)
    rule = SnapshotRule("id")
    take_snapshot(target, frame(SCHEMA, (1, "a")), rule, run_at=day(1))
    original_files = set(target.read().inputFiles())
    take_snapshot(target, frame(SCHEMA), rule, run_at=day(2))
    take_snapshot(target, frame(SCHEMA, (1, "a"), (2, "b")), rule, run_at=day(3))
    assert original_files < set(target.read().inputFiles())
    assert_rows_equal(
        versions(target), [(1, "a", day(1), None), (2, "b", day(3), None)]
    )


@pytest.mark.parametrize("partition_by", [PARTITION_BY_CLOSE_DAY, {"part": "id % 2"}])
@pytest.mark.parametrize("close_missing", [False, True])
@patch("tablecraft.operators.joins._BYTES_NOT_WORTH_SAMPLING", 0)
def test_snapshot_handles_corrupt_history_with_changes_too_large_to_broadcast(
    workspace, frame, settings, close_missing, partition_by
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    target = workspace.target("h", partition_by=partition_by)
    rule = SnapshotRule("id", check_columns=["v"], close_missing=close_missing)
    # Simulate a corrupt history: a null key, several open versions with the same scd_id, and a
    # version whose scd_id collides with the one that key 5 would be assigned on day 3.
    corrupt_df = frame(
        SCHEMA, (None, "x"), (1, "a"), (1, "b"), (1, "b"), (2, None), (3, "c")
    )
    future_id_df = build_open_versions(frame(SCHEMA, (5, "e")), rule, day(3)).select(
        "scd_id"
    )
    colliding_df = (
        build_open_versions(frame(SCHEMA, (4, "d")), rule, day(1))
        .drop("scd_id")
        .join(future_id_df)
    )
    build_table(
        target, build_open_versions(corrupt_df, rule, day(1)).unionByName(colliding_df)
    )

    common_rows = [(1, "a"), (4, "d"), (None, "y")]
    take_snapshot(
        target, frame(SCHEMA, *common_rows, (2, None), (6, "f")), rule, run_at=day(2)
    )
    take_snapshot(
        target,
        frame(SCHEMA, *common_rows, (2, ""), (5, "e"), (6, None)),
        rule,
        run_at=day(3),
    )
    missing_close_day = 2 if close_missing else None
    expected = [
        (None, "x", 1, missing_close_day),
        (1, "a", 1, None),
        (1, "b", 1, 2),
        (1, "b", 1, 2),
    ]
    expected += [
        (2, None, 1, 3),
        (2, "", 3, None),
        (3, "c", 1, missing_close_day),
        (4, "d", 1, None),
    ]
    expected += [(1, "a", 2, None), (6, "f", 2, 3), (6, None, 3, None)]
    assert_rows_equal(
        versions(target),
        [(*row, day(start), day(end)) for *row, start, end in expected],
    )


@pytest.mark.parametrize("stage", STAGES)
def test_restarted_backfill_does_not_lose_or_duplicate_rows(workspace, frame, stage):
    def run_backfill(history_target, values):
        for run_day, value in enumerate(values, start=1):
            source_df = frame(SCHEMA, (1, value), (None, value))
            take_snapshot(
                history_target, source_df, SnapshotRule("id"), run_at=day(run_day)
            )

    target = workspace.target("h")
    run_backfill(target, "a")
    interrupt_run(
        target, stage, lambda history_target: run_backfill(history_target, "ab")
    )
    run_backfill(target, "ab")
    assert_rows_equal(
        versions(target), [(1, "a", day(1), day(2)), (1, "b", day(2), None)]
    )
    assert quarantine_of(target).read().count() == 2


def test_added_column_creates_new_versions_only_when_checking_all_columns(
    workspace, frame
):
    for name, check_columns, expected_count in (
        ("everything", "all", 2),
        ("listed", ["v"], 1),
    ):
        target = workspace.target(name)
        rule = SnapshotRule("id", check_columns=check_columns)
        take_snapshot(
            target, frame(f"{SCHEMA}, old int", (1, "a", 7)), rule, run_at=day(1)
        )
        take_snapshot(
            target, frame(f"{SCHEMA}, new int", (1, "a", None)), rule, run_at=day(2)
        )
        assert target.read().columns == ["id", "v", "old", "new", *HISTORY_COLUMNS]
        assert target.read().count() == expected_count


def test_timestamp_strategy_detects_changes_by_updated_at_only(workspace, frame):
    schema = f"{SCHEMA}, at timestamp_ntz"
    target = workspace.target("h")
    rule = SnapshotRule("id", "timestamp", updated_at="at")
    take_snapshot(
        target, frame(schema, *((key, "a", day(5)) for key in (1, 2, 3, 4))), rule
    )
    second_extract = [
        (1, "a", day(6)),
        (2, "b", day(5)),
        (3, "b", day(4)),
        (4, "b", None),
    ]
    take_snapshot(target, frame(schema, *second_extract), rule)
    unchanged = [(key, "a", day(5), None) for key in (2, 3, 4)]
    assert_rows_equal(
        versions(target), [(1, "a", day(5), day(6)), (1, "a", day(6), None), *unchanged]
    )
    assert quarantine_of(target).read().count() == 1


def test_supports_composite_keys_and_map_columns(workspace, frame):
    schema = "a int, b string, tags map<string,int>"
    target = workspace.target("h")
    rule = SnapshotRule(["a", "upper(b)"], check_columns=["tags"])
    tags_per_run = [[("x", 1), ("y", 2)], [("y", 2), ("x", 1)], [("x", 1)]]
    for run_day, tags in enumerate(tags_per_run, start=1):
        take_snapshot(
            target,
            frame(schema, (1, "kK"[run_day % 2], tags)),
            rule,
            run_at=day(run_day),
        )
    assert_rows_equal(versions(target, "a"), [(1, day(1), day(3)), (1, day(3), None)])


@pytest.mark.parametrize("partition_by", [{}, PARTITION_BY_CLOSE_DAY])
def test_applying_change_set_matches_snapshot_run_and_is_idempotent(
    workspace, frame, partition_by
):
    rule = SnapshotRule("id", close_missing=True)
    history_df = build_open_versions(
        frame(SCHEMA, (1, "a"), (2, "b"), (3, None)), rule, day(1)
    )
    run = SnapshotRun(
        history_df, frame(SCHEMA, (1, "a"), (3, "c"), (4, "d")), rule, day(2)
    )
    expected = run.apply(history_df, run.pending_changes()).collect()
    changes_df = build_table(
        workspace.target("changes"), run.change_set(run.pending_changes())
    )
    assert_rows_equal(
        changes_df.select("change_type", "id"),
        [("delete", None), ("update", 3), ("insert", 3), ("insert", 4)],
    )
    assert_rows_equal(
        apply_change_set(history_df, changes_df.union(changes_df)), expected
    )

    target = workspace.target("h", partition_by=partition_by)
    build_table(target, history_df)
    for _ in ("first attempt", "repeat"):
        apply_changes(target, changes_df)
        assert_rows_equal(target.read().drop(*partition_by), expected)


def test_rejects_duplicate_source_keys(workspace, frame):
    target = workspace.target("h")
    with pytest.raises(DuplicateKeyError, match=r"\[1\] in 2 rows"):
        take_snapshot(target, frame(SCHEMA, (1, "a"), (1, "b")), SnapshotRule("id"))
    assert target.describe() is None


def test_rejects_unknown_check_columns_on_first_run(workspace, frame):
    rule = SnapshotRule("id", check_columns=["typo"])
    with pytest.raises(SchemaMismatchError, match="typo"):
        take_snapshot(workspace.target("h"), frame(SCHEMA), rule)


@pytest.mark.parametrize(
    ("publish", "message"), [(publish_view, "view"), (build_table, "scd_id")]
)
def test_target_must_be_a_history_table(workspace, frame, publish, message):
    target = workspace.target("h")
    publish(target, "SELECT 1 AS id")
    with pytest.raises(RelationError, match=message):
        take_snapshot(target, frame(SCHEMA), SnapshotRule("id"))


@pytest.mark.parametrize(
    "rule",
    [
        {"key": []},
        {"key": "id", "strategy": "guess"},
        {"key": "id", "strategy": "timestamp"},
        {"key": "id", "check_columns": []},
        {"key": "id", "check_columns": "v"},
    ],
)
def test_rejects_invalid_snapshot_rules(rule):
    with pytest.raises(SettingError):
        SnapshotRule(**rule)
