"""Runs killed at any step leave either the old or the new rows and are safe to retry."""

import itertools

import pytest
from pyspark.sql import SparkSession

from tablecraft import Incremental, LoadMark, build_table, publish_view, recover
from tablecraft.catalog.publish import list_leftover_tables
from tablecraft.errors import TablecraftError
from tablecraft.plans.drills import STAGES, interrupt_run
from tests.helpers import assert_rows_equal

SCHEMA = "id int, place string"
OLD = [(1, "emptied"), (2, None), (3, "untouched"), (4, "joined")]
INCREMENT = [(1, "joined"), (2, "new"), (None, "new")]
MERGED = [*OLD[2:], *INCREMENT]
PARTITION_LAYOUTS = [{}, {"place": "place"}]


class SimulatedKill(BaseException):
    pass


def kill_before_statement(patch, statement_index, error=SimulatedKill):
    """Simulate a crash by raising ``error`` before the nth catalog-changing statement (0-based)."""
    original_sql = SparkSession.sql
    counter = itertools.count()

    def patched_sql(session, statement, *args, **kwargs):
        changes_catalog = not statement.startswith(("SHOW", "DESCRIBE", "SELECT", "("))
        if changes_catalog and next(counter) == statement_index:
            raise error
        return original_sql(session, statement, *args, **kwargs)

    patch.setattr(SparkSession, "sql", patched_sql)


def merge(target, rows):
    Incremental(key="id").load(target, rows, mark=LoadMark("feed", 1))


def append(target, rows):
    Incremental().load(target, rows, mark=LoadMark("feed", 1))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def as_view(target, _):
    publish_view(target, "SELECT 9 AS id, 'view' AS place")


@pytest.mark.parametrize("partition_by", PARTITION_LAYOUTS)
@pytest.mark.parametrize(
    ("run", "new"),
    [
        (build_table, INCREMENT),
        (merge, MERGED),
        (append, OLD + INCREMENT),
        (as_view, [(9, "view")]),
    ],
)
def test_kill_before_any_statement_loses_no_data(
    spark, workspace, frame, partition_by, run, new
):
    valid_states = (sorted(OLD, key=repr), sorted(new, key=repr))
    for step in itertools.count():
        target = workspace.target(f"t{step}", partition_by=partition_by)
        build_table(target, frame(SCHEMA, *OLD).coalesce(1))
        with pytest.MonkeyPatch.context() as patch:
            kill_before_statement(patch, step)
            try:
                run(target, frame(SCHEMA, *INCREMENT))
                break
            except SimulatedKill:
                pass
        if partition_by:
            assert (
                collect_sorted_rows(spark.newSession().table(target.name))
                in valid_states
            )
        recover(target)
        assert list_leftover_tables(target) == []
        assert collect_sorted_rows(target.read()) in valid_states
        run(target, frame(SCHEMA, *INCREMENT))
        assert_rows_equal(target.read(), new)
    assert step >= (2 if partition_by and run is as_view else 3)


@pytest.mark.parametrize("partition_by", PARTITION_LAYOUTS)
def test_load_raises_if_and_only_if_table_is_unchanged(workspace, frame, partition_by):
    outcomes = []
    for step in range(6):
        target = workspace.target(f"t{step}", partition_by=partition_by)
        build_table(target, frame(SCHEMA, *OLD).coalesce(1))
        with pytest.MonkeyPatch.context() as patch:
            kill_before_statement(patch, step, OSError)
            try:
                Incremental(key="id").load(target, frame(SCHEMA, *INCREMENT))
                outcomes.append(MERGED)
            except OSError:
                outcomes.append(OLD)
        assert_rows_equal(target.read(), outcomes[-1])
    assert (outcomes[2], outcomes[-1]) == (OLD, MERGED)


def test_existing_reader_is_isolated_from_later_merge(workspace, frame):
    target = workspace.target("t", partition_by=PARTITION_LAYOUTS[1])
    pre_merge_df = build_table(target, frame(SCHEMA, *OLD))
    merge(target, frame(SCHEMA, *INCREMENT))
    assert_rows_equal(pre_merge_df, OLD)


def test_killed_initial_build_is_not_recovered_as_empty_table(workspace, frame):
    build_table(workspace.target("other"), "SELECT 1 AS a")
    for step in range(3):
        target = workspace.target(f"t{step}", partition_by=PARTITION_LAYOUTS[1])
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedKill):
            kill_before_statement(patch, step)
            build_table(target, frame(SCHEMA, *OLD))
        assert recover(target) is None


def test_killed_recovery_of_natively_partitioned_table_can_be_retried(
    spark, workspace, frame
):
    for step in range(5):
        target = workspace.target(f"t{step}")
        target.open_schema()
        backup_name = f"{target.name}__backup_0123abcd"
        frame(SCHEMA, *OLD).write.partitionBy("place").saveAsTable(backup_name)
        spark.sql(f"CREATE TABLE {target.name}__tmp_0123abcd (a int) USING parquet")
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedKill):
            kill_before_statement(patch, step)
            recover(target)
        recover(target)
        assert_rows_equal(target.read(), OLD)
        assert list_leftover_tables(target) == []


@pytest.mark.parametrize("partition_by", PARTITION_LAYOUTS)
@pytest.mark.parametrize("stage", STAGES)
def test_next_run_cleans_up_after_interrupted_run(
    workspace, frame, partition_by, stage
):
    target = workspace.target("t", partition_by=partition_by)
    build_table(target, frame(SCHEMA, *OLD))
    interrupt_run(target, stage, lambda dest: merge(dest, frame(SCHEMA, *INCREMENT)))
    assert list_leftover_tables(target)
    merge(target, frame(SCHEMA, *INCREMENT))
    assert_rows_equal(target.read(), MERGED)
    assert list_leftover_tables(target) == []


def test_interrupt_run_cancels_write_in_progress(spark, workspace):
    huge_df = spark.range(10**15, numPartitions=2).filter("xxhash64(id) = 0")
    target = workspace.target("t")
    interrupt_run(target, "build", lambda dest: build_table(dest, huge_df))
    assert recover(target) is None


def test_interrupt_run_propagates_real_errors(spark, workspace, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "cancelJobsWithTag", lambda tag: None)
    slow_df = spark.range(0, 10**8, 1, 2).filter(
        "assert_true(id < 4e7, 'broken model') IS NULL"
    )
    with pytest.raises(Exception, match="broken model"):
        interrupt_run(
            workspace.target("t"),
            "build",
            lambda dest: build_table(dest, slow_df.groupBy().count()),
        )


def test_interrupt_run_raises_if_stage_is_never_reached(workspace):
    with pytest.raises(TablecraftError, match="never reached"):
        interrupt_run(workspace.target("t"), "publish", recover)
