import random

import duckdb
import pytest

from tablecraft.errors import DuplicateKeyError, SchemaMismatchError, SettingError
from tablecraft.operators.feeds import (
    filter_after_high_water_mark,
    split_batches,
    get_latest_per_key,
)
from tablecraft.operators.merge_effects import dry_run_merge
from tablecraft.operators.strategies import (
    DeleteInsert,
    InsertOverwrite,
    Merge,
    create_strategy,
)
from tests.helpers import assert_rows_equal, day

SCHEMA = "id int, part int, v string, amt int"
INSERT = "WHEN NOT MATCHED THEN INSERT"
UPSERT = f"WHEN MATCHED THEN UPDATE {INSERT}"
MERGE = "MERGE INTO target USING source ON target.id = source.id"

# Each strategy paired with its equivalent SQL statements.
STRATEGY_SQL_CASES = [
    (Merge("id"), f"{MERGE} {UPSERT}"),
    (Merge(["part", "id"]), f"{MERGE} AND target.part = source.part {UPSERT}"),
    (
        Merge("ID", update_columns=["AMT"]),
        f"{MERGE} WHEN MATCHED THEN UPDATE SET amt = source.amt {INSERT}",
    ),
    (
        Merge("id", predicates=["target.amt >= 2", "source.amt >= target.amt"]),
        f"{MERGE} AND target.amt >= 2 AND source.amt >= target.amt {UPSERT}",
    ),
    (
        Merge("id", update_if="source.amt > target.amt"),
        f"{MERGE} WHEN MATCHED AND source.amt > target.amt THEN UPDATE {INSERT}",
    ),
    (Merge(), "INSERT INTO target FROM source"),
    (DeleteInsert(), "INSERT INTO target FROM source"),
    (
        DeleteInsert("id % 150"),
        "DELETE FROM target WHERE id % 150 IN (SELECT id % 150 FROM source);"
        "INSERT INTO target FROM source",
    ),
    (
        DeleteInsert(["id", "part"]),
        "DELETE FROM target USING source WHERE target.id = source.id AND target.part = source.part;"
        "INSERT INTO target FROM source",
    ),
    (
        InsertOverwrite(["target.amt >= 2", "v = 'a'"]),
        "DELETE FROM target WHERE amt >= 2 AND v = 'a'; INSERT INTO target FROM source",
    ),
    (InsertOverwrite(), "DELETE FROM target; INSERT INTO target FROM source"),
]


def make_random_rows(rng, ids):
    column_choices = ([None, 1, 2], [None, "", "a", "A", "a "], [None, 1, 2, 3])
    return [(key, *map(rng.choice, column_choices)) for key in ids]


@pytest.mark.parametrize(("strategy", "statements"), STRATEGY_SQL_CASES)
def test_strategy_matches_equivalent_duckdb_sql(frame, strategy, statements):
    rng = random.Random(1)
    target_rows = make_random_rows(
        rng, rng.choices([None] * 10 + list(range(100)), k=300)
    )
    source_rows = make_random_rows(rng, [None] * 5 + rng.sample(range(200), 80))
    with duckdb.connect() as conn:
        for name, rows in (("target", target_rows), ("source", source_rows)):
            conn.execute(f"CREATE TABLE {name} ({SCHEMA})")
            conn.executemany(f"INSERT INTO {name} VALUES (?, ?, ?, ?)", rows)
        expected = conn.execute(statements).execute("FROM target").fetchall()
    assert_rows_equal(
        strategy.apply(frame(SCHEMA, *target_rows), frame(SCHEMA, *source_rows)),
        expected,
    )


@pytest.mark.parametrize("predicates", [[], ["source.v > target.v"]])
@pytest.mark.parametrize("rivals", [[(1, 5), (1, 6)], [(1, 5), (1, 5)]])
def test_merge_rejects_multiple_source_rows_matching_one_target_row(
    frame, predicates, rivals
):
    target_df = frame("id int, v int", (1, 0))
    source_df = frame("id int, v int", *rivals)
    with pytest.raises(DuplicateKeyError, match=r"\[1\]"):
        Merge("id", predicates).apply(target_df, source_df)


def test_merge_inserts_unmatched_duplicate_source_keys(frame):
    source_rows = [(1, 1), (2, 2), (2, 2), (2, 3), (None, 4), (None, 4)]
    merged_df = Merge("id").apply(
        frame("id int, v int", (1, 0)), frame("id int, v int", *source_rows)
    )
    assert_rows_equal(merged_df, source_rows)


def test_merge_predicates_disambiguate_duplicate_source_keys(frame):
    schema = "id int, side string, v int"
    target_df = frame(
        schema, (1, "left", 0), (1, "left", 0), (1, "right", 0), (1, "top", 0)
    )
    source_df = frame(
        schema, (1, "left", 1), (1, "right", 2), (1, "new", 3), (1, "new", 3)
    )
    merged_df = Merge("id", ["target.side = source.side"]).apply(target_df, source_df)
    assert_rows_equal(
        merged_df,
        [(1, "left", 1), (1, "new", 3)] * 2 + [(1, "right", 2), (1, "top", 0)],
    )


def test_merge_resolves_columns_by_name_with_special_characters_and_map_types(frame):
    target_df = frame("`the.id` int, `a b` map<string,int>", (1, [("x", 1)]), (2, None))
    source_df = frame(
        "extra int, `A B` map<string,int>, `THE.ID` int", (9, [("y", 2)], 1)
    )
    merged_df = Merge("the.id").apply(target_df, source_df)
    assert merged_df.columns == target_df.columns
    assert dict(merged_df.collect()) == {1: {"y": 2}, 2: None}


@pytest.mark.parametrize(
    "strategy", [Merge("id"), DeleteInsert("id"), InsertOverwrite(["id < 0"])]
)
def test_strategy_handles_empty_source_or_target(frame, strategy):
    populated_df = frame("id int", (1,), (None,))
    empty_df = frame("id int")
    assert_rows_equal(strategy.apply(populated_df, empty_df), [(1,), (None,)])
    assert_rows_equal(strategy.apply(empty_df, populated_df), [(1,), (None,)])


def test_merge_rejects_unknown_update_columns(frame):
    with pytest.raises(SchemaMismatchError, match="target lacks the columns v"):
        Merge("id", update_columns=["v"]).apply(frame("id int"), frame("id int, v int"))


def test_rejects_unknown_strategies_and_unsupported_options():
    with pytest.raises(SettingError, match="upsert"):
        create_strategy("upsert")
    with pytest.raises(SettingError, match="predicates"):
        create_strategy("delete_insert", key="id", predicates=["true"])


def test_latest_per_key_keeps_null_values_and_distinct_null_key_records(frame):
    records = [(1, 7, "old"), (2, 7, None), (3, None, "a"), (4, None, "a")] * 2
    latest_df = get_latest_per_key(
        frame("no int, id int, v string", *records), "id", "no"
    )
    assert_rows_equal(latest_df, [(2, 7, None), (3, None, "a"), (4, None, "a")])


def test_batches_are_complete_and_in_order(frame):
    batches = split_batches(frame("no int", (10,), (9,), (None,), (9,)), "no")
    assert [(label, batch_df.count()) for label, batch_df in batches] == [
        (None, 1),
        (9, 2),
        (10, 1),
    ]


def test_high_water_mark(frame):
    source_df = frame("at timestamp_ntz", (day(7),), (day(8),), (None,))
    target_df = frame("at timestamp_ntz", (day(10),))
    null_timestamp_df = frame("at timestamp_ntz", (None,))
    assert_rows_equal(
        filter_after_high_water_mark(source_df, target_df, "at", 3), [(day(8),)]
    )
    assert_rows_equal(
        filter_after_high_water_mark(source_df, null_timestamp_df, "at", 3),
        [(day(7),), (day(8),)],
    )


def test_dry_run_includes_effects_with_zero_rows(frame):
    target_df = frame("id int, v int", (1, 5), (1, None))
    source_df = frame("id int, v int", (1, None))
    expected = [
        ("inserted", 0, 0),
        ("changed", 1, -5),
        ("unchanged", 1, 0),
        ("untouched", 0, 0),
    ]
    assert_rows_equal(dry_run_merge(target_df, source_df, ["id"], "v"), expected)
