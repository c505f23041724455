"""Test streaming sinks with out-of-order, duplicated, batched input across a crash and restarts."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tablecraft import CsvFiles, build_table, create_table, quarantine_of
from tablecraft.errors import RelationError
from tablecraft.streaming import sinks
from tablecraft.streaming.micro_batches import process_available
from tests.helpers import assert_rows_equal

SCHEMA = "no int, id int, delivery int, at timestamp_ntz, v int"
TIMES = [
    None,
    *(datetime(2024, 3, 10) + timedelta(minutes=40 * step) for step in range(8)),
]
COLUMN_CHOICES = ([None, *range(12)], [1, 2, 3], TIMES, [None, 1, 2])
ENTRIES = [(seq, *map(random.Random(seq).choice, COLUMN_CHOICES)) for seq in range(120)]
DELIVERED_ENTRIES = random.Random(6).sample(ENTRIES + ENTRIES[:60], 180)
KEYED_ENTRIES = [entry for entry in ENTRIES if entry[1] is not None]


@pytest.fixture
def follow(workspace):
    """Return a runner that streams three batches, crashing after the second has been written."""

    def inject_crash(sink):
        def load_then_crash(batch_df, batch_marker):
            sink.load(batch_df, batch_marker)
            raise RuntimeError("made-up crash")

        return replace(sink, load=load_then_crash)

    def run_stream(write_batch, make_sink):
        for batch_index in range(3):
            write_batch(batch_index)
            if batch_index == 1:
                with pytest.raises(Exception, match="made-up crash"):
                    process_available(
                        inject_crash(make_sink()), workspace.folder("checkpoint")
                    )
            process_available(make_sink(), workspace.folder("checkpoint"))

    return run_stream


@pytest.fixture
def follow_entries(spark, workspace, frame, follow):
    landing_dir = workspace.folder("landing")

    def write_batch(batch_index):
        frame(SCHEMA, *DELIVERED_ENTRIES[batch_index::3]).coalesce(2).write.mode(
            "append"
        ).parquet(landing_dir)

    return lambda make_sink: follow(
        write_batch,
        lambda: make_sink(spark.readStream.schema(SCHEMA).parquet(landing_dir)),
    )


def test_each_entry_is_appended_exactly_once(spark, workspace, follow_entries):
    target = workspace.target("t")
    follow_entries(lambda stream: sinks.append_deduplicated(stream, target, "no"))
    assert_rows_equal(target.read().drop("load_id"), ENTRIES)

    replay_stream = spark.readStream.schema(SCHEMA).parquet(workspace.folder("landing"))
    process_available(
        sinks.append_deduplicated(replay_stream, target, "no"),
        workspace.folder("new_checkpoint"),
    )
    assert_rows_equal(target.read().drop("load_id"), ENTRIES)


@pytest.mark.parametrize("partition_by", [{}, {"v": "v"}])
def test_upsert_keeps_latest_entry_per_key(
    workspace, frame, follow_entries, partition_by
):
    target = workspace.target("t", partition_by=partition_by)
    create_table(target, frame("id int, v int", (1, 0), (1, 0), (99, 0)))
    follow_entries(lambda stream: sinks.upsert_latest(stream, target, ["id"], "no"))
    latest_by_key = {entry[1]: entry for entry in KEYED_ENTRIES}
    expected = [*latest_by_key.values(), latest_by_key[1], (None, 99, None, None, 0)]
    assert_rows_equal(target.read().select("no", "id", "delivery", "at", "v"), expected)
    assert quarantine_of(target).read().count() == sum(
        entry[1] is None for entry in DELIVERED_ENTRIES
    )


def test_latest_delivery_replaces_earlier_rows_for_its_key(workspace, follow_entries):
    target = workspace.target("t")
    follow_entries(
        lambda stream: sinks.keep_latest_delivery(
            stream, target, ["id"], "delivery", "no"
        )
    )
    expected = [
        e
        for e in KEYED_ENTRIES
        if e[2] == max(other[2] for other in KEYED_ENTRIES if other[1] == e[1])
    ]
    assert_rows_equal(target.read(), expected)


def test_history_orders_late_entries_by_event_time(workspace, follow_entries):
    target = workspace.target("t")
    follow_entries(
        lambda stream: sinks.track_history(stream, target, ["id"], "at", "no")
    )
    latest_seqs = {(key, ts): seq for seq, key, _, ts, _ in KEYED_ENTRIES if ts}
    expected = [
        (
            seq,
            ts,
            min(
                (other_ts for k, other_ts in latest_seqs if k == key and other_ts > ts),
                default=None,
            ),
        )
        for (key, ts), seq in latest_seqs.items()
    ]
    assert_rows_equal(
        target.read().select("no", "scd_valid_from", "scd_valid_to"), expected
    )


def test_late_and_duplicate_entries_are_counted_once_in_their_hourly_window(
    workspace, follow_entries
):
    target = workspace.target("t")
    follow_entries(
        lambda stream: sinks.monitor_failures(stream, target, "at", "no", "v IS NULL")
    )
    hourly_values = [(ts.replace(minute=0), value) for *_, ts, value in ENTRIES if ts]
    entry_counts = Counter(hour for hour, _ in hourly_values)
    failure_counts = Counter(hour for hour, value in hourly_values if value is None)
    assert_rows_equal(
        target.read().select("hour_start", "entries", "failures"),
        [(hour, count, failure_counts[hour]) for hour, count in entry_counts.items()],
    )


def test_each_file_is_loaded_exactly_once(spark, workspace, follow, tmp_path):
    target = workspace.target("t")
    files = CsvFiles(spark, str(tmp_path))
    follow(
        lambda batch_index: (tmp_path / f"{batch_index}.csv").write_text(
            f"n\n{batch_index}\n{batch_index}\nunfit\n"
        ),
        lambda: sinks.load_files(files, target, {"n": "int"}),
    )
    assert_rows_equal(target.read().select("n"), [(0,), (1,), (2,)] * 2)
    assert quarantine_of(target).read().count() == 3


def test_rejects_checkpoint_when_target_is_missing_committed_batch(
    spark, workspace, frame
):
    target = workspace.target("t")
    landing_dir = workspace.folder("landing")
    frame(SCHEMA, *ENTRIES).coalesce(1).write.parquet(landing_dir)
    stream = spark.readStream.schema(SCHEMA).parquet(landing_dir)
    sink = sinks.upsert_latest(stream, target, ["id"], "no")
    process_available(sink, workspace.folder("checkpoint"))
    build_table(target, frame(SCHEMA))
    with pytest.raises(RelationError, match="lacks batch 0"):
        process_available(sink, workspace.folder("checkpoint"))
