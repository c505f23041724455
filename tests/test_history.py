"""Test the SCD2 history operators against brute-force results on synthetic, corrupted histories."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import from_json

from tablecraft import create_table, quarantine_of
from tablecraft.operators.as_of import join_as_of
from tablecraft.operators.history import (
    build_scd2_history,
    find_integrity_violations,
    get_versions_at,
)
from tablecraft.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tablecraft.plans.snapshot import repair_history
from tests.helpers import assert_rows_equal

SCHEMA = "id int, scd_id string, v string, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz"
KEYS = [None, *[0] * 20, *range(1, 40)]

# Timestamps as little as a microsecond apart, on both sides of the Unix epoch and a DST transition.
TIMES = [
    centre + step * offset
    for centre in (datetime(1970, 1, 1), datetime(2024, 3, 10, 2))
    for step in (timedelta(microseconds=1), timedelta(minutes=25))
    for offset in range(-6, 7)
]


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def get_version_end(version):
    return version[4] or datetime.max


@pytest.fixture(params=["whole keys", "sliced hot keys"], autouse=True)
def slicing(request, settings):
    if request.param == "sliced hot keys":
        settings({HOT_KEY_ROWS_SETTING: "8"})


@pytest.fixture(scope="module")
def history():
    rng = random.Random(3)
    choices = (KEYS, "pqrs", [None, "a", "b"], TIMES, [None] * 6 + TIMES)
    rows = [tuple(map(rng.choice, choices)) for _ in range(500)]
    return rows + rows[:40]


def test_as_of_join(frame, history):
    def lookup_version(key, time):
        key_versions = [
            version
            for version in history
            if None not in (key, time) and version[0] == key
        ]
        matches = [
            version
            for version in key_versions
            if version[3] <= time < get_version_end(version)
        ]
        matches.sort(key=lambda v: (time - v[3], nulls_last_key(v[1], v[2])))
        return matches[0][1:4] if matches else (None, None, None)

    facts = list(
        itertools.product([None, 0, *range(41)], [None, datetime(2000, 1, 1), *TIMES])
    )
    joined_df = join_as_of(
        frame("id int, at timestamp_ntz", *facts),
        frame(SCHEMA, *history),
        ["id"],
        "at",
        ["scd_id", "v", "scd_valid_from"],
    )
    assert_rows_equal(joined_df, [(*fact, *lookup_version(*fact)) for fact in facts])


def test_find_integrity_violations(frame, history):
    expected = []
    for key in set(KEYS) - {None}:
        key_versions = [version for version in history if version[0] == key]
        valid_versions = [
            version for version in key_versions if version[3] < get_version_end(version)
        ]
        pairs = itertools.combinations(valid_versions, 2)
        open_count = sum(version[4] is None for version in key_versions)
        violation_counts = (
            len(key_versions) - len({version[1] for version in key_versions}),
            len(key_versions) - len(valid_versions),
            sum(
                a[3] < get_version_end(b) and b[3] < get_version_end(a)
                for a, b in pairs
            ),
        )
        if open_count > 1 or any(violation_counts):
            expected.append((key, len(key_versions), open_count, *violation_counts))
    assert_rows_equal(
        find_integrity_violations(frame(SCHEMA, *history), ["id"]), expected
    )


def test_repair_history(workspace, frame, history):
    deduplicated = {}
    for version in sorted(
        history, key=lambda v: (v[3] - get_version_end(v), nulls_last_key(v[1], v[2]))
    ):
        if version[0] is not None and version[3] < get_version_end(version):
            deduplicated.setdefault((version[0], version[3]), version)
    expected = []
    for (key, start), version in deduplicated.items():
        later_starts = [s for k, s in deduplicated if k == key and s > start]
        expected.append(
            (*version[:4], min(filter(None, [version[4], *later_starts]), default=None))
        )

    target = workspace.target("h")
    create_table(target, frame(SCHEMA, *history).selectExpr("*", "0 AS scd_updated_at"))
    for _ in ("repair", "repeat"):
        repair_history(target, ["id"], ["scd_id", "v"])
        assert_rows_equal(target.read().drop("scd_updated_at"), expected)

    removed_counts = Counter(history) - Counter(deduplicated.values())
    record_col = from_json("record", f"{SCHEMA}, removed_copies int").alias("record")
    quarantined_df = quarantine_of(target).read().select(record_col).select("record.*")
    assert_rows_equal(
        quarantined_df, [(*version, count) for version, count in removed_counts.items()]
    )


def test_build_scd2_history(frame, history):
    changes = [(v[0], seq, v[3]) for seq, v in enumerate(history) if v[0] is not None]
    latest_seq = {(key, start): seq for key, seq, start in changes}
    expected = [
        (
            key,
            seq,
            start,
            min((s for k, s in latest_seq if k == key and s > start), default=None),
        )
        for (key, start), seq in latest_seq.items()
    ]
    changes_df = frame("id int, no int, scd_valid_from timestamp_ntz", *changes)
    assert_rows_equal(
        build_scd2_history(changes_df, ["id"], "no").drop("scd_id"), expected
    )


def test_get_versions_at(frame, history):
    timestamps = [TIMES[3], TIMES[30]]
    expected = [
        (ts, *v)
        for ts in timestamps
        for v in history
        if v[3] <= ts < get_version_end(v)
    ]
    assert_rows_equal(get_versions_at(frame(SCHEMA, *history), timestamps), expected)
