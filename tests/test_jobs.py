"""Every warehouse job, on tables with extra trouble, against SQL or a brute-force answer."""

import csv
import importlib
import io
import subprocess
import sys
import tomllib
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from tablecraft.cli import discover_jobs
from tablecraft.functions.times import resolve_run_time
from tablecraft.jobs import derived_columns, learned, mirror, mirror_sql, quality, seeds
from tablecraft.jobs.warehouse import WORKSPACE_SETTING
from tablecraft.session import get_checkpoint_dir
from tests import earlier_process
from tests.odd_warehouse import inject_edge_cases, load_tables, save_tables

TESTS_DIR = Path(__file__).parent
EXPECTED_COLUMNS = tomllib.loads((TESTS_DIR / "job_columns.toml").read_text())

# Jobs that go on from an earlier run, each with its feed and the part of it that arrives first.
INITIAL_LOAD_FILTERS = {
    "increments.merge_nightly_batches": ("ledger_feed", "batch_no <= 3"),
    "snapshots.track_departures": ("account_extracts", "extracted_at < '2024-03-04'"),
    "streams.land_journal": ("ledger_feed", "hash(rowid) % 2 = 0"),
    "streams.follow_postings": ("ledger_feed", "hash(rowid) % 2 = 0"),
    "streams.follow_documents": ("ledger_feed", "hash(rowid) % 2 = 0"),
    "streams.follow_posting_history": ("ledger_feed", "hash(rowid) % 2 = 0"),
    "streams.watch_incomplete_entries": ("ledger_feed", "hash(rowid) % 2 = 0"),
    "streams.land_new_prices": ("csv_lines", "file_id > 100"),
}


def run_and_check_schema(job, spark, data_dir):
    """A job's result, once its columns and their types have been checked."""
    result = job(spark, data_dir)
    module = job.__module__.rpartition(".")[2]
    assert (
        ", ".join(map(" ".join, result.dtypes)).split()
        == EXPECTED_COLUMNS[module][job.__name__].split()
    )
    return result


def sql_of(job):
    module, name = job.split(".")
    return getattr(
        importlib.import_module(f"tablecraft.jobs.{module}_sql"), name.upper(), None
    )


def up_to_rounding(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


@pytest.fixture(scope="module")
def duck(data_root):
    connection = load_tables(data_root / "sf0.001")
    inject_edge_cases(connection)
    return connection


@pytest.fixture(scope="module")
def data_dir(duck, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warehouse")
    save_tables(duck, folder)
    before = {path: path.read_bytes() for path in folder.iterdir()}
    yield str(folder)
    assert {path: path.read_bytes() for path in folder.iterdir()} == before


def assert_matches_sql(spark, duck, data_dir, job):
    result = run_and_check_schema(discover_jobs()[job], spark, data_dir)
    answer = duck.execute(sql_of(job))
    assert result.columns == [column[0] for column in answer.description]
    actual = list(map(tuple, result.collect()))
    expected = answer.fetchall()
    assert expected
    if job.startswith("learned."):
        assert sorted(actual) == [
            tuple(map(up_to_rounding, row)) for row in sorted(expected)
        ]
    else:
        assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("job", list(filter(sql_of, discover_jobs())))
def test_job_equals_its_sql(spark, duck, data_dir, job):
    assert_matches_sql(spark, duck, data_dir, job)


@pytest.fixture(scope="module")
def data_after_a_kill(spark, duck, data_dir, tmp_path_factory):
    """Each job's data folder, once another process has worked on the first arrivals and died."""
    folders = {
        job: str(tmp_path_factory.mktemp("arrivals")) for job in INITIAL_LOAD_FILTERS
    }

    def land(first):
        for job, (table, arrived) in INITIAL_LOAD_FILTERS.items():
            (landing := Path(folders[job], f"{table}.parquet")).mkdir(exist_ok=True)
            rows = f"FROM {table} WHERE ({arrived}) = {first}"
            duck.execute(f"COPY ({rows}) TO '{landing}/{first}.parquet'")

    for folder in folders.values():
        duck.execute(f"COPY ledger TO '{folder}/ledger.parquet'")
    land(first=True)
    command = [
        sys.executable,
        "-m",
        earlier_process.__name__,
        get_checkpoint_dir(spark),
        data_dir,
    ]
    command += [part for pair in folders.items() for part in pair]
    earlier = subprocess.run(command, cwd=TESTS_DIR.parent, timeout=900)
    assert earlier.returncode == earlier_process.KILLED_EXIT_CODE
    land(first=False)
    return folders | {"project.build_warehouse": data_dir}


@pytest.mark.parametrize("job", [*INITIAL_LOAD_FILTERS, "project.build_warehouse"])
def test_job_finishes_what_another_process_began(
    spark, duck, settings, data_after_a_kill, job
):
    settings({WORKSPACE_SETTING: earlier_process.get_workspace_name(job)})
    assert_matches_sql(spark, duck, data_after_a_kill[job], job)


def test_notes_that_a_csv_writer_wrote_are_loaded_as_they_were(
    spark, duck, data_dir, tmp_path
):
    notes = (
        run_and_check_schema(seeds.load_account_notes, spark, data_dir)
        .drop("file_id")
        .collect()
    )
    assert (
        sum("\n" in (note.body or "") + (note.address or "") for note in notes)
        > len(notes) / 3
    )
    text = io.StringIO()
    csv.writer(text).writerows(row[::-1] for row in [list(seeds.NOTE_TYPES), *notes])
    rewritten = "SELECT 1::BIGINT AS file_id, ? AS content"
    duck.execute(
        f"COPY ({rewritten}) TO '{tmp_path}/csv_files.parquet'", [text.getvalue()]
    )
    again = seeds.load_account_notes(spark, str(tmp_path)).drop("file_id")
    assert Counter(again.collect()) == Counter(notes)


def test_only_jobs_that_sql_cannot_state_lack_it():
    assert {job for job in discover_jobs() if not sql_of(job)} == {
        "derived_columns.stamp_runs",
        "learned.implied_mart_types",
        "mirror.estimate_drift",
        "quality.profile_ledger_keys",
        "quality.suggest_amount_bounds",
        "seeds.load_account_notes",
    }


def test_each_run_leaves_one_stamp(spark, duck, data_dir):
    started = resolve_run_time(spark)
    report = run_and_check_schema(derived_columns.stamp_runs, spark, data_dir).collect()
    assert len(report) == 4
    for row in report:
        [(count,)] = duck.execute(f"SELECT count(*) FROM {row.table_name}").fetchall()
        assert (row.row_count, row.stamps) == (count, 1)
        if row.run_name == "given":
            assert row.run_at == derived_columns.SCHEDULED_RUN_TIME
        else:
            assert started <= row.run_at <= resolve_run_time(spark)


def test_key_profile_is_near_the_exact_counts(spark, duck, data_dir):
    report = run_and_check_schema(
        quality.profile_ledger_keys, spark, data_dir
    ).collect()
    assert len(report) == 11
    for row in report:
        values = duck.execute(f"SELECT {row.column_name} FROM ledger").fetchall()
        complete = [value for value in values if None not in value]
        assert (row.row_count, row.non_null) == (len(values), len(complete))
        assert row.distinct_estimate == pytest.approx(
            len(set(complete)), rel=0.05, abs=2
        )
        assert row.distinct_estimate <= row.non_null


def test_amount_bounds_are_values_of_nearly_the_right_rank(spark, duck, data_dir):
    query = "SELECT currency, list(amount ORDER BY amount) FROM ledger WHERE amount IS NOT NULL"
    amounts = dict(duck.execute(f"{query} GROUP BY currency").fetchall())
    report = run_and_check_schema(
        quality.suggest_amount_bounds, spark, data_dir
    ).collect()
    assert {row.currency: row.amounts for row in report} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in report:
        ordered, slack = amounts[row.currency], 0.002 * row.amounts + 1
        for share, value in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = range(
                bisect_left(ordered, value) + 1, bisect_right(ordered, value) + 1
            )
            assert any(abs(rank - share * row.amounts) <= slack for rank in ranks)


def test_drift_estimate_is_exact_on_small_tables(spark, duck, data_dir):
    [(difference, mismatched)] = duck.execute(
        f"""SELECT row_count_difference, num_mismatched FROM ({mirror_sql.SUMMARISE_DRIFT})
            WHERE diff_mode = 'distinct' AND column_set = 'all'"""
    ).fetchall()
    [row] = run_and_check_schema(mirror.estimate_drift, spark, data_dir).collect()
    assert row.rows_a - row.rows_b == row.row_count_difference == difference
    assert row.mismatched_estimate == mismatched


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_implied_types_beat_a_lookup_of_whole_names_on_held_out_columns(
    spark, data_root, scale
):
    columns = spark.read.parquet(
        str(data_root / scale / "info_columns.parquet")
    ).collect()
    votes = {}
    for row in columns:
        if row.table_schema != "MARTS":
            for clue in (None, row.column_name.strip(" ").upper()):
                votes.setdefault(clue, Counter())[row.data_type.strip(" ").upper()] += 1

    def lookup(name):
        counts = votes.get(name.strip(" ").upper(), votes[None])
        return min(counts, key=lambda kind: (-counts[kind], kind))

    report = run_and_check_schema(
        learned.implied_mart_types, spark, str(data_root / scale)
    ).collect()
    assert len(report) == sum(row.table_schema == "MARTS" for row in columns)
    right = sum(row.predicted_type == row.actual_type for row in report)
    assert right > sum(lookup(row.column_name) == row.actual_type for row in report)
