import csv
import io
import json
import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tablecraft import CsvFiles, load_seed, publish_view, quarantine_of
from tablecraft.errors import RelationError, SchemaMismatchError
from tablecraft.jobs import seeds
from tablecraft.session import IntermediateTables
from tablecraft.sources.csv import split_fields
from tablecraft.sources.csv_types import infer_types
from tablecraft.sources.uploads import (
    unpack_uploads,
    unpack_archived_files,
    extract_upload_id,
)
from tests.helpers import assert_rows_equal


@pytest.fixture
def files(spark, tmp_path_factory):
    def write_csv_files(*contents):
        folder = tmp_path_factory.mktemp("csv")
        for index, content in enumerate(contents):
            (folder / f"part {index} [é].csv").write_bytes(content.encode())
        return CsvFiles(spark, str(folder))

    return write_csv_files


def get_rejected_lines(target):
    return sorted(
        json.loads(row.record)["line"] for row in quarantine_of(target).read().collect()
    )


def test_split_fields_round_trips_csv_writer_output(frame):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records)
    lines = frame("line string", *zip(buffer.getvalue().splitlines()))
    parsed = [row[0] for row in lines.select(split_fields(col("line"))).collect()]
    assert parsed == [[value or None for value in record] for record in records] * 2


def test_split_fields_returns_null_for_malformed_quoting(frame):
    # Synthetic lines, deliberately malformed for this test.
    malformed = ['"open', 'in"side', '"a"b', ' "a"', '"a" ,b', '"a\\"b"', '"""']
    lines = frame("line string", *zip(malformed))
    assert_rows_equal(
        lines.select(split_fields(col("line"))), [(None,)] * len(malformed)
    )


def test_infers_first_type_that_fits_all_values(frame):
    cases = [
        (["TRUE", "false", None], "decimal(1)"),
        (["007", "-2147483648"], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9223372036854775808"], "decimal(38,0)"),
        (["1", "9" * 39], "float"),
        (["1", "1.5"], "float"),
        (["2024-02-29"], "date"),
        (["2024-03-10 02:30:00"], "timestamp"),
        (["10:00:00"], "time"),
        (["2023-02-29"], "varchar(16)"),
        (["1", "true"], "varchar(16)"),
        (["2024-01-01", "2024-01-01 10:00:00"], "varchar(19)"),
        (["é" * 9], "varchar(18)"),
        ([None], "varchar(64)"),
    ]
    rows = [
        (index, [value]) for index, (values, _) in enumerate(cases) for value in values
    ]
    inferred = infer_types(frame("no int, fields array<string>", *rows), ["no"])
    assert_rows_equal(
        inferred.select("no", "sql_type"), enumerate(sql_type for _, sql_type in cases)
    )


def test_initial_load_infers_undeclared_column_types(workspace, files):
    header = 'zip,"Rent, net",opened.on,,at\r\n'
    source = files(
        f"﻿{header}00123,1,2024-01-01,true,2024-01-01 10:00:00\r\nshort\r\n",
        f'{header}"",2.5,,FALSE,\r\n123456,words,,,',
    )
    target = workspace.target("t")
    assert load_seed(target, source, {"ZIP": "VARCHAR(5)"}) == 2
    assert target.describe().definition.types == {
        "zip": "varchar(5)",
        "Rent, net": "double",
        "opened.on": "date",
        "column_4": "boolean",
        "at": "timestamp_ntz",
    }
    first_row = ("00123", 1.0, date(2024, 1, 1), True, datetime(2024, 1, 1, 10))
    assert_rows_equal(target.read(), [first_row, (None, 2.5, None, False, None)])
    assert get_rejected_lines(target) == ["123456,words,,,", "short"]


@pytest.mark.parametrize("partition_by", [{}, {"big": "int(n > 2)"}])
def test_reload_keeps_types_and_full_refresh_reinfers_them(
    workspace, files, partition_by
):
    target = workspace.target("t", partition_by=partition_by)
    load_seed(target, files("n,at\n1,10:00:00\n"))
    new_source = files("AT,n\n11:00:00,2\n11:00:00,2.5\nnoon,3\n")
    for _ in ("reload", "repeat"):
        assert load_seed(target, new_source) == 1
        assert_rows_equal(target.read().select("n", "at"), [(2, "11:00:00")])
        assert get_rejected_lines(target) == ["11:00:00,2.5", "noon,3"]
    assert load_seed(target, new_source, full_refresh=True) == 3
    assert target.read().dtypes[:2] == [("AT", "string"), ("n", "double")]
    assert get_rejected_lines(target) == []


def test_only_first_line_of_each_file_is_treated_as_header(workspace, files, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    header = f"{'a' * 200},b\n"
    assert load_seed(workspace.target("t"), files(header * 200, header)) == 199


def test_rejects_invalid_files_and_targets(workspace, files):
    target = workspace.target("t")
    load_seed(target, files("a\n1\n"))
    with pytest.raises(SchemaMismatchError, match="lacks the columns b"):
        load_seed(target, files("a,b\n1,2\n"))
    for content, column_types in (
        ("", {}),
        ('"a\n1\n', {}),
        ("a,A\n1,2\n", {}),
        ("a\n1\n", {"b": "int"}),
    ):
        with pytest.raises(SchemaMismatchError):
            load_seed(target, files(content), column_types, full_refresh=True)
    assert_rows_equal(target.read(), [(1,)])

    publish_view(target, "SELECT 1 AS a")
    with pytest.raises(RelationError, match="view"):
        load_seed(target, files("a\n1\n"))


def test_unpack_uploads_is_idempotent_and_splits_large_files(workspace, frame):
    lines = [(7, i * 20_000, f"{i},\uffff\r") for i in range(2, 50)]
    lines += [(-8, 0, "headerless,x"), (-8, 2, "")]
    uploads = frame("file_id bigint, line_no int, line string", *lines, (7, 1, "n,v"))
    unpack_uploads(uploads.filter("file_id = 7"), workspace.folder("csv"))
    unpacked = unpack_uploads(uploads, workspace.folder("csv"))
    with IntermediateTables() as intermediates:
        columns, records_df = unpacked.records(unpacked.texts(), intermediates)
        assert (columns, records_df.select("file").distinct().count()) == (
            ["n", "v"],
            5,
        )
        expected = [(file_id, line) for file_id, _, line in lines]
        assert_rows_equal(
            records_df.select(extract_upload_id(col("file")), "line"), expected
        )


def test_every_line_is_loaded_intact_or_quarantined(workspace, files):
    target = workspace.target("t")
    load_seed(target, files("n,v\n1,x\uffffTAIL\n\n   \n2,\ufffe\ry\n"))
    assert_rows_equal(target.read(), [(1, "x\uffffTAIL"), (2, "\ufffe\ry")])
    assert get_rejected_lines(target) == ["", "   "]


def test_fields_are_mapped_by_per_file_header(workspace, files):
    source = files("debit,credit\n1,2\n", "credit,debit\n4,3\n", "debit,other\n5,6\n")
    target = workspace.target("t")
    load_seed(target, source)
    assert_rows_equal(target.read(), [(1, 2), (3, 4)])
    assert get_rejected_lines(target) == ["5,6"]
    load_seed(target, replace(source, by_position=True))
    assert_rows_equal(target.read(), [(1, 2), (4, 3), (5, 6)])


def test_failed_reload_preserves_quarantined_rows(workspace, files):
    target = workspace.target("t")
    load_seed(target, files("n\n1\nold,reject\n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        load_seed(
            target.using(partition_by={"p": "1 DIV n"}), files("n\n0\nnew,reject\n")
        )
    assert_rows_equal(target.read(), [(1,)])
    assert get_rejected_lines(target) == ["old,reject"]


def test_inferred_varchar_width_is_enforced_in_bytes_on_reload(workspace, files):
    target = workspace.target("t")
    load_seed(target, files(f"a,b,c\n{'é' * 9},x,\n"), dict.fromkeys("abc", "varchar"))
    expected_types = {"a": "varchar(18)", "b": "varchar(16)", "c": "varchar(64)"}
    assert load_seed(target, files(f"a,b,c\n{'x' * 18},,\n{'é' * 10},,\n")) == 1
    assert target.describe().definition.types == expected_types
    assert get_rejected_lines(target) == [f"{'é' * 10},,"]


def test_header_only_file_creates_empty_table_with_string_columns(
    spark, frame, tmp_path
):
    lines = frame(
        "file_id bigint, line_no int, folder string, line string",
        (1, 1, "price_list_new", "a,b"),
    )
    lines.write.parquet(str(tmp_path / "csv_lines.parquet"))
    result = seeds.refresh_prices(spark, str(tmp_path))
    assert_rows_equal(result, [(1, "a", "string", 0, 0), (2, "b", "string", 0, 0)])


def test_ledger_memos_round_trip_through_multiline_csv(
    spark, workspace, files, data_root
):
    ledger = spark.read.parquet(str(data_root / "sf0.01" / "ledger.parquet"))
    memos = [(index, row.memo or None) for index, row in enumerate(ledger.collect())]
    assert any("\n" in (memo or "") for _, memo in memos)
    buffer = io.StringIO()
    target = workspace.target("t")
    csv.writer(buffer).writerows([("n", "memo"), *memos])
    load_seed(target, replace(files(buffer.getvalue()), multiline=True))
    assert_rows_equal(target.read(), memos)


def test_multiline_parsing_preserves_record_boundaries(workspace, frame):
    # Synthetic files, deliberately malformed for this test.
    contents = [
        '\ufeffn,v\r\n1,"first\n7,middle\r\nn,v\n"\r\n\r\n2,"say ""hi"""\r\n3,last\r',
        '"v","n"\nstray"quote,4\nNULL,5\n"closed\nhere"late,6\n"",7\n\n',
        'n,v\n8,kept\n9,"cut off\n10,swallowed\n',
        "n,v,more\n11,x,y\n",
        "n,v",
        "",
    ]
    uploads = frame("file_id bigint, content string", *enumerate(contents))
    source = unpack_archived_files(uploads, workspace.folder("csv"), ["n", "v"])
    target = workspace.target("t")
    load_seed(
        target,
        source,
        {"n": "int"},
        context=[extract_upload_id(col("file")).alias("file_id")],
    )
    first_file_rows = [
        (0, 1, "first\n7,middle\r\nn,v\n"),
        (0, 2, 'say "hi"'),
        (0, 3, "last\r"),
    ]
    assert_rows_equal(
        target.read(), [*first_file_rows, (1, 5, "NULL"), (1, 7, None), (2, 8, "kept")]
    )
    malformed = [
        '"closed\nhere"late,6',
        "11,x,y",
        '9,"cut off\n10,swallowed',
        'stray"quote,4',
    ]
    assert get_rejected_lines(target) == ["", "", *malformed]
