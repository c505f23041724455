import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tablecraft.errors import SettingError
from tablecraft.functions.columns import build_comparable_struct, sql_literal
from tablecraft.functions.keys import row_hash, surrogate_key
from tablecraft.functions.text import concat_literal
from tablecraft.functions.times import (
    epoch_microseconds,
    datetime_to_micros,
    moment,
    truncate_to_hour,
    timestamp_before,
)
from tablecraft.functions.types import find_wider_type
from tests.helpers import assert_rows_equal

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest().upper()


def test_surrogate_key_hashes_canonical_text(frame):
    df = frame(
        "id bigint, memo string, at timestamp_ntz",
        (1, "a|é", datetime(2024, 1, 1)),
        (-2, "1.5", DST_GAP_TIMESTAMP),
        (None, None, None),
    )
    texts = [
        "1|a|é|2024-01-01 00:00:00.000000",
        "-2|1.5|2024-03-10 02:30:00.000120",
        "||",
    ]
    assert_rows_equal(
        df.select(surrogate_key("id", "memo", "at")), [(md5(text),) for text in texts]
    )


def test_surrogate_key_truncates_only_when_max_length_is_set(frame):
    keys_df = frame("memo string", ("😀" * 200,)).select(
        surrogate_key("memo"), surrogate_key("memo", max_length=128)
    )
    assert_rows_equal(keys_df, [(md5("😀" * 200), md5("😀" * 128))])


def test_row_hash_distinguishes_null_positions(frame):
    df = frame("a int, b int", (1, None), (None, 1), (None, None))
    assert df.select(row_hash(df, ["a", "b"])).distinct().count() == 3


def test_nested_map_comparison_ignores_entry_order(spark):
    df = spark.sql(
        """SELECT array(named_struct('a b', map('x', m))) AS deep
           FROM VALUES (map(1, 'a', 2, NULL)), (map(2, NULL, 1, 'a')), (map(1, 'b')), (NULL) t(m)"""
    )
    assert df.select(build_comparable_struct(df, ["deep"])).distinct().count() == 3


@pytest.mark.parametrize(
    ("start", "shift", "expected"),
    [
        (datetime(2024, 3, 10, 3, 30, 0, 120), (), DST_GAP_TIMESTAMP),
        (datetime(2024, 3, 31, 5), (1, "month"), datetime(2024, 2, 29, 5)),
        (datetime(2024, 2, 29), (1, "YEAR"), datetime(2023, 2, 28)),
        (datetime(2024, 3, 9, 12), (-2, "days"), datetime(2024, 3, 11, 12)),
        (None, (), None),
    ],
)
def test_timestamp_before(frame, start, shift, expected):
    shifted_df = frame("at timestamp_ntz", (start,)).select(
        timestamp_before("at", *shift)
    )
    assert_rows_equal(shifted_df, [(expected,)])


@pytest.mark.parametrize(
    "time", [DST_GAP_TIMESTAMP, datetime(1900, 1, 1, 23, 59, 59, 9)]
)
def test_time_helpers_ignore_session_time_zone(spark, time):
    result_df = spark.range(1).select(
        truncate_to_hour(moment(time)), epoch_microseconds(moment(time))
    )
    assert_rows_equal(
        result_df,
        [(time.replace(minute=0, second=0, microsecond=0), datetime_to_micros(time))],
    )


def test_concat_literal(frame):
    result_df = frame("memo string", ("a ",), ("",), (None,)).select(
        concat_literal("memo", "'x'"), concat_literal("memo", "'x'", "prepend")
    )
    assert_rows_equal(result_df, [("a 'x'", "'x'a "), ("'x'", "'x'"), (None, None)])


def test_rejects_unknown_concat_location_and_time_unit(spark):
    with pytest.raises(SettingError, match="middle"):
        concat_literal(lit("a"), "b", "middle")
    with pytest.raises(SettingError, match="fortnight"):
        timestamp_before(lit(None), 1, "fortnight")


def test_sql_literal_round_trips_special_characters(spark):
    text = 'it\'s 100% \\% \\n ${spark.master} {this}\n"é"'
    assert_rows_equal(spark.sql(f"SELECT {sql_literal(text)}"), [(text,)])


@pytest.mark.parametrize(
    ("stored", "incoming", "expected"),
    [
        ("varchar(4)", "varchar(12)", "varchar(12)"),
        ("varchar(12)", "char(4)", "varchar(12)"),
        ("char(2)", "char(4)", "char(4)"),
        ("char(2)", "varchar(4)", "varchar(4)"),
        ("varchar(4)", "string", "string"),
        ("string", "varchar(4)", "string"),
        ("int", "bigint", "bigint"),
        ("bigint", "smallint", "bigint"),
        ("float", "double", "double"),
        ("decimal(15,2)", "decimal(10,4)", "decimal(17,4)"),
        ("decimal(5,2)", "int", "decimal(12,2)"),
        ("decimal(38,0)", "decimal(5,2)", None),
        ("date", "void", "date"),
        ("int", "string", None),
    ],
)
def test_find_wider_type(stored, incoming, expected):
    assert find_wider_type(stored, incoming) == expected
