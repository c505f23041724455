"""Type parsing and schema inference for CSV values.

The accepted formats are deliberately stricter than Spark's casts: values are never trimmed or
rounded to fit a type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    when,
)

from tablecraft.functions.columns import column
from tablecraft.functions.types import get_decimal_digits, text_width

_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    **dict.fromkeys(
        ("tinyint", "smallint", "int", "integer", "bigint"), _INTEGER_PATTERN
    ),
    **dict.fromkeys(("float", "double"), _NUMBER_PATTERN),
    "date": _DATE_PATTERN,
    **dict.fromkeys(("timestamp", "timestamp_ntz"), f"{_DATE_PATTERN} {_TIME_PATTERN}"),
    "time": _TIME_PATTERN,
}

# Inference candidates in priority order, each mapped to its relational database type.
CANDIDATE_TYPES = {
    "boolean": "decimal(1)",
    "int": "int",
    "bigint": "bigint",
    "decimal(38,0)": "decimal(38,0)",
    "double": "float",
    "date": "date",
    "timestamp_ntz": "timestamp",
    "time": "time",
}

# Minimum width of a database text column, and the default width when it has no non-null values.
MIN_TEXT_WIDTH = 16
DEFAULT_TEXT_WIDTH = 64

# Suffix on varchar(n) indicating that n counts UTF-8 bytes rather than characters.
BYTES_SUFFIX = " bytes"

_TYPE_BITS = {name: 1 << index for index, name in enumerate(CANDIDATE_TYPES)}


def stored_type(type_name: str) -> str:
    """Return the Spark type used to store ``type_name``. Times of day are stored as strings."""
    return "string" if type_name == "time" else type_name.removesuffix(BYTES_SUFFIX)


def parse_value(text: Column, type_name: str) -> Column:
    """Parse ``text`` as ``type_name``, returning null if it is malformed or out of range."""
    if (width := text_width(stored_type(type_name))) is not None:
        length_fn = octet_length if type_name.endswith(BYTES_SUFFIX) else length
        return when(length_fn(text) <= width, text)
    value = text.try_cast(stored_type(type_name))
    pattern = _get_type_pattern(type_name)
    return when(_matches_pattern(text, pattern), value) if pattern else value


def infer_types(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Infer a type for each position in the ``fields`` array, without sampling.

    Returns one row per group and 1-based ``column_index``, with ``type_name`` (the first candidate
    compatible with every value), ``sql_type`` (the database type), ``text_width`` (the width as a
    database text column) and ``non_null`` (the non-null count). Each value is reduced to a bitmask
    of compatible types, so each task shuffles only one small row per column.
    """
    text = col("_text")
    type_checks = {
        name: col("_fits").bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()
    }
    width = greatest(coalesce("_bytes", lit(DEFAULT_TEXT_WIDTH)), lit(MIN_TEXT_WIDTH))
    type_name = coalesce(
        *(when(check, name) for name, check in type_checks.items()), lit("string")
    )
    sql_type = coalesce(
        *(when(check, CANDIDATE_TYPES[name]) for name, check in type_checks.items()),
        format_string("varchar(%d)", width),
    )
    return (
        df.select(
            *map(column, group_cols), posexplode("fields").alias("_position", "_text")
        )
        .groupBy(*map(column, group_cols), (col("_position") + 1).alias("column_index"))
        .agg(
            bit_and(_compatible_types_mask(text)).alias("_fits"),
            F.max(octet_length(text)).alias("_bytes"),
            count(text).alias("non_null"),
        )
        .withColumns(
            {"type_name": type_name, "sql_type": sql_type, "text_width": width}
        )
        .drop("_fits", "_bytes")
    )


def _get_type_pattern(type_name: str) -> str | None:
    if type_name in _TYPE_PATTERNS or not (digits := get_decimal_digits(type_name)):
        return _TYPE_PATTERNS.get(type_name)
    integer_digits, scale = digits
    return (
        rf"-?[0-9]{{1,{max(integer_digits, 1)}}}(\.[0-9]{{1,{scale}}})?"
        if scale
        else _INTEGER_PATTERN
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _compatible_types_mask(text: Column) -> Column:
    number = text.try_cast("decimal(38,0)")
    range_checks = {
        "int": number.between(-(2**31), 2**31 - 1),
        "bigint": number.between(-(2**63), 2**63 - 1),
        "decimal(38,0)": number.isNotNull(),
    }
    integer_mask = sum(
        when(check, _TYPE_BITS[name]).otherwise(0)
        for name, check in range_checks.items()
    )
    mask = when(text.isNull(), None).when(
        _matches_pattern(text, _INTEGER_PATTERN), integer_mask + _TYPE_BITS["double"]
    )
    for name in CANDIDATE_TYPES:
        if name not in range_checks:
            mask = mask.when(parse_value(text, name).isNotNull(), _TYPE_BITS[name])
    return mask.otherwise(0)
