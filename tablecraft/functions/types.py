"""Helpers for SQL type strings, which preserve char/varchar lengths unlike DataFrame types."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tablecraft.functions.columns import quote, sql_literal

# Maximum number of decimal digits for each integer type, narrowest first.
INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
MAX_PRECISION = 38

# Spark reads char(n) and varchar(n) as string and stores the declared type under this metadata key.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def get_declared_types(df: DataFrame) -> dict[str, str]:
    """Return each column's declared SQL type, in column order."""
    return {
        field.name: field.metadata.get(_CHAR_VARCHAR_METADATA_KEY)
        or to_sql_type(field.dataType)
        for field in df.schema
    }


def with_declared_types(df: DataFrame, string_types: Mapping[str, str]) -> DataFrame:
    """Annotate string columns with ``char(n)`` or ``varchar(n)`` metadata, as table columns are."""
    for name, type_name in string_types.items():
        df = df.withMetadata(name, {_CHAR_VARCHAR_METADATA_KEY: type_name})
    return df


def to_sql_type(data_type: DataType) -> str:
    """Convert ``data_type`` to a SQL type string, with nested field names quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{data_type.toNullable().toDDL()}>"
    if isinstance(data_type, ArrayType):
        return f"array<{to_sql_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{to_sql_type(data_type.keyType)},{to_sql_type(data_type.valueType)}>"
        )
    return data_type.simpleString()


def text_width(type_name: str) -> int | None:
    """Return the length of a ``char(n)`` or ``varchar(n)`` type, or None for any other type."""
    match = re.fullmatch(r"(?:var)?char\(\s*(\d+)\s*\)", type_name, re.IGNORECASE)
    return int(match[1]) if match else None


def get_decimal_digits(type_name: str) -> tuple[int, int] | None:
    """Return ``(integer digits, scale)`` for an integer or decimal type, otherwise None."""
    if type_name in INTEGER_DIGITS:
        return INTEGER_DIGITS[type_name], 0
    match = re.fullmatch(
        r"decimal\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", type_name, re.IGNORECASE
    )
    if not match:
        return None
    scale = int(match[2] or 0)
    return int(match[1]) - scale, scale


def strip_length_limits(type_name: str) -> str:
    """Map ``char(n)`` and ``varchar(n)`` to ``string``, the type they have in a DataFrame."""
    return type_name if text_width(type_name) is None else "string"


def find_wider_type(target_type: str, source_type: str) -> str | None:
    """Return the narrowest type that holds all values of both types, or None if incompatible."""
    types = (target_type, source_type)
    if source_type in (target_type, "void"):
        return target_type
    if strip_length_limits(target_type) == strip_length_limits(source_type) == "string":
        if "string" in types:
            return "string"
        is_fixed_length = target_type.startswith("char") and source_type.startswith(
            "char"
        )
        if text_width(source_type) <= text_width(target_type):
            return target_type
        return source_type if is_fixed_length else f"varchar({text_width(source_type)})"
    if target_type in INTEGER_DIGITS and source_type in INTEGER_DIGITS:
        return max(types, key=INTEGER_DIGITS.get)
    if set(types) == {"float", "double"}:
        return "double"
    if get_decimal_digits(target_type) and get_decimal_digits(source_type):
        int_digits, scale = map(
            max, get_decimal_digits(target_type), get_decimal_digits(source_type)
        )
        return (
            f"decimal({int_digits + scale},{scale})"
            if int_digits + scale <= MAX_PRECISION
            else None
        )
    return None


def build_strict_cast_sql(name: str, type_name: str) -> str:
    """Return SQL that casts a column and fails on invalid values, regardless of ANSI mode."""
    col_sql = quote(name)
    cast_sql = f"TRY_CAST({col_sql} AS {strip_length_limits(type_name)})"
    message_sql = (
        f"{sql_literal(f'Cannot convert {name} to {type_name}: ')} || string({col_sql})"
    )
    return f"IF({col_sql} IS NOT NULL AND {cast_sql} IS NULL, raise_error({message_sql}), {cast_sql})"
