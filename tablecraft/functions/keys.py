"""Helpers for business keys, surrogate keys and row hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    rpad,
    split_part,
    substring,
    substring_index,
    typeof,
    upper,
    when,
)

from tablecraft.functions.columns import (
    Expression,
    as_column,
    column,
    build_comparable_exprs,
    resolve_column_name,
)

Key = Expression | Sequence[Expression]


def normalize_key(key: Key | None) -> list[Expression]:
    """Normalize a single, composite or empty key to a list of columns or expressions."""
    if isinstance(key, Column):
        return [key]
    if not key:
        return []
    return [key] if isinstance(key, str) else list(key)


def get_key_column_names(key: Key | None) -> list[str]:
    """Return the names of the helper columns added by :func:`with_key_columns`."""
    return [f"_key_{index}" for index in range(len(normalize_key(key)))]


def resolve_key_columns(df: DataFrame, key: Key | None) -> list[Column]:
    """Resolve the key against ``df``. Strings that match no column name are parsed as SQL."""
    return [
        (
            column(expr)
            if isinstance(expr, str) and resolve_column_name(expr, df.columns)
            else as_column(expr)
        )
        for expr in normalize_key(key)
    ]


def with_key_columns(df: DataFrame, key: Key | None) -> DataFrame:
    """Add the key's values as helper columns, so that expressions can be used as join keys."""
    return df.withColumns(
        dict(zip(get_key_column_names(key), resolve_key_columns(df, key)))
    )


def surrogate_key(*exprs: Expression, max_length: int | None = None) -> Column:
    """Return the uppercase hex MD5 of the values as strings, joined by ``|``. It is never null.

    Nulls become empty strings and timestamps are formatted with six fractional digits. Use
    ``max_length`` to match the keys of databases that hash each value as ``varchar(max_length)``.
    """
    string_cols = [_canonical_text(as_column(expr)) for expr in exprs]
    if max_length is not None:
        string_cols = [substring(col, 1, max_length) for col in string_cols]
    return upper(md5(concat_ws("|", *string_cols)))


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns that also depends on which of them are null."""
    exprs = build_comparable_exprs(df, columns)
    return F.expr(f"xxhash64({', '.join(f'{expr}, {expr} IS NULL' for expr in exprs)})")


def _canonical_text(col: Column) -> Column:
    # Use a cast because date_format would convert a TIMESTAMP_NTZ through the session time zone.
    text = col.cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    padded = concat(substring_index(text, ".", 1), lit("."), fraction)
    is_timestamp = typeof(col).startswith("timestamp")
    return coalesce(when(is_timestamp, padded).otherwise(text), lit(""))
