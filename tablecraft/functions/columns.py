"""Helpers for quoting, resolving, combining and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, MapType

from tablecraft.errors import SchemaMismatchError

Expression = str | Column


def quote(name: str, relation: str | None = None) -> str:
    """Escape and quote ``name`` as a SQL identifier, optionally qualified by ``relation``."""
    identifier = "`" + name.replace("`", "``") + "`"
    return f"{relation}.{identifier}" if relation else identifier


def sql_literal(text: str | None) -> str:
    """Return ``text`` as a SQL literal, escaped to prevent variable substitution."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str, relation: str | None = None) -> Column:
    """Return the column named ``name``, without treating dots as struct field access."""
    return F.expr(quote(name, relation))


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a Column, or return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def resolve_column_name(name: str, columns: Iterable[str]) -> str | None:
    """Return the entry in ``columns`` matching ``name``, ignoring case as Spark does, or None."""
    return next(
        (candidate for candidate in columns if candidate.lower() == name.lower()), None
    )


def find_missing_columns(
    required: Iterable[str], available: Iterable[str]
) -> list[str]:
    """Return the ``required`` column names that are not in ``available``, ignoring case."""
    available_lower = {name.lower() for name in available}
    return [name for name in required if name.lower() not in available_lower]


def require_columns(
    required: Iterable[str], available: Iterable[str], relation_label: str
) -> None:
    """Raise ``SchemaMismatchError`` listing any ``required`` columns that are missing."""
    if missing := find_missing_columns(required, available):
        raise SchemaMismatchError(
            f"{relation_label} lacks the columns {', '.join(missing)}"
        )


def all_of(conditions: Iterable[Expression]) -> Column:
    """Combine the conditions with AND. Return a true literal if there are none."""
    return reduce(
        operator.and_, [as_column(cond) for cond in conditions] or [lit(True)]
    )


def filled(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns) or "true"
    )


def to_comparable_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that makes ``expr`` comparable and groupable: maps become sorted entry arrays."""
    if "map<" not in data_type.simpleString():
        return expr
    if isinstance(data_type, MapType):
        item_sql = to_comparable_sql("item", data_type.valueType)
        return f"sort_array(map_entries(transform_values({expr}, (_, item) -> {item_sql})))"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {to_comparable_sql('item', data_type.elementType)})"
    field_exprs = (
        f"{to_comparable_sql(quote(field.name, expr), field.dataType)} AS {quote(field.name)}"
        for field in data_type
    )
    return f"IF({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"


def build_comparable_exprs(
    df: DataFrame, columns: Sequence[str], relation: str | None = None
) -> list[str]:
    """Apply :func:`to_comparable_sql` to each of the given columns of ``df``."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    require_columns(columns, types, "The relation")
    return [
        to_comparable_sql(quote(name, relation), types[name.lower()])
        for name in columns
    ]


def build_comparable_struct(
    df: DataFrame, columns: Sequence[str], relation: str | None = None
) -> Column:
    """Pack the given columns of ``df`` into a struct for null-safe comparison."""
    exprs = build_comparable_exprs(df, columns, relation)
    return F.expr(
        f"struct({', '.join(f'{expr} AS _{i}' for i, expr in enumerate(exprs))})"
    )


def build_nulls_last_sort_key(columns: Iterable[str]) -> Column:
    """Return a sort key that orders rows by the given columns, ascending with nulls last."""
    sort_exprs = (f"{quote(name)} IS NULL, {quote(name)}" for name in columns)
    return F.expr(f"struct({', '.join(sort_exprs)})")
