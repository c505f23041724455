"""Schema evolution: resolve a target table's new schema and conform DataFrames to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablecraft.errors import SchemaMismatchError, SettingError
from tablecraft.functions.columns import (
    resolve_column_name,
    find_missing_columns,
    quote,
    require_columns,
    sql_literal,
)
from tablecraft.functions.types import (
    build_strict_cast_sql,
    get_declared_types,
    text_width,
    strip_length_limits,
    find_wider_type,
)

SCHEMA_CHANGE_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def validate_policy(policy: str) -> None:
    """Raise ``SettingError`` if the schema change policy is unknown."""
    if policy not in SCHEMA_CHANGE_POLICIES:
        raise SettingError(
            f"Unknown policy {policy!r}; expected one of {', '.join(SCHEMA_CHANGE_POLICIES)}"
        )


def evolve_types(
    target_types: Mapping[str, str],
    source_types: Mapping[str, str],
    policy: str = "ignore",
) -> dict[str, str]:
    """Return the target's column types after loading a source with ``source_types``.

    Every policy widens a column whose source type is wider, and no policy narrows one.

    - ``ignore`` keeps the target columns and requires all of them in the source.
    - ``fail`` rejects added columns, removed columns and incompatible type changes.
    - ``append_new_columns`` adds new columns and keeps those missing from the source.
    - ``sync_all_columns`` adds columns, drops columns and changes types to match the source.
    """
    validate_policy(policy)
    added = find_missing_columns(source_types, target_types)
    removed = find_missing_columns(target_types, source_types)
    evolved_types, changed_types = dict(target_types), {}
    for name in find_missing_columns(target_types, removed):
        source_type = source_types[resolve_column_name(name, source_types)]
        if wider_type := find_wider_type(target_types[name], source_type):
            evolved_types[name] = wider_type
        else:
            changed_types[name] = source_type

    if policy == "ignore":
        _raise_on_violations(policy, missing=removed)
        return evolved_types
    if policy == "fail":
        _raise_on_violations(
            policy, missing=removed, new=added, retyped=list(changed_types)
        )
        return evolved_types
    if policy == "sync_all_columns":
        evolved_types = {
            name: data_type
            for name, data_type in (evolved_types | changed_types).items()
            if name not in removed
        }
    return evolved_types | {name: source_types[name] for name in added}


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``types``, matched case-insensitively; missing ones are null."""
    source_types = {
        name: strip_length_limits(data_type)
        for name, data_type in get_declared_types(df).items()
    }
    target_types = {
        name: strip_length_limits(data_type) for name, data_type in types.items()
    }
    if list(source_types.items()) == list(target_types.items()):
        return df

    def build_column_sql(name: str) -> str:
        source_name = resolve_column_name(name, source_types)
        if source_name is None:
            return f"CAST(NULL AS {target_types[name]})"
        return (
            quote(source_name)
            if source_types[source_name] == target_types[name]
            else build_strict_cast_sql(source_name, target_types[name])
        )

    return df.selectExpr(
        *(f"{build_column_sql(name)} AS {quote(name)}" for name in target_types)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns of ``df`` that are listed in ``types``, preserving column order."""
    return conform_to_schema(df, apply_type_overrides(get_declared_types(df), types))


def profile_cast_losses(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Dry-run :func:`cast_columns` in a single scan, reporting data loss per column without failing.

    Of the ``non_null`` values, ``refused`` counts those that do not fit ``new_type`` and would fail
    the change. ``altered`` counts those that fit but do not round-trip, e.g. due to precision loss.
    """
    current_types = get_declared_types(df)

    def build_stats_sql(name: str, new_type: str) -> str:
        quoted_name = quote(name)
        max_length = text_width(new_type)
        cast_sql = f"TRY_CAST({quoted_name} AS {strip_length_limits(new_type)})"
        fits_sql = (
            f"{cast_sql} IS NOT NULL"
            if max_length is None
            else f"length({cast_sql}) <= {max_length}"
        )
        round_trip_sql = f"TRY_CAST({cast_sql} AS {strip_length_limits(current_types[resolve_column_name(name, current_types)])})"
        return f"""struct(
            {sql_literal(name)} AS column_name, {sql_literal(new_type)} AS new_type,
            count({quoted_name}) AS non_null, count({quoted_name}) - count_if({fits_sql}) AS refused,
            count_if({fits_sql} AND NOT {round_trip_sql} <=> {quoted_name}) AS altered
        )"""

    require_columns(types, current_types, "The table")
    stats_sql = ", ".join(
        build_stats_sql(name, new_type) for name, new_type in types.items()
    )
    return df.selectExpr(f"array({stats_sql}) AS tallies").selectExpr("inline(tallies)")


def apply_type_overrides(
    types: Mapping[str, str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Return ``types`` with ``overrides`` applied to the columns present in both."""
    return {
        name: overrides.get(resolve_column_name(name, overrides), data_type)
        for name, data_type in types.items()
    }


def _raise_on_violations(policy: str, **violations: list[str]) -> None:
    messages = [
        f"{kind} columns {', '.join(names)}"
        for kind, names in violations.items()
        if names
    ]
    if messages:
        raise SchemaMismatchError(
            f"Policy {policy!r} refuses a source with {'; '.join(messages)}"
        )
