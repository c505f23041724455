"""Seeds: typed tables loaded from CSV files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from tablecraft.catalog.publish import replace_table, tidying
from tablecraft.catalog.relations import RelationDefinition
from tablecraft.catalog.target import Target
from tablecraft.errors import RelationError, SchemaMismatchError
from tablecraft.functions.columns import column, find_missing_columns, require_columns
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import conform_to_schema, apply_type_overrides
from tablecraft.plans.loads import drop_loads, quarantine, quarantine_of
from tablecraft.plans.run import running
from tablecraft.session import IntermediateTables
from tablecraft.sources.csv import ValidatedLines, CsvFiles
from tablecraft.sources.csv_types import (
    CANDIDATE_TYPES,
    BYTES_SUFFIX,
    infer_types,
    stored_type,
)

logger = logging.getLogger(__name__)

ColumnTypes = Mapping[str, str | Sequence[str]]

SCHEMA_MISMATCH_REASON = "line does not fit the table"

# Declares a varchar column sized to its longest value in the first load, in bytes.
AUTO_WIDTH_VARCHAR = "varchar"

# Metadata key for CSV field types that are stricter than their column type, such as time of day.
_FIELD_TYPES_KEY = "field_types"


def load_seed(
    target: Target,
    files: CsvFiles,
    column_types: ColumnTypes | None = None,
    *,
    full_refresh: bool = False,
    context: Sequence[Column] = (),
) -> int:
    """Overwrite the target with the rows in ``files`` and return the loaded row count.

    For a new table or on ``full_refresh``, the declared ``column_types`` are used and the rest are
    inferred from all lines. Otherwise the table keeps its schema. Lines that do not match the
    schema are quarantined, replacing the previous load's rejected rows. A failed load leaves the
    existing table and its rejected rows unchanged.

    A column declared as ``AUTO_WIDTH_VARCHAR`` is sized to its values. A column declared with a
    list of types is inferred, and falls back to string if the inferred type is not in the list.
    ``context`` lists extra columns derived from each record's ``file``.
    """
    with running(target) as relation, IntermediateTables() as intermediates:
        if relation and relation.is_view:
            raise RelationError(
                f"{target.name} is a view and cannot be loaded from files"
            )
        header, lines_df = files.records(files.texts(), intermediates)
        if relation and not full_refresh:
            definition = relation.definition
        else:
            definition = _infer_definition(lines_df, header, column_types or {})

        validated_lines = ValidatedLines(lines_df, _get_field_types(definition, header))
        load_id = uuid.uuid4().hex
        quarantine(target, validated_lines.unsound(), load_id, SCHEMA_MISMATCH_REASON)
        try:
            types = get_declared_types(lines_df.select(*context)) | dict(
                definition.types
            )
            replace_table(
                target,
                conform_to_schema(validated_lines.sound(*context), types),
                definition,
            )
        except Exception:
            drop_loads(
                quarantine_of(target), lambda candidate_id: candidate_id == load_id
            )
            raise
        with tidying(target):
            drop_loads(
                quarantine_of(target), lambda candidate_id: candidate_id != load_id
            )
        row_count = target.read().count()
        logger.info("Loaded %d rows into %s", row_count, target.name)
    return row_count


def _infer_definition(
    lines_df: DataFrame, header: Sequence[str], declared_types: ColumnTypes
) -> RelationDefinition:
    require_columns(declared_types, header, "The header")
    if len({name.lower() for name in header}) < len(header):
        raise SchemaMismatchError(f"The header repeats a name: {', '.join(header)}")
    allowed_types = apply_type_overrides(
        dict.fromkeys(header, CANDIDATE_TYPES), declared_types
    )
    explicit_types = {
        name: dtype.lower()
        for name, dtype in allowed_types.items()
        if isinstance(dtype, str)
    }
    fixed_types = {
        name: dtype
        for name, dtype in explicit_types.items()
        if dtype != AUTO_WIDTH_VARCHAR
    }
    types = dict.fromkeys(header, "string") | fixed_types

    if columns_to_infer := find_missing_columns(header, fixed_types):
        valid_df = ValidatedLines(lines_df, types).sound()
        fields_df = valid_df.select(
            array(*map(column, columns_to_infer)).alias("fields")
        )
        for inferred in infer_types(fields_df).collect():
            name = columns_to_infer[inferred.column_index - 1]
            if name in explicit_types:
                types[name] = f"varchar({inferred.text_width}){BYTES_SUFFIX}"
            elif inferred.type_name in allowed_types[name]:
                types[name] = inferred.type_name
    strict_types = {
        name: dtype for name, dtype in types.items() if dtype != stored_type(dtype)
    }
    return RelationDefinition(
        {name: stored_type(dtype) for name, dtype in types.items()},
        notes={_FIELD_TYPES_KEY: strict_types},
    )


def _get_field_types(
    definition: RelationDefinition, header: Sequence[str]
) -> dict[str, str]:
    """Return the type each CSV field must have to match the table schema, in header order."""
    require_columns(header, definition.types, "Without a full refresh, the table")
    types = definition.types
    strict_types = definition.notes.get(_FIELD_TYPES_KEY, {})
    compatible_types = {
        name: dtype
        for name, dtype in strict_types.items()
        if stored_type(dtype) == types.get(name)
    }
    return apply_type_overrides(dict.fromkeys(header), {**types, **compatible_types})
