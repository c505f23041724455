"""Jobs that load the uploaded price lists, branch register and account notes as seed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tablecraft.catalog.docs import Description, Docs
from tablecraft.catalog.target import Target
from tablecraft.functions.columns import column, sql_literal
from tablecraft.jobs.warehouse import COMPUTE_STATS_HOOKS, Warehouse
from tablecraft.plans.loads import quarantine_of
from tablecraft.plans.seed import AUTO_WIDTH_VARCHAR, load_seed
from tablecraft.plans.table import build_table
from tablecraft.session import create_report_df
from tablecraft.sources.csv import ValidatedLines, CsvFiles, with_fields
from tablecraft.sources.csv_types import parse_value
from tablecraft.sources.uploads import (
    get_data_lines,
    get_header_names,
    infer_upload_types,
    unpack_uploads,
    unpack_archived_files,
    extract_upload_id,
)

PRICE_TYPES = {
    "sku": "string",
    "title": "string",
    "price": "double",
    "stock": "int",
    "barcode": "bigint",
    "active": "boolean",
    "valid_on": "date",
    "changed_at": "timestamp_ntz",
    "cutoff": "time",
    "note": "string",
}
BRANCH_TYPES = {
    "branch_no": "bigint",
    "postal_code": "varchar(5)",
    "sort_order": "string",
    "area": "double",
    "rent": "decimal(12,2)",
    "opened_on": "date",
    "staffed": "boolean",
}
NOTE_TYPES = {
    "note_id": "bigint",
    "account_id": "bigint",
    "noted_on": "date",
    "address": "string",
    "body": "string",
}

_VARCHAR_PRICE_COLUMNS = ("sku", "title", "note")
_COLUMN_REPORT_SCHEMA = """
    column_index int, column_name string, stored_type string, row_count bigint, non_null bigint
"""
_WIDTH_REPORT_SCHEMA = """
    phase string, column_name string, stored_type string, too_long bigint, row_count bigint,
    non_null bigint
"""
_DECLARED_BRANCH_COLUMNS = ("branch_no", "postal_code", "rent")
_PRICE_DOCS = Docs(
    Description("The uploaded price list, one row per line", "Prices"),
    {"sku": Description("The article number, with its leading zeros", "SKU")},
)


def uploaded_files(
    house: Warehouse, folder: str, columns: Sequence[str] | None = None
) -> CsvFiles:
    """Unpack one dataset from the upload archive into the job's workspace."""
    return unpack_uploads(
        _read_uploaded_lines(house, folder), house.workspace.folder(folder), columns
    )


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price list with inferred types, keeping ``sku`` a string for its leading zeros."""
    warehouse = Warehouse(spark, data_dir)
    files = uploaded_files(warehouse, "price_list", list(PRICE_TYPES))
    hooks = replace(COMPUTE_STATS_HOOKS, pre=[f"REFRESH {sql_literal(files.path)}"])
    prices = warehouse.target("prices", docs=_PRICE_DOCS, hooks=hooks)
    candidate_types = {
        name: _get_lossless_types(target_type)
        for name, target_type in PRICE_TYPES.items()
    }
    load_seed(prices, files, candidate_types | {"sku": "string"})
    return _conform_to_schema(prices.read(), PRICE_TYPES)


def load_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch register using its raw header names, with three declared column types."""
    warehouse = Warehouse(spark, data_dir)
    branches = warehouse.target("branches")
    files = uploaded_files(warehouse, "branches")
    header = get_header_names(_read_uploaded_lines(warehouse, "branches"))
    column_names = header if len(header) == len(BRANCH_TYPES) else list(BRANCH_TYPES)
    column_types = {
        source_name: (
            target_type
            if target_name in _DECLARED_BRANCH_COLUMNS
            else _get_lossless_types(target_type)
        )
        for source_name, (target_name, target_type) in zip(
            column_names, BRANCH_TYPES.items()
        )
    }
    load_seed(branches, replace(files, columns=column_names), column_types)
    return _conform_to_schema(branches.read(), BRANCH_TYPES)


def reload_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the prices table with the new price list, enforcing the existing schema."""
    warehouse = Warehouse(spark, data_dir)
    prices = warehouse.target("prices")
    column_names = list(PRICE_TYPES)
    load_seed(
        prices, uploaded_files(warehouse, "price_list", column_names), PRICE_TYPES
    )
    load_seed(prices, uploaded_files(warehouse, "price_list_new", column_names))
    return prices.read()


def refresh_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table's data and schema from the new price list and return column statistics.

    Return an empty report if the new price list has no readable header.
    """
    warehouse = Warehouse(spark, data_dir)
    prices = warehouse.target("prices")
    load_seed(
        prices, uploaded_files(warehouse, "price_list", list(PRICE_TYPES)), PRICE_TYPES
    )
    if not (
        column_names := get_header_names(
            _read_uploaded_lines(warehouse, "price_list_new")
        )
    ):
        return create_report_df(spark, [], _COLUMN_REPORT_SCHEMA)
    load_seed(
        prices,
        uploaded_files(warehouse, "price_list_new", column_names),
        full_refresh=True,
    )
    prices_df = prices.read()
    column_stats = [
        struct(
            lit(index).alias("column_index"),
            lit(name).alias("column_name"),
            lit(stored_type).alias("stored_type"),
            count("*").alias("row_count"),
            count(column(name)).alias("non_null"),
        )
        for index, (name, stored_type) in enumerate(prices_df.dtypes, start=1)
    ]
    return prices_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def hold_prices_to_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer varchar widths from the price list and enforce them when loading the new one."""
    warehouse = Warehouse(spark, data_dir)
    prices = warehouse.target("prices")
    column_names = list(PRICE_TYPES)
    column_types = dict.fromkeys(column_names, "string") | dict.fromkeys(
        _VARCHAR_PRICE_COLUMNS, AUTO_WIDTH_VARCHAR
    )
    report_rows = []
    for phase, folder in {"load": "price_list", "reload": "price_list_new"}.items():
        load_seed(prices, uploaded_files(warehouse, folder, column_names), column_types)
        report_rows += [(phase, *stats) for stats in _describe_widths(prices)]
    return create_report_df(spark, report_rows, _WIDTH_REPORT_SCHEMA)


def load_account_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account notes from CSV files with multiline fields and varying column order."""
    warehouse = Warehouse(spark, data_dir)
    files = unpack_archived_files(
        warehouse.read("csv_files"),
        warehouse.workspace.folder("notes"),
        list(NOTE_TYPES),
    )
    notes = warehouse.target("account_notes")
    load_seed(
        notes,
        files,
        NOTE_TYPES,
        context=[extract_upload_id(col("file")).alias("file_id")],
    )
    return notes.read()


def suggest_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a SQL type for every column of every uploaded dataset, without sampling."""
    inferred_types_df = infer_upload_types(Warehouse(spark, data_dir).read("csv_lines"))
    return inferred_types_df.select(
        "folder", "column_index", "column_name", "sql_type", "non_null"
    )


def new_price_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every validation error in the new price list, with its file, line and column."""
    warehouse = Warehouse(spark, data_dir)
    validated_lines = ValidatedLines(
        with_fields(get_data_lines(_read_uploaded_lines(warehouse, "price_list_new"))),
        PRICE_TYPES,
    )
    errors_df = validated_lines.faults().select(
        "file_id", "line_no", "column_name", "bad_value"
    )
    return build_table(warehouse.target("price_faults"), errors_df)


def _read_uploaded_lines(house: Warehouse, folder: str) -> DataFrame:
    return house.read("csv_lines").filter(col("folder") == folder)


def _describe_widths(prices: Target) -> list[tuple]:
    """Return each varchar column's name, stored type, and too-long, row and non-null counts."""
    errors_expr = (
        "inline(from_json(record, 'faults array<struct<column_name: string>>').faults)"
    )
    error_counts_df = (
        quarantine_of(prices)
        .read()
        .selectExpr(errors_expr)
        .groupBy("column_name")
        .count()
    )
    too_long_counts = dict(error_counts_df.collect())
    column_types = prices.stored_table().definition.types
    row_count, *non_null_counts = (
        prices.read().agg(*map(count, ["*", *_VARCHAR_PRICE_COLUMNS])).first()
    )
    return [
        (
            name,
            column_types[name],
            too_long_counts.get(name, 0),
            row_count,
            non_null_count,
        )
        for name, non_null_count in zip(_VARCHAR_PRICE_COLUMNS, non_null_counts)
    ]


def _get_lossless_types(target_type: str) -> list[str]:
    """Return the types that inference may choose without losing data such as leading zeros."""
    integer_types = ["int", "bigint", "decimal(38,0)"]
    return (
        [*integer_types, target_type]
        if target_type in ("int", "bigint", "double")
        else [target_type]
    )


def _conform_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Rename and cast columns by position to the expected schema, regardless of inferred types.

    Values that cannot be parsed as the target type become null.
    """

    def cast_if_needed(value: Column, source_type: str, target_type: str) -> Column:
        return (
            value
            if source_type == target_type
            else parse_value(value.cast("string"), target_type)
        )

    column_pairs = zip(df.dtypes, target_types.items(), strict=True)
    return df.select(
        *(
            cast_if_needed(column(source_name), source_type, target_type).alias(
                target_name
            )
            for (source_name, source_type), (target_name, target_type) in column_pairs
        )
    )
