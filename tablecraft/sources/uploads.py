"""Read CSV uploads archived in a table and unpack them into files.

A line-level archive has the columns ``folder`` (the dataset), ``file_id``, ``line_no`` (1 is the
header) and ``line``. A file-level archive has ``file_id`` and ``content``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    substring_index,
    when,
)

from tablecraft.operators.joins import anti_join
from tablecraft.session import isolated_write_options, resolve_hadoop_path
from tablecraft.sources.csv import CsvFiles, parse_header, split_fields, with_fields
from tablecraft.sources.csv_types import infer_types

_HEADER_LINE_NUMBER = 1
_LINES_PER_FILE = 2**18
_UPLOAD_PARTITION_COLUMN = "from_upload"


def get_data_lines(uploads_df: DataFrame) -> DataFrame:
    """Return all lines except headers."""
    return uploads_df.filter(col("line_no") != _HEADER_LINE_NUMBER)


def get_header_names(uploads_df: DataFrame) -> list[str]:
    """Return one dataset's column names, or ``[]`` if its header is missing or malformed."""
    return (
        _get_header(uploads_df)
        .select(parse_header(split_fields(col("line"))))
        .first()[0]
        or []
    )


def unpack_uploads(
    uploads_df: DataFrame, path: str, columns: Sequence[str] | None = None
) -> CsvFiles:
    """Write one dataset's uploads to the directory ``path``, skipping those already written.

    Large uploads are split into several files so that no single task has to write a whole upload.
    Each file starts with the dataset's header, taken from the lowest ``file_id``. Fields are mapped
    to columns by position.
    """
    partition_key = format_string(
        "%d_%d", "file_id", expr(f"line_no DIV {_LINES_PER_FILE}")
    )
    lines_df = uploads_df.withColumn(_UPLOAD_PARTITION_COLUMN, partition_key)
    header = coalesce(_get_header(uploads_df).scalar(), lit(""))
    headers_df = (
        lines_df.select(_UPLOAD_PARTITION_COLUMN).distinct().withColumn("line", header)
    )
    data_df = get_data_lines(lines_df).select(
        _UPLOAD_PARTITION_COLUMN, "line_no", "line"
    )
    new_df = _filter_unwritten_lines(
        data_df.unionByName(headers_df, allowMissingColumns=True), path
    )
    _write_lines(
        new_df.repartition(_UPLOAD_PARTITION_COLUMN).sortWithinPartitions(
            _UPLOAD_PARTITION_COLUMN, "line_no"
        ),
        path,
    )
    spark = uploads_df.sparkSession
    return CsvFiles(spark, path, columns, by_position=True, keep_carriage_returns=True)


def unpack_archived_files(
    uploads_df: DataFrame, path: str, columns: Sequence[str]
) -> CsvFiles:
    """Write archived files to the directory ``path``, skipping those already written."""
    # The writer appends an LF to each file, which must not turn a trailing CR into a line ending.
    content = col("content")
    without_trailing_lf = when(
        content.endswith("\n"), left(content, length(content) - 1)
    )
    text = without_trailing_lf.when(
        content.endswith("\r"), concat(content, lit("\r"))
    ).otherwise(content)
    files_df = uploads_df.select(
        col("file_id").cast("string").alias(_UPLOAD_PARTITION_COLUMN),
        text.alias("line"),
    )
    _write_lines(_filter_unwritten_lines(files_df, path), path)
    return CsvFiles(uploads_df.sparkSession, path, columns, multiline=True)


def extract_upload_id(file_path: Column) -> Column:
    """Extract the source upload's ``file_id`` from the path of an unpacked file."""
    return substring_index(_extract_upload_partition(file_path), "_", 1).try_cast(
        "bigint"
    )


def infer_upload_types(uploads_df: DataFrame) -> DataFrame:
    """Run :func:`~tablecraft.sources.csv_types.infer_types` on all datasets and add column names.

    Lines are aggregated by field count, and only the aggregate matching the header's field count is
    used, so the lines themselves are never joined or shuffled.
    """
    headers_df = (
        uploads_df.filter(col("line_no") == _HEADER_LINE_NUMBER)
        .groupBy("folder")
        .agg(split_fields(min_by("line", "file_id")).alias("fields"))
    )
    field_count = array_size("fields").alias("width")
    null_rows_df = headers_df.selectExpr(
        "folder", "array_repeat(NULL, size(fields)) AS fields"
    )
    lines_df = with_fields(get_data_lines(uploads_df)).select("folder", "fields")
    types_df = infer_types(
        lines_df.unionByName(null_rows_df).select("*", field_count), ["folder", "width"]
    )
    columns_df = headers_df.select(
        "folder", field_count, posexplode("fields").alias("place", "column_name")
    )
    return (
        columns_df.withColumn("column_index", col("place") + 1)
        .join(types_df, ["folder", "width", "column_index"])
        .drop("width", "place")
    )


def _get_header(uploads_df: DataFrame) -> DataFrame:
    headers_df = uploads_df.filter(col("line_no") == _HEADER_LINE_NUMBER)
    return headers_df.agg(min_by("line", "file_id").alias("line"))


def _extract_upload_partition(file_path: Column) -> Column:
    return regexp_extract(file_path, rf"/{_UPLOAD_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1)


def _filter_unwritten_lines(lines_df: DataFrame, path: str) -> DataFrame:
    fs, hadoop_path = resolve_hadoop_path(lines_df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return lines_df
    existing_df = CsvFiles(lines_df.sparkSession, path).texts()
    partitions_df = existing_df.select(
        _extract_upload_partition(col("file")).alias(_UPLOAD_PARTITION_COLUMN)
    )
    return anti_join(lines_df, partitions_df, [_UPLOAD_PARTITION_COLUMN])


def _write_lines(lines_df: DataFrame, path: str) -> None:
    writer = (
        lines_df.select(_UPLOAD_PARTITION_COLUMN, "line")
        .write.mode("append")
        .partitionBy(_UPLOAD_PARTITION_COLUMN)
    )
    writer.options(**isolated_write_options()).text(path, lineSep="\n")
