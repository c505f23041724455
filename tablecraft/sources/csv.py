"""Strict CSV parsing that never drops a record.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes escaped by
doubling. Any other quoting is malformed. Empty fields, quoted or not, are null, and whitespace is
not trimmed. Spark's CSV reader would silently skip blank lines and repair malformed quoting, so
files are read as text and split into records and fields with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    explode,
    expr,
    format_string,
    get,
    inline_outer,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tablecraft.errors import SchemaMismatchError
from tablecraft.functions.columns import (
    column,
    find_missing_columns,
    quote,
    sql_literal,
)
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables
from tablecraft.sources.csv_types import parse_value

WHOLE_LINE_LABEL = "(line)"

# Possessive quantifiers avoid backtracking and stack overflows, regardless of input length.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
# For finding record boundaries: an unclosed field runs to EOF, and a stray quote is a literal.
_LENIENT_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}?+)?+[^,\n]*+"
_RECORD_PATTERN = rf"(?!\z){_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\n?"


@dataclass(frozen=True)
class CsvFiles:
    """Reader for the CSV files under ``path``, each with a header. Blank lines count as records.

    Attributes:
        columns: Column names. Defaults to those in the first file's header.
        by_position: Whether to map fields by position, ignoring the headers. Otherwise each file's
            header must list exactly these columns, in any order, or its records are invalid.
        multiline: Whether quoted fields may contain line breaks. Record boundaries then depend on
            all preceding text, so each file is read by a single task and must be under 2 GB.
        keep_carriage_returns: Whether to treat the CR of a CRLF line ending as data.
        encoding: File encoding. It must encode a line feed as the single byte 0x0A.
    """

    spark: SparkSession = field(repr=False)
    path: str
    columns: Sequence[str] | None = None
    by_position: bool = False
    multiline: bool = False
    keep_carriage_returns: bool = False
    encoding: str = "UTF-8"

    def texts(self) -> DataFrame:
        """Read the files as raw text, in the format expected by :meth:`records`."""
        return self._load(self.spark.read)

    def arriving_texts(self, max_bytes_per_trigger: int) -> DataFrame:
        """Stream new files under the path in size-limited batches, as in :meth:`texts`."""
        return self._load(
            self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger)
        )

    def records(
        self, text_df: DataFrame, intermediates: IntermediateTables
    ) -> tuple[list[str], DataFrame]:
        """Return the column names and the non-header records as ``file``, ``line`` and ``fields``.

        ``fields`` follows the order of the column names, and is null if the quoting or header is
        malformed. Records are parsed once and materialized in ``intermediates``.
        """
        # Each task reads its file split sequentially, so this orders all records within a file.
        position = struct("part", monotonically_increasing_id()).alias("place")
        parsed_df = intermediates.store(
            with_fields(self._lines(text_df).select("file", position, "line"))
        )
        headers_df = intermediates.store(
            parsed_df.groupBy("file")
            .agg(F.min("place").alias("top"), min_by("fields", "place").alias("header"))
            .withColumn("header", parse_header(col("header")))
        )
        names = list(
            self.columns or headers_df.agg(min_by("header", "file")).first()[0] or ()
        )
        if not names:
            raise SchemaMismatchError(f"No readable header in {self.path}")

        header_indices = [
            array_position("header", name).cast("int") - 1 for name in names
        ]
        header_matches = (sort_array("header") == sort_array(lit(names))).alias("named")
        column_order_df = headers_df.select(
            "file", "top", header_matches, array(*header_indices).alias("order")
        )
        is_valid = col("named") & (array_size("fields") == len(names))
        reordered = array(*(get("fields", col("order")[i]) for i in range(len(names))))
        fields = col("fields") if self.by_position else when(is_valid, reordered)
        data_df = lookup(parsed_df, column_order_df, ["file"], "inner").filter(
            "place != top"
        )
        return names, data_df.select("file", "line", fields.alias("fields"))

    def _load(self, reader) -> DataFrame:
        text_df = reader.text(self.path, self.multiline, "\n", recursiveFileLookup=True)
        return text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS part",
            "value AS line",
        )

    def _lines(self, text_df: DataFrame) -> DataFrame:
        """Return one ``line`` per record, with the line terminator removed."""
        if self.encoding.upper() != "UTF-8":
            text_df = text_df.withColumn(
                "line", decode(col("line").cast("binary"), self.encoding)
            )
        line = col("line")
        terminator = "\n" if self.multiline else ""
        if self.multiline:
            without_bom = when(
                line.startswith("\ufeff"), substr(line, lit(2))
            ).otherwise(line)
            records = regexp_extract_all(without_bom, lit(_RECORD_PATTERN), lit(0))
            text_df = text_df.withColumn("line", explode(records))
        strip_cr = line.endswith(f"\r{terminator}") & lit(
            not self.keep_carriage_returns
        )
        strip_length = when(strip_cr, len(terminator) + 1).when(line.endswith("\n"), 1)
        return text_df.withColumn(
            "line", coalesce(left(line, length(line) - strip_length), line)
        )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    raw_fields = when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )
    return transform(raw_fields, _unquote)


def parse_header(header: Column) -> Column:
    """Return a header's column names, replacing empty names with ``column_<n>``."""
    return transform(
        header,
        lambda name, index: coalesce(name, format_string("column_%d", index + 1)),
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array column parsed from ``line``."""
    return _with_column_evaluated_once(lines_df, "fields", split_fields(col("line")))


class ValidatedLines:
    """Validates rows with ``line`` and ``fields`` columns against the expected column types.

    Valid lines are processed entirely in generated code; error details are built only for
    invalid lines.
    """

    def __init__(self, lines_df: DataFrame, types: Mapping[str, str]):
        self._names = list(types)
        self._context = [
            column(name) for name in find_missing_columns(lines_df.columns, ["fields"])
        ]
        indices = range(len(types))
        text_cols = {f"_text_{i}": get("fields", i) for i in indices}
        value_cols = {
            f"_value_{i}": parse_value(column(f"_text_{i}"), type_name)
            for i, type_name in enumerate(types.values())
        }
        self._complete = f"array_size(fields) <=> {len(types)}"
        self._fits = [f"(_text_{i} IS NULL OR _value_{i} IS NOT NULL)" for i in indices]
        is_valid = expr(" AND ".join([self._complete, *self._fits]))
        parsed_df = lines_df.withColumns(text_cols).withColumns(value_cols)
        self._checked = _with_column_evaluated_once(parsed_df, "_sound", is_valid)

    def sound(self, *extra_cols: Column) -> DataFrame:
        """Return the valid lines as typed columns, preceded by any ``extra_cols``."""
        value_cols = (
            expr(f"_value_{i} AS {quote(name)}") for i, name in enumerate(self._names)
        )
        return self._checked.filter("_sound").select(*extra_cols, *value_cols)

    def unsound(self) -> DataFrame:
        """Return the invalid lines, each with a ``faults`` array of validation errors."""

        def build_error_sql(name: str, value_sql: str) -> str:
            return (
                f"struct({sql_literal(name)} AS column_name, {value_sql} AS bad_value)"
            )

        type_errors_sql = ", ".join(
            f"IF({self._fits[i]}, NULL, {build_error_sql(name, f'_text_{i}')})"
            for i, name in enumerate(self._names)
        )
        errors_sql = f"IF({self._complete}, array({type_errors_sql}), array({build_error_sql(WHOLE_LINE_LABEL, 'line')}))"
        invalid_df = self._checked.filter("NOT _sound")
        return invalid_df.select(
            *self._context, array_compact(expr(errors_sql)).alias("faults")
        )

    def faults(self) -> DataFrame:
        """Return one row per validation error, with its ``column_name`` and ``bad_value``.

        Malformed quoting or a wrong field count is reported as one error on the column ``(line)``.
        """
        # With plain inline, Spark would infer a filter that builds the error array for every line.
        return self.unsound().select(*self._context, inline_outer("faults"))


def _unquote(raw: Column) -> Column:
    unescaped = replace(substr(raw, lit(2), length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unescaped)
        .otherwise(raw)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # A plain projection would be inlined and re-evaluated in every filter that references it.
    return df.select("*", explode(array(value)).alias(name))
