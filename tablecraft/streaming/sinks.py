"""Streaming sinks whose final table is independent of arrival order, batch size and restarts.

Each function returns a ``Sink``: start its ``writer`` with a trigger of your choice, or pass it to
:func:`~tablecraft.streaming.micro_batches.process_available`. No sink uses a watermark, so late
records are never dropped. All state is kept in tables, so there is no unbounded state store.
``sequence_col`` always names the column that uniquely identifies a record and increases for newer
records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, some

from tablecraft.catalog.relations import set_metadata_properties
from tablecraft.catalog.target import Target
from tablecraft.functions.columns import (
    Expression,
    as_column,
    column,
    filled,
    find_missing_columns,
)
from tablecraft.functions.times import truncate_to_hour
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.feeds import get_latest_per_key
from tablecraft.operators.history import build_scd2_history
from tablecraft.operators.joins import semi_join, lookup, filter_new_rows
from tablecraft.operators.quality import severity_flags
from tablecraft.operators.snapshot import VALID_FROM
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.loads import LOAD_ID, append_load, ensure_load_table, quarantine
from tablecraft.plans.run import LoadMark
from tablecraft.plans.seed import SCHEMA_MISMATCH_REASON
from tablecraft.session import IntermediateTables
from tablecraft.sources.csv import ValidatedLines, CsvFiles, with_fields
from tablecraft.streaming.micro_batches import BYTES_PER_MICRO_BATCH, Sink


def append_deduplicated(
    stream_df: DataFrame, target: Target, sequence_col: str
) -> Sink:
    """Append each record exactly once, no matter how late a duplicate arrives.

    Each batch is deduplicated only against stored IDs within its own ID range, which lets the scan
    skip older files. The table is partitioned by ``load_id`` and is never rewritten.
    """
    ensure_load_table(target, get_declared_types(stream_df))
    return Sink(
        stream_df,
        target,
        lambda batch_df, mark: _append_new_rows(batch_df, target, sequence_col, mark),
    )


def upsert_latest(
    stream_df: DataFrame, target: Target, keys: Sequence[str], sequence_col: str
) -> Sink:
    """Upsert the latest record for each key, adding ``sequence_col`` to the table if missing."""
    target_seq = column(sequence_col, "target")
    source_seq = column(sequence_col, "source")
    is_newer = target_seq.isNull() | (source_seq > target_seq)
    loader = Incremental(
        key=keys, update_if=is_newer, on_schema_change="append_new_columns"
    )

    def load_batch(batch_df: DataFrame, mark: LoadMark) -> None:
        valid_df = _complete(batch_df, target, keys, mark)
        loader.load(target, get_latest_per_key(valid_df, keys, sequence_col), mark=mark)

    return Sink(stream_df, target, load_batch)


def keep_latest_delivery(
    stream_df: DataFrame,
    target: Target,
    keys: Sequence[str],
    delivery_col: str,
    sequence_col: str,
) -> Sink:
    """For each key, keep all records with the highest ``delivery_col`` and drop earlier ones."""

    def filter_latest_delivery(df: DataFrame) -> DataFrame:
        max_delivery_df = df.groupBy(*map(column, keys)).agg(
            F.max(column(delivery_col)).alias(delivery_col)
        )
        return lookup(
            df, max_delivery_df, [*keys, delivery_col], "left_semi"
        ).dropDuplicates([sequence_col])

    def load_batch(batch_df: DataFrame, mark: LoadMark) -> None:
        valid_df = _complete(batch_df, target, [*keys, delivery_col], mark)
        _recompute_groups(target, valid_df, keys, filter_latest_delivery, mark)

    return Sink(stream_df, target, load_batch)


def track_history(
    stream_df: DataFrame,
    target: Target,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
) -> Sink:
    """Maintain an SCD Type 2 history with one version per key and ``time_col`` value.

    A late-arriving record shortens the validity interval of the preceding version.
    """
    payload_cols = [
        column(name) for name in find_missing_columns(stream_df.columns, [time_col])
    ]

    def load_batch(batch_df: DataFrame, mark: LoadMark) -> None:
        valid_df = _complete(batch_df, target, [*keys, time_col], mark)
        versions_df = valid_df.select(*payload_cols, column(time_col).alias(VALID_FROM))
        _recompute_groups(
            target,
            versions_df,
            keys,
            lambda df: build_scd2_history(df, keys, sequence_col),
            mark,
        )

    return Sink(stream_df, target, load_batch)


def load_files(
    files: CsvFiles, target: Target, types: Mapping[str, str], *extra_cols: Column
) -> Sink:
    """Append the valid lines of each new file exactly once, and quarantine the invalid ones.

    ``extra_cols`` are additional columns derived from each line's ``file``. The table is
    partitioned by ``load_id``.
    """
    files = replace(files, columns=list(types))
    stream_df = files.arriving_texts(BYTES_PER_MICRO_BATCH)
    typed_df = ValidatedLines(with_fields(stream_df), types).sound(*extra_cols)
    ensure_load_table(target, get_declared_types(typed_df))

    def load_batch(batch_df: DataFrame, mark: LoadMark) -> None:
        with IntermediateTables() as intermediates:
            _, lines_df = files.records(batch_df, intermediates)
            validated = ValidatedLines(lines_df, types)
            quarantine(
                target, validated.unsound(), mark.load_id, SCHEMA_MISMATCH_REASON
            )
            _append_batch(target, validated.sound(*extra_cols), mark)

    return Sink(stream_df, target, load_batch)


def monitor_failures(
    stream_df: DataFrame,
    target: Target,
    time_col: str,
    sequence_col: str,
    failure_condition: Expression,
    *,
    warn_if: Expression = "failures > 0",
    error_if: Expression = "failures > 0",
) -> Sink:
    """Maintain ``entries`` and ``failures`` counts and severity flags per ``hour_start``.

    Each record is counted once: its check result is deduplicated into the ``<target>__verdicts``
    table, and only the new results from each batch are added to the hourly totals.
    """
    results_target = target.beside("verdicts")
    results_df = stream_df.filter(filled([time_col])).select(
        column(sequence_col),
        truncate_to_hour(column(time_col)).alias("hour_start"),
        as_column(failure_condition).alias("failed"),
    )
    ensure_load_table(results_target, get_declared_types(results_df))

    def aggregate_hourly(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("entries", "failures"))
        return (
            counts_df.groupBy("hour_start")
            .agg(*sums)
            .withColumns(severity_flags(warn_if, error_if))
        )

    def load_batch(batch_df: DataFrame, mark: LoadMark) -> None:
        _append_new_rows(batch_df, results_target, sequence_col, mark)
        new_by_hour = (
            results_target.read()
            .filter(col(LOAD_ID) == mark.load_id)
            .groupBy("hour_start")
        )
        counts_df = new_by_hour.agg(
            count("*").alias("entries"), count_if("failed").alias("failures")
        )
        _recompute_groups(target, counts_df, ["hour_start"], aggregate_hourly, mark)

    return Sink(results_df, target, load_batch)


def _complete(
    df: DataFrame, target: Target, required_cols: Sequence[str], mark: LoadMark
) -> DataFrame:
    """Return the rows with a value in every required column, and quarantine the rest."""
    quarantine(
        target,
        df.filter(~filled(required_cols)),
        mark.load_id,
        f"no {' or '.join(required_cols)}",
    )
    return df.filter(filled(required_cols))


def _append_new_rows(
    df: DataFrame, target: Target, sequence_col: str, mark: LoadMark
) -> None:
    record_id = column(sequence_col)
    min_id, max_id, has_nulls = df.agg(
        F.min(record_id), F.max(record_id), some(record_id.isNull())
    ).first()
    if has_nulls:
        df = _complete(df, target, [sequence_col], mark)
    existing_df = target.read().filter(col(LOAD_ID) != mark.load_id)
    in_range_df = existing_df.filter(record_id.between(min_id, max_id))
    new_df = filter_new_rows(
        df.dropDuplicates([sequence_col]), in_range_df, [sequence_col]
    )
    _append_batch(target, new_df, mark)


def _append_batch(target: Target, df: DataFrame, mark: LoadMark) -> None:
    append_load(target, df, mark.load_id)
    set_metadata_properties(
        target.spark, target.name, mark.notes_for(target.describe())
    )


def _recompute_groups(
    target: Target,
    updates_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    mark: LoadMark,
) -> None:
    """Replace each key group in ``updates_df`` with ``merge_fn`` of its existing and new rows."""

    def build_groups() -> DataFrame:
        if target.describe() is None:
            return merge_fn(updates_df)
        existing_df = semi_join(target.read(), updates_df, keys).select(
            *map(column, updates_df.columns)
        )
        return merge_fn(existing_df.unionByName(updates_df))

    Incremental("delete_insert", key=keys).load(target, build_groups, mark=mark)
