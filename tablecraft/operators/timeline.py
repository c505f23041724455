"""Skew-resistant running aggregates over each key's rows in time order.

Adaptive query execution cannot split a window partition. :class:`Timeline` therefore splits hot
keys into time slices of similar size, runs the window within each slice, and carries one aggregate
per slice forward to later slices. Without hot keys, it uses a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tablecraft.functions.columns import column
from tablecraft.functions.times import epoch_microseconds
from tablecraft.operators.hot_keys import HotKeys

_MAX_SLICES = 16_384
_DEFAULT_SLICE = -1


class Timeline:
    """A skew-aware window partitioned by ``keys`` and ordered by ``time``.

    The time column must be a timestamp or an integer. ``rows`` is sampled for hot keys and, if any
    are found, scanned for their time distribution. The methods accept any DataFrame with non-null
    keys and one row per key and time.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], time: str):
        self._keys = list(keys)
        self._time = time
        self._slice = _build_slice_index(rows, keys, time)

    def with_next_time(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the time of the key's next row, or null for its last row."""
        return self._running(
            rows, {output_column: column(self._time)}, F.min, least, direction=desc
        )

    def with_earlier_sums(
        self, rows: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add each value's running sum over the key's preceding rows, or 0 for its first row."""

        def add_null_safe(slice_sum: Column, carried_sum: Column) -> Column:
            return coalesce(slice_sum, lit(0)) + coalesce(carried_sum, lit(0))

        return self._running(rows, values, F.sum, add_null_safe)

    def with_running_maxima(
        self, rows: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add each value's running maximum per key, including the current row."""
        return self._running(rows, values, F.max, greatest, last_row=Window.currentRow)

    def _running(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[Column], Column] = asc,
        last_row: int = -1,
    ) -> DataFrame:
        def build_window(partition_by: list[str], order_by: str, frame_end: int):
            window = Window.partitionBy(*map(column, partition_by)).orderBy(
                direction(column(order_by))
            )
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        slice_keys = self._keys if self._slice is None else [*self._keys, "_slice"]
        slice_window = build_window(slice_keys, self._time, last_row)
        slice_aggs = {
            name: aggregate(value).over(slice_window) for name, value in values.items()
        }
        if self._slice is None:
            return rows.withColumns(
                {name: combine(slice_aggs[name], lit(None)) for name in values}
            )

        sliced_df = rows.withColumn("_slice", self._slice)
        carry_window = build_window(self._keys, "_slice", -1)
        carry_struct = struct(
            *(aggregate(column(name)).over(carry_window).alias(name) for name in values)
        )
        carry_df = (
            sliced_df.filter(col("_slice") != _DEFAULT_SLICE)
            .groupBy(*map(column, slice_keys))
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(*map(column, slice_keys), carry_struct.alias("_carried"))
        )
        return (
            sliced_df.join(carry_df, slice_keys, "left")
            .withColumns(
                {
                    name: combine(slice_aggs[name], col("_carried")[name])
                    for name in values
                }
            )
            .drop("_slice", "_carried")
        )


def _build_slice_index(
    rows: DataFrame, keys: Sequence[str], time: str
) -> Column | None:
    """Build a slice index that increases with time for hot keys, or None if there are none."""
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return None
    is_integral = isinstance(rows.select(column(time)).schema[0].dataType, IntegralType)
    time_value = column(time) if is_integral else epoch_microseconds(column(time))
    num_slices = min(hot_keys.total_pieces, _MAX_SLICES)
    probabilities = [index / num_slices for index in range(1, num_slices)]
    hot_times_df = rows.filter(hot_keys.pieces > 1).select(time_value.alias("position"))
    boundaries = sorted(
        {
            int(q)
            for q in hot_times_df.approxQuantile(
                "position", probabilities, 0.25 / num_slices
            )
        }
    )
    return when(hot_keys.pieces > 1, _bucketize(time_value, boundaries)).otherwise(
        _DEFAULT_SLICE
    )


def _bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` at or below ``value`` using binary search."""
    boundary_array = expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    step_sizes = lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(step_sizes, lit(0), advance_index)
