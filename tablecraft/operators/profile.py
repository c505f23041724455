"""Single-scan data profiling for choosing keys and test bounds. Only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tablecraft.functions.columns import column, filled
from tablecraft.functions.keys import row_hash


def profile_keys(
    df: DataFrame, candidate_keys: Sequence[Sequence[str]], lg_config_k: int = 15
) -> DataFrame:
    """Return the exact ``row_count`` and ``non_null``, and a ``distinct_estimate``, per candidate key.

    A key with a null part counts as null. The default HLL sketch has a standard error of 0.6%.
    """

    def build_key_profile(key_cols: Sequence[str]):
        key_hash = when(filled(key_cols), row_hash(df, key_cols))
        non_null_count = count_if(filled(key_cols))
        distinct_estimate = hll_sketch_estimate(hll_sketch_agg(key_hash, lg_config_k))
        return struct(
            lit(",".join(key_cols)).alias("column_name"),
            count("*").alias("row_count"),
            non_null_count.alias("non_null"),
            least(distinct_estimate, non_null_count).alias("distinct_estimate"),
        )

    profiles = df.agg(array(*map(build_key_profile, candidate_keys)).alias("_profiles"))
    return profiles.select(inline("_profiles"))


def percentile_bounds(
    df: DataFrame,
    measure_col: str,
    group_cols: Sequence[str],
    percentiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact non-null count (``measured``) and the named percentiles for each group.

    Groups with only nulls are omitted. Each percentile is an actual value from the data, with a
    rank error of at most 1/``accuracy`` of the group size.
    """
    bounds = percentile_approx(
        column(measure_col), list(percentiles.values()), accuracy
    )
    return (
        df.filter(filled([measure_col]))
        .groupBy(*map(column, group_cols))
        .agg(
            count("*").alias("measured"),
            *(bounds[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def infer_varchar_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the narrowest ``varchar(n)`` type that fits all values of each string column."""
    max_lengths = df.agg(*(F.max(F.length(column(name))) for name in columns)).first()
    return {
        name: f"varchar({length or 1})" for name, length in zip(columns, max_lengths)
    }
