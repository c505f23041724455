"""Infer a column's data type from its name.

Names such as ``OLD_BIN_CD`` or ``MABINTM`` encode their type in a suffix. The model stores the most
frequent type per full name, per suffix and overall, and predicts from the most specific match.
Suffixes are kept only if they meet the support and confidence thresholds.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    right,
    struct,
    translate,
    trim,
    when,
)

from tablecraft.functions.columns import column
from tablecraft.operators.joins import lookup

BASELINE_SPECIFICITY = 0
SUFFIX_LENGTHS = (2, 3, 4, 5)
FULL_NAME_SPECIFICITY = 1_000

# Minimum count and fraction of a suffix's columns that must have its most frequent type.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.6


def fit_type_hints(columns: DataFrame, name_column: str, type_column: str) -> DataFrame:
    """Fit the model, returning the ``implied_type`` per feature (``clue``) and ``specificity``.

    Ties are broken alphabetically by type, so the result is deterministic.
    """
    type_counts_df = (
        columns.select(
            inline(_extract_name_features(_normalise_name(name_column))),
            column(type_column).alias("_type"),
        )
        .groupBy("specificity", "clue", "_type")
        .count()
    )
    meets_thresholds = (col("votes") >= MIN_SUPPORT) & (
        col("votes") >= MIN_CONFIDENCE * col("columns")
    )
    return (
        type_counts_df.groupBy("specificity", "clue")
        .agg(
            min_by("_type", struct(-col("count"), "_type")).alias("implied_type"),
            F.max("count").alias("votes"),
            F.sum("count").alias("columns"),
        )
        .filter(
            col("specificity").isin(BASELINE_SPECIFICITY, FULL_NAME_SPECIFICITY)
            | meets_thresholds
        )
    )


def predict_types(
    columns: DataFrame, hints_df: DataFrame, name_column: str
) -> DataFrame:
    """Add a ``predicted_type`` to ``columns``, plus a ``baseline_type`` that ignores suffixes."""
    normalised_df = columns.withColumn("_name", _normalise_name(name_column))
    specificity = col("specificity")
    non_suffix_specificity = when(
        specificity.isin(BASELINE_SPECIFICITY, FULL_NAME_SPECIFICITY), specificity
    )
    features_df = (
        normalised_df.select("_name")
        .distinct()
        .select("_name", inline(_extract_name_features(col("_name"))))
    )
    predictions_df = (
        lookup(features_df, hints_df, ["specificity", "clue"], "inner")
        .groupBy("_name")
        .agg(
            max_by("implied_type", specificity).alias("predicted_type"),
            max_by("implied_type", non_suffix_specificity).alias("baseline_type"),
        )
    )
    return lookup(normalised_df, predictions_df, ["_name"]).drop("_name")


def compute_prediction_accuracy(
    predictions_df: DataFrame, type_column: str
) -> DataFrame:
    """Return one row with the number of ``columns`` and the model and baseline accuracy."""

    def compute_accuracy(prediction_column: str) -> Column:
        return avg(col(prediction_column).eqNullSafe(column(type_column)).cast("int"))

    return predictions_df.agg(
        count("*").alias("columns"),
        compute_accuracy("predicted_type").alias("accuracy"),
        compute_accuracy("baseline_type").alias("baseline_accuracy"),
    )


def _normalise_name(name_column: str) -> Column:
    return translate(
        trim(column(name_column)), string.ascii_lowercase, string.ascii_uppercase
    )


def _extract_name_features(name: Column) -> Column:
    suffixes = {length: right(name, lit(length)) for length in SUFFIX_LENGTHS}
    features = {BASELINE_SPECIFICITY: lit(""), **suffixes, FULL_NAME_SPECIFICITY: name}
    return array(
        *(
            struct(lit(k).alias("specificity"), v.alias("clue"))
            for k, v in features.items()
        )
    )
