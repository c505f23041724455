"""Model-based data quality checks. Each persists its model and scores with the persisted copy."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, upper, when

from tablecraft.jobs.warehouse import Warehouse
from tablecraft.operators.learned import (
    fit_amount_models,
    fit_volume_models,
    score_amounts,
    score_volumes,
)
from tablecraft.operators.type_hints import (
    fit_type_hints,
    predict_types,
    compute_prediction_accuracy,
)
from tablecraft.plans.table import build_table

logger = logging.getLogger(__name__)

TRAINING_DATE_RANGE = (date(2023, 1, 1), date(2023, 12, 31))
TEST_DATE_RANGE = (date(2024, 1, 1), date(2024, 2, 29))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each journal entry's log absolute amount against its account's model."""
    warehouse = Warehouse(spark, data_dir)
    fitted_df = fit_amount_models(warehouse.read("ledger"), "account_id", "amount")
    models_df = build_table(warehouse.target("amount_models"), fitted_df)
    entries_df = (
        warehouse.read("ledger_feed")
        .select("entry_id", "account_id", "amount")
        .distinct()
    )
    model_type = when(col("pooled"), "pooled").otherwise("account").alias("model")
    return score_amounts(entries_df, models_df, "account_id", "amount").select(
        "entry_id",
        model_type,
        "expected",
        "spread",
        "score",
        "should_warn",
        "should_error",
    )


def unusual_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily posting counts per currency against last year's trend and weekly seasonality."""
    warehouse = Warehouse(spark, data_dir)
    ledger_df = warehouse.read("ledger")
    fitted_df = fit_volume_models(
        ledger_df, "currency", "booked_on", *TRAINING_DATE_RANGE
    )
    models_df = build_table(warehouse.target("volume_models"), fitted_df)
    return score_volumes(
        ledger_df, models_df, "currency", "booked_on", *TEST_DATE_RANGE
    )


def implied_mart_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each MARTS column's type from its name, using a model trained on the other schemas.

    Accuracy on MARTS is persisted and logged alongside that of an exact-name lookup baseline.
    """
    warehouse = Warehouse(spark, data_dir)
    columns_df = warehouse.read("info_columns").withColumn(
        "actual_type", upper(trim("data_type"))
    )
    is_holdout = col("table_schema") == "MARTS"
    fitted_df = fit_type_hints(
        columns_df.filter(~is_holdout), "column_name", "actual_type"
    )
    hints_df = build_table(warehouse.target("type_hints"), fitted_df)

    holdout_df = columns_df.filter(is_holdout).select(
        "table_name", "column_name", "actual_type"
    )
    predictions_df = build_table(
        warehouse.target("mart_types"),
        predict_types(holdout_df, hints_df, "column_name"),
    )
    accuracy_df = build_table(
        warehouse.target("accuracy"),
        compute_prediction_accuracy(predictions_df, "actual_type"),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Of %d columns the model got %s right and the baseline %s",
            *accuracy_df.first(),
        )
    return predictions_df.drop("baseline_type")
