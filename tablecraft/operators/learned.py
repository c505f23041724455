"""Anomaly detection tests with thresholds learned from the data. Each model is a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    log1p,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    weekday,
)

from tablecraft.functions.columns import column, filled
from tablecraft.operators.joins import lookup
from tablecraft.operators.quality import severity_flags

WARN_Z_SCORE = 3
ERROR_Z_SCORE = 5


def fit_amount_models(
    df: DataFrame, group_col: str, amount_col: str, min_rows: int = 30
) -> DataFrame:
    """Fit the mean (``expected``) and sample standard deviation (``spread``) of log(1 + |amount|).

    Groups with at least ``min_rows`` non-null amounts and non-zero variance get their own row. One
    more row, marked ``pooled``, covers all amounts. A rollup fits both levels in one scan.
    """
    log_amount = _log_magnitude(amount_col)
    has_variance = F.min(log_amount) < F.max(log_amount)
    is_eligible = (count("*") >= min_rows) & has_variance
    # Merging partial aggregates can give equal values a tiny non-zero deviation from rounding error.
    stddev = stddev_samp(log_amount) * has_variance.cast("int")
    return (
        df.filter(filled([amount_col]))
        .rollup(column(group_col))
        .agg(
            (grouping(column(group_col)) == 1).alias("pooled"),
            avg(log_amount).alias("expected"),
            stddev.alias("spread"),
            is_eligible.alias("_qualifies"),
        )
        .filter(col("pooled") | (col("_qualifies") & filled([group_col])))
        .drop("_qualifies")
    )


def score_amounts(
    df: DataFrame, models: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Return rows with a non-null amount, adding their model, z-score and severity flags.

    ``models`` comes from :func:`fit_amount_models`.
    """
    model_params = struct("expected", "spread")
    group_models = models.filter("NOT pooled").select(
        column(group_col), model_params.alias("_own")
    )
    selected_model = coalesce(
        "_own", models.filter("pooled").select(model_params).scalar()
    )
    abs_z_score = F.abs(col("score"))
    return (
        lookup(df.filter(filled([amount_col])), group_models, [group_col])
        .withColumn("_model", selected_model)
        .select(
            *map(column, df.columns), col("_own").isNull().alias("pooled"), "_model.*"
        )
        .withColumn(
            "score",
            try_divide(_log_magnitude(amount_col) - col("expected"), col("spread")),
        )
        .withColumns(
            severity_flags(abs_z_score > WARN_Z_SCORE, abs_z_score > ERROR_Z_SCORE)
        )
    )


def fit_volume_models(
    df: DataFrame,
    group_col: str,
    date_col: str,
    start_date: date,
    end_date: date,
    min_rows: int = 100,
) -> DataFrame:
    """Fit daily row counts by least squares: a trend ``slope`` plus a ``level`` per ``weekday``.

    Every group with at least ``min_rows`` rows from ``start_date`` to ``end_date`` gets one row per
    weekday, with the RMSE of its fit as ``spread``. Centring on each weekday's means eliminates the
    intercepts, which gives a closed form for the slope. Each window partition holds at most one
    row per day of the period.
    """
    counts = _daily_counts(df, group_col, date_col, start_date, end_date)
    group_totals = counts.groupBy(column(group_col)).agg(F.sum("actual").alias("_rows"))
    series = _fill_missing_days(
        group_totals.filter(col("_rows") >= min_rows),
        counts,
        group_col,
        date_col,
        start_date,
        end_date,
    )

    group_window = Window.partitionBy(column(group_col))
    weekday_window = Window.partitionBy(column(group_col), "weekday")
    x = unix_date(column(date_col))
    y = col("actual")
    dx = col("_dx")
    dy = col("_dy")
    slope = col("slope")
    ols_slope = try_divide(
        F.sum(dx * dy).over(group_window), F.sum(dx * dx).over(group_window)
    )
    return (
        series.repartition(column(group_col))
        .withColumn("_dx", x - avg(x).over(weekday_window))
        .withColumn("_dy", y - avg(y).over(weekday_window))
        .withColumn("slope", coalesce(ols_slope, lit(0.0)))
        .withColumn("spread", sqrt(avg(F.pow(dy - slope * dx, 2)).over(group_window)))
        .groupBy(column(group_col), "weekday", "slope", "spread")
        .agg(avg(y - slope * x).alias("level"))
    )


def score_volumes(
    df: DataFrame,
    models: DataFrame,
    group_col: str,
    date_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return ``actual`` and ``expected`` row counts and severity flags per modelled group and day."""
    counts = _daily_counts(df, group_col, date_col, start_date, end_date)
    series = _fill_missing_days(
        models.select(column(group_col)).distinct(),
        counts,
        group_col,
        date_col,
        start_date,
        end_date,
    )
    expected = col("level") + col("slope") * unix_date(column(date_col))
    abs_error = F.abs(col("actual") - col("expected"))
    rmse = col("spread")
    return (
        series.join(models, [group_col, "weekday"], "left")
        .select(
            column(group_col),
            column(date_col),
            "actual",
            expected.alias("expected"),
            "spread",
        )
        .withColumns(
            severity_flags(
                abs_error > WARN_Z_SCORE * rmse, abs_error > ERROR_Z_SCORE * rmse
            )
        )
    )


def _log_magnitude(amount_col: str) -> Column:
    return log1p(F.abs(column(amount_col)).cast("double"))


def _daily_counts(
    df: DataFrame, group_col: str, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    in_range_df = df.filter(
        filled([group_col]) & column(date_col).between(start_date, end_date)
    )
    return in_range_df.groupBy(column(group_col), column(date_col)).agg(
        count("*").alias("actual")
    )


def _fill_missing_days(
    groups: DataFrame,
    counts: DataFrame,
    group_col: str,
    date_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    date_spine = explode(sequence(lit(start_date), lit(end_date))).alias(date_col)
    return (
        groups.select(column(group_col), date_spine)
        .join(counts, [group_col, date_col], "left")
        .fillna({"actual": 0})
        .withColumn("weekday", weekday(column(date_col)))
    )
