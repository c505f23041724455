"""TIMESTAMP_NTZ helpers. Results are unaffected by daylight saving in the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, timestamp_add

from tablecraft.errors import SettingError
from tablecraft.functions.columns import Expression, as_column

TIME_UNITS = (
    "microsecond",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "quarter",
    "year",
)
EPOCH = datetime(1970, 1, 1)


def moment(value: datetime) -> Column:
    """Return ``value`` as a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def resolve_run_time(spark: SparkSession, run_time: datetime | None = None) -> datetime:
    """Return the timestamp for a whole run: ``run_time`` if given, otherwise the current time.

    Spark fixes the current timestamp per query, so a multi-query run must capture it once.
    """
    return run_time or spark.sql("VALUES (localtimestamp())").first()[0]


def timestamp_before(value: Expression, number: int = 1, unit: str = "hour") -> Column:
    """Subtract ``number`` units from ``value``, clamping nonexistent days to the month's end."""
    normalized_unit = unit.lower().removesuffix("s")
    if normalized_unit not in TIME_UNITS:
        raise SettingError(
            f"Unknown time unit {unit!r}; expected one of {', '.join(TIME_UNITS)}"
        )
    return timestamp_add(normalized_unit, lit(-number), as_column(value))


def truncate_to_hour(value: Expression) -> Column:
    """Truncate ``value`` to the hour."""
    timestamp = as_column(value)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("interval hour")


def epoch_microseconds(value: Expression) -> Column:
    """Convert a timestamp expression to microseconds since the Unix epoch."""
    elapsed = as_column(value).cast("timestamp_ntz") - moment(EPOCH)
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def micros_to_datetime(microseconds: int) -> datetime:
    """Convert epoch microseconds to a datetime. The inverse of :func:`datetime_to_micros`."""
    return EPOCH + timedelta(microseconds=microseconds)


def datetime_to_micros(value: datetime) -> int:
    """Convert a naive datetime to microseconds since the Unix epoch."""
    return (value - EPOCH) // timedelta(microseconds=1)
