import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql.functions import expr


def assert_rows_equal(actual_df, expected_rows):
    """Assert that the rows match, including duplicates, ignoring order."""
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_rows)
    )


def day(day_of_year):
    """Return midnight at the start of the given day of 2024, or None if given None."""
    return (
        None
        if day_of_year is None
        else datetime(2024, 1, 1) + timedelta(days=day_of_year - 1)
    )


def failing(df):
    """Return a DataFrame with the same schema as ``df`` whose tasks fail at execution time."""
    return df.repartition(2).filter(
        expr("assert_true(rand() < 0, 'broken model') IS NULL")
    )


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark):
    """Yield a counter of rows ``read`` and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
