"""Run a suite of data quality tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablecraft.catalog.target import Target
from tablecraft.operators.quality import DataTest
from tablecraft.plans.table import build_table
from tablecraft.session import create_report_df, run_concurrently

logger = logging.getLogger(__name__)

_NOT_RUN_SCHEMA = (
    "test_name string, failures int, should_warn int, should_error int, error string"
)


def run_tests(
    df: DataFrame, tests: Sequence[DataTest], store_beside: Target | None = None
) -> DataFrame:
    """Run the tests concurrently and return one result row per test.

    The columns are ``test_name``, ``failures``, ``should_warn``, ``should_error`` and ``error``.
    A test that raises has its message recorded in ``error`` and ``should_error`` set; the other
    tests continue. If ``store_beside`` is given, each test's failing rows are written to a table
    named after that target and the test.
    """
    spark = df.sparkSession

    def run_test(test: DataTest) -> DataFrame:
        try:
            failing_df = test.failing_rows(df)
            if store_beside:
                failing_df = build_table(store_beside.beside(test.name), failing_df)
            result_df = test.judge(failing_df).select(
                lit(test.name).alias("test_name"),
                "*",
                lit(None).cast("string").alias("error"),
            )
            return create_report_df(
                spark, result_df.collect(), result_df.schema.toDDL()
            )
        except Exception as error:
            logger.exception("Test %s could not run", test.name)
            return create_report_df(
                spark, [(test.name, None, None, 1, str(error))], _NOT_RUN_SCHEMA
            )

    result_dfs = run_concurrently(spark, [partial(run_test, test) for test in tests])
    return reduce(
        DataFrame.unionByName,
        result_dfs or [create_report_df(spark, [], _NOT_RUN_SCHEMA)],
    )
