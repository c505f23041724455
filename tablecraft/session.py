"""Spark session setup and utilities for the checkpoint directory shared by all executors."""

from __future__ import annotations

import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft.errors import SettingError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, shuffles with over 2,000 partitions report average block sizes, hiding skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every batch runs the same plans. These two settings allow generated code to be reused across
    # batches, including in streaming queries, which run in their own session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tablecraft")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise SettingError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablecraft-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/steps_{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark's readers would use for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_file_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match a glob pattern, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 metadata file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class IntermediateTables:
    """Context manager that materializes intermediate results and deletes them on exit.

    Tables are written to the checkpoint directory, so they survive executor loss. Unlike a
    checkpoint, a table gives the optimizer accurate size statistics and supports column pruning.
    """

    def __init__(self) -> None:
        self._stored: dict[DataFrame, str] = {}

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._stored)

    def store(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files and read it back."""
        spark = df.sparkSession
        path = new_temp_path(spark)
        with changed_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            df.write.parquet(path, compression=compression)
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
        materialized_df = spark.read.schema(df.schema).parquet(path)
        self._stored[materialized_df] = path
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the tables behind ``dfs``, ignoring DataFrames not returned by :meth:`store`."""
        for df in dfs:
            if path := self._stored.pop(df, None):
                fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
                fs.cancelDeleteOnExit(hadoop_path)
                fs.delete(hadoop_path, True)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the caller to read. The files are deleted on application exit."""
    return IntermediateTables().store(df)


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def isolated_write_options() -> dict[str, str]:
    """Return options that isolate an append from killed writes to the same directory.

    A killed write leaves the output of its completed tasks behind, and by default the next write
    commits those files along with its own. A distinct application attempt ID prevents this.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from file sizes and statistics. Runs no Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return spark._jconf.autoBroadcastJoinThreshold() >= 0


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent actions in a thread pool, inheriting the caller's job group and tags.

    Waits for all actions to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run ``action`` in a background thread. On normal exit, wait for it and raise any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()
