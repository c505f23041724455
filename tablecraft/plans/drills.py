"""Fault injection: interrupt a real run at a chosen stage to verify that it can be restarted."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tablecraft.catalog.target import Target
from tablecraft.errors import SettingError, TablecraftError

STAGES = ("build", "publish", "cleanup")

_POLL_SECONDS = 0.02


class _SimulatedKill(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers and their cleanup."""


def interrupt_run(
    target: Target, stage: str, run_fn: Callable[[Target], object]
) -> None:
    """Call ``run_fn`` on the target and interrupt it at ``stage``, leaving its writes in place.

    'build' cancels the running Spark jobs while new rows are being written. 'publish' stops once
    the rows are written but not yet visible, and 'cleanup' right after they become visible.
    """
    if stage not in STAGES:
        raise SettingError(
            f"Unknown stage {stage!r}; expected one of {', '.join(STAGES)}"
        )

    @contextmanager
    def monitor(current_stage: str) -> Iterator[None]:
        if current_stage != stage:
            yield
            return
        if stage == "build":
            with _cancel_jobs_once_running(target.spark):
                yield
        raise _SimulatedKill

    try:
        run_fn(target.using(monitor=monitor))
    except _SimulatedKill:
        return
    raise TablecraftError(f"The run on {target.name} never reached the stage {stage!r}")


@contextmanager
def _cancel_jobs_once_running(spark: SparkSession) -> Iterator[None]:
    """Cancel the block's Spark jobs once tasks start, suppressing only the cancellation error."""
    sc = spark.sparkContext
    job_tag = f"drill-{uuid.uuid4().hex}"
    tasks_started = threading.Event()
    stop_event = threading.Event()

    def poll_and_cancel() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if tasks_started.is_set():
                sc.cancelJobsWithTag(job_tag)
            elif sc.statusTracker().getActiveStageIds():
                tasks_started.set()

    cancel_thread = threading.Thread(target=poll_and_cancel, daemon=True)
    sc.addJobTag(job_tag)
    cancel_thread.start()
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if job_tag not in str(error):
            raise
    finally:
        stop_event.set()
        cancel_thread.join()
        sc.removeJobTag(job_tag)
