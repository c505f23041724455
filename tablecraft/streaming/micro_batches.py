"""Micro-batch execution of streaming sinks using ``foreachBatch``."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablecraft.catalog.publish import recover
from tablecraft.catalog.target import Target
from tablecraft.errors import RelationError
from tablecraft.plans.run import LoadMark
from tablecraft.session import list_file_names, read_text

BYTES_PER_MICRO_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Sink:
    """A stream and a ``load`` callback that writes each micro-batch and its mark to ``target``.

    After a restart, Spark replays the uncommitted batch with the same ``LoadMark``. Marks are
    scoped to the query's checkpoint, so batch 0 of a new query is not mistaken for an earlier one.
    """

    stream: DataFrame
    target: Target
    load: Callable[[DataFrame, LoadMark], None]

    def writer(self, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer for the caller to configure with a trigger and start.

        Raises ``RelationError`` if the target is missing a batch already committed in the
        checkpoint, since Spark would never replay that batch.
        """
        last_committed = self._last_finished(checkpoint_dir)
        if last_committed and not last_committed.held_by(recover(self.target)):
            raise RelationError(
                f"{self.target.name} lacks batch {last_committed.position} of {checkpoint_dir};"
                " restore the table or start with a new checkpoint"
            )
        sc = self.stream.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.load(
                batch_df,
                LoadMark(sc.getLocalProperty("sql.streaming.queryId"), batch_id),
            )

        return self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )

    def _last_finished(self, checkpoint_dir: str) -> LoadMark | None:
        spark = self.stream.sparkSession
        if not (
            batch_ids := list(
                filter(str.isdigit, list_file_names(spark, f"{checkpoint_dir}/commits"))
            )
        ):
            return None
        query_id = json.loads(read_text(spark, f"{checkpoint_dir}/metadata"))["id"]
        return LoadMark(query_id, max(map(int, batch_ids)))


def process_available(sink: Sink, checkpoint_dir: str) -> None:
    """Process all data that arrived since the last run with this checkpoint, then stop."""
    query = sink.writer(checkpoint_dir).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
