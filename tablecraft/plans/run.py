"""Shared run lifecycle: recovery, hooks, model resolution and idempotent load tracking."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecraft.catalog.editions import TableVersion
from tablecraft.catalog.publish import recover
from tablecraft.catalog.relations import Relation
from tablecraft.catalog.target import Target

logger = logging.getLogger(__name__)

Model = DataFrame | str | Callable[[], DataFrame]


@contextmanager
def running(target: Target) -> Iterator[Relation | None]:
    """Recover the target, run pre-hooks, yield the existing relation if any, then run post-hooks."""
    relation = recover(target)
    if pre_statements := [*target.hooks.pre, *filter(None, [target.hooks.header])]:
        _execute_hooks(target, pre_statements)
        relation = target.describe()
    yield relation
    _execute_hooks(target, target.hooks.post)


def resolve_model(target: Target, model: Model) -> DataFrame:
    """Resolve a model to a DataFrame.

    SQL strings and functions are resolved lazily, after recovery and pre-hooks. Use them for a
    model that reads its own target, or a table that a hook modifies.
    """
    if isinstance(model, str):
        return target.spark.sql(model.replace("{this}", target.name))
    return model if isinstance(model, DataFrame) else model()


@dataclass(frozen=True)
class LoadMark:
    """An idempotency marker that identifies a load by its ``feed`` and ``position`` in that feed.

    The marker is committed to the table's metadata atomically with the load's rows. A restarted
    job can therefore replay its whole backlog, and each load is applied exactly once. The table
    tracks individual loads, so a quarantined load can still be applied after later ones.
    """

    feed: str
    position: int

    @property
    def load_id(self) -> str:
        """A path-safe ID for this load that is stable across retries."""
        return f"{self._feed_id}_{self.position}"

    def notes_for(self, relation: Relation | None) -> dict[str, int]:
        """Return the metadata entry that records this load. Consecutive loads share one entry."""
        adjacent_starts = (
            load_range.start
            for load_range in self.applied_to(relation)
            if load_range.stop == self.position
        )
        return {
            f"loaded.{self._feed_id}.{next(adjacent_starts, self.position)}": self.position
        }

    def applied_to(self, relation: Relation | None) -> list[range]:
        """Return the position ranges of all loads from this feed committed to the table."""
        metadata = relation.definition.notes if relation else {}
        prefix = f"loaded.{self._feed_id}."
        range_keys = (key for key in metadata if key.startswith(prefix))
        return [
            range(int(key.removeprefix(prefix)), metadata[key] + 1)
            for key in range_keys
        ]

    def held_by(self, relation: Relation | None) -> bool:
        """Return whether this load is already committed to the table."""
        if is_committed := any(
            self.position in load_range for load_range in self.applied_to(relation)
        ):
            logger.info(
                "%s already has load %d of %s", relation.name, self.position, self.feed
            )
        return is_committed

    @property
    def _feed_id(self) -> str:
        return hashlib.sha256(self.feed.encode()).hexdigest()[:12]


def _execute_hooks(target: Target, statements: Iterable[str]) -> None:
    for statement in statements:
        if "{storage}" in statement:
            relation = target.describe()
            storage_table = (
                relation.storage if isinstance(relation, TableVersion) else target.name
            )
            statement = statement.replace("{storage}", storage_table)
        result_df = resolve_model(target, statement)
        # Commands execute eagerly, but a query, such as an assertion, needs an action to run.
        if not result_df.isLocal():
            result_df.write.format("noop").mode("overwrite").save()
