"""Write targets: the location and settings used to publish a relation."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tablecraft.catalog.docs import Docs
from tablecraft.catalog.editions import describe
from tablecraft.catalog.relations import Buckets, Relation
from tablecraft.catalog.schemas import open_schema
from tablecraft.errors import RelationError, SettingError
from tablecraft.session import get_checkpoint_dir

_IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"


@dataclass(frozen=True)
class Hooks:
    """SQL statements run before and after a build. ``{this}`` expands to the target's name.

    ``{storage}`` expands to the table that holds the target's data files. For a partitioned target
    this is a separate table, which statements such as ``ANALYZE TABLE`` must reference.

    Attributes:
        pre: Run first, in order. A failure aborts the build.
        header: Run after the pre-hooks and just before the model, for example to set options.
        post: Run in order, only after the build has been published.
    """

    pre: Sequence[str] = ()
    header: str | None = None
    post: Sequence[str] = ()


@dataclass(frozen=True)
class Target:
    """A destination relation, which may not exist yet. Only one job may write to it at a time.

    Attributes:
        name: ``schema.name`` in the session's catalog.
        partition_by: Maps each partition column to the SQL expression that derives it from the
            other columns, or to its own name. Writes then rewrite only the affected partitions
            and are atomic for readers. An existing table adopts a new partitioning on its next
            write.
        buckets: Hash bucketing on the merge key, which avoids shuffling the table on each load.
        schema_location: The location to use if the schema has to be created.
        monitor: Takes the name of a write stage ('build', 'publish', 'cleanup') and returns a
            context manager that wraps the stage. Use it to time, log or interrupt a run.
    """

    spark: SparkSession = field(repr=False)
    name: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    buckets: Buckets | None = None
    docs: Docs = field(default_factory=Docs)
    hooks: Hooks = Hooks()
    schema_location: str | None = None
    monitor: Callable[[str], AbstractContextManager] = nullcontext

    def __post_init__(self) -> None:
        if not re.fullmatch(
            rf"{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}", self.name
        ):
            raise SettingError(
                f"Expected a name of the form schema.name, got {self.name!r}"
            )
        object.__setattr__(self, "name", self.name.lower())

    @property
    def schema(self) -> str:
        """The schema name."""
        return self.name.partition(".")[0]

    @property
    def table(self) -> str:
        """The unqualified table name."""
        return self.name.partition(".")[2]

    def using(self, **overrides) -> Target:
        """Return a copy of this target with the given settings overridden."""
        return replace(self, **overrides)

    def beside(self, suffix: str) -> Target:
        """Return a target named ``<name>__<suffix>`` in the same schema, with default settings."""
        return Target(
            self.spark, f"{self.name}__{suffix}", schema_location=self.schema_location
        )

    def open_schema(self) -> None:
        """Ensure the schema is in the catalog, including relations from earlier processes."""
        open_schema(self.spark, self.schema, self.schema_location)

    def describe(self) -> Relation | None:
        """Return the relation's catalog metadata, or None if it does not exist."""
        self.open_schema()
        return describe(self.spark, self.name)

    def stored_table(self) -> Relation:
        """Return the table's metadata. Raise if the relation does not exist or is a view."""
        relation = self.describe()
        if relation is None or relation.is_view:
            raise RelationError(f"{self.name} is not a table")
        return relation

    def read(self) -> DataFrame:
        """Read the current rows. Re-read after each write: old DataFrames reference stale files."""
        self.open_schema()
        return self.spark.table(self.name)


class Workspace:
    """A schema and a working directory under the cluster's shared checkpoint directory.

    An unnamed workspace is always new. A named workspace can be reused across runs.
    """

    def __init__(self, spark: SparkSession, name: str | None = None):
        if name and not re.fullmatch(_IDENTIFIER_PATTERN, name):
            raise SettingError(
                f"A workspace's name must be fit for a schema, got {name!r}"
            )
        self.spark = spark
        self.schema = name or f"work_{uuid.uuid4().hex[:12]}"
        self._root = f"{get_checkpoint_dir(spark)}/{self.schema}"
        self.schema_location = f"{self._root}/tables"

    def target(self, name: str, **settings) -> Target:
        """Return a target in this workspace. The schema is created on first use."""
        name = f"{self.schema}.{name}"
        return Target(
            self.spark, name, schema_location=self.schema_location, **settings
        )

    def folder(self, name: str) -> str:
        """Return a path in this workspace for non-table files."""
        return f"{self._root}/files/{name}"
