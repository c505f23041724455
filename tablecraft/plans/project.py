"""Projects: the seeds, models, snapshots and tests of one schema, built in dependency order."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from tablecraft.catalog.publish import append_rows, recover, replace_table
from tablecraft.catalog.target import Target
from tablecraft.errors import SettingError
from tablecraft.functions.times import datetime_to_micros, resolve_run_time
from tablecraft.operators.feeds import get_latest_batch
from tablecraft.operators.quality import DataTest
from tablecraft.operators.snapshot import SnapshotRule
from tablecraft.plans.incremental import Incremental
from tablecraft.plans.run import LoadMark, Model
from tablecraft.plans.seed import ColumnTypes, load_seed
from tablecraft.plans.snapshot import take_snapshot
from tablecraft.plans.table import build_table, publish_view
from tablecraft.session import create_report_df, run_concurrently
from tablecraft.sources.csv import CsvFiles

logger = logging.getLogger(__name__)

# Statuses of a completed node. The others are 'pending', 'error', 'fail' and 'skipped'.
COMPLETED_STATUSES = ("success", "pass", "warn")

_REPORT_SCHEMA = (
    "node string, kind string, status string, row_count bigint, message string"
)
_LOG_SCHEMA = (
    f"run_at timestamp_ntz, full_refresh boolean, entry_no int, {_REPORT_SCHEMA}"
)


@dataclass(frozen=True)
class _NodeResult:
    node: str
    kind: str
    status: str
    row_count: int | None = None
    message: str | None = None


class _Build:
    """The state of one build. Each node result is appended to the log table immediately."""

    def __init__(self, log_table: Target, run_at: datetime, full_refresh: bool):
        self.run_at = run_at
        self.full_refresh = full_refresh
        self._log = log_table
        self._entries: list[_NodeResult] = []
        self._writing = threading.Lock()

    @classmethod
    def latest(cls, log_table: Target) -> _Build | None:
        if recover(log_table) is None:
            return None
        run_at, log_df = get_latest_batch(log_table.read(), "run_at")
        entries = sorted(log_df.collect(), key=lambda row: row.entry_no)
        build = cls(log_table, run_at, entries[0].full_refresh)
        build._entries = [_NodeResult(*row[3:]) for row in entries]
        return build

    @property
    def outcomes(self) -> dict[str, _NodeResult]:
        return {entry.node: entry for entry in self._entries}

    @property
    def unfinished(self) -> set[str]:
        return {
            name
            for name, result in self.outcomes.items()
            if result.status not in COMPLETED_STATUSES
        }

    def record(self, *results: _NodeResult) -> None:
        with self._writing:
            indexed_results = enumerate(results, start=len(self._entries))
            entries = [
                (self.run_at, self.full_refresh, n, *astuple(result))
                for n, result in indexed_results
            ]
            log_df = create_report_df(self._log.spark, entries, _LOG_SCHEMA).coalesce(1)
            if relation := self._log.describe():
                append_rows(self._log, relation, log_df)
            else:
                replace_table(self._log, log_df)
            self._entries = [*self._entries, *results]


@dataclass(frozen=True)
class _Node:
    kind: str
    reads: Sequence[str]
    run: Callable[[_Build], tuple[str, int]]


class Project:
    """A DAG of named nodes, each of which lists its upstream dependencies in ``reads``.

    Extra keyword arguments to a declaration are :class:`~tablecraft.catalog.target.Target`
    settings. Models should be SQL strings or functions, so they are resolved after their inputs
    are built. Every node result is logged to the schema's ``build_log`` table.
    """

    def __init__(
        self, spark: SparkSession, schema: str, schema_location: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._location = schema_location
        self._nodes: dict[str, _Node] = {}

    def target(self, name: str, **settings) -> Target:
        """Return the target with the given name in the project's schema."""
        qualified_name = f"{self.schema}.{name}"
        return Target(
            self.spark, qualified_name, schema_location=self._location, **settings
        )

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a node."""
        return self.target(name).read()

    def seed(
        self,
        name: str,
        get_files: Callable[[], CsvFiles],
        column_types: ColumnTypes | None = None,
        **settings,
    ) -> None:
        """Declare a table that is loaded from CSV files."""

        def write(target: Target, build: _Build) -> None:
            load_seed(
                target, get_files(), column_types, full_refresh=build.full_refresh
            )

        self._add_relation(name, "seed", (), write, settings)

    def table(
        self, name: str, model: Model, reads: Sequence[str] = (), **settings
    ) -> None:
        """Declare a table that is fully replaced on every build."""
        self._add_relation(
            name, "table", reads, lambda target, _: build_table(target, model), settings
        )

    def view(
        self, name: str, query: str, reads: Sequence[str] = (), **settings
    ) -> None:
        """Declare a view."""
        self._add_relation(
            name, "view", reads, lambda target, _: publish_view(target, query), settings
        )

    def incremental(
        self,
        name: str,
        model: Callable[[DataFrame | None], DataFrame],
        loader: Incremental,
        reads: Sequence[str] = (),
        **settings,
    ) -> None:
        """Declare an incremental table.

        ``model`` returns the increment when given the existing rows, or all rows when given None.
        """

        def write(target: Target, build: _Build) -> None:
            def evaluate_model() -> DataFrame:
                relation = target.describe()
                is_full_load = (
                    build.full_refresh or relation is None or relation.is_view
                )
                return model(None if is_full_load else target.read())

            mark = LoadMark("project", datetime_to_micros(build.run_at))
            loader.load(
                target, evaluate_model, mark=mark, full_refresh=build.full_refresh
            )

        self._add_relation(name, "incremental", reads, write, settings)

    def snapshot(
        self,
        name: str,
        model: Model,
        rule: SnapshotRule,
        reads: Sequence[str] = (),
        newest_by: str | None = None,
        **settings,
    ) -> None:
        """Declare an SCD Type 2 history table. It cannot be rebuilt, so a full refresh preserves it."""

        def write(target: Target, build: _Build) -> None:
            take_snapshot(target, model, rule, run_at=build.run_at, newest_by=newest_by)

        self._add_relation(name, "snapshot", reads, write, settings)

    def test(self, data_test: DataTest, of: str, reads: Sequence[str] = ()) -> None:
        """Declare a data test on the node ``of``. Its row count is the number of failing rows."""

        def run(_: _Build) -> tuple[str, int]:
            failing_df = data_test.failing_rows(self.read(of))
            result = data_test.judge(failing_df, failing_rows="count(*)").first()
            status = (
                "fail"
                if result.should_error
                else "warn" if result.should_warn else "pass"
            )
            return status, result.failing_rows

        self._add(data_test.name, _Node("test", [of, *reads], run))

    def build(
        self,
        select: Sequence[str] = (),
        *,
        full_refresh: bool = False,
        resume: bool = False,
        threads: int = 4,
    ) -> DataFrame:
        """Build nodes in dependency order and return each node's status and row count.

        A node failure is reported rather than raised, and the node's downstream dependents are
        skipped.

        Args:
            select: Node names; all nodes by default. ``+name`` also selects the node's upstream
                dependencies, and ``name+`` its downstream dependents.
            full_refresh: Rebuild incremental tables from scratch and re-infer seed column types.
            resume: If the last build was interrupted or had failures, resume it instead, with its
                original selection, settings and run time.
            threads: Maximum number of independent nodes to run concurrently.
        """
        sorter = self._order()
        selected_nodes = self._selected(select)
        log_table = self.target("build_log")
        build = _Build.latest(log_table) if resume else None
        if build is None or not build.unfinished:
            recover(log_table)
            build = _Build(log_table, resolve_run_time(self.spark), full_refresh)
            build.record(
                *(
                    _NodeResult(name, self._nodes[name].kind, "pending")
                    for name in selected_nodes
                )
            )

        while ready_nodes := sorter.get_ready():
            tasks = [
                partial(self._run, name, build)
                for name in ready_nodes
                if name in build.unfinished
            ]
            run_concurrently(self.spark, tasks, threads)
            sorter.done(*ready_nodes)
        return create_report_df(
            self.spark, map(astuple, build.outcomes.values()), _REPORT_SCHEMA
        )

    def _add(self, name: str, node: _Node) -> None:
        if name in self._nodes:
            raise SettingError(f"The project already has a node {name!r}")
        self._nodes[name] = node

    def _add_relation(
        self,
        name: str,
        kind: str,
        reads: Sequence[str],
        write_fn: Callable[[Target, _Build], object],
        settings: Mapping,
    ) -> None:
        target = self.target(name, **settings)

        def run(build: _Build) -> tuple[str, int]:
            write_fn(target, build)
            return "success", target.read().count()

        self._add(name, _Node(kind, reads, run))

    def _order(self) -> TopologicalSorter:
        graph = {name: node.reads for name, node in self._nodes.items()}
        self._require({name for reads in graph.values() for name in reads})
        sorter = TopologicalSorter(graph)
        try:
            sorter.prepare()
        except CycleError as error:
            raise SettingError(
                f"Nodes read each other: {' -> '.join(error.args[1])}"
            ) from error
        return sorter

    def _require(self, names: set[str]) -> None:
        if unknown_names := names - self._nodes.keys():
            raise SettingError(
                f"The project has no nodes {', '.join(sorted(unknown_names))}"
            )

    def _upstream(self, name: str) -> set[str]:
        ancestors, stack = set(), [name]
        while stack:
            unvisited = set(self._nodes[stack.pop()].reads) - ancestors
            ancestors |= unvisited
            stack += unvisited
        return ancestors

    def _selected(self, selectors: Sequence[str]) -> list[str]:
        self._require({selector.strip("+") for selector in selectors})

        def matches(selector: str, name: str) -> bool:
            selected_name = selector.strip("+")
            return (
                name == selected_name
                or (selector.startswith("+") and name in self._upstream(selected_name))
                or (selector.endswith("+") and selected_name in self._upstream(name))
            )

        return [
            n
            for n in self._nodes
            if not selectors or any(matches(s, n) for s in selectors)
        ]

    def _run(self, name: str, build: _Build) -> None:
        node = self._nodes[name]
        if blocking_nodes := self._upstream(name) & build.unfinished:
            message = f"depends on {', '.join(sorted(blocking_nodes))}"
            result = _NodeResult(name, node.kind, "skipped", message=message)
        else:
            try:
                result = _NodeResult(name, node.kind, *node.run(build))
            except Exception as error:
                logger.exception("Node %s failed", name)
                result = _NodeResult(name, node.kind, "error", message=str(error))
        build.record(result)
