"""Incremental table loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablecraft.catalog.partitions import with_partition_values
from tablecraft.catalog.publish import append_rows, rewrite_table, replace_table, staged
from tablecraft.catalog.relations import RelationDefinition, Relation
from tablecraft.catalog.target import Target
from tablecraft.functions.columns import (
    column,
    find_missing_columns,
    build_comparable_struct,
)
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import validate_policy, evolve_types, cast_columns
from tablecraft.operators.strategies import DeleteInsert, Strategy, create_strategy
from tablecraft.plans.loads import quarantine
from tablecraft.plans.run import LoadMark, Model, resolve_model, running
from tablecraft.session import IntermediateTables


class Incremental:
    """Loads increments into a table using a write strategy and a schema change policy.

    Args:
        strategy: ``merge``, ``delete_insert`` or ``insert_overwrite``.
        on_schema_change: What to do when the source schema differs from the table schema; see
            :func:`~tablecraft.operators.evolve.evolve_types`.
        options: Strategy options, such as ``key`` and ``predicates``; see
            :mod:`~tablecraft.operators.strategies`.
    """

    def __init__(
        self, strategy: str = "merge", on_schema_change: str = "ignore", **options
    ):
        validate_policy(on_schema_change)
        self._strategy = create_strategy(strategy, **options)
        self._policy = on_schema_change

    def load(
        self,
        target: Target,
        model: Model,
        *,
        mark: LoadMark | None = None,
        full_refresh: bool = False,
    ) -> None:
        """Load the model's rows into the target. A failed load leaves the target unchanged.

        The table is fully rebuilt from the model on the first run, on ``full_refresh``, or if the
        target is a view. Otherwise, the load is skipped if its ``mark`` is already committed.
        """
        with running(target) as relation:
            if full_refresh or relation is None or relation.is_view:
                replace_table(
                    target,
                    resolve_model(target, model),
                    _build_initial_definition(mark),
                )
            elif not (mark and mark.held_by(relation)):
                source, types = self._fitted(
                    target, relation, resolve_model(target, model)
                )
                if self._strategy.only_inserts:
                    _apply_increment(
                        target, relation, self._strategy, source, types, mark
                    )
                else:
                    with staged(target, source) as increment_df:
                        _apply_increment(
                            target, relation, self._strategy, increment_df, types, mark
                        )

    def load_if_sound(
        self,
        target: Target,
        model: Model,
        test_fn: Callable[[DataFrame], DataFrame],
        mark: LoadMark,
    ) -> Row:
        """Test the increment, then :meth:`load` it, or quarantine all of it on ``should_error``.

        ``test_fn`` receives exactly the rows to be loaded and returns a single row. That row is
        returned with an added ``published`` field: whether this run or an earlier one committed
        the load. A quarantined load can be corrected and retried at any later time.
        """
        with running(target) as relation, staged(
            target, resolve_model(target, model)
        ) as increment_df:
            test_result = test_fn(increment_df).first()
            if not mark.held_by(relation):
                if test_result.should_error:
                    quarantine(
                        target, increment_df, mark.load_id, "increment failed its test"
                    )
                elif relation is None or relation.is_view:
                    replace_table(target, increment_df, _build_initial_definition(mark))
                else:
                    source, types = self._fitted(target, relation, increment_df)
                    _apply_increment(
                        target, relation, self._strategy, source, types, mark
                    )
        return Row(**test_result.asDict(), published=mark.held_by(target.describe()))

    def _fitted(
        self, target: Target, relation: Relation, source: DataFrame
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return the source cast to the table's evolved column types, along with those types."""
        source = with_partition_values(source, target.partition_by)
        table_types = relation.definition.types
        source_types = get_declared_types(source)
        # A newly added partition column does not count as a source schema change.
        new_partition_types = {
            name: source_types[name]
            for name in find_missing_columns(target.partition_by, table_types)
        }
        types = evolve_types(
            {**table_types, **new_partition_types}, source_types, self._policy
        )
        return cast_columns(source, types), types


def add_to_totals(
    target: Target,
    deltas: Model,
    group_by: Sequence[str],
    count: str,
    mark: LoadMark | None = None,
) -> None:
    """Add ``deltas`` to an aggregate table of counts and sums, replacing only the affected groups.

    ``deltas`` has the same columns as the table. A group is deleted when its ``count`` column
    reaches zero. The underlying fact rows are never rescanned, regardless of group size.
    """
    with running(target):
        relation = target.stored_table()
        if mark and mark.held_by(relation):
            return
        with staged(target, resolve_model(target, deltas)) as deltas_df:
            strategy = DeleteInsert(build_comparable_struct(deltas_df, group_by))
            sum_exprs = [
                F.sum(column(name)).alias(name)
                for name in deltas_df.columns
                if name not in group_by
            ]

            def apply_deltas(totals_df: DataFrame) -> DataFrame:
                affected_df = strategy.affected(totals_df, deltas_df).select(
                    *map(column, deltas_df.columns)
                )
                updated_df = (
                    affected_df.unionByName(deltas_df)
                    .groupBy(*map(column, group_by))
                    .agg(*sum_exprs)
                )
                return strategy.apply(totals_df, updated_df).filter(column(count) != 0)

            rewrite_table(
                target,
                relation,
                apply_deltas,
                lambda totals_df: strategy.affected(totals_df, deltas_df),
                notes=mark and mark.notes_for(relation),
            )


def _build_initial_definition(mark: LoadMark | None) -> RelationDefinition:
    return RelationDefinition(notes=mark.notes_for(None) if mark else {})


def _apply_increment(
    target: Target,
    relation: Relation,
    strategy: Strategy,
    increment_df: DataFrame,
    types: Mapping[str, str],
    mark: LoadMark | None,
) -> None:
    metadata = mark and mark.notes_for(relation)
    if strategy.only_inserts:
        append_rows(target, relation, increment_df, types=types, notes=metadata)
        return
    with IntermediateTables() as intermediates:
        change = strategy.change(
            increment_df, relation.definition.partition_columns, intermediates
        )
        rewrite_table(
            target, relation, change.apply, change.touched, types=types, notes=metadata
        )
