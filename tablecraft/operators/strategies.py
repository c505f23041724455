"""Incremental load strategies: merge, delete+insert and insert overwrite.

Key uniqueness is not enforced: either side may have duplicates, and a key containing a null never
matches. Source columns are mapped to target columns by name; extra source columns are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, first, lit, struct

from tablecraft.errors import DuplicateKeyError, SettingError
from tablecraft.functions.columns import (
    Expression,
    all_of,
    column,
    filled,
    resolve_column_name,
    find_missing_columns,
    quote,
    require_columns,
    build_comparable_struct,
)
from tablecraft.functions.keys import Key, get_key_column_names, with_key_columns
from tablecraft.functions.types import get_declared_types
from tablecraft.operators.evolve import conform_to_schema
from tablecraft.operators.joins import (
    LookupJoin,
    distinct_keys,
    semi_join,
    estimate_key_tasks,
    anti_join,
    lookup,
    filter_new_rows,
    intersect_keys,
)
from tablecraft.operators.key_filter import KeyBloomFilter
from tablecraft.session import IntermediateTables


class TableChange(NamedTuple):
    """The change that one incremental batch makes to a table.

    Attributes:
        apply: Maps the existing rows of the table, or of its affected partitions, to the new rows.
        touched: Returns rows that identify each partition in which existing rows may change.
    """

    apply: Callable[[DataFrame], DataFrame]
    touched: Callable[[DataFrame], DataFrame]


def append_by_name(target: DataFrame, source: DataFrame) -> DataFrame:
    """Conform ``source`` to the target schema and union it with ``target``."""
    return target.unionByName(conform_to_schema(source, get_declared_types(target)))


@dataclass(frozen=True)
class Merge:
    """Upsert: update matched target rows from the source and insert unmatched source rows.

    Attributes:
        key: Columns or expressions to join on. Without a key, every row is inserted.
        predicates: Additional match conditions on ``target.<column>`` and ``source.<column>``.
            A source row that fails them is inserted even if its key already exists. Target-only
            predicates filter the target before the join, and enable partition pruning when they
            are on a partition column.
        update_columns: The columns to update on a match. Defaults to all source columns.
        update_if: The update condition. Matched rows that fail it are neither updated nor inserted.
    """

    key: Key | None = None
    predicates: Sequence[Expression] = ()
    update_columns: Sequence[str] | None = None
    update_if: Expression | None = None

    @property
    def only_inserts(self) -> bool:
        """Whether the strategy is append-only."""
        return not self._keys

    def change(
        self,
        source: DataFrame,
        partition_columns: Sequence[str],
        intermediates: IntermediateTables,
    ) -> TableChange:
        """Plan the merge of ``source``. Affected partitions are found from the key columns alone.

        Target rows ruled out by a Bloom filter of the source keys bypass all joins.
        """
        key_filter = KeyBloomFilter(
            with_key_columns(source, self.key), self._keys, intermediates
        )

        def merge_candidates(target: DataFrame) -> DataFrame:
            split_dfs = key_filter.split(with_key_columns(target, self.key))
            candidates_df, unmatched_df = (df.drop(*self._keys) for df in split_dfs)
            return self._merged(candidates_df, source).unionByName(unmatched_df)

        def find_affected_partitions(target: DataFrame) -> DataFrame:
            eligible_df = target.alias("target").filter(
                all_of(self._scope(target, source))
            )
            source_keys_df = distinct_keys(
                with_key_columns(source, self.key), self._keys
            )
            candidates_df, _ = key_filter.split(with_key_columns(eligible_df, self.key))
            return _get_partitions_for_keys(
                candidates_df, source_keys_df, partition_columns
            )

        return TableChange(
            partial(self._within_scope, source=source, merge=merge_candidates),
            find_affected_partitions,
        )

    def apply(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the merged rows. Raises eagerly if multiple source rows match one target row."""
        return self._within_scope(target, source, partial(self._merged, source=source))

    def _within_scope(
        self,
        target: DataFrame,
        source: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``merge`` to rows matching the target-only predicates; keep the rest unchanged."""
        if self.only_inserts:
            return append_by_name(target, source)
        if not (target_predicates := self._scope(target, source)):
            return merge(target)
        is_eligible = all_of(target_predicates)
        aliased_df = target.alias("target")
        unchanged_df = aliased_df.filter(~coalesce(is_eligible, lit(False)))
        return unchanged_df.unionByName(merge(aliased_df.filter(is_eligible)))

    def _scope(self, target: DataFrame, source: DataFrame) -> list[Expression]:
        """Return the predicates that reference only target columns."""

        def references_only_target(predicate: Expression) -> bool:
            joined_df = target.alias("target").join(
                source.alias("source"), all_of([predicate])
            )
            join_plan = joined_df._jdf.queryExecution().analyzed()
            return join_plan.references().subsetOf(join_plan.left().outputSet())

        return list(filter(references_only_target, self.predicates))

    def _merged(self, target: DataFrame, source: DataFrame) -> DataFrame:
        update_columns = self._updated_columns(target, source)
        keyed_target = with_key_columns(target, self.key)
        keyed_source = with_key_columns(source, self.key)

        duplicate_keys_df = (
            keyed_source.filter(filled(self._keys))
            .groupBy(*self._keys)
            .count()
            .filter("count > 1")
        )
        if duplicate_keys_df.isEmpty():
            keyed_source = candidates_df = keyed_source.withColumn(
                "_source_row", struct(*self._keys)
            )
        else:
            keyed_source = keyed_source.withColumn(
                "_source_row", build_comparable_struct(source, source.columns)
            )
            candidates_df = lookup(
                keyed_source,
                intersect_keys(keyed_target, keyed_source, self._keys),
                self._keys,
                "left_semi",
            )
            self._refuse_conflicts(
                semi_join(keyed_target, duplicate_keys_df, self._keys), candidates_df
            )
            candidates_df = candidates_df.dropDuplicates(["_source_row"])

        def build_merge_expr(name: str) -> str:
            target_col = quote(name, "target")
            if resolve_column_name(name, update_columns) is None:
                return target_col
            return (
                f"IF(_updates, {quote(name, 'source')}, {target_col}) AS {quote(name)}"
            )

        update_conditions = [
            "_source_row IS NOT NULL",
            "true" if self.update_if is None else self.update_if,
        ]
        lookup_join = self._pairing(keyed_target, candidates_df)
        match_condition = all_of(self.predicates)
        updated_df = (
            lookup_join.join("left", match_condition)
            .withColumn("_updates", all_of(update_conditions))
            .selectExpr(*map(build_merge_expr, target.columns))
        )
        if self.predicates:
            inserts_df = anti_join(
                keyed_source,
                lookup_join.join("inner", match_condition),
                ["_source_row"],
            )
        else:
            inserts_df = filter_new_rows(keyed_source, keyed_target, self._keys)
        return append_by_name(updated_df, inserts_df)

    @property
    def _keys(self) -> list[str]:
        return get_key_column_names(self.key)

    def _updated_columns(self, target: DataFrame, source: DataFrame) -> Sequence[str]:
        if self.update_columns is None:
            return source.columns
        require_columns(self.update_columns, target.columns, "The target")
        require_columns(self.update_columns, source.columns, "The source")
        return self.update_columns

    def _pairing(self, target: DataFrame, source: DataFrame) -> LookupJoin:
        return LookupJoin(target.alias("target"), source.alias("source"), self._keys)

    def _refuse_conflicts(
        self, conflicts_df: DataFrame, candidates_df: DataFrame
    ) -> None:
        """Raise if a target row whose key is duplicated in the source matches more than once."""
        if self.predicates:
            conflicts_df = self._matched_repeatedly(conflicts_df, candidates_df)
        if example_key := conflicts_df.select(*self._keys).first():
            raise DuplicateKeyError(
                f"Several source rows match one target row, for instance on key {list(example_key)}"
            )

    def _matched_repeatedly(self, target: DataFrame, source: DataFrame) -> DataFrame:
        # Deduplicate both sides first so that the join only compares distinct rows.
        target_with_id = target.withColumn(
            "_target_row", build_comparable_struct(target, target.columns)
        )
        source_counts_df = source.groupBy("_source_row").agg(
            first(struct("*")).alias("_row"), count("*").alias("_copies")
        )
        target = target_with_id.dropDuplicates(["_target_row"])
        source = source_counts_df.select("_row.*", "_copies")
        return (
            self._pairing(target, source)
            .join("inner", all_of(self.predicates))
            .groupBy("_target_row", *self._keys)
            .agg(F.sum("_copies").alias("_matches"))
            .filter("_matches > 1")
        )


@dataclass(frozen=True)
class DeleteInsert:
    """Delete the target rows whose key appears in the source, then insert all source rows.

    Attributes:
        key: Columns or expressions that identify a group of rows. Without a key, nothing is deleted.
    """

    key: Key | None = None

    @property
    def only_inserts(self) -> bool:
        """Whether the strategy is append-only."""
        return not get_key_column_names(self.key)

    def affected(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the target rows to be deleted."""
        keys = get_key_column_names(self.key)
        return semi_join(
            with_key_columns(target, self.key), with_key_columns(source, self.key), keys
        )

    def apply(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the retained target rows plus all source rows."""
        if keys := get_key_column_names(self.key):
            keyed_target = with_key_columns(target, self.key)
            keyed_source = with_key_columns(source, self.key)
            target = anti_join(keyed_target, keyed_source, keys).drop(*keys)
        return append_by_name(target, source)

    def change(
        self,
        source: DataFrame,
        partition_columns: Sequence[str],
        intermediates: IntermediateTables,
    ) -> TableChange:
        """Plan the delete+insert of ``source``.

        The distinct source keys are materialized first. A large source may have few keys, and Spark
        needs their actual size to choose a broadcast join instead of shuffling the target.
        """
        keys = get_key_column_names(self.key)
        source_keys_df = intermediates.store(
            distinct_keys(with_key_columns(source, self.key), keys)
        )

        def apply(target: DataFrame) -> DataFrame:
            retained_df = lookup(
                with_key_columns(target, self.key), source_keys_df, keys, "left_anti"
            )
            return append_by_name(retained_df.drop(*keys), source)

        def find_affected_partitions(target: DataFrame) -> DataFrame:
            return _get_partitions_for_keys(
                with_key_columns(target, self.key), source_keys_df, partition_columns
            )

        return TableChange(apply, find_affected_partitions)


@dataclass(frozen=True)
class InsertOverwrite:
    """Delete the target rows that match all predicates, then insert all source rows.

    Attributes:
        predicates: Conditions on the target columns. If empty, every row is deleted.
            Source rows are inserted whether or not they match.
    """

    predicates: Sequence[Expression] = ()

    only_inserts = False

    def affected(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the target rows to be deleted."""
        return target.alias("target").filter(all_of(self.predicates))

    def apply(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the retained target rows plus all source rows."""
        retained_df = target.alias("target").filter(
            ~all_of(self.predicates).eqNullSafe(True)
        )
        return append_by_name(retained_df, source)

    def change(
        self,
        source: DataFrame,
        partition_columns: Sequence[str],
        intermediates: IntermediateTables,
    ) -> TableChange:
        """Plan the overwrite with ``source``."""
        return TableChange(
            partial(self.apply, source=source), partial(self.affected, source=source)
        )


Strategy = Merge | DeleteInsert | InsertOverwrite
STRATEGIES = {
    "merge": Merge,
    "delete_insert": DeleteInsert,
    "insert_overwrite": InsertOverwrite,
}


def create_strategy(name: str, **options) -> Strategy:
    """Create a strategy by name. Unsupported options raise an error rather than being ignored."""
    if name not in STRATEGIES:
        raise SettingError(
            f"Unknown strategy {name!r}; expected one of {', '.join(STRATEGIES)}"
        )
    if unsupported := find_missing_columns(
        options, (field.name for field in fields(STRATEGIES[name]))
    ):
        raise SettingError(f"Strategy {name!r} does not take {', '.join(unsupported)}")
    if isinstance(options.get("predicates"), Expression):
        options["predicates"] = [options["predicates"]]
    return STRATEGIES[name](**options)


def _get_partitions_for_keys(
    df: DataFrame, keys: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Return the partition values of the rows whose key is in ``keys``."""
    key_partitions_df = df.select(
        *keys.columns, *map(column, partition_columns)
    ).filter(filled(keys.columns))
    return LookupJoin(
        key_partitions_df, keys, keys.columns, estimate_key_tasks(df)
    ).join("left_semi")
