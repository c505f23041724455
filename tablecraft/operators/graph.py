"""Recursive models: traverse hierarchies and dependency graphs of any depth, cyclic or acyclic.

Both traversals use path doubling, so a chain of n edges takes about log2(n) iterations. Each
iteration is written to shared storage, which truncates the lineage and tolerates executor loss.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tablecraft.functions.columns import column
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

_PASSES_WITHOUT_SHORTCUTS = 6
_PATH_RANK_EXPR = "struct(distance, origin)"


def resolve_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root``, ``depth`` and ``looped`` flag of each node. Nodes must be distinct.

    A root is a node whose parent is null or not in ``nodes``. Nodes in a cycle, and their
    descendants, have a null root and depth.
    """
    # Each node tracks its highest ancestor found so far, and that ancestor's parent, if any.
    intermediates = IntermediateTables()
    state = intermediates.store(
        nodes.select(
            column(node_col).alias("_node"),
            column(node_col).alias("root"),
            lit(0).cast("bigint").alias("depth"),
            column(parent_col).alias("_above"),
        )
    )
    # Each iteration resolves at least one node, until only cycles and their descendants remain.
    previous_count = None
    unresolved_count = state.filter("_above IS NOT NULL").count()
    while unresolved_count not in (0, previous_count):
        previous_state = state
        state = intermediates.store(_jump_pointers(state))
        intermediates.release(previous_state)
        previous_count = unresolved_count
        unresolved_count = state.filter("_above IS NOT NULL").count()

    is_resolved = col("_above").isNull()
    return state.select(
        col("_node").alias(node_col),
        when(is_resolved, col("root")).alias("root"),
        when(is_resolved, col("depth")).cast("int").alias("depth"),
        (~is_resolved).alias("looped"),
    )


def find_reachable_nodes(
    origins: DataFrame, edges: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return every other ``node`` reachable from each ``origin``, with the shortest ``distance``.

    ``origins`` has an ``origin`` column; ``edges`` point from ``node`` to ``successor``. Each
    iteration extends the frontier (the paths just found or shortened) by two hops and writes only
    the new frontier, so settled paths are never rewritten. On deep graphs, later iterations also
    add shortcut edges that double in length. These reduce iterations without affecting the result.

    With ``nearest_only``, each node keeps only its nearest origin at every step. Ties are broken
    by the smallest origin.
    """
    path_keys = ["node"] if nearest_only else ["origin", "node"]
    weighted_edges = longest_edges = edges.select(
        "node", "successor", lit(1).cast("bigint").alias("length")
    )
    with IntermediateTables() as intermediates:
        known_paths = frontier = origins.selectExpr(
            "origin", "origin AS node", "0L AS distance"
        )
        for iteration in itertools.count(1):
            first_hop = _keep_shortest_paths(
                _extend_paths(frontier, weighted_edges), path_keys
            )
            candidates = intermediates.store(
                _keep_shortest_paths(
                    first_hop.unionByName(_extend_paths(first_hop, weighted_edges)),
                    path_keys,
                )
            )
            frontier = intermediates.store(
                _filter_improved_paths(candidates, known_paths, path_keys)
            )
            intermediates.release(candidates)
            if frontier.isEmpty():
                break
            known_paths = known_paths.unionByName(frontier)
            if iteration >= _PASSES_WITHOUT_SHORTCUTS and not longest_edges.isEmpty():
                longest_edges = intermediates.store(
                    _build_shortcut_edges(longest_edges)
                )
                weighted_edges = weighted_edges.unionByName(longest_edges)
        paths = truncate_lineage(
            _keep_shortest_paths(known_paths.filter("distance > 0"), path_keys)
        )
    return paths.withColumn("distance", col("distance").cast("int"))


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unresolved path with its next ancestor's path."""
    ancestors = state.select(
        col("_node").alias("_above"), struct("root", "depth", "_above").alias("_upper")
    )
    joined = lookup(state.filter("_above IS NOT NULL"), ancestors, ["_above"]).select(
        "_node",
        coalesce("_upper.root", "root").alias("root"),
        expr("depth + coalesce(_upper.depth + 1, 0)").alias("depth"),
        "_upper._above",
    )
    return state.filter("_above IS NULL").unionByName(joined)


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    # A node may have very many successors, so the edges go on the left, where hot keys are salted.
    extended = lookup(edges, paths, ["node"], "inner")
    return extended.selectExpr(
        "origin", "successor AS node", "distance + length AS distance"
    )


def _keep_shortest_paths(paths: DataFrame, path_keys: list[str]) -> DataFrame:
    if "origin" in path_keys:
        return paths.groupBy(*path_keys).agg(F.min("distance").alias("distance"))
    return (
        paths.groupBy(*path_keys)
        .agg(expr(f"min({_PATH_RANK_EXPR}) AS best"))
        .select(*path_keys, "best.*")
    )


def _filter_improved_paths(
    candidates: DataFrame, known_paths: DataFrame, path_keys: list[str]
) -> DataFrame:
    """Return the candidate paths that are new or improve on the best known path.

    A small candidate set can be broadcast, which filters the known paths without a shuffle.
    """
    best_known = _keep_shortest_paths(
        known_paths.join(candidates, path_keys, "left_semi"), path_keys
    )
    joined = candidates.join(
        best_known.selectExpr(*path_keys, f"{_PATH_RANK_EXPR} AS best"),
        path_keys,
        "left",
    )
    return joined.filter(f"best IS NULL OR {_PATH_RANK_EXPR} < best").drop("best")


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Combine pairs of consecutive edges into shortcuts of twice the length.

    Hub nodes are skipped, as they would produce a cross product of incoming and outgoing edges.
    """
    chainable_nodes = (
        edges.select(posexplode(array("node", "successor")).alias("_inward", "node"))
        .groupBy("node")
        .agg(least(F.sum("_inward"), F.sum(1 - col("_inward"))).alias("_fewer"))
        .filter("_fewer = 1")
    )
    incoming_edges = edges.selectExpr("node AS _start", "successor AS node")
    edge_pairs = lookup(
        edges,
        lookup(incoming_edges, chainable_nodes, ["node"], "left_semi"),
        ["node"],
        "inner",
    )
    return edge_pairs.selectExpr(
        "_start AS node", "successor", "2 * length AS length"
    ).distinct()
