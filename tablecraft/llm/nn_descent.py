"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li).

The graph is initialised from vectors that are close together in several random-projection sort
orders. Each round then runs a local join: the neighbours of each node are compared pairwise, and
each keeps its best candidates so far. A link is a pair whose cosine similarity meets the threshold.
A neighbour list containing only links is saturated and may be missing more, so its capacity is
doubled. A brute-force recall audit decides when to stop. If the graph converges below the target
recall, all capacities are doubled and new random orders are sampled.

A neighbour list cannot be complete for a vector with more links than the list's capacity. The audit
excludes such vectors, and ``crowds.expand_large_components`` completes their components exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from tablecraft.errors import TablecraftError
from tablecraft.llm.batches import map_groups
from tablecraft.llm.vectors import normalise_rows
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables

log = logging.getLogger(__name__)

_PROPOSAL_SCHEMA = "id bigint, neighbour bigint, cosine double, capacity int"
_PROJECTION_BITS = 48
_BLOCK_ROWS = 256
_CONVERGENCE_THRESHOLD = 0.02


class RecallError(TablecraftError):
    """Raised when the search does not reach the target recall."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for NN-descent.

    Neighbour lists start with ``neighbours`` entries drawn from ``orders`` random sort orders. The
    audit compares ``audit_rows`` vectors, sampled by hash, with all other vectors. The search stops
    once it reaches the target ``recall`` on sampled vectors that never saturated a list and a round
    links few additional vectors. If recall is still too low after ``max_rounds``, it raises
    :class:`RecallError` instead of returning an incomplete result.
    """

    neighbours: int = 8
    orders: int = 8
    recall: float = 0.97
    audit_rows: int = 2000
    max_rounds: int = 30
    seed: int = 0


def find_similarity_edges(
    nodes: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all compared pairs with cosine >= ``threshold``.

    ``nodes`` must have a unique ``id``, a ``vector`` and a numeric blocking key ``part``. Only rows
    with the same ``part`` are compared.
    """
    with IntermediateTables() as scratch:
        ground_truth = scratch.store(_count_exact_neighbours(nodes, threshold, config))
        capacity = max_capacity = config.neighbours
        graph, proposals = None, _seed_proposals(nodes, threshold, config, capacity, 0)
        edge_dfs, previous_linked_count = [], None
        for round_index in range(config.max_rounds + 1):
            candidates = scratch.store(
                proposals.groupBy("id", "neighbour").agg(
                    F.max("cosine").alias("cosine"), F.max("capacity").alias("capacity")
                )
            )
            matches = candidates.filter(col("cosine") >= threshold)
            edge_dfs.append(
                intermediates.store(matches.selectExpr("id AS a", "neighbour AS b"))
            )
            previous_graph, graph = graph, scratch.store(
                _update_knn_graph(graph, candidates, capacity, max_capacity)
            )
            scratch.release(previous_graph, candidates)
            list_stats = scratch.store(_summarise_neighbour_lists(graph, threshold))

            recall = _estimate_recall(list_stats, ground_truth, config.neighbours)
            linked_count, update_rate, max_capacity = list_stats.selectExpr(
                "count_if(links > 0)",
                "coalesce(avg(fresh), 0)",
                "coalesce(max(capacity), 1)",
            ).first()
            log.info(
                "Round %d: %d vectors linked, audited recall %.3f",
                round_index,
                linked_count,
                recall,
            )
            converged = (
                previous_linked_count is not None
                and linked_count - previous_linked_count
                <= _CONVERGENCE_THRESHOLD * linked_count
            )
            if recall >= config.recall and (
                converged or round_index == config.max_rounds
            ):
                return reduce(DataFrame.union, edge_dfs)

            proposals = _local_join(
                nodes, graph, list_stats, threshold, config.neighbours, round_index
            )
            if converged and update_rate <= 10 * _CONVERGENCE_THRESHOLD:
                capacity, max_capacity = 2 * capacity, max(max_capacity, 2 * capacity)
                seeds = _seed_proposals(
                    nodes, threshold, config, capacity, round_index + 1
                )
                proposals = proposals.union(seeds)
            previous_linked_count = linked_count
    raise RecallError(f"Recall is {recall:.3f} after {config.max_rounds} rounds")


def _seed_proposals(
    nodes: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    capacity: int,
    round_index: int,
) -> DataFrame:
    """Propose neighbours by sorting on random-hyperplane hashes and comparing within row blocks."""

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(vectors)
        rng = np.random.default_rng([config.seed, round_index])
        sign_bits = (
            unit_vectors
            @ rng.standard_normal(
                (unit_vectors.shape[1], config.orders * _PROJECTION_BITS)
            )
            > 0
        )
        hashes = sign_bits.reshape(-1, _PROJECTION_BITS) @ (
            1 << np.arange(_PROJECTION_BITS)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(unit_vectors) + 1, dtype="i4") * config.orders, hashes
        )

    def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            orders = batch["order"].to_numpy()
            boundaries = (
                np.flatnonzero((parts[1:] != parts[:-1]) | (orders[1:] != orders[:-1]))
                + 1
            )
            block_starts = (
                np.linspace(
                    start,
                    end,
                    -((start - end) // _BLOCK_ROWS),
                    endpoint=False,
                    dtype=int,
                )
                for start, end in pairwise([0, *boundaries, len(batch)])
            )
            yield _find_top_pairs(
                batch,
                np.concatenate([*block_starts, [len(batch)]]),
                capacity,
                threshold,
            )

    sort_keys = ["part", "order", "place", xxhash64("id", "order", lit(round_index))]
    return (
        nodes.select(
            "id",
            "part",
            "vector",
            posexplode(hash_vectors("vector")).alias("order", "place"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"fresh": lit(True), "floor": lit(-2.0), "capacity": lit(capacity)}
        )
        .mapInArrow(compare_blocks, _PROPOSAL_SCHEMA)
    )


def _local_join(
    nodes: DataFrame,
    graph: DataFrame,
    list_stats: DataFrame,
    threshold: float,
    sample_size: int,
    round_index: int,
) -> DataFrame:
    """Compare each pivot's neighbours pairwise, sampling up to ``sample_size`` per direction.

    New neighbours take priority and the rest are resampled each round, so high-degree nodes never
    produce large groups. Pairs of old neighbours are skipped as already compared, unless one of
    them has an enlarged neighbour list to fill.
    """
    bidirectional_edges = graph.selectExpr(
        "fresh",
        "stack(2, true, id, neighbour, false, neighbour, id) AS (outward, pivot, id)",
    )
    sample_key = xxhash64("pivot", "id", lit(round_index))
    sample_window = Window.partitionBy("pivot", "outward").orderBy(
        desc("fresh"), sample_key
    )
    neighbourhoods = (
        bidirectional_edges.withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
        .select("pivot", "id", "fresh")
        .union(list_stats.selectExpr("id AS pivot", "id", "false AS fresh"))
    )
    # Always emit pairs that meet the threshold, even if the list is full of closer neighbours.
    floor = least("floor", lit(np.nextafter(threshold, -2).item())).alias("floor")
    node_attributes = nodes.select("id", "vector").join(
        list_stats.select("id", floor, "capacity"), "id"
    )
    members = lookup(neighbourhoods, node_attributes, ["id"], "inner")
    members = members.withColumn(
        "fresh", col("fresh") | (col("capacity") > sample_size)
    )
    compare_groups = partial(_find_top_pairs, most=2 * sample_size, threshold=threshold)
    return map_groups(members, ["pivot"], compare_groups, _PROPOSAL_SCHEMA)


def _find_top_pairs(
    rows: pa.Table | pa.RecordBatch, bounds: np.ndarray, most: int, threshold: float
) -> pa.RecordBatch:
    """Return up to ``most`` nearest neighbours of each row within its group.

    A neighbour's cosine must exceed the row's ``floor``, and previously compared pairs are skipped.
    If a row has more than ``most`` links, a spanning forest of its group's links is also returned
    to preserve connectivity.
    """
    ids, is_new, floor, capacity = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("id", "fresh", "floor", "capacity")
    )
    vectors = normalise_rows(rows["vector"])
    group_sizes = np.diff(bounds)
    results = []
    for size in np.unique(group_sizes):
        members = bounds[:-1][group_sizes == size, None] + np.arange(size)
        src = members[:, :, None]
        dst = members[:, None, :]
        cosines = vectors[members] @ vectors[members].transpose(0, 2, 1)
        cosines[(ids[src] == ids[dst]) | ~(is_new[src] | is_new[dst])] = -np.inf
        adjacency = cosines >= threshold
        for group in np.flatnonzero(adjacency.sum(axis=2).max(axis=1) > most):
            parents, children = _spanning_forest_edges(adjacency[group])
            results.append(
                [
                    members[group, parents],
                    members[group, children],
                    cosines[group, parents, children],
                ]
            )
        nearest = np.argpartition(-cosines, min(most, size) - 1, axis=2)[:, :, :most]
        cosines = np.take_along_axis(cosines, nearest, axis=2)
        above_floor = cosines > floor[src]
        pairs = np.broadcast_arrays(src, members[:, :1, None] + nearest, cosines)
        results.append([values[above_floor] for values in pairs])
    src, dst, cosines = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {
            "id": ids[src],
            "neighbour": ids[dst],
            "cosine": cosines,
            "capacity": capacity[src],
        }
    )


def _spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and child indices of a BFS spanning forest of an adjacency matrix."""
    parents = np.full(len(adjacency), -1)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(unvisited & adjacency[frontier].any(axis=0))
            parents[next_frontier] = frontier[
                adjacency[frontier].argmax(axis=0)[next_frontier]
            ]
            frontier = next_frontier
    children = np.flatnonzero(parents >= 0)
    return parents[children], children


def _update_knn_graph(
    graph: DataFrame | None, candidates: DataFrame, min_capacity: int, max_capacity: int
) -> DataFrame:
    """Keep each node's nearest neighbours up to its capacity, marking new edges as ``fresh``."""
    edges = candidates.withColumn("fresh", lit(True))
    if graph is not None:
        edges = (
            edges.unionByName(graph.withColumn("fresh", lit(False)))
            .groupBy("id", "neighbour")
            .agg(F.max("cosine"), F.max("capacity"), bool_and("fresh"))
            .toDF(*graph.columns)
        )
    node_window = Window.partitionBy("id")
    return (
        edges.withColumn(
            "place", row_number().over(node_window.orderBy(desc("cosine"), "neighbour"))
        )
        .filter(col("place") <= max_capacity)
        .withColumn(
            "capacity", greatest(F.max("capacity").over(node_window), lit(min_capacity))
        )
        .filter("place <= capacity")
        .drop("place")
    )


def _summarise_neighbour_lists(graph: DataFrame, threshold: float) -> DataFrame:
    """Compute each node's ``links`` count and its ``capacity`` and ``floor`` for the next round."""
    list_stats = graph.groupBy("id").agg(
        count_if(col("cosine") >= threshold).alias("links"),
        count("*").alias("held"),
        F.max("capacity").alias("room"),
        F.min("cosine").alias("worst"),
        avg(col("fresh").cast("int")).alias("fresh"),
    )
    return list_stats.selectExpr(
        "id",
        "links",
        "fresh",
        "if(links >= room, 2 * room, room) AS capacity",
        "if(links < room AND held >= room, worst, -2) AS floor",
    )


def _count_exact_neighbours(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Count each sampled node's links by blockwise brute force, omitting nodes with none."""
    nodes = nodes.select("id", "part", "vector")
    sample = nodes.orderBy(xxhash64("id", lit(config.seed))).limit(config.audit_rows)
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample.toArrow())

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = broadcast_sample.value["id"].to_numpy()
        query_parts = broadcast_sample.value["part"].to_numpy()
        queries = normalise_rows(broadcast_sample.value["vector"])
        counts = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            vectors = normalise_rows(batch["vector"])
            batch_parts = batch["part"].to_numpy()
            dim = min(vectors.shape[1], queries.shape[1])
            for part in np.intersect1d(query_parts, batch_parts):
                query_mask = query_parts == part
                members = np.flatnonzero(batch_parts == part)
                for block in np.array_split(members, -(-len(members) // _BLOCK_ROWS)):
                    is_linked = (
                        queries[query_mask, :dim] @ vectors[block, :dim].T >= threshold
                    )
                    not_self = (
                        query_ids[query_mask, None] != batch["id"].to_numpy()[block]
                    )
                    counts[query_mask] += (is_linked & not_self).sum(axis=1)
        yield pa.record_batch(
            {"id": query_ids[counts > 0], "wanted": counts[counts > 0]}
        )

    partial_counts = nodes.mapInArrow(count_links, "id bigint, wanted bigint")
    return partial_counts.groupBy("id").agg(F.sum("wanted").alias("wanted"))


def _estimate_recall(
    list_stats: DataFrame, ground_truth: DataFrame, list_size: int
) -> float:
    """Return the mean recall over sampled nodes with fewer than ``list_size`` discovered links."""
    unsaturated = (
        ground_truth.join(list_stats, "id", "left")
        .fillna(0, ["links"])
        .filter(col("links") < list_size)
    )
    return unsaturated.selectExpr("coalesce(avg(least(links / wanted, 1)), 1)").first()[
        0
    ]
