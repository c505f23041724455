"""Recover the missing edges of components that are large enough to saturate a neighbour list.

The neighbour lists of a large component fill up with its own members, so a neighbour search may
never look outside it. Each large component is therefore bounded by a ball centred on one member.
By the triangle inequality, only vectors within the threshold angle of that ball can have an edge
to the component, and these candidates are compared with all its members. This finds every
component adjacent to a large one, so a second pass over the same vectors would merge nothing more.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, cos, count, lit, when

from tablecraft.llm.batches import map_groups
from tablecraft.llm.components import connected_components
from tablecraft.llm.vectors import normalise_rows
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables

_ANGLE_MARGIN = 1e-6


def expand_large_components(
    nodes: DataFrame,
    components: DataFrame,
    threshold: float,
    size_cutoff: int,
    tile_rows: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Merge each component larger than ``size_cutoff`` with all components adjacent to it.

    ``components`` holds the components found so far among ``nodes``, each labelled with one of its
    member ids. Returns each ``id`` with its updated ``component``.
    """
    large_components = (
        components.groupBy("component")
        .count()
        .filter(col("count") > size_cutoff)
        .drop("count")
    )
    if large_components.isEmpty():
        return components
    with IntermediateTables() as scratch:
        assigned_nodes = scratch.store(
            nodes.join(components, "id", "left").selectExpr(
                "id", "part", "vector", "coalesce(component, id) AS component"
            )
        )
        large_component_nodes = scratch.store(
            lookup(assigned_nodes, large_components, ["component"], "inner")
        )
        bounding_balls = scratch.store(
            _compute_bounding_balls(large_component_nodes, threshold)
        )
        ball_matches = scratch.store(
            _find_component_matches(
                bounding_balls,
                assigned_nodes.withColumnRenamed("part", "key"),
                tile_rows,
                scratch,
            )
        )
        candidates = scratch.store(
            lookup(ball_matches, assigned_nodes.select("id", "vector"), ["id"], "inner")
        )
        queries = large_component_nodes.withColumns(
            {"key": col("component"), "floor": lit(float(threshold))}
        )
        matches = _find_component_matches(
            queries, candidates.withColumnRenamed("crowd", "key"), tile_rows, scratch
        )
        merged_components = connected_components(
            matches.selectExpr("crowd AS a", "component AS b"), scratch
        )
        representatives = merged_components.selectExpr(
            "node AS id", "node AS component"
        )
        all_members = components.unionByName(representatives).distinct()
        return intermediates.store(
            lookup(
                all_members,
                merged_components.toDF("component", "merged"),
                ["component"],
            ).selectExpr("id", "coalesce(merged, component) AS component")
        )


def _compute_bounding_balls(
    large_component_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return a centre ``vector`` and a cosine lower bound, ``floor``, for each large component.

    Any vector with an edge to a member has a cosine similarity of at least ``floor`` to the centre.
    """

    @arrow_udf("double")
    def compute_angle(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.arccos(
                (normalise_rows(left) * normalise_rows(right)).sum(axis=1).clip(-1, 1)
            )
        )

    centres = large_component_nodes.filter("id = component").selectExpr(
        "component", "vector AS centre"
    )
    max_angle = col("radius") + math.acos(threshold) + _ANGLE_MARGIN
    return (
        lookup(large_component_nodes, centres, ["component"], "inner")
        .withColumn("angle", compute_angle("vector", "centre"))
        .groupBy("part", "component")
        .agg(F.max("angle").alias("radius"))
        .join(centres, "component")
        .withColumn("floor", when(max_angle < math.pi, cos(max_angle)).otherwise(-2.0))
        .selectExpr(
            "part AS key", "component AS id", "component", "centre AS vector", "floor"
        )
    )


def _find_component_matches(
    queries: DataFrame,
    candidates: DataFrame,
    tile_rows: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Pair each candidate's ``id`` and ``component`` with every other component that matches it.

    A query matches candidates with the same ``key`` and a cosine similarity of at least its
    ``floor``. The query's component is returned as ``crowd``.
    """
    query_tile_counts, candidate_tile_counts = (
        df.groupBy("key").agg(ceil(count("*") / tile_rows).alias(name))
        for df, name in ((queries, "down"), (candidates, "across"))
    )
    tile_counts = intermediates.store(
        query_tile_counts.join(candidate_tile_counts, "key")
    )
    common_columns = ("key", "id", "component", "vector")
    queries = lookup(queries, tile_counts, ["key"], "inner").selectExpr(
        *common_columns,
        "floor",
        "pmod(hash(id), down) AS y",
        "explode(sequence(0, across - 1)) AS x",
    )
    candidates = lookup(candidates, tile_counts, ["key"], "inner").selectExpr(
        *common_columns,
        "NULL",
        "explode(sequence(0, down - 1)) AS y",
        "pmod(hash(id), across) AS x",
    )
    schema = "crowd bigint, id bigint, component bigint"
    return map_groups(
        queries.union(candidates), ["key", "y", "x"], _match_components_in_tiles, schema
    ).distinct()


def _match_components_in_tiles(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    ids, components, min_similarity = (
        rows[name].to_numpy() for name in ("id", "component", "floor")
    )
    vectors = normalise_rows(rows["vector"])
    is_query = ~np.isnan(min_similarity)
    matches = []
    for start, end in pairwise(bounds):
        tile = np.arange(start, end)
        queries = tile[is_query[tile]]
        candidates = tile[~is_query[tile]]
        queries = queries[np.argsort(components[queries])]
        query_components, offsets = np.unique(components[queries], return_index=True)
        is_match = np.logical_or.reduceat(
            vectors[queries] @ vectors[candidates].T >= min_similarity[queries, None],
            offsets,
        )
        component_idx, candidate_idx = np.nonzero(
            is_match & (query_components[:, None] != components[candidates])
        )
        matches.append((query_components[component_idx], candidates[candidate_idx]))
    query_components, candidates = map(np.concatenate, zip(*matches))
    return pa.record_batch(
        {
            "crowd": query_components,
            "id": ids[candidates],
            "component": components[candidates],
        }
    )
