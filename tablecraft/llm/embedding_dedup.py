"""Near-duplicate embedding detection using connected components of a thresholded NN-descent graph.

Identical vectors are deduplicated and counted before the search. The search finds the components,
then links are counted exactly within each one, because no neighbour list could hold a very large
cluster of near-duplicates. By the triangle inequality, vectors within half the threshold angle of
their component's centroid are all linked to each other. Only the remaining vectors need pairwise
comparison, which runs in tiles, and tasks emit only counts.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tablecraft.errors import SettingError
from tablecraft.llm.batches import map_groups
from tablecraft.llm.components import connected_components
from tablecraft.llm.corpus import bind
from tablecraft.llm.crowds import expand_large_components
from tablecraft.llm.nn_descent import NNDescentConfig, find_similarity_edges
from tablecraft.llm.vectors import normalise_rows
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    search_config: NNDescentConfig = NNDescentConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` values have a cosine
    similarity of at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and that row is kept. Pairs below the threshold are never linked; ``search_config``
    controls recall.

    Rows with a null label are never linked, nor are vectors that are null, empty, zero, or contain
    a null or non-finite element. Vectors of different lengths are not linked to each other.
    Duplicate rows are linked to each other and get the same result. A row with a null id is linked
    as usual, but is kept only if its component has no non-null id.
    """
    if not 0 < threshold <= 1:
        raise SettingError("The threshold must be above 0 and at most 1")
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    point = when(is_valid, struct("label", vector.alias("vector"))).alias("point")
    points = embeddings.select("vec_id", point)

    with IntermediateTables() as intermediates:
        nodes = _nodes(points, intermediates)
        components = connected_components(
            find_similarity_edges(nodes, threshold, search_config, intermediates),
            intermediates,
        )
        components = components.withColumnRenamed("node", "id")
        components = expand_large_components(
            nodes,
            components,
            threshold,
            search_config.neighbours,
            tile_rows,
            intermediates,
        )
        component_nodes = intermediates.store(nodes.join(components, "id"))
        representatives = component_nodes.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        point_results = (
            nodes.join(lookup(components, representatives, ["component"]), "id", "left")
            .join(
                _count_similar_rows(
                    component_nodes, threshold, tile_rows, intermediates
                ),
                "id",
                "left",
            )
            .selectExpr(
                "struct(label, vector) AS point",
                "coalesce(reached, copies) - 1 AS n_links",
                "coalesce(leader, first) AS component_id",
            )
        )
        invalid_rows = points.filter("point IS NULL").selectExpr(
            "vec_id", "0L", "vec_id AS component_id"
        )
        valid_rows = lookup(
            points.filter("point IS NOT NULL"), point_results, ["point"]
        ).drop("point")
        return truncate_lineage(
            valid_rows.union(invalid_rows).selectExpr(
                "*", "vec_id <=> component_id AS kept"
            )
        )


def _nodes(rows: DataFrame, intermediates: IntermediateTables) -> DataFrame:
    """Deduplicate points into graph nodes, each with an ``id`` and a ``copies`` count.

    ``part`` is a partition key shared by nodes with the same label and vector length.
    """
    with IntermediateTables() as scratch:
        distinct_points = scratch.store(
            rows.filter("point IS NOT NULL")
            .groupBy("point")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
            .select(
                "point.*", "copies", "first", monotonically_increasing_id().alias("id")
            )
            .withColumn("size", size("vector"))
        )
        partition_keys = distinct_points.groupBy("label", "size").agg(
            F.min("id").alias("part")
        )
        return intermediates.store(
            lookup(distinct_points, partition_keys, ["label", "size"])
        )


def _count_similar_rows(
    component_nodes: DataFrame,
    threshold: float,
    tile_rows: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """For each ``id``, count its component's rows that meet the threshold, including its own."""
    component_nodes = component_nodes.select(
        "id", "component", "copies", _normalise_vector(col("vector")).alias("vector")
    )
    centroids = (
        component_nodes.select("component", posexplode("vector").alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("component")
        .agg(
            _normalise_vector(
                expr("sort_array(collect_list(struct(axis, value))).value")
            ).alias("centre")
        )
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    is_central = coalesce(
        _dot(col("vector"), col("centre")) >= half_angle_cosine, lit(False)
    )
    flagged_nodes = intermediates.store(
        lookup(component_nodes, centroids, ["component"])
        .withColumn("central", is_central)
        .drop("centre")
    )
    component_stats = flagged_nodes.groupBy("component").agg(
        F.sum(when(col("central"), col("copies"))).alias("core"),
        ceil(count_if(~col("central")) / tile_rows).alias("down"),
        ceil(count("*") / tile_rows).alias("across"),
    )
    nodes_with_stats = intermediates.store(
        lookup(flagged_nodes, component_stats, ["component"])
    )

    # Each tile compares a block of a component's non-central vectors (the queries) with a block of
    # all its vectors (the candidates).
    queries = nodes_with_stats.filter("NOT central").selectExpr(
        "*",
        "true AS asking",
        "pmod(hash(id), down) AS y",
        "explode(sequence(0, across - 1)) AS x",
    )
    candidates = nodes_with_stats.filter("down > 0").selectExpr(
        "*",
        "false AS asking",
        "explode(sequence(0, down - 1)) AS y",
        "pmod(hash(id), across) AS x",
    )
    count_matches = partial(_count_in_tiles, threshold=threshold)
    tiles = queries.union(candidates)
    tile_match_counts = map_groups(
        tiles, ["component", "y", "x"], count_matches, "id bigint, rows bigint"
    )
    central_match_counts = nodes_with_stats.filter("central").selectExpr(
        "id", "core AS rows"
    )
    return (
        tile_match_counts.union(central_match_counts)
        .groupBy("id")
        .agg(F.sum("rows").alias("reached"))
    )


def _count_in_tiles(
    rows: pa.Table, bounds: np.ndarray, threshold: float
) -> pa.RecordBatch:
    ids, copies, is_query, is_central = (
        rows[name].to_numpy() for name in ("id", "copies", "asking", "central")
    )
    vectors = normalise_rows(rows["vector"])
    match_counts = np.zeros(len(rows), np.int64)
    for start, end in pairwise(bounds):
        tile = np.arange(start, end)
        queries = tile[is_query[tile]]
        candidates = tile[~is_query[tile]]
        is_match = vectors[queries] @ vectors[candidates].T >= threshold
        is_match |= ids[queries, None] == ids[candidates]
        match_counts[queries] = is_match @ copies[candidates]
        match_counts[candidates] = copies[queries] @ is_match * is_central[candidates]
    return pa.record_batch(
        {"id": ids[match_counts > 0], "rows": match_counts[match_counts > 0]}
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _normalise_vector(vector: Column) -> Column:
    """L2-normalise a vector, first scaling by its largest absolute value to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind(
            divisor,
            lambda bound_divisor: transform(
                values, lambda value: try_divide(value, bound_divisor)
            ),
        )

    doubles = vector.cast("array<double>")
    scaled = divide(doubles, array_max(transform(doubles, lambda value: F.abs(value))))
    return bind(scaled, lambda values: divide(values, sqrt(_dot(values, values))))
