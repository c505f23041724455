"""Connected components by randomised contraction, using only DataFrame operations.

In each iteration every node merges into the neighbour with the lowest hash, itself included. This
contracts a clique in one iteration and a star in two, and shrinks any other graph by a constant
fraction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when, xxhash64

from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables

_EDGES_PER_TASK = 50_000


def connected_components(
    edges: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with a representative ``component`` node.

    Nodes may have any orderable type. Nodes with only self-loops are excluded. The result is
    stored in ``intermediates`` and is deterministic for a given set of edges.
    """
    with IntermediateTables() as scratch:
        edges, contractions = scratch.store(_simplify_edges(edges)), []
        while num_edges := edges.count():
            num_partitions = math.ceil(num_edges / _EDGES_PER_TASK)
            parents = scratch.store(
                _find_min_neighbours(edges).coalesce(num_partitions)
            )
            contractions.append((parents, num_partitions))
            previous_edges, edges = edges, scratch.store(
                _contract_edges(edges, parents).coalesce(num_partitions)
            )
            scratch.release(previous_edges)

        components = edges.selectExpr("a AS node", "a AS component")
        for parents, num_partitions in reversed(contractions):
            parent_components = components.withColumnRenamed("node", "head")
            propagated = lookup(parents, parent_components, ["head"]).selectExpr(
                "node", "coalesce(component, head) AS component"
            )
            previous_components, components = components, intermediates.store(
                propagated.coalesce(num_partitions)
            )
            intermediates.release(previous_components)
        return components if contractions else intermediates.store(components)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_endpoint = when(xxhash64("a") <= xxhash64("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint.alias("head"))
        .groupBy("node")
        .agg(F.min(struct(xxhash64("head"), "head"))["head"].alias("head"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup(
            edges, parents.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("head", endpoint)
    return _simplify_edges(edges)
