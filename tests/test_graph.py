import random

import pytest

from tablecraft.operators import graph
from tablecraft.session import IntermediateTables
from tests.helpers import assert_rows_equal


def find_root(parents, node):
    visited = {node}
    while parents[node] in parents:
        node = parents[node]
        if node in visited:
            return None, None, True
        visited.add(node)
    return node, len(visited) - 1, False


def compute_distances(edges, origin):
    distances, frontier, depth = {origin: 0}, {origin}, 0
    while frontier:
        depth += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return [
        (origin, node, distance) for node, distance in distances.items() if distance
    ]


@pytest.fixture
def checkpoint_sizes(monkeypatch):
    """Record the row count of each intermediate table written during a graph traversal."""
    original_store = IntermediateTables.store
    row_counts = []

    def store_and_count(tables, df):
        stored_df = original_store(tables, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(IntermediateTables, "store", store_and_count)
    return row_counts


@pytest.mark.parametrize(
    "parents",
    [
        {},
        {1: None, 2: 1, 3: 2, 4: 99, 5: 5, 6: 5, 7: 8, 8: 7},
        {node: node - 1 for node in range(700)},
        {0: None} | {node: node - 1 for node in range(1, 65)},
        {node: random.Random(node).randrange(320) for node in range(300)},
    ],
    ids=["empty", "odd", "long chain", "power of two", "random"],
)
def test_resolve_roots_matches_naive_traversal(frame, checkpoint_sizes, parents):
    roots_df = graph.resolve_roots(
        frame("id int, up int", *parents.items()), "id", "up"
    )
    assert_rows_equal(roots_df, [(node, *find_root(parents, node)) for node in parents])
    assert len(checkpoint_sizes) <= 12


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 0), (0, 5), (0, 5), (5, 6), (6, 5), (6, 0), (0, 6), (6, 1)],
        [(node, node + 1) for node in range(300)],
        [tuple(random.Random(seed).choices(range(80), k=2)) for seed in range(160)],
    ],
    ids=["empty", "odd", "long chain", "random"],
)
def test_reachable_nodes_match_breadth_first_search(frame, checkpoint_sizes, edges):
    origins_df = frame("origin int", (0,), (1,), (2,))
    reachable_df = graph.find_reachable_nodes(
        origins_df, frame("node int, successor int", *edges)
    )
    assert_rows_equal(
        reachable_df,
        [row for origin in range(3) for row in compute_distances(edges, origin)],
    )
    # Up to 14 iterations each checkpoint candidate paths and a frontier. Some also
    # checkpoint shortcut edges, and the final result adds one more table.
    assert len(checkpoint_sizes) <= 2 * 14 + 8 + 1


def test_hub_node_does_not_cross_join_predecessors_and_successors(
    frame, checkpoint_sizes
):
    edges = [(node, 0) for node in range(1, 200)] + [
        (0, node) for node in range(200, 400)
    ]
    reachable_df = graph.find_reachable_nodes(
        frame("origin int", (1,)), frame("node int, successor int", *edges)
    )
    assert_rows_equal(reachable_df, compute_distances(edges, 1))
    assert max(checkpoint_sizes) <= len(edges)
