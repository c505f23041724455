import math

import numpy as np
import pytest

from tablecraft.llm.embedding_dedup import find_near_duplicate_vectors
from tablecraft.llm.nn_descent import (
    NNDescentConfig,
    RecallError,
    find_similarity_edges,
)
from tablecraft.session import IntermediateTables
from tests.helpers import assert_rows_equal
from tests.llm.texts import find_connected_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int, id string"


def test_edges_and_groups_match_brute_force_on_edge_cases(frame):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((150, 16))
    clusters = [
        rng.normal(centres[n], stddev, (70, 16))
        for n, stddev in enumerate([0.05, 0.22])
    ]
    vectors = np.concatenate([centres, *clusters, centres[2:9], 3 * centres[5:20]])
    labels = [1 if n != 7 else 2 for n in range(len(vectors))]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    min_ids = {
        n: min(g)
        for n, g in find_connected_components(
            range(len(unit_vectors)), lambda a, b: adjacency[a, b]
        ).items()
    }
    rows = [(n, vector, labels[n]) for n, vector in enumerate(vectors.tolist())]
    expected = [
        (n, adjacency[n].sum() - 1, min_ids[n], n == min_ids[n]) for n in min_ids
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows += [(1000 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1020, [1.0, 2.0], None),
        (1021, [1.0, 2.0], None),
        (1022, [1.0, 2.0, 0.0], 1),
    ]
    expected += [(row[0], 0, row[0], True) for row in rows[len(expected) :]]
    rows += [
        (1030, [1e300, 2e300], 1),
        (1030, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected += [(1030, 2, 1030, True), (1030, 2, 1030, True), (None, 2, 1030, False)]

    embeddings_df = frame(EMBEDDINGS_SCHEMA, *((*row, "extra") for row in rows))
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings_df, 0.93, tile_rows=16), expected
    )


def test_nn_descent_finds_pairs_missed_by_initialisation(frame):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_pairs = set(
        map(
            frozenset,
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
        )
    )
    rows = ((n, 0, vector) for n, vector in enumerate(vectors.tolist()))
    nodes_df = frame("id bigint, part bigint, vector array<double>", *rows).coalesce(2)
    with IntermediateTables() as intermediates:
        with pytest.raises(RecallError):
            find_similarity_edges(
                nodes_df, 0.9, NNDescentConfig(orders=2, max_rounds=0), intermediates
            )
        edges = find_similarity_edges(
            nodes_df, 0.9, NNDescentConfig(orders=2), intermediates
        ).collect()
    assert (actual_pairs := set(map(frozenset, edges))) <= expected_pairs
    assert len(actual_pairs) >= 0.97 * len(expected_pairs)


def make_clusters(angles, cluster_size):
    """Generate tight clusters of distinct vectors, centred at the given angles in one plane."""
    centres = np.zeros((len(angles), 16))
    centres[:, 0], centres[:, 1] = np.cos(angles), np.sin(angles)
    return np.random.default_rng(2).normal(centres.repeat(cluster_size, axis=0), 1e-4)


def test_edges_connect_clusters_within_a_block(frame):
    vectors = make_clusters([0, math.acos(0.95)], 100)
    rows = ((n, 0, vector) for n, vector in enumerate(vectors.tolist()))
    nodes_df = frame("id bigint, part bigint, vector array<double>", *rows)
    with IntermediateTables() as intermediates:
        edges = set(
            map(
                frozenset,
                find_similarity_edges(
                    nodes_df, 0.93, NNDescentConfig(), intermediates
                ).collect(),
            )
        )
    assert (
        len(find_connected_components(range(200), lambda a, b: {a, b} in edges)[0])
        == 200
    )


def test_merges_clusters_across_blocks(frame):
    # Each cluster fills a block. The first three form a chain; the last is just below the threshold.
    vectors = make_clusters(np.cumsum(np.arccos([1, 0.95, 0.95, 0.929])), 256)
    rows = ((n, vector, 1, "extra") for n, vector in enumerate(vectors.tolist()))
    degrees = [511, 767, 511, 255]
    expected = [
        (n, degrees[n // 256], n // 768 * 768, n % 768 == 0) for n in range(1024)
    ]
    result_df = find_near_duplicate_vectors(
        frame(EMBEDDINGS_SCHEMA, *rows), 0.93, NNDescentConfig(orders=1), tile_rows=100
    )
    assert_rows_equal(result_df, expected)


def test_empty_input_returns_no_groups(frame):
    assert find_near_duplicate_vectors(frame(EMBEDDINGS_SCHEMA), 0.93).isEmpty()
