"""Link 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

Node pairs are traversed together, accumulating the mismatched bits in their prefixes, and are
pruned as soon as they exceed the mismatch budget. Spark expands the top of the trie until a pair's
two subtrees fit in one task, so dense regions are split as deeply as needed. Each task traverses
the remaining levels locally.

The budget grows with depth, which avoids pairing almost every node near the root. The bits are
split into ``distance + 1`` cyclically ordered blocks. By the cycle lemma, two fingerprints within
the distance have a starting block from which the first ``j`` blocks contain fewer than ``j``
mismatches, for every ``j``. One trie per starting block, with that budget, thus finds every edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from tablecraft.llm.batches import map_groups
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables

FINGERPRINT_BITS = 64

_NODE_PAIR_COLUMNS = ["trie", "left", "right"]
_LEVELS_PER_SHUFFLE = 4
_PAIRS_PER_BATCH = 2**16


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    max_keys_per_task: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) over the distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``distance``. Each task
    reduces the pairs it finds to one edge per fingerprint. Subtree pairs with more than
    ``max_keys_per_task`` fingerprints are split further instead of being sent to a single task.
    """
    block_offsets = [
        block * FINGERPRINT_BITS // (distance + 1) for block in range(distance + 1)
    ]
    rotations = array(
        *(_rotate_left(col("fingerprint"), offset) for offset in block_offsets)
    )
    # The first block allows no mismatches, so at that depth each node is paired only with itself.
    depth = FINGERPRINT_BITS // (distance + 1)
    paired_keys = fingerprints.select(
        "fingerprint", posexplode(rotations).alias("trie", "key")
    )
    paired_keys = paired_keys.withColumns(
        {"left": _prefix("key", depth), "right": _prefix("key", depth)}
    )

    edge_dfs = []
    while True:
        next_depth = min(FINGERPRINT_BITS, depth + _LEVELS_PER_SHUFFLE)
        large_pairs = intermediates.store(
            paired_keys.groupBy(*_NODE_PAIR_COLUMNS)
            .agg(count("*").alias("keys"))
            .filter(col("keys") > max(max_keys_per_task, 2))
        )
        done = large_pairs.isEmpty()
        small_pair_keys = (
            paired_keys
            if done
            else lookup(paired_keys, large_pairs, _NODE_PAIR_COLUMNS, "left_anti")
        )
        traverse = partial(_walk_subtrees, depth=depth, distance=distance)
        edge_dfs.append(
            map_groups(
                small_pair_keys,
                _NODE_PAIR_COLUMNS,
                traverse,
                "a bigint, b bigint",
                order=["key"],
            )
        )
        if done:
            return reduce(DataFrame.unionByName, edge_dfs)
        large_pair_keys = lookup(
            paired_keys, large_pairs, _NODE_PAIR_COLUMNS, "left_semi"
        )
        paired_keys = intermediates.store(
            _expand_node_pairs(large_pair_keys, depth, next_depth, distance)
        )
        depth = next_depth


def _mismatch_budget(depth: int, distance: int) -> int:
    """Return the number of mismatches allowed in the first ``depth`` bits."""
    return min(distance, (depth - 1) // (FINGERPRINT_BITS // (distance + 1)))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(
        shiftrightunsigned(value, (FINGERPRINT_BITS - bits) % FINGERPRINT_BITS)
    )


def _prefix(column_name: str, depth: int) -> Column:
    """Mask a value to its first ``depth`` bits, which identify its trie node at that depth."""
    return col(column_name).bitwiseAND(
        lit(-1 << (FINGERPRINT_BITS - depth)).cast("bigint")
    )


def _expand_node_pairs(
    paired_keys: DataFrame, depth: int, next_depth: int, distance: int
) -> DataFrame:
    """Pair each key's node at ``next_depth`` with the opposite subtree's nodes, within budget."""
    child_prefix = _prefix("key", next_depth)
    child_nodes = paired_keys.groupBy(*_NODE_PAIR_COLUMNS).agg(
        collect_set(child_prefix).alias("nodes")
    )
    is_opposite_side = (col("left") == col("right")) | (
        _prefix("other", depth) != _prefix("key", depth)
    )
    mismatches = bit_count(child_prefix.bitwiseXOR(col("other")))
    return (
        lookup(paired_keys, child_nodes, _NODE_PAIR_COLUMNS, "inner")
        .withColumn("other", explode("nodes"))
        .filter(
            is_opposite_side & (mismatches <= _mismatch_budget(next_depth, distance))
        )
        .withColumns(
            {
                "left": least(child_prefix, "other"),
                "right": greatest(child_prefix, "other"),
            }
        )
        .select(*paired_keys.columns)
    )


def _walk_subtrees(
    rows: pa.Table, bounds: np.ndarray, depth: int, distance: int
) -> pa.RecordBatch:
    """Link each fingerprint in these node pairs to the smallest fingerprint connected to it."""
    keys, left, right = (
        rows[name].to_numpy().view(np.uint64) for name in ("key", "left", "right")
    )
    start, end = bounds[:-1], bounds[1:]
    right_start = start + np.add.reduceat(keys < right, start, dtype=np.int64)
    left_end = np.where(left[start] == right[start], end, right_start)
    root_pairs = np.stack(
        [start, left_end, right_start, end, np.bitwise_count(left ^ right)[start]]
    )

    fingerprints, inverse_indices = np.unique(
        rows["fingerprint"].to_numpy(), return_inverse=True
    )
    parents = np.arange(len(fingerprints))
    for a, b in _iter_matching_leaves(keys, root_pairs, depth, distance):
        parents = _union_sets(parents, inverse_indices[a], inverse_indices[b])
    has_parent = parents != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[parents[has_parent]]}
    )


def _iter_matching_leaves(
    keys: np.ndarray, root_pairs: np.ndarray, depth: int, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs depth-first in bounded batches, yielding leaves within ``distance``.

    A node is a range of the sorted ``keys``. A pair is an array column of five values: the start
    and end of each node, and the number of mismatched bits in their prefixes.
    """
    zero_counts_by_depth: dict[int, np.ndarray] = {}
    stack = [(depth, root_pairs)]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        a, b = a[is_leaf_pair], b[is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= distance)
        yield a[is_match], b[is_match]
        if depth == FINGERPRINT_BITS:
            continue

        if depth not in zero_counts_by_depth:
            is_zero_bit = keys & np.uint64(1 << (FINGERPRINT_BITS - 1 - depth)) == 0
            zero_counts_by_depth[depth] = np.concatenate([[0], np.cumsum(is_zero_bit)])
        children = _child_pairs(
            pairs[:, ~is_leaf_pair],
            zero_counts_by_depth[depth],
            _mismatch_budget(depth + 1, distance),
        )
        for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_BATCH]))


def _child_pairs(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, budget: int
) -> np.ndarray:
    """Return the non-empty child pairs within the mismatch budget, without symmetric duplicates."""
    a, a_end, b, b_end, mismatches = pairs
    a_split = a + cumulative_zeros[a_end] - cumulative_zeros[a]
    b_split = b + cumulative_zeros[b_end] - cumulative_zeros[b]
    children = np.concatenate(
        [
            [a, a_split, b, b_split, mismatches],
            [a, a_split, b_split, b_end, mismatches + 1],
            [a_split, a_end, b, b_split, mismatches + 1],
            [a_split, a_end, b_split, b_end, mismatches],
        ],
        axis=1,
    )
    a, a_end, b, b_end, mismatches = children
    return children[:, (a < a_end) & (b < b_end) & (a <= b) & (mismatches <= budget)]


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a`` and ``b`` and return each element's root (its set's minimum)."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
