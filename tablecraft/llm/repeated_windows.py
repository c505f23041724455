"""Find repeated byte windows in a collection of segments using its suffix array.

Building the index takes one pass per symbol and rewrites the index on every pass, so symbols are
eight bytes wide rather than one. No matches are lost: segments are padded to align their minimizer
with a symbol boundary, so identical windows are split into symbols identically.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tablecraft.llm.anchors import SYMBOL_BYTES
from tablecraft.llm.collection_bwt import build_index


def find_repeated_windows(
    segments: Sequence[bytes],
    phases: np.ndarray,
    copies: np.ndarray,
    window: int,
    folder: str,
) -> np.ndarray:
    """Return a mask, by segment and byte offset, of the windows that also occur elsewhere.

    A segment with multiple ``copies`` is indexed twice so that it matches itself.
    """
    segment_sizes = np.array([len(segment) for segment in segments])
    segment_ids, pads = np.nonzero(phases[:, None] >> np.arange(SYMBOL_BYTES) & 1)
    lengths = -(-(segment_sizes[segment_ids] + pads) // SYMBOL_BYTES)
    order = np.argsort(-lengths, kind="stable")
    order = order.repeat(np.minimum(copies[segment_ids[order]], 2))
    segment_ids, pads, lengths = segment_ids[order], pads[order], lengths[order]

    row_bytes = (lengths[0] + 1) * SYMBOL_BYTES
    padded = b"".join(
        (bytes(pad) + segments[segment_id]).ljust(row_bytes)
        for segment_id, pad in zip(segment_ids.tolist(), pads.tolist())
    )
    symbols = (
        np.frombuffer(padded, ">u8").astype(np.uint64).reshape(len(segment_ids), -1)
    )
    valid_mask = np.arange(symbols.shape[1]) < lengths[:, None]
    ranks = np.zeros(symbols.shape, np.int64)
    ranks[valid_mask] = np.unique(symbols[valid_mask], return_inverse=True)[1]
    index = build_index(ranks, lengths, window // SYMBOL_BYTES, folder)
    string_ids, offsets = index.suffix_array()

    # A window consists of a partial head symbol, some full symbols and a partial tail symbol.
    # Suffixes sharing the full symbols form a suffix array interval, so only the head and tail
    # need to be compared within each interval.
    is_repeated = np.zeros((len(segments), segment_sizes.max() - window + 1), bool)
    for head_bytes in range(SYMBOL_BYTES):
        full_symbols, tail_bytes = divmod(window - head_bytes, SYMBOL_BYTES)
        shares_prefix = index.prefixes >= full_symbols
        rows = np.flatnonzero(shares_prefix | np.roll(shares_prefix, -1))
        interval, string_id, offset = (
            np.cumsum(~shares_prefix[rows]),
            string_ids[rows],
            offsets[rows],
        )
        start = offset * SYMBOL_BYTES - head_bytes - pads[string_id]
        in_bounds = (start >= 0) & (
            start + window <= segment_sizes[segment_ids[string_id]]
        )
        interval, string_id, offset, start = (
            x[in_bounds] for x in (interval, string_id, offset, start)
        )
        head = symbols[string_id, offset - 1] << np.uint64(
            8 * (SYMBOL_BYTES - head_bytes)
        )
        tail = symbols[string_id, offset + full_symbols] >> np.uint64(
            8 * (SYMBOL_BYTES - tail_bytes)
        )
        is_duplicate = _is_duplicate_row(interval, head, tail)
        is_repeated[segment_ids[string_id[is_duplicate]], start[is_duplicate]] = True
    return is_repeated


def _is_duplicate_row(
    interval: np.ndarray, head: np.ndarray, tail: np.ndarray
) -> np.ndarray:
    """Return a mask of rows whose (interval, head, tail) occurs more than once.

    Adjacent rows are compared first, and only intervals that still have unmatched rows are sorted.
    """
    is_duplicate = _equals_neighbour(interval, head, tail)
    unresolved = np.flatnonzero(np.bincount(interval, ~is_duplicate)[interval])
    unresolved = unresolved[
        np.lexsort((tail[unresolved], head[unresolved], interval[unresolved]))
    ]
    is_duplicate[unresolved] = _equals_neighbour(
        interval[unresolved], head[unresolved], tail[unresolved]
    )
    return is_duplicate


def _equals_neighbour(*columns: np.ndarray) -> np.ndarray:
    equals_next = np.logical_and.reduce(
        [column[1:] == column[:-1] for column in columns]
    )
    has_adjacent_match = np.zeros(len(columns[0]), bool)
    has_adjacent_match[1:] = equals_next
    has_adjacent_match[:-1] |= equals_next
    return has_adjacent_match
