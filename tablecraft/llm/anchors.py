"""Minimizer-based text segmentation that gives identical windows the same anchor at any position.

A window's anchor is the hash of its minimizer: its fixed-length substring with the lowest hash.
The anchor depends only on the window's bytes. Adjacent windows usually share an anchor, and a run
of such windows forms a segment. Every window belongs to exactly one segment.
"""

from __future__ import annotations

import numpy as np

_POSITION_MASK = np.uint64(2**20 - 1)
_WINDOWS_PER_CHUNK = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MAX_WINDOW_BYTES = 2**15
SYMBOL_BYTES = 8


def find_anchored_segments(text: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return a 5 x n array with each segment's start, length, anchor, minimizer count and phases.

    Identical windows at different positions have their minimizers at different positions, so a
    window can only be a duplicate if its anchor has at least two minimizers in total. The phases
    are a bitmask: bit p is set if a minimizer is aligned to ``SYMBOL_BYTES`` when the segment is
    left-padded by p bytes. Segments are shorter than three windows.
    """
    chunks = [np.empty((5, 0), np.int64)]
    for start in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = _find_chunk_segments(
            text[start : start + _WINDOWS_PER_CHUNK + window - 1], window, anchor_bytes
        )
        chunk[0] += start
        chunks.append(chunk)
    return np.concatenate(chunks, axis=1)


def _find_chunk_segments(text: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    hashes = _rolling_hashes(text, anchor_bytes)
    window_minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, window - anchor_bytes + 1):
        window_minima = np.minimum(window_minima[:-shift], window_minima[shift:])

    run_starts = _run_starts(window_minima[1:] != window_minima[:-1])
    minimizer_positions = (window_minima[run_starts] & _POSITION_MASK).view(np.int64)
    anchors = hashes[minimizer_positions].view(np.int64)
    # Periodic text has a new minimizer every few bytes with the same anchor, so merge those runs.
    run_buckets = run_starts // window
    same_anchor = anchors[1:] == anchors[:-1]
    first_runs = _run_starts(~same_anchor | (run_buckets[1:] != run_buckets[:-1]))
    starts = run_starts[first_runs]
    lengths = np.concatenate([starts[1:], [len(window_minima)]]) - starts + window - 1
    minimizer_counts = np.concatenate([first_runs[1:], [len(run_starts)]]) - first_runs
    paddings = (starts.repeat(minimizer_counts) - minimizer_positions) % SYMBOL_BYTES
    phases = np.bitwise_or.reduceat(1 << paddings, first_runs)
    return np.array([starts, lengths, anchors[first_runs], minimizer_counts, phases])


def _rolling_hashes(text: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes starting at each position."""
    word_bytes = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(text) - word_bytes + 1, f"<u{word_bytes}", text, strides=1
    ).astype(np.uint64)
    for shift in _doubling_shifts(word_bytes, length):
        hashes = _mix_hashes(hashes[:-shift]) + hashes[shift:]
    return _mix_hashes(hashes) * _HASH_MULTIPLIER


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(29)


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a span from ``width`` to ``target_width`` by pairwise merging."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts


def _run_starts(changes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], changes.nonzero()[0] + 1])
