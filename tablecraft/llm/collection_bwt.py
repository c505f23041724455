"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for a string collection.

This is the Bauer-Cox-Rosone (BCR) algorithm with its longest common prefix (LCP) extension.
Each iteration inserts one more suffix of every string. It streams the previous iteration's file
block by block, merges in the new entries, and writes the next file. The same pass counts symbols
to find the rows of the next iteration's suffixes, and uses range minimum queries for their LCPs.

The cost is quadratic in the string length, so a collection should consist of many short strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

_SYMBOL_DTYPE = np.dtype(np.uint32)


@dataclass(frozen=True)
class CollectionIndex:
    """The BWT (``symbols``) and LCP array (``prefixes``) over all suffixes in sorted order.

    Empty suffixes sort first, and equal suffixes are ordered by string index. The BWT symbol of a
    whole string is the terminator, which is one more than the largest symbol.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    lengths: np.ndarray

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's string index and offset by LF-mapping every string from its end."""
        lf_mapping, string_ids, offsets = np.empty((3, len(self.symbols)), np.int64)
        lf_mapping[_stable_sort_with_indices(self.symbols)[1]] = np.arange(
            len(self.symbols)
        ) + len(self.lengths)
        rows = np.arange(len(self.lengths))
        for offset in reversed(range(self.lengths[0] + 1)):
            active_rows = rows[: np.count_nonzero(self.lengths >= offset)]
            string_ids[active_rows], offsets[active_rows] = (
                np.arange(len(active_rows)),
                offset,
            )
            active_rows[:] = lf_mapping[active_rows]
        return string_ids, offsets


def build_index(
    strings: np.ndarray,
    lengths: np.ndarray,
    max_lcp: int,
    folder: str,
    block_rows: int = 2**16,
) -> CollectionIndex:
    """Build the index for a padded matrix of small integer symbols, one string per row.

    Rows must be sorted by descending length. LCPs never extend past the end of a string and are
    capped at ``max_lcp``. Shorter strings are added in later iterations, so all strings finish
    together and the early files stay small. Intermediate files are written to a temporary
    directory under ``folder``, which is deleted afterwards.
    """
    terminator = int(strings.max(initial=0)) + 1
    lcp_dtype = np.min_scalar_type(max_lcp)
    fs, base_dir = FileSystem.from_uri(folder)
    temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        fs.open_output_stream(f"{temp_dir}/{lengths[0] + 1}").close()
        symbol_counts = np.zeros(terminator + 1, np.int64)
        insertion = _InsertionBatch(*np.empty((4, 0), np.int64))
        for offset in reversed(range(lengths[0] + 1)):
            insertion = insertion.with_empty_suffixes(
                np.count_nonzero(lengths >= offset)
            )
            column = (
                strings[:, offset - 1] if offset else np.full(len(strings), terminator)
            )
            symbols = column[insertion.strings]
            np.add.at(symbol_counts, symbols, 1)
            scanner = _BlockScanner(symbol_counts, max_lcp)
            with (
                fs.open_input_stream(f"{temp_dir}/{offset + 1}") as input_file,
                fs.open_output_stream(f"{temp_dir}/{offset}") as output_file,
            ):
                for block in _merged(
                    _read_blocks(input_file, lcp_dtype),
                    insertion,
                    symbols,
                    lcp_dtype,
                    block_rows,
                ):
                    _write_block(output_file, block)
                    scanner.add(block)
            fs.delete_file(f"{temp_dir}/{offset + 1}")
            insertion = scanner.next_insertion()
        with fs.open_input_stream(f"{temp_dir}/0") as final_file:
            symbols, lcps = map(
                np.concatenate, zip(*_read_blocks(final_file, lcp_dtype))
            )
        return CollectionIndex(symbols, lcps, lengths)
    finally:
        fs.delete_dir(temp_dir)


@dataclass(frozen=True)
class _InsertionBatch:
    """One iteration's changes: the rows where suffixes are inserted, and the LCP values to set.

    Both row arrays are sorted in ascending order and are relative to the first non-empty suffix.
    """

    rows: np.ndarray
    strings: np.ndarray
    changed_rows: np.ndarray
    prefixes: np.ndarray

    def with_empty_suffixes(self, num_active: int) -> _InsertionBatch:
        """Add the empty suffixes of newly active strings, and make all row indices absolute."""
        new_string_ids = np.arange(len(self.strings), num_active)
        return _InsertionBatch(
            np.concatenate([new_string_ids, self.rows + num_active]),
            np.concatenate([new_string_ids, self.strings]),
            self.changed_rows + num_active,
            self.prefixes,
        )


@dataclass(frozen=True)
class _IndexBlock:
    """Contiguous index rows, with the positions and strings of those inserted in this iteration."""

    symbols: np.ndarray
    prefixes: np.ndarray
    inserted: np.ndarray
    strings: np.ndarray


def _write_block(file: NativeFile, block: _IndexBlock) -> None:
    file.write(
        len(block.symbols).to_bytes(4)
        + block.symbols.tobytes()
        + block.prefixes.tobytes()
    )


def _read_blocks(
    file: NativeFile, lcp_dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while num_rows := int.from_bytes(file.read(4)):
        symbols = np.frombuffer(
            file.read(num_rows * _SYMBOL_DTYPE.itemsize), _SYMBOL_DTYPE
        )
        yield symbols, np.frombuffer(
            file.read(num_rows * lcp_dtype.itemsize), lcp_dtype
        )


def _merged(
    stored_blocks: Iterator[tuple[np.ndarray, np.ndarray]],
    insertion: _InsertionBatch,
    new_symbols: np.ndarray,
    lcp_dtype: np.dtype,
    block_rows: int,
) -> Iterator[_IndexBlock]:
    """Merge the insertion batch into the stored rows, yielding blocks of up to ``block_rows``."""
    old_symbols = np.empty(0, _SYMBOL_DTYPE)
    old_lcps = np.empty(0, lcp_dtype)
    start = 0
    while True:
        insert_slice = slice(
            *np.searchsorted(insertion.rows, [start, start + block_rows])
        )
        inserted_rows = insertion.rows[insert_slice] - start
        rows_needed = block_rows - len(inserted_rows)
        while len(old_symbols) < rows_needed and (
            next_block := next(stored_blocks, None)
        ):
            old_symbols = np.concatenate([old_symbols, next_block[0]])
            old_lcps = np.concatenate([old_lcps, next_block[1]])
        if not (size := len(inserted_rows) + min(rows_needed, len(old_symbols))):
            return

        is_old = np.ones(size, bool)
        is_old[inserted_rows] = False
        symbols = np.empty(size, _SYMBOL_DTYPE)
        lcps = np.zeros(size, lcp_dtype)
        symbols[is_old], symbols[inserted_rows] = (
            old_symbols[:rows_needed],
            new_symbols[insert_slice],
        )
        lcps[is_old] = old_lcps[:rows_needed]
        update_slice = slice(
            *np.searchsorted(insertion.changed_rows, [start, start + size])
        )
        lcps[insertion.changed_rows[update_slice] - start] = insertion.prefixes[
            update_slice
        ]
        yield _IndexBlock(symbols, lcps, inserted_rows, insertion.strings[insert_slice])
        old_symbols = old_symbols[rows_needed:]
        old_lcps = old_lcps[rows_needed:]
        start = start + size


class _BlockScanner:
    """Computes the next insertion batch in a single pass over the current iteration's blocks.

    The suffix formed by prepending a row's BWT symbol is ranked by that symbol, then by the row.
    Its LCP with the preceding suffix is one more than the minimum LCP since the symbol's previous
    occurrence.
    """

    def __init__(self, symbol_counts: np.ndarray, max_lcp: int):
        self._limit = max_lcp
        self._next_row = np.cumsum(symbol_counts) - symbol_counts
        self._least_since = np.full(len(symbol_counts), -1, np.int32)
        self._last_was_new = np.zeros(len(symbol_counts), bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(self, block: _IndexBlock) -> None:
        """Process the next block."""
        symbols, order = _stable_sort_with_indices(block.symbols)
        is_run_start = np.concatenate([[True], symbols[1:] != symbols[:-1]])
        run_starts = np.flatnonzero(is_run_start)
        run_ends = np.append(run_starts[1:], len(order)) - 1
        run_symbols = symbols[run_starts]
        is_new = np.zeros(len(order), bool)
        is_new[block.inserted] = True
        is_new = is_new[order]

        # The LCP changes at a new suffix and right after one, even if it was in an earlier block.
        follows_new = np.roll(is_new, 1)
        follows_new[run_starts] = self._last_was_new[run_symbols]
        changed = np.flatnonzero(is_new | follows_new)
        starts_run = is_run_start[changed]
        range_starts = np.where(starts_run, 0, order[changed - 1] + 1)
        min_lcps = _range_minima(
            block.prefixes, range_starts, order[changed] + 1
        ).astype(np.int32)
        min_lcps[starts_run] = np.minimum(
            min_lcps[starts_run], self._least_since[symbols[changed[starts_run]]]
        )

        self._next_row[run_symbols] -= run_starts
        rows = self._next_row[symbols[changed]] + changed
        string_ids = block.strings[
            _stable_sort_with_indices(block.symbols[block.inserted])[1]
        ]
        self._found.append(
            (
                rows[is_new[changed]],
                string_ids,
                rows,
                np.minimum(min_lcps + 1, self._limit),
            )
        )

        tail_minima = np.append(
            np.minimum.accumulate(block.prefixes[::-1])[::-1], self._limit
        )
        np.minimum(self._least_since, int(tail_minima[0]), out=self._least_since)
        self._least_since[run_symbols] = tail_minima[order[run_ends] + 1]
        self._last_was_new[run_symbols] = is_new[run_ends]
        self._next_row[run_symbols] += run_ends + 1

    def next_insertion(self) -> _InsertionBatch:
        """Return the next insertion batch. Call this after all blocks have been added."""
        rows, string_ids, changed_rows, lcps = map(np.concatenate, zip(*self._found))
        (rows, insert_order), (changed_rows, update_order) = _stable_sort_with_indices(
            rows
        ), _stable_sort_with_indices(changed_rows)
        return _InsertionBatch(
            rows, string_ids[insert_order], changed_rows, lcps[update_order]
        )


def _stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort small integers, also returning source indices. Much faster than ``argsort``."""
    packed = values.astype(np.int64) << 32 | np.arange(len(values))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(ends - starts)[1] - 1
    sparse_table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    sparse_table[0] = values
    for level in range(1, len(sparse_table)):
        half = 1 << (level - 1)
        np.minimum(
            sparse_table[level - 1, :-half],
            sparse_table[level - 1, half:],
            out=sparse_table[level, :-half],
        )
    level_offsets = levels * len(values)
    return np.minimum(
        sparse_table.take(level_offsets + starts),
        sparse_table.take(level_offsets + ends - (1 << levels)),
    )
