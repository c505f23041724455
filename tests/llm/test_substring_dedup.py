import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablecraft.llm.anchors import find_anchored_segments
from tablecraft.llm.collection_bwt import build_index
from tablecraft.llm.repeated_windows import find_repeated_windows
from tablecraft.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import generate_text


def sliding_windows(text, window):
    return [text[start : start + window] for start in range(len(text) - window + 1)]


@pytest.mark.parametrize("seed", range(12))
def test_index_matches_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    lengths = sorted(
        (rng.randint(0, 20) for _ in range(rng.randint(1, 9))), reverse=True
    )
    matrix = np.array([[*rng.choices(range(3), k=20), 2] for _ in lengths])
    suffixes = sorted(
        (list(matrix[string_id, offset:length]), string_id, offset)
        for string_id, length in enumerate(lengths)
        for offset in range(length + 1)
    )
    common_prefixes = (
        os.path.commonprefix([a[0], b[0]]) for a, b in zip(suffixes, suffixes[1:])
    )

    index = build_index(
        matrix, np.array(lengths), 5, str(tmp_path), rng.choice([3, 7, 1000])
    )
    assert list(index.symbols) == [
        matrix[string_id, offset - 1] if offset else 3
        for _, string_id, offset in suffixes
    ]
    assert list(index.prefixes) == [
        0,
        *(min(len(prefix), 5) for prefix in common_prefixes),
    ]
    assert list(zip(*index.suffix_array())) == [suffix[1:] for suffix in suffixes]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window", [8, 13, 21, 40, 200])
def test_multibyte_symbols_preserve_all_matches_in_periodic_text(tmp_path, window):
    rng = random.Random(window)
    patterns = [bytes(rng.choices(b"ab\0", k=rng.randint(1, 11))) for _ in range(8)]
    text = b"".join(
        rng.choice(patterns) * rng.randint(1, window // 2) for _ in range(60)
    )
    starts, lengths, _, _, phases = find_anchored_segments(text, window, window // 3)
    segments = [text[start : start + length] for start, length in zip(starts, lengths)]
    repeated_mask = find_repeated_windows(
        segments, phases, np.ones_like(phases), window, str(tmp_path)
    )
    segment_ids, offsets = repeated_mask.nonzero()
    window_counts = Counter(sliding_windows(text, window))
    expected = [
        start
        for start, substring in enumerate(sliding_windows(text, window))
        if window_counts[substring] > 1
    ]
    assert list(starts[segment_ids] + offsets) == expected != []


@pytest.mark.parametrize(
    "task_segments", [10_000, 3], ids=["plain", "crowded anchors split"]
)
def test_removal_matches_brute_force_on_edge_cases(documents, task_segments):
    passage = generate_text(0, 100)
    long_text = generate_text(1, 25_000)
    rows = [
        (n, f"{generate_text(n, 30)}{passage[: 180 + n]}{generate_text(-n, 9, 'de')}")
        for n in range(10, 40)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "x" * 200),
        (6, "y" * 201),
    ]
    rows += [(7, long_text), (8, f"é{long_text[65_400:65_700]}é"), (9, "ab " * 500)]
    rows += [
        (None, f"©{long_text[65_400:65_700]}è"),
        (50, generate_text(50, 60)),
        (50, generate_text(50, 60)),
    ]
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        substring
        for _, text in encoded_rows
        for substring in sliding_windows(text, 200)
    )

    def build_expected_row(doc_id, text):
        duplicate_mask = bytearray(len(text))
        for start, substring in enumerate(sliding_windows(text, 200)):
            if window_counts[substring] > 1:
                duplicate_mask[start : start + 200] = b"x" * 200
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        return (
            doc_id,
            len(text),
            spans,
            retained_bytes,
            retained_bytes.decode(errors="replace"),
        )

    result_rows = remove_repeated_passages(
        documents(*rows), task_segments=task_segments
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept), row.text)
        for row in result_rows
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in encoded_rows)


def test_empty_input_returns_empty_output(documents):
    assert remove_repeated_passages(documents()).isEmpty()
