import random
import re

import pytest
import xxhash

from tablecraft.llm.hamming_trie import find_spanning_edges
from tablecraft.llm.simhash_dedup import find_near_duplicate_groups
from tablecraft.session import IntermediateTables
from tests.helpers import assert_rows_equal
from tests.llm.texts import find_connected_components, generate_text, split_words


def to_signed_int64(bits):
    return (bits ^ 2**63) - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(h >> bit & 1 for h in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def test_groups_match_brute_force_on_edge_cases(documents):
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 70_000)
    rows = [
        (doc_id, f"{base_text} {generate_text(doc_id, doc_id % 7)}")
        for doc_id in range(10, 40)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "A É"),
        (5, "a\nÉ"),
        (6, "a é"),
        (7, "a\xa0É"),
    ]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (4, "A É"),
        (None, base_text),
        (None, "alone"),
    ]
    hashed_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        hashed_rows, lambda a, b: hamming_distance(a[1], b[1]) <= 4
    )
    min_ids = {
        k: min((i for i, _ in v if i is not None), default=None)
        for k, v in components.items()
    }
    assert len({value for _, value in components[hashed_rows[0]]}) > 3
    expected = [(*row, min_ids[row], row[0] == min_ids[row]) for row in hashed_rows]
    assert_rows_equal(
        find_near_duplicate_groups(documents(*rows)).drop("doc"), expected
    )


@pytest.mark.parametrize(
    ("distance", "task_keys"), [(4, 10_000), (4, 120), (9, 10_000), (0, 5)]
)
def test_trie_components_match_all_pairs_comparison(frame, distance, task_keys):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(400):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance + 5))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    with IntermediateTables() as intermediates:
        fingerprints_df = frame("fingerprint bigint", *zip(fingerprints))
        edges = set(
            map(
                tuple,
                find_spanning_edges(
                    fingerprints_df, distance, task_keys, intermediates
                ).collect(),
            )
        )
    expected = find_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= distance
    )
    assert (
        find_connected_components(fingerprints, lambda a, b: (a, b) in edges)
        == expected
    )


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents()).isEmpty()
