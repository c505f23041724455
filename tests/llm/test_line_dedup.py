import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    levenshtein,
    lit,
    raise_error,
    struct,
)

from tablecraft.llm.line_bounds import (
    MIN_LINE_LENGTH,
    encode_blocks,
    build_ngram_filters,
    prune_by_edit_bound,
)
from tablecraft.llm.line_dedup import LineMatchConfig, drop_repeated_lines
from tablecraft.llm.line_keys import generate_blocking_keys
from tablecraft.llm.line_similarity import (
    edit_budget,
    is_edit_similar,
    comparison_prefix,
    heads_allow_link,
    normalise_line,
    tokenize_line,
    with_simhash,
)
from tablecraft.session import IntermediateTables
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.texts import find_connected_components, generate_text


def normal(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def simhash(line):
    hashes = {xxhash.xxh64_intdigest(word.encode(), 42) for word in line.split()}
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def is_similar(a, b):
    if 5 * abs(len(a) - len(b)) > max(len(a), len(b)):
        return False
    distances = offsets = np.arange(len(b) + 1)
    for i, char in enumerate(a, start=1):
        distances = np.append(
            i,
            np.minimum(distances[1:] + 1, distances[:-1] + (np.array(list(b)) != char)),
        )
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return 5 * distances[-1] <= max(len(a), len(b))


def test_simhash_matches_reference_at_any_line_length(frame):
    lines = [
        " ".join(f"W{n} w0" for n in range(size))
        for size in (0, 1, 2, 2, 255, 256, 70_000)
    ]
    lines_df = frame("n int, l string", *enumerate(lines), (2, lines[2]))
    actual = with_simhash(
        lines_df.select("n", tokenize_line(col("l")).alias("words"))
    ).collect()
    expected = [simhash(normal(line)) for line in lines[1:]]
    assert [value % 2**64 for _, value in sorted(actual)] == expected


def test_edit_similarity_fast_paths_match_reference(frame):
    rng, pairs = random.Random(0), []
    for _ in range(400):
        words = rng.choices(["a", "ab", "abc", "é", "bcd"], k=rng.randint(1, 12))
        edited = list(words)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                words, k=rng.randint(0, 1)
            )
        pairs.append((" ".join(words), " ".join(edited) or "x"))
    is_match = is_edit_similar(col("a"), col("b"), 0.8)
    result_df = frame("a string, b string", *pairs).select("*", is_match)
    assert_rows_equal(result_df, [(a, b, is_similar(a, b)) for a, b in pairs])


def test_long_lines_with_few_edits_skip_full_levenshtein(frame):
    # Synthetic data: prose, and a copy with two insertions too long for a greedy alignment.
    words = normal(generate_text(7, 3000)).split()
    inserted_words = [str(number) for number in range(10)]
    edited = words[:5] + inserted_words + words[5:-5] + inserted_words + words[-5:]
    error_expr = raise_error("compared in full").cast("int")
    with patch.object(F, "levenshtein", return_value=error_expr):
        is_match = is_edit_similar(col("a"), col("b"), 0.8)
    pair_df = frame("a string, b string", (" ".join(words), " ".join(edited)))
    assert_rows_equal(pair_df.select(is_match), [(True,)])


def test_normalise_line_separates_words_with_single_spaces(frame):
    # Synthetic data: letters and symbols from several scripts, with runs of spaces.
    rng = random.Random(8)
    alphabet = [*map(chr, range(256)), *"\u0301語𝔸—", *" " * 100]
    lines = ["".join(rng.choices(alphabet, k=size % 12)) for size in range(3000)]
    lines += ["語 " * 50_000, "é" * 100_000 + " " * 100_000]
    result_df = frame("line string", *zip(lines)).select(
        "line", normalise_line(col("line"))
    )
    assert_rows_equal(result_df, [(line, normal(line)) for line in lines])


def test_simhash_counts_each_word_once_for_any_word_count(frame):
    lines = [[f"w{n}" for n in range(size)] for size in range(1, 40)]
    actual = with_simhash(
        frame("n int, words array<string>", *enumerate(lines))
    ).collect()
    assert [value % 2**64 for _, value in sorted(actual)] == [
        simhash(" ".join(w)) for w in lines
    ]


def test_blocking_keys_consider_every_character_ngram(frame):
    lines = [normal(generate_text(9, 30, "fr"))[:size] for size in range(32, 51)]
    expected = []
    for line_id, line in enumerate(lines):
        padded = f"  {line}  ".encode()
        digests = (
            xxhash.xxh64_digest(padded[start : start + 10], 42)
            for start in range(len(padded) - 9)
        )
        ngram_hashes = sorted(
            (int.from_bytes(digest, signed=True) for digest in digests), reverse=True
        )
        expected += [
            (line_id, min_hash)
            for min_hash in {h % 16: h for h in ngram_hashes}.values()
        ]
    lines_df = frame("hash long, normal string", *enumerate(lines))
    assert_rows_equal(
        generate_blocking_keys(lines_df.withColumn("length", length("normal")), 0.8),
        expected,
    )


def test_keeps_first_line_of_each_connected_component(documents):
    rng = random.Random(1)
    template = generate_text(0, 45).split()

    def replace_random_word(words):
        edited = list(words)
        edited[rng.randrange(len(words))] = str(rng.randrange(1000))
        return " ".join(edited)

    # Three permutations of the same words share buckets, so no single pivot matches them all.
    permutations = [template, template[::-1], sorted(template)]
    rows = [
        (
            n,
            f"{replace_random_word(permutations[n % 3])}\n{generate_text(n, 9)}\n--\nHome | ABOUT",
        )
        for n in range(5, 50)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "home, about!\n\n\nhome about\r"),
        (None, "Home about\nown"),
    ]
    rows += [(4, f"{generate_text(4, 30_000)}\n{generate_text(4, 30_000)}.")]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in sorted_rows]
    normalised_lines = sorted(
        {normal(line) for _, lines in doc_lines for line in lines} - {""}
    )
    components = find_connected_components(
        normalised_lines, lambda a, b: a < b and is_similar(a, b)
    )
    seen = set()
    expected = []
    assert (
        sum(len(component) > 5 for component in map(frozenset, components.values()))
        > 25
    )
    for doc_id, lines in doc_lines:
        removed = []
        for line_no, line in enumerate(map(normal, lines)):
            removed += [line_no] * (line in seen)
            seen |= components.get(line, set())
        text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected.append((doc_id, text, len(lines), removed))

    result_df = drop_repeated_lines(documents(*rows, rows[0]))
    assert (
        list(map(tuple, result_df.orderBy(asc_nulls_last("doc_id")).collect()))
        == expected
    )
    assert not any(node in get_executed_plan(result_df) for node in ("Python", "Arrow"))


def test_line_removal_depends_only_on_edit_similarity(documents):
    # Synthetic data: prose, and copies of it with replaced words or typos.
    rng, lines = random.Random(2), [
        "note",
        "notes",
        "contact us",
        "kontakt us",
        "con tact",
    ]
    for seed, size in enumerate([1, 2, 3, 4, 6, 8, 10, 14, 20, 30] * 2):
        words = generate_text(seed, size, ["en", "de", "fr"][seed % 3]).split()
        lines.append(" ".join(words))
        chars = list(lines[-1])
        for position in rng.sample(range(len(chars)), 1 + len(chars) // 40):
            chars[position] = "z"
        for position in rng.sample(range(size), 1 + size // 12):
            words[position] = str(rng.randrange(1000))
        lines += ["".join(chars), " ".join(words)]
    components = find_connected_components(
        range(len(lines)), lambda a, b: a < b and is_similar(lines[a], lines[b])
    )
    expected = [
        (n, "" if n > min(components[n]) else line) for n, line in enumerate(lines)
    ]
    assert sum(not text for _, text in expected) > 30
    result_df = drop_repeated_lines(documents(*enumerate(lines)))
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_prefix_and_suffix_filters_have_no_false_negatives(frame, similarity):
    # Synthetic data: random strings with roughly the full edit budget split between both ends.
    rng, pairs = random.Random(3), []
    for size, prefix_fraction, extra_edits in product(
        [1, 4, 20, 61, 200], [0, 0.3, 0.5, 1], [0, 1, 2]
    ):
        text = "".join(rng.choices("abcdé語𝔸", k=size))
        num_edits = int(size * (1 - similarity)) + extra_edits
        prefix_edits = int(num_edits * prefix_fraction)
        suffix_edits = num_edits - prefix_edits
        for middle in (
            text,
            text[prefix_edits:],
            text[: size - suffix_edits],
            text[prefix_edits : size - suffix_edits],
        ):
            variants = (
                x + middle + z
                for x, z in product(["", "x" * prefix_edits], ["", "z" * suffix_edits])
            )
            pairs += [(text, variant) for variant in variants if variant]
    a, b = col("a"), col("b")
    prefix_structs = (
        struct(
            length(text).alias("length"),
            comparison_prefix(text, similarity).alias("head"),
        )
        for text in (a, b)
    )
    is_within_budget = levenshtein(a, b) <= edit_budget(
        length(a), length(b), similarity
    )
    result_df = frame("a string, b string", *pairs).select(
        is_within_budget,
        is_edit_similar(a, b, similarity),
        heads_allow_link(*prefix_structs, similarity),
    )
    actual = set(map(tuple, result_df.collect()))
    assert actual == {(True, True, True), (False, False, True), (False, False, False)}


def test_shared_boilerplate_does_not_materialise_all_pairs(documents):
    # Synthetic data: random letters before shared boilerplate, and copies with a word prepended.
    rng = random.Random(4)
    boilerplate = "all rights are reserved by the owners of this web site"
    lines = [
        f"{''.join(rng.choices('abcdefghijklmnop', k=40))} {boilerplate}"
        for _ in range(600)
    ]
    near_duplicates = [f"see {line}" for line in lines[::20]]
    original_store = IntermediateTables.store
    row_counts = []

    def store_and_count_rows(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    with patch.object(IntermediateTables, "store", store_and_count_rows):
        result_df = drop_repeated_lines(documents(*enumerate(lines + near_duplicates)))
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        enumerate(lines + [""] * len(near_duplicates)),
    )
    assert max(row_counts) < 50 * len(lines)


def test_ngram_lower_bound_never_exceeds_edit_distance(frame):
    # Synthetic data: random strings with edits that are spread out or shift the whole line.
    rng, pairs = random.Random(5), []
    for size, step in product(
        [MIN_LINE_LENGTH, 61, 200, 1500], [2, 3, 4, 5, 12, 13, 2000]
    ):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvw é語𝔸", k=size))
        chunks = [text[start : start + step] for start in range(0, size, step)]
        shift = rng.randint(1, size // 5)
        variants = [
            text,
            "z" * shift + text,
            text + "z" * shift,
            text[shift:] + "z" * shift,
        ]
        variants += [
            separator.join(chunk[offset:] for chunk in chunks)
            for separator, offset in [("z", 0), ("z", 1), ("", 1)]
        ]
        pairs += [
            (text, variant) for variant in variants if len(variant) >= MIN_LINE_LENGTH
        ]
    pairs += [("ab" * 50, "ab" * 51), ("a" * 60, "a" * 60)]
    pairs += [pair[::-1] for pair in pairs]
    pairs_df = frame(
        "id int, a string, b string", *((n, *pair) for n, pair in enumerate(pairs))
    )
    metric_exprs = (
        "length(a) AS length",
        "length(b) AS other_length",
        "levenshtein(a, b) AS budget",
    )
    candidates_df = (
        pairs_df.selectExpr("id", *metric_exprs)
        .join(encode_blocks(pairs_df.selectExpr("id", "a AS normal")), "id")
        .join(build_ngram_filters(pairs_df.selectExpr("id", "b AS normal")), "id")
    )
    assert_rows_equal(
        prune_by_edit_bound(candidates_df), [(n,) for n in range(len(pairs))]
    )


def test_pairs_sharing_only_boilerplate_are_pruned_before_edit_distance(documents):
    # Synthetic data: random letters around shared boilerplate, and copies with many typos.
    rng = random.Random(6)
    boilerplate = generate_text(6, 40)[:120].strip()
    affix_pairs = [
        ["".join(rng.choices("abcdefghijklmnop", k=120)) for _ in "ab"]
        for _ in range(300)
    ]
    lines = [f" {boilerplate} ".join(affixes) for affixes in affix_pairs]
    mistyped_pairs = (
        [regex.sub(r"(..).(...)", r"\1z\2", affix) for affix in affixes]
        for affixes in affix_pairs[::10]
    )
    near_duplicates = [f" {boilerplate} ".join(affixes) for affixes in mistyped_pairs]
    original_store = IntermediateTables.store
    pair_counts = []

    def store_and_count_pairs(*args):
        stored_df = original_store(*args)
        if stored_df.columns == ["a", "b"]:
            pair_counts.append(stored_df.count())
        return stored_df

    # Disable the prefix filter so that every candidate pair reaching it is stored and counted.
    prefix_filter_patch = patch(
        "tablecraft.llm.line_dedup.heads_allow_link", return_value=lit(True)
    )
    with prefix_filter_patch, patch.object(
        IntermediateTables, "store", store_and_count_pairs
    ):
        result_df = drop_repeated_lines(documents(*enumerate(lines + near_duplicates)))
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        enumerate(lines + [""] * len(near_duplicates)),
    )
    assert max(pair_counts) < 10 * len(lines)


def test_fingerprints_within_hamming_distance_share_a_bucket():
    rng, config = random.Random(0), LineMatchConfig()
    for _ in range(1000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), config.distance))
        assert any(not differing_bits & mask for mask in config.masks)
    for num_lines in (0, 10**6, 10**12):
        assert all(
            any(not join_mask & ~mask for join_mask in config.join_masks(num_lines))
            for mask in config.masks
        )


def test_empty_input_returns_empty_output(documents):
    assert drop_repeated_lines(documents()).isEmpty()
