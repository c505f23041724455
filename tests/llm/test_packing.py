import random
from collections import Counter, defaultdict

import pytest

from tablecraft.llm.packing import (
    pack_best_fit,
    order_by_difficulty,
    pack,
    build_packed_sequences,
    prepare_packing_items,
)
from tests.llm.texts import generate_text, split_words


@pytest.mark.parametrize("per_source", [1, 2])
def test_best_fit_assigns_each_chunk_to_tightest_compatible_bin(per_source):
    rng = random.Random(per_source)
    chunks = [
        (rng.randint(0, 60), 1 << rng.randrange(4), 1 << n % 90) for n in range(500)
    ]
    bins = defaultdict(list)
    for chunk, (bin_id, offset) in zip(
        chunks, pack_best_fit(chunks, 100, per_source), strict=True
    ):
        length, source, cluster = chunk
        compatible_bins = {
            candidate_id: used_capacity
            for candidate_id, bin_chunks in bins.items()
            if (used_capacity := sum(c[0] for c in bin_chunks)) + length <= 100
            and sum(c[1] == source for c in bin_chunks) < per_source
            and all(c[2] != cluster for c in bin_chunks)
        }
        assert offset == max(compatible_bins.values(), default=0)
        assert (
            compatible_bins[bin_id] == offset if compatible_bins else bin_id not in bins
        )
        bins[bin_id].append(chunk)


def test_bin_utilisation_is_high_despite_source_skew():
    rng = random.Random(0)
    lengths = [min(2048, int(rng.lognormvariate(5.7, 1))) for _ in range(4000)]
    chunks = [
        (length, 1 << (n % 3 and n % 20), 1 << n) for n, length in enumerate(lengths)
    ]
    placements = pack_best_fit(
        (chunks[n] for n in order_by_difficulty(chunks, 2048, 2)), 2048, 2
    )
    assert sum(lengths) > 0.98 * 2048 * len({bin_id for bin_id, _ in placements})


def test_packs_edge_cases_without_data_loss_or_constraint_violations(documents):
    rows = [
        (n, generate_text(n, n % 47), None, f"s{n % 3 and n % 11}")
        for n in range(10, 600)
    ]
    rows += [
        (1, None),
        (2, " " * 300),
        (None, " lead\n\ntrail "),
        (3, generate_text(3, 20_001, "de")),
    ]
    rows += [(4, "again and again", None, "s0")] * 90
    docs_df = documents(*rows)
    placements_df = pack(prepare_packing_items(docs_df), capacity=100, shard_pieces=80)
    placed_chunks = placements_df.collect()
    bins = defaultdict(list)
    for chunk in sorted(placed_chunks, key=lambda chunk: (chunk.offset, chunk.length)):
        assert (
            chunk.offset
            == sum(c.length for c in bins[chunk.bin_id])
            <= 100 - chunk.length
        )
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        assert (
            max(Counter(c.cluster for c in bin_chunks if c.cluster).values(), default=0)
            <= 1
        )
        assert (
            max(Counter(c.source for c in bin_chunks if c.source).values(), default=0)
            <= 2
        )
    num_full_bins = 200
    num_hot_source_chunks = sum(chunk.source == "s0" for chunk in placed_chunks)
    assert len(bins) < 1.2 * (num_full_bins + num_hot_source_chunks / 2)
    assert {chunk.copy for chunk in placed_chunks if chunk.doc_id == 4} == set(
        range(90)
    )
    repacked_df = pack(
        prepare_packing_items(docs_df.repartition(5)), capacity=100, shard_pieces=80
    )
    assert Counter(repacked_df.collect()) == Counter(placed_chunks)

    chunks_by_doc = defaultdict(dict)
    for sequence in build_packed_sequences(docs_df, placements_df, 100).collect():
        assert [len(split_words(text)) for text in sequence.texts] == sequence.lengths
        for doc_id, start, text in zip(
            sequence.doc_ids, sequence.starts, sequence.texts
        ):
            chunks_by_doc[doc_id][start] = text
    reconstructed_texts = {
        doc_id: "".join(map(texts.get, sorted(texts)))
        for doc_id, texts in chunks_by_doc.items()
    }
    assert reconstructed_texts == {row[0]: row[1] or "" for row in rows}


def test_empty_input_returns_no_bins(documents):
    assert pack(prepare_packing_items(documents())).isEmpty()
