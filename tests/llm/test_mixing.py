import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tablecraft.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from tablecraft.session import truncate_lineage
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.texts import generate_text, split_words


def compute_expected_targets(source_sizes, weights, total_budget):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    targets = {}
    while uncapped := source_sizes.keys() - targets.keys():
        budget_per_weight = (total_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if budget_per_weight * weights[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 2 * source_sizes[source] for source in over_cap}
    return targets


def test_each_source_is_sampled_to_its_exact_budget(documents):
    sources = ["B", "a", "a", "a", "a", "é", "\uffff", "😀", "😀", None]
    rows = [
        (n, generate_text(n, n % 31), None, sources[n % 10]) for n in range(10, 500)
    ]
    rows += [
        (1, None, None, "void"),
        (2, " \n", None, "a"),
        (None, "no id", None, "B"),
        rows[1],
    ]
    rows += [(3, generate_text(3, 9000), None, "a")]
    docs_df = documents(*rows)
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    weights = dict(zip([*sorted(filter(None, source_sizes)), None], [3, 1, 2] * 3))
    targets = compute_expected_targets(
        source_sizes, weights, 1.5 * source_sizes.total()
    )

    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), 1.5, 2, range_rows=16
    )
    plan_rows = plan_df.collect()
    planned_word_counts = Counter()
    output_word_counts = Counter()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        planned_word_counts[row.source] += row.taken
    assert all(
        abs(planned_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        max(Counter(r.source for r in plan_rows if r.taken % max(r.size, 1)).values())
        == 1
    )

    result_df = apply_mix_plan(docs_df, plan_df)
    for row in result_df.collect():
        output_word_counts[row.source] += len(split_words(row.text))
    assert (result_df.columns, output_word_counts) == (
        docs_df.columns,
        planned_word_counts,
    )
    assert_rows_equal(
        plan_mix(
            docs_df.repartition(4), assign_cyclic_weights(docs_df, (3, 1, 2)), 1.5, 2
        ),
        plan_rows,
    )


def test_unweighted_sources_are_excluded_even_when_budget_is_unmet(documents, frame):
    docs_df = documents(
        (1, "a b", None, "x"), (2, "c d", None, "y"), (3, "e f", None, "z")
    )
    plan_df = plan_mix(
        docs_df, frame("source string, weight int", ("x", 1), ("y", 0)), 5, 2.5
    )
    assert_rows_equal(
        plan_df.select("doc_id", "target", "taken"), [(1, 5, 5), (2, 0, 0), (3, 0, 0)]
    )


def test_heavily_duplicated_row_meets_budget_and_spreads_across_partitions(
    documents, frame, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = documents(*[(None, "a b c", None, "x")] * 501)
    plan_df = plan_mix(
        docs_df, frame("source string, weight int", ("x", 1)), 1.5, 2, range_rows=16
    )
    assert_rows_equal(plan_df.groupBy("taken").count(), [(6, 250), (5, 1), (3, 250)])

    mixed_df = apply_mix_plan(docs_df, plan_df, block_copies=16)
    texts, partition_ids = zip(*mixed_df.select("text", spark_partition_id()).collect())
    assert Counter(text.strip() for text in texts) == {"a b c": 751, "a b": 1}
    assert max(Counter(partition_ids).values()) < 0.6 * len(partition_ids)


def test_unskewed_texts_are_shuffled_once(documents):
    docs_df = truncate_lineage(
        documents(*[(n, generate_text(n, 20), None, "x") for n in range(50)])
    )
    executed_plan = get_executed_plan(
        apply_mix_plan(
            docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), 1.5, 2)
        )
    )
    # The branch for heavily duplicated rows is pruned as empty, and the other reuses the shuffle.
    assert re.search(
        r"ReusedExchange \[doc#\d+, valueWithExtremumOrdering", executed_plan
    )
    assert "REPARTITION_BY_COL" not in executed_plan


def test_empty_input_returns_empty_plan(documents):
    assert plan_mix(documents(), assign_cyclic_weights(documents(), (1,))).isEmpty()
