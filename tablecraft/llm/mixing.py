"""Mix sources to target weights with exact word budgets.

Documents are ordered by hash within each source. Because the hashes are uniform, equal-width hash
ranges distribute the sort of even a very large source across many tasks without sampling. Each
document's prefix sum is computed from the per-range totals and a running sum within its range. A
source is then included in full for as many epochs as its budget allows, followed by a partial epoch
that ends at the word where the budget runs out. Duplicate rows have the same hash, so they are
sorted as a single row with a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    nanvl,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablecraft.errors import SettingError
from tablecraft.llm.corpus import (
    deduplicate_documents,
    document_key,
    replicate_rows,
    text_or_empty,
    word_count,
    split_word_chunks,
)
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

_KEY_BITS = 52


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    range_rows: int = 4096,
) -> DataFrame:
    """Compute how many words to take from each input row.

    Returns ``doc``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``,
    with sizes in words. The total budget is ``volume`` times the corpus size, divided among sources
    by their ``weight`` in ``weights``. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed by weight. A source's ``taken`` values sum to its rounded
    target.

    A null source is treated as a regular source. Sources without a positive weight and null or
    empty texts contribute nothing. Duplicate rows are counted individually. The ordering depends
    only on ids, texts and ``seed``, so the result is deterministic; ``range_rows`` only affects
    partitioning.
    """
    if volume < 0 or max_epochs <= 0:
        raise SettingError(
            "The volume cannot be negative, and some epoch must be allowed"
        )
    with IntermediateTables() as intermediates:
        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct("source").alias("origin")
        doc_sizes = intermediates.store(
            docs.select(
                document_key(), source_key, word_count(text_or_empty()).alias("size")
            )
            .groupBy("doc", "origin", "size")
            .agg(count("*").alias("copies"), F.sum("size").alias("words"))
        )
        source_stats = doc_sizes.groupBy("origin").agg(
            F.sum("words").alias("source_size"),
            ceil(count("*") / range_rows).alias("ranges"),
        )
        source_weights = weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        targets = intermediates.store(
            _allocate_source_targets(
                source_stats.join(source_weights, "origin", "left"), volume, max_epochs
            )
        )

        sort_key = (
            shiftrightunsigned(xxhash64(lit(seed), "doc"), 64 - _KEY_BITS)
            / 2**_KEY_BITS
        )
        bucketed_docs = intermediates.store(
            lookup(doc_sizes, targets, ["origin"])
            .withColumn("key", sort_key)
            .withColumn("range", floor(col("key") * col("ranges")))
        )
        return truncate_lineage(
            replicate_rows(
                _with_cumulative_size(bucketed_docs), col("copies"), range_rows
            )
            .withColumn("budget", F.round("target").cast("bigint"))
            .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
            .withColumn(
                "left",
                expr("budget - epochs * source_size - words_before - number * size"),
            )
            .selectExpr(
                "doc",
                "doc.doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                "epochs * size + least(size, greatest(left, 0)) AS taken",
            )
        )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, block_copies: int = 4096
) -> DataFrame:
    """Return the rows selected by :func:`plan_mix`, repeated once per epoch that includes them.

    The copy that exhausts a source's budget is truncated after the last selected word. Allocations
    for duplicate rows are summed. Texts are shuffled once, before replication, unless a text needs
    more than ``block_copies`` copies, in which case several tasks each write a block of them.
    """
    allocations = (
        plan.filter("taken > 0")
        .groupBy("doc", "size")
        .agg(F.sum("taken").alias("taken"))
    )
    words_to_keep = expr("least(size, taken - number * size)")
    truncated_row = col("row").withField(
        "text", split_word_chunks(col("row.text"), words_to_keep)[0]
    )
    selected_docs = deduplicate_documents(docs).join(allocations, "doc")
    return (
        replicate_rows(selected_docs, expr("(taken - 1) DIV size + 1"), block_copies)
        .select(
            when(words_to_keep < col("size"), truncated_row)
            .otherwise(col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = array(*(lit(float(value)) for value in cycle))[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _allocate_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget across sources (one row each) by weighted water-filling with caps.

    Sources reach their caps in order of cap / weight. Each source yields a candidate level per unit
    of weight by assuming that all preceding sources are capped. No candidate exceeds the true level
    and one equals it, so the maximum is correct.
    """
    weight = when(nanvl("weight", lit(0.0)) > 0, col("weight"))
    cap = when(weight.isNotNull(), col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    fill_window = Window.orderBy(cap / weight, "origin")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_caps = F.sum(cap).over(fill_window) - cap
    remaining_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), desc("origin"))
    )
    level = (
        F.sum("source_size").over(global_window) * float(volume) - preceding_caps
    ) / remaining_weight
    target = least(cap, F.max("level").over(global_window) * weight)
    return sources.withColumn("level", level).select(
        "origin", "source_size", "ranges", target.alias("target")
    )


def _with_cumulative_size(bucketed_docs: DataFrame) -> DataFrame:
    """Add ``words_before``, the total word count of all preceding rows in the same source."""
    cumulative_range_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("range")
    )
    offsets = (
        bucketed_docs.groupBy("origin", "range")
        .agg(F.sum("words").alias("words"))
        .select(
            "origin", "range", (cumulative_range_words - col("words")).alias("offset")
        )
    )
    range_window = Window.partitionBy("origin", "range").orderBy("key", "doc")
    running_total = F.sum("words").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup(bucketed_docs, offsets, ["origin", "range"]).withColumn(
        "words_before", col("offset") + running_total - col("words")
    )
