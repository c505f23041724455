"""Score text quality with rules learned from text statistics.

Both the statistics and the rules are column expressions, so scoring is a single scan with no
shuffle or Python UDFs, and statistics that no rule uses are never computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    split,
    xxhash64,
)

from tablecraft.llm.corpus import text_or_empty
from tablecraft.llm.rule_ensemble import RuleEnsemble
from tablecraft.session import IntermediateTables


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and numeric features computed over the full text of each row.

    The features apply to any script that separates words with whitespace. All are zero for a null
    or empty text.
    """
    words, lines = col("words"), col("lines")

    def safe_ratio(denominator: Column, numerator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def character_ratio(pattern: str) -> Column:
        return safe_ratio(col("characters"), regexp_count("text", lit(pattern)))

    def match_ratio(values: Column, predicate) -> Column:
        return safe_ratio(size(values), size(F.filter(values, predicate)))

    statistics = {
        "character_count": col("characters"),
        "word_count": size(words),
        "characters_per_word": safe_ratio(size(words), col("characters")),
        "words_per_line": safe_ratio(size(lines), size(words)),
        "capital_share": character_ratio(r"\p{Lu}"),
        "digit_share": character_ratio(r"\p{N}"),
        "stop_share": character_ratio(r"[.!?]"),
        "symbol_share": character_ratio(r"[^\p{L}\p{M}\p{N}\s.,;:!?'-]"),
        "short_word_share": match_ratio(words, lambda word: length(word) <= 3),
        "echo_share": match_ratio(
            words, lambda word, index: word == get(words, index - 1)
        ),
        "distinct_word_share": safe_ratio(size(words), size(array_distinct(words))),
        "distinct_line_share": safe_ratio(size(lines), size(array_distinct(lines))),
        "ended_line_share": match_ratio(
            lines, lambda line: right(line, lit(1)).isin(*".!?")
        ),
    }
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("characters", length("text"))
        .withColumn("words", regexp_extract_all("text", lit(r"\S+"), lit(0)))
        .withColumn("lines", array_remove(split("text", "\n"), ""))
        .select(
            "doc_id",
            *(value.cast("double").alias(name) for name, value in statistics.items()),
        )
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents that have a ``label`` of 0 or 1 in ``labels``.

    Statistics for at most ``max_examples`` documents, sampled by id hash, are collected to the
    driver. Null ids and other label values are ignored. An id with both labels is treated as 0, and
    duplicate rows count once. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with IntermediateTables() as intermediates:
        sampled_labels = intermediates.store(
            matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        )
        features = compute_text_statistics(
            docs.join(broadcast(sampled_labels), "doc_id", "left_semi")
        )
        examples = (
            features.distinct()
            .join(broadcast(sampled_labels), "doc_id")
            .orderBy(xxhash64(*features.columns))
            .limit(max_examples)
            .toArrow()
        )
    statistics = {name: examples[name].to_numpy() for name in features.columns[1:]}
    return RuleEnsemble.fit(statistics, examples["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its text.

    A null text is scored as an empty string. Duplicate rows are preserved.
    """
    return compute_text_statistics(docs).select(
        "doc_id", rules.probability().alias("score")
    )
