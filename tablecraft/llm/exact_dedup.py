"""Exact deduplication using a three-stage aggregation that compares full texts at each stage.

Each task first deduplicates its own rows in a partial aggregation. The results are then grouped by
digest and salt, which spreads a very large duplicate group across many tasks. Finally, the per-salt
results are merged. Only hot digests are salted, so all other texts are shuffled once. Digests are
used only for partitioning: different texts with the same digest are never merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablecraft.llm.corpus import document_key, filter_documents, text_or_empty
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

DigestFunction = Callable[[Column], Column]

_NUM_SALTS = 64
_MIN_COPIES_TO_SALT = 32
# Caps the broadcast size while leaving no unsalted digest with more than 1/2,048 of the rows.
_MAX_SALTED_DIGESTS = 2048


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicate_groups(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Rows are grouped by identical text, treating null as empty. Each group keeps its largest id; a
    null id is kept only if the group has no non-null id. Duplicate rows each count towards the
    group size and get the same result.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    texts = texts.withColumn("digest", digest_fn(col("text")))
    with IntermediateTables() as intermediates:
        digests = intermediates.store(texts.drop("text"))
        groups = intermediates.store(
            _aggregate_duplicates(texts, _find_hot_digests(digests))
        )
        collisions = intermediates.store(
            groups.groupBy("digest").count().filter("count > 1")
        )
        if collisions.isEmpty():
            members = lookup(digests, groups, ["digest"])
        else:
            non_colliding = lookup(
                digests,
                groups.join(collisions, "digest", "left_anti"),
                ["digest"],
                "inner",
            )
            members = non_colliding.unionByName(
                _resolve_digest_collisions(texts, groups, collisions)
            )
        return truncate_lineage(
            members.selectExpr(
                "doc",
                "doc.doc_id",
                "keeper.doc_id AS keep_id",
                "group_size",
                "doc = keeper AS kept",
                "digest",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_exact_duplicate_groups`."""
    return filter_documents(
        docs, find_exact_duplicate_groups(docs, digest_fn).filter("kept")
    )


def _find_hot_digests(digests: DataFrame) -> DataFrame:
    return (
        digests.groupBy("digest")
        .count()
        .filter(col("count") >= _MIN_COPIES_TO_SALT)
        .orderBy(desc("count"), "digest")
        .limit(_MAX_SALTED_DIGESTS)
        .select("digest", lit(True).alias("frequent"))
    )


def _aggregate_duplicates(texts: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Return ``digest``, ``keeper`` and ``group_size`` for each distinct text."""
    partial_groups = (
        texts.join(broadcast(hot_digests), "digest", "left")
        .withColumn("salt", when(col("frequent"), spark_partition_id() % _NUM_SALTS))
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc.doc_id").alias("doc_id"), count("*").alias("group_size"))
    )
    # Unsalted groups are already fully aggregated, so the final stage does not need their text.
    is_salted = col("salt").isNotNull()
    return (
        partial_groups.groupBy(
            "digest",
            xxhash64("text").alias("text_hash"),
            when(is_salted, col("text")).alias("content"),
            when(~is_salted, col("doc_id")).alias("settled"),
        )
        .agg(F.max("doc_id").alias("doc_id"), F.sum("group_size").alias("group_size"))
        .select("digest", struct("doc_id", "text_hash").alias("keeper"), "group_size")
    )


def _resolve_digest_collisions(
    texts: DataFrame, groups: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Match rows with colliding digests to their groups by joining on the full text."""
    colliding_rows = lookup(texts, collisions.select("digest"), ["digest"], "left_semi")
    keeper_candidates = colliding_rows.selectExpr("doc AS keeper", "text").distinct()
    return lookup(
        colliding_rows,
        keeper_candidates.join(groups.drop("digest"), "keeper"),
        ["text"],
    ).drop("text")
