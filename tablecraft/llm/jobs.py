"""Training-data jobs, each applying one operator to a full table in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, lpad

from tablecraft.llm import pages
from tablecraft.llm.chat import ChatTemplate, turns_to_messages, format_conversations
from tablecraft.llm.embedding_dedup import find_near_duplicate_vectors
from tablecraft.llm.exact_dedup import find_exact_duplicate_groups
from tablecraft.llm.language_id import identify_languages
from tablecraft.llm.language_model import TrigramModel
from tablecraft.llm.line_dedup import drop_repeated_lines
from tablecraft.llm.mixing import assign_cyclic_weights, plan_mix
from tablecraft.llm.packing import pack, prepare_packing_items
from tablecraft.llm.quality import fit_quality_rules, score_quality
from tablecraft.llm.simhash_dedup import find_near_duplicate_groups
from tablecraft.llm.substring_dedup import remove_repeated_passages

SHINGLE_WORDS = 4
FINGERPRINT_DISTANCE = 4
SEQUENCE_WORDS = 2048
SOURCE_WEIGHTS = (3, 1, 2)
MIN_QUALITY_SCORE = 0.3
PASSAGE_BYTES = 200
MIN_COSINE_SIMILARITY = 0.93


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_epochs=2
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, FINGERPRINT_DISTANCE)
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    groups = find_exact_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def drop_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that nearly duplicate a line in the same document or an earlier one."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long duplicate passages; return per-document counts and the kept text's digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), PASSAGE_BYTES
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Classify document quality using rules fitted without the labels of a 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = score_quality(docs, fit_quality_rules(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def group_close_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its group's smallest id."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), MIN_COSINE_SIMILARITY
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed from the result."""
    template = ChatTemplate()
    formatted = col("formatted")
    transcript = (
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    return (
        format_conversations(turns_to_messages(conversations), template)
        .withColumn("turns", template.parse(formatted))
        .withColumn("trained", template.trained_text(formatted, col("loss_spans")))
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({transcript}, 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
        )
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign document chunks to positions in training sequences, separating near-duplicates."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, FINGERPRINT_DISTANCE)
    clusters = groups.selectExpr("doc", "component_id AS cluster").distinct()
    items = prepare_packing_items(docs).drop("cluster").join(clusters, "doc")
    return pack(items, SEQUENCE_WORDS).drop("doc")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    plan = plan_training_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def identify_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each web page's language using a trigram model fitted on the labelled documents."""
    model = TrigramModel.fit(read_table(spark, folder, "documents"))
    return identify_languages(
        read_table(spark, folder, "pages"),
        model,
        key="page_id",
        text=pages.extract_visible_text(col("html")),
        host=pages.extract_host(col("url")),
        declared=pages.extract_declared_language(col("html")),
    ).withColumnRenamed("key", "page_id")
