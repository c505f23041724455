"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last return document rows and pass extra columns through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablecraft.llm import jobs
from tablecraft.llm.exact_dedup import drop_exact_duplicates
from tablecraft.llm.language_id import filter_by_language
from tablecraft.llm.language_model import TrigramModel
from tablecraft.llm.mixing import apply_mix_plan
from tablecraft.llm.packing import pack, build_packed_sequences, prepare_packing_items
from tablecraft.llm.simhash_dedup import drop_near_duplicates
from tablecraft.session import IntermediateTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labeled languages.

    ``lang`` is only used to train the model, so rows with a null label are classified the same way.
    If every label is null, only documents without letters are dropped.
    """
    return filter_by_language(docs, TrigramModel.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the highest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan. Documents with no words are never sampled."""
    mixed_df = apply_mix_plan(docs, jobs.plan_training_mix(docs))
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences so that no sequence contains the same document twice."""
    placements = pack(
        prepare_packing_items(docs, cluster="doc_id"), jobs.SEQUENCE_WORDS
    )
    return build_packed_sequences(docs, placements, jobs.SEQUENCE_WORDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result and releasing the previous one."""
    intermediates = IntermediateTables()
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = intermediates.store(stage(spark, docs, sf_dir))
        intermediates.release(previous_df)
    return docs
