"""Language identification using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tablecraft.errors import SettingError
from tablecraft.llm.corpus import text_or_empty

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_LANGUAGES = 256
_BYTES_PER_CHUNK = 2**16
# Smoothing weight of a uniform background distribution, which covers names, codes and quotations.
_BACKGROUND_WEIGHT = 0.1
# Trigrams overlap and whole passages may be quoted, so they are far from independent. A text with
# n trigrams is given an effective sample size of this factor times sqrt(n).
_INDEPENDENCE_FACTOR = 0.5
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).isalpha() else 0x20 for b in range(256)
)
_BLANK_TRIGRAM = 0x202020
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log ratios of trigram probabilities to a uniform baseline.

    The last entry in ``languages`` is ``und``, which represents any language not seen in training
    and has a uniform trigram distribution.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, texts_per_language: int = 5000
    ) -> TrigramModel:
        """Fit the model by counting the trigrams of ``text`` per ``lang`` on Spark.

        Up to about ``texts_per_language`` whole texts per language are sampled by hash. Texts are
        deduplicated so that a heavily repeated one cannot dominate its language. Rows without a
        language or text are ignored; if no rows remain, the model labels every text ``und``.
        """
        labelled_df = labelled_df.select(
            col("lang").cast("string"), text_or_empty().alias("text")
        )
        labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
        text_counts = dict(
            labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(text_counts) > _MAX_LANGUAGES:
            raise SettingError(f"The labels name over {_MAX_LANGUAGES} languages")
        languages = sorted(text_counts)

        counts = np.zeros((_NUM_BUCKETS, len(languages)))
        if languages:
            lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
            sample_rate = lit(
                [texts_per_language / text_counts[lang] for lang in languages]
            )[lang_index]
            counts_table = (
                labelled_df.filter(
                    pmod(xxhash64("text"), lit(2**52)) < sample_rate * 2**52
                )
                .select(lang_index.alias("language"), "text")
                .distinct()
                .mapInArrow(
                    _count_trigrams, "language bigint, bucket bigint, seen bigint"
                )
                .groupBy("bucket", "language")
                .agg(F.sum("seen").alias("seen"))
                .toArrow()
            )
            buckets, lang_indices, bucket_counts = (
                column.to_numpy() for column in counts_table.columns
            )
            counts[buckets, lang_indices] = bucket_counts
        ratios = (
            (1 - _BACKGROUND_WEIGHT)
            * _NUM_BUCKETS
            * counts
            / np.maximum(counts.sum(axis=0), 1)
        )
        log_ratios = np.column_stack(
            [np.log(ratios + _BACKGROUND_WEIGHT), np.zeros(_NUM_BUCKETS)]
        )
        return cls((*languages, UNDETERMINED), log_ratios.astype(np.float32))

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return one log-likelihood per language, up to a shared additive constant.

        All values are zero if ``text`` contains no letters.
        """
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        @arrow_udf("array<double>")
        def likelihoods(texts: pa.Array) -> pa.Array:
            log_ratios = broadcast_ratios.value
            scores = np.zeros((len(texts), log_ratios.shape[1]))
            for row, text_bytes in zip(scores, _normalise_texts(texts)):
                num_trigrams = 0
                for buckets in _iter_trigram_buckets(text_bytes):
                    row += np.ones(len(buckets), np.float32) @ log_ratios.take(
                        buckets, axis=0
                    )
                    num_trigrams += len(buckets)
                row *= _INDEPENDENCE_FACTOR / max(num_trigrams, 1) ** 0.5
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * log_ratios.shape[1]
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        return likelihoods(make_valid_utf8(coalesce(text, lit(""))))


def _normalise_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text lowercased and space-padded, with ASCII non-letters replaced by spaces."""
    for text in pc.utf8_lower(texts).cast(pa.binary()):
        yield b" " + text.as_py().translate(_LETTER_TRANSLATION_TABLE) + b" "


def _iter_trigram_buckets(text_bytes: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all non-blank trigrams, in chunks of bounded size."""
    for start in range(0, len(text_bytes) - 2, _BYTES_PER_CHUNK):
        chunk = text_bytes[start : start + _BYTES_PER_CHUNK + 2]
        codes = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        yield trigrams[trigrams != _BLANK_TRIGRAM] * _HASH_MULTIPLIER >> (
            32 - _BUCKET_BITS
        )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for lang_index, text_bytes in zip(
            batch["language"].to_pylist(), _normalise_texts(batch["text"])
        ):
            if lang_index not in counts:
                counts[lang_index] = np.zeros(_NUM_BUCKETS, np.int64)
            for buckets in _iter_trigram_buckets(text_bytes):
                np.add.at(counts[lang_index], buckets, 1)
    for lang_index, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        lang_indices = np.full(len(buckets), lang_index)
        yield pa.record_batch(
            {
                "language": lang_indices,
                "bucket": buckets,
                "seen": bucket_counts[buckets],
            }
        )
