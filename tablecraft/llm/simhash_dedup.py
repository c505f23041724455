"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from tablecraft.errors import SettingError
from tablecraft.llm.components import connected_components
from tablecraft.llm.corpus import (
    id_sort_key,
    document_key,
    filter_documents,
    text_or_empty,
)
from tablecraft.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Return the SimHash fingerprint of a non-null text as a signed 64-bit integer.

    The text is ASCII-lowercased and split into words on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes of the word shingles, including duplicates. A text with
    fewer than ``shingle_size`` words forms a single shingle; one with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(value.as_py(), shingle_size) for value in texts),
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    distance: int = 4,
    keys_per_task: int = 20_000,
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Two fingerprints are connected if their Hamming distance is at most ``distance``.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    and empty texts have fingerprint zero and are matched like any other. Duplicate rows get the
    same result. Fingerprints are deduplicated before the search. ``keys_per_task`` only controls
    partitioning and does not affect the result.
    """
    if shingle_size < 1 or not 0 <= distance < FINGERPRINT_BITS:
        raise SettingError(
            f"Shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    with IntermediateTables() as intermediates:
        hashed_docs = intermediates.store(
            docs.select(
                document_key(),
                simhash(text_or_empty(), shingle_size).alias("fingerprint"),
            )
        )
        distinct_fingerprints = intermediates.store(
            hashed_docs.groupBy("fingerprint").agg(
                F.min(id_sort_key(col("doc"))).alias("first")
            )
        )
        edges = find_spanning_edges(
            distinct_fingerprints, distance, keys_per_task, intermediates
        )
        components = connected_components(edges, intermediates).withColumnRenamed(
            "node", "fingerprint"
        )
        by_component = distinct_fingerprints.join(components, "fingerprint").groupBy(
            "component"
        )
        representatives = lookup(
            components, by_component.agg(F.min("first").alias("leader")), ["component"]
        )
        canonical_docs = distinct_fingerprints.join(
            representatives, "fingerprint", "left"
        ).select("fingerprint", coalesce("leader", "first")["doc"].alias("keeper"))
        return truncate_lineage(
            lookup(hashed_docs, canonical_docs, ["fingerprint"]).selectExpr(
                "doc",
                "doc.doc_id",
                "fingerprint",
                "keeper.doc_id AS component_id",
                "doc = keeper AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`."""
    return filter_documents(
        docs, find_near_duplicate_groups(docs, shingle_size, distance).filter("kept")
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    # On bytes, lower() and split() only recognise ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
