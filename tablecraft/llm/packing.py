"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are
hash-partitioned into shards of bounded size, so each shard has the same distribution of lengths and
sources as the whole corpus, regardless of skew. Each shard is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from tablecraft.errors import SettingError
from tablecraft.functions.columns import Expression, as_column
from tablecraft.llm.corpus import (
    document_key,
    replicate_rows,
    text_or_empty,
    word_count,
    split_word_chunks,
)
from tablecraft.session import IntermediateTables, truncate_lineage

# (length, source bitmask, duplicate cluster bitmask). A zero mask means no source or cluster.
Piece = tuple[int, int, int]

_BINS_PER_SHARD = 2**24
_residual_key = attrgetter("residual")


@dataclass(slots=True)
class Bin:
    """A sequence being packed. ``sources[n]`` is the bitmap of sources with more than n pieces."""

    number: int
    residual: int
    sources: list[int]
    clusters: int = 0

    def admits(self, source: int, cluster: int) -> bool:
        """Return whether a piece with these bitmasks can be added without a conflict."""
        return not (self.sources[-1] & source or self.clusters & cluster)

    def add(self, length: int, source: int, cluster: int) -> None:
        """Add a piece. The caller must check that it fits and has no conflicts."""
        self.residual -= length
        self.clusters |= cluster
        self.sources[sum(bool(bitmap & source) for bitmap in self.sources)] |= source


def order_by_difficulty(
    pieces: Sequence[Piece], capacity: int, max_per_source: int
) -> list[int]:
    """Return piece indices in packing order, hardest to place first.

    Difficulty is the fraction of a bin that a piece fills plus the fraction of all bins that its
    source or cluster requires. If sorted by length alone, short pieces from a large source would be
    placed after every bin with free space had reached its quota, opening underfilled bins.
    """
    source_counts, cluster_counts = (
        Counter(filter(None, masks)) for masks in list(zip(*pieces))[1:]
    )
    required_bins = [
        max(source_counts[source] / max_per_source, cluster_counts[cluster])
        for _, source, cluster in pieces
    ]
    min_bins = max(sum(length for length, _, _ in pieces) / capacity, *required_bins, 1)
    return sorted(
        range(len(pieces)),
        key=lambda i: -pieces[i][0] / capacity - required_bins[i] / min_bins,
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_per_source: int
) -> list[tuple[int, int]]:
    """Place pieces in order into the tightest conflict-free bin, returning (bin, offset) pairs."""
    bins_by_residual: list[Bin] = []
    placements, num_bins = [], 0
    for length, source, cluster in pieces:
        for index in range(
            bisect_left(bins_by_residual, length, key=_residual_key),
            len(bins_by_residual),
        ):
            if bins_by_residual[index].admits(source, cluster):
                best_bin = bins_by_residual.pop(index)
                break
        else:
            best_bin = Bin(num_bins, capacity, [0] * max_per_source)
            num_bins += 1
        placements.append((best_bin.number, capacity - best_bin.residual))
        best_bin.add(length, source, cluster)
        insort(bins_by_residual, best_bin, key=_residual_key)
    return placements


def prepare_packing_items(docs: DataFrame, cluster: Expression = "doc_id") -> DataFrame:
    """Select the :func:`pack` inputs: ``doc``, ``size`` in words, ``source`` and ``cluster``."""
    size = word_count(text_or_empty()).alias("size")
    return docs.select(
        document_key(), size, "source", as_column(cluster).alias("cluster")
    )


def pack(
    items: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 2,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack the output of :func:`prepare_packing_items` into bins by best fit, hardest piece first.

    A bin holds at most ``capacity`` tokens, one piece per duplicate cluster and ``max_per_source``
    pieces per source. A null source or cluster never conflicts. A null or zero size produces one
    zero-length piece. Duplicate rows are all packed and are distinguished by ``copy``. Ties are
    broken by hash, so the result is deterministic.

    Returns one row per piece: ``bin_id``, ``offset`` within the bin, ``doc_id``, ``doc``, ``copy``,
    ``start`` within the document, ``length``, ``source`` and ``cluster``.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise SettingError(
            "The capacity, the pieces per source and per shard must be positive"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        lengths = shard["length"].to_pylist()
        pieces = list(
            zip(
                lengths,
                _encode_as_bitmasks(shard["source"]),
                _encode_as_bitmasks(shard["cluster"]),
            )
        )
        shard = shard.take(
            order := order_by_difficulty(pieces, capacity, max_per_source)
        )
        bin_numbers, offsets = np.array(
            pack_best_fit((pieces[i] for i in order), capacity, max_per_source)
        ).T
        bin_ids = shard["shard"].to_numpy() * _BINS_PER_SHARD + bin_numbers
        return shard.append_column("bin_id", [bin_ids]).append_column(
            "offset", [offsets]
        )

    with IntermediateTables() as intermediates:
        item_counts = intermediates.store(
            items.groupBy(
                "doc",
                greatest(col("size").cast("bigint"), lit(0)).alias("size"),
                col("source").cast("string").alias("source"),
                col("cluster").cast("string").alias("cluster"),
            )
            .agg(count("*").alias("copies"))
            .withColumn("cuts", greatest(ceil(col("size") / capacity), lit(1)))
        )
        total_pieces = (
            item_counts.agg(F.sum(col("copies") * col("cuts"))).first()[0] or 1
        )
        num_shards = lit(math.ceil(total_pieces / shard_pieces)).cast("bigint")
        pieces = _split_into_pieces(item_counts, capacity, shard_pieces).withColumn(
            "shard", pmod("lot", num_shards)
        )
        schema = f"{pieces.schema.toDDL()}, bin_id bigint, offset bigint".replace(
            " NOT NULL", ""
        )
        return truncate_lineage(
            pieces.groupBy("shard")
            .applyInArrow(pack_shard, schema)
            .select(
                "bin_id", "offset", "doc.doc_id", *pieces.drop("lot", "shard").columns
            )
        )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, capacity: int = 2048
) -> DataFrame:
    """Build one row per bin from the output of :func:`pack`, with ``bin_id`` and ``n_words``.

    The bin's pieces are listed in order in the parallel arrays ``doc_ids``, ``starts``, ``lengths``
    and ``texts``.
    """
    text = col("text")
    may_exceed_capacity = (octet_length(text) > 2 * capacity) & text.rlike(r"\S")
    chunks = when(
        may_exceed_capacity, split_word_chunks(text, lit(capacity))
    ).otherwise(array(text))
    doc_pieces = (
        docs.select(document_key(), text_or_empty().alias("text"))
        .dropDuplicates(["doc"])
        .select("doc", chunks.alias("pieces"))
    )
    piece_text = col("pieces")[expr(f"int(start DIV {capacity})")].alias("text")
    return (
        placements.join(doc_pieces, "doc")
        .select(
            "bin_id",
            struct("offset", "length", "doc_id", "start", piece_text).alias("piece"),
        )
        .groupBy("bin_id")
        .agg(
            F.sum("piece.length").alias("n_words"),
            expr("sort_array(collect_list(piece)) AS p"),
        )
        .selectExpr(
            "bin_id",
            "n_words",
            "p.doc_id AS doc_ids",
            "p.start AS starts",
            "p.length AS lengths",
            "p.text AS texts",
        )
    )


def _split_into_pieces(
    item_counts: DataFrame, capacity: int, block_size: int
) -> DataFrame:
    """Explode items into one row per piece of each copy."""
    return (
        replicate_rows(item_counts, col("copies") * col("cuts"), block_size)
        .withColumn("start", expr(f"number % cuts * {capacity}"))
        .selectExpr(
            "doc",
            "number DIV cuts AS copy",
            "start",
            f"least(size - start, {capacity}) AS length",
            "source",
            "cluster",
            "xxhash64(doc, number, source, cluster) AS lot",
        )
    )


def _encode_as_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a shard as a single-bit mask, and null as zero."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
