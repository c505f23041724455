"""Near-duplicate line removal using only DataFrame operations.

Lines are first deduplicated by their normalised text. Each SimHash is split into blocks, and by the
pigeonhole principle two fingerprints that differ in k bits agree in all but at most k blocks. Each
such combination of blocks defines a bucket. These buckets find lines with nearly the same words;
the blocking keys from ``line_keys`` add buckets for lines whose fingerprints are far apart. Lines
that share a bucket are candidates, and edit similarity alone decides whether they match. A similar
pair can still be missed if its edits are so dense that few words and character n-grams are intact.

To avoid a full self-join, the lines in a bucket are first compared with a single pivot. Lines that
end up in the same connected component, through any bucket, need no further comparison. A template
with a million variants therefore costs about a million comparisons, with no loss of recall.

All remaining pairs in a bucket are compared, so runtime is quadratic in the number of lines that
share a passage without being similar. These pairs are not materialised: the joins that generate
them prune most, using ``line_bounds`` for large buckets and then a prefix comparison. Neither
filter produces false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablecraft.errors import SettingError
from tablecraft.llm.components import connected_components
from tablecraft.llm.corpus import (
    deduplicate_documents,
    id_sort_key,
    document_key,
    text_or_empty,
)
from tablecraft.llm.line_bounds import (
    MIN_LINE_LENGTH,
    encode_blocks,
    build_ngram_filters,
    prune_by_edit_bound,
)
from tablecraft.llm.line_keys import generate_blocking_keys
from tablecraft.llm.line_similarity import (
    SIMHASH_BITS,
    bit_pattern,
    edit_budget,
    is_edit_similar,
    comparison_prefix,
    heads_allow_link,
    normalise_line,
    with_simhash,
)
from tablecraft.operators.hot_keys import HotKeys
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

_LINES_PER_KEY = 8
_LINES_PER_SHARD = 256
# Minimum bucket size at which building n-gram filters saves more time than it costs.
_LARGE_BUCKET_SIZE = 128
# Character keys are larger than their source text, so they are shuffled in several passes.
_KEY_PASSES = 2


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching lines whose normalised texts reach the edit ``similarity`` threshold.

    Lines are compared if they share a character key, or if their fingerprints differ in at most
    ``distance`` of the ``blocks`` and in at most ``far_bits`` bits. This covers every pair within a
    Hamming distance of ``distance``. More blocks give more, smaller buckets, which suits a larger
    corpus.
    """

    similarity: float = 0.8
    distance: int = 3
    blocks: int = 6
    far_bits: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.distance < self.blocks <= SIMHASH_BITS
            and self.distance <= self.far_bits
        ):
            raise SettingError(
                "The distance must be below the blocks and within the far bits"
            )

    @property
    def masks(self) -> list[int]:
        """The bitmask for each combination of blocks on which candidates may agree."""
        return self._choices(self.blocks - self.distance)

    def join_masks(self, num_lines: int) -> list[int]:
        """Return a small set of masks wide enough to be selective join keys for ``num_lines``.

        Every mask in :attr:`masks` contains at least one of them.
        """
        min_blocks = math.ceil(
            math.log2(max(num_lines / _LINES_PER_KEY, 2))
            / (SIMHASH_BITS // self.blocks)
        )
        submasks = self._choices(min(min_blocks, self.blocks - self.distance))
        selected, uncovered = [], self.masks
        while uncovered:
            selected.append(
                max(
                    submasks,
                    key=lambda submask: sum(not submask & ~mask for mask in uncovered),
                )
            )
            uncovered = [mask for mask in uncovered if selected[-1] & ~mask]
        return selected

    def _choices(self, num_blocks: int) -> list[int]:
        boundaries = [
            block * SIMHASH_BITS // self.blocks for block in range(self.blocks + 1)
        ]
        block_masks = [
            (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
        ]
        return [
            sum(combination) for combination in combinations(block_masks, num_blocks)
        ]

    def may_link(self, a: Column, b: Column) -> Column:
        """Check that two lines have different ids and lengths within the edit budget."""
        budget = edit_budget(a["length"], b["length"], self.similarity)
        return (F.abs(a["length"] - b["length"]) <= budget) & (a["id"] != b["id"])


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines``. In each connected
    component of matching lines, the first occurrence by id and line number is kept. Lines are split
    on line feeds and numbered from zero. Lines without a letter or digit are always kept, so null
    or empty text is returned as an empty string. Duplicate input rows produce one output row.
    """
    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), removed_indices)
    text = array_join(transform(kept_indices, lambda index: col("lines")[index]), "\n")
    return (
        deduplicate_documents(docs.select("doc_id", text_or_empty().alias("text")))
        .join(repeated_lines(docs, config), "doc", "left")
        .withColumn("lines", split("row.text", "\n"))
        .select(
            "doc.doc_id",
            text.alias("text"),
            size("lines").alias("n_lines"),
            removed_indices.alias("removed_lines"),
        )
    )


def repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each ``doc`` that has lines to remove, with their numbers in ``removed_lines``."""
    texts_df = docs.select(document_key(), text_or_empty().alias("text"))
    with IntermediateTables() as tables:
        normalised_df = tables.store(_normalise_lines(texts_df), "zstd")
        occurrences_df = tables.store(_hash_lines(normalised_df))
        position = struct(id_sort_key(col("doc")).alias("doc"), "number")
        # Sorting is much faster when the leading key is numeric rather than a struct.
        occurrences_df = occurrences_df.withColumn("hash", col("line.hash"))
        lines_df = tables.store(
            occurrences_df.groupBy("hash", "line").agg(
                F.min("id").alias("id"),
                F.min(position).alias("first"),
                count("*").alias("seen"),
            )
        )
        components_df = connected_components(
            _find_similarity_edges(normalised_df, lines_df, config, tables), tables
        )
        components_df = components_df.withColumnRenamed("node", "id")
        by_component = components_df.join(lines_df, "id").groupBy("component")
        first_positions_df = by_component.agg(F.min("first").alias("leader"))
        canonical_df = tables.store(
            lines_df.join(
                lookup(components_df, first_positions_df, ["component"]), "id", "left"
            )
            .filter("seen > 1 OR leader IS NOT NULL")
            .selectExpr("hash", "line", "coalesce(leader, first) AS keeper")
        )
        return truncate_lineage(
            lookup(occurrences_df, canonical_df, ["hash", "line"], "inner")
            .filter(position != col("keeper"))
            .groupBy("doc")
            .agg(sort_array(collect_set("number")).alias("removed_lines"))
        )


def _normalise_lines(texts_df: DataFrame) -> DataFrame:
    """Explode texts into lines with ``number``, ``normal``, ``hash``, ``length`` and ``id``.

    The ids are only stable once the result is materialised.
    """
    return (
        texts_df.select("doc.*", posexplode(split("text", "\n")).alias("number", "raw"))
        .withColumn("normal", normalise_line(col("raw")))
        .withColumns({"hash": xxhash64("normal"), "length": length("normal")})
        .withColumn("id", monotonically_increasing_id())
        .drop("raw")
    )


def _hash_lines(normalised_df: DataFrame) -> DataFrame:
    """Return ``id``, ``doc``, ``number`` and ``line`` for each non-empty normalised line.

    ``line`` is a struct of two 64-bit hashes and the normalised length.
    """
    tokenized_df = normalised_df.filter("length > 0").withColumn(
        "words", split("normal", " ")
    )
    return with_simhash(tokenized_df.drop("normal")).selectExpr(
        "id",
        "struct(doc_id, text_hash) AS doc",
        "number",
        "struct(simhash, hash, length) AS line",
    )


def _find_similarity_edges(
    normalised_df: DataFrame,
    lines_df: DataFrame,
    config: LineMatchConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Return enough verified edges between ids ``a`` and ``b`` to connect all matching lines.

    ``normalised_df`` is released as soon as the lines that share a bucket are extracted from it.
    """
    with IntermediateTables() as temp_tables:
        bucketed_df = _find_shared_buckets(
            normalised_df, lines_df.select("id", "line.*"), config, temp_tables
        )
        candidate_ids_df = bucketed_df.select("id").distinct()
        texts_df = temp_tables.store(
            normalised_df.select("id", "normal").join(
                candidate_ids_df, "id", "left_semi"
            ),
            "zstd",
        )
        tables.release(normalised_df)

        eligible_df = bucketed_df.filter(
            config.may_link(struct("id", "length"), col("pivot"))
        )
        pivot_pairs_df = eligible_df.selectExpr("id AS a", "pivot.id AS b").distinct()
        components_df = connected_components(
            _verify_candidates(pivot_pairs_df, texts_df, config, temp_tables),
            temp_tables,
        )
        members_df = _find_unresolved_members(
            bucketed_df.filter("id != pivot.id").drop("pivot"),
            components_df,
            temp_tables,
        )
        extra_edges_df = _verify_candidates(
            _generate_candidate_pairs(members_df, texts_df, config, temp_tables),
            texts_df,
            config,
            temp_tables,
        )
        return tables.store(
            components_df.selectExpr("node AS a", "component AS b").union(
                extra_edges_df
            )
        )


def _find_shared_buckets(
    normalised_df: DataFrame,
    lines_df: DataFrame,
    config: LineMatchConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Materialise each line's ``id`` and ``length`` per shared ``bucket``, with its ``pivot``."""
    with IntermediateTables() as temp_tables:
        candidates_df = temp_tables.store(
            _filter_by_fingerprint_match(lines_df, config)
        )
        members_df = candidates_df.select(
            "id", "length", _keys(config.masks).alias("bucket")
        )
        members_df = members_df.union(
            _find_character_key_buckets(normalised_df, lines_df, config, temp_tables)
        )
        pivot = struct(F.min("id").alias("id"), min_by("length", "id").alias("length"))
        pivots_df = temp_tables.store(
            members_df.groupBy("bucket")
            .agg(pivot.alias("pivot"), count("*").alias("members"))
            .filter("members > 1")
            .drop("members")
        )
        return tables.store(lookup(members_df, pivots_df, ["bucket"], "inner"))


def _find_character_key_buckets(
    normalised_df: DataFrame,
    lines_df: DataFrame,
    config: LineMatchConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Materialise each line with every character-key ``bucket`` it shares with another line."""
    with IntermediateTables() as temp_tables:
        keys_df = temp_tables.store(
            generate_blocking_keys(
                normalised_df.filter("length > 0"), config.similarity
            )
        )
        is_hot = _is_hot_bucket(keys_df)
        hashes_differ = expr("a.hash != b.hash")
        members_df = keys_df.filter(is_hot)
        for pass_index in range(_KEY_PASSES):
            batch_df = keys_df.filter(
                ~is_hot & (pmod("bucket", lit(_KEY_PASSES)) == pass_index)
            )
            members_df = members_df.union(
                temp_tables.store(_semi_join_within_bucket(batch_df, hashes_differ))
            )
        return tables.store(
            members_df.join(lines_df, "hash").select("id", "length", "bucket")
        )


def _filter_by_fingerprint_match(
    lines_df: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the lines whose SimHash is close to another line's, plus all lines in hot buckets."""
    bucketed_df = lines_df.withColumn(
        "bucket", _keys(config.join_masks(lines_df.count()))
    )
    is_hot = _is_hot_bucket(bucketed_df)
    a, b = _join_side_structs("id", "length", "simhash")
    diff_bits = a["simhash"].bitwiseXOR(b["simhash"])
    shares_bucket = reduce(
        or_, (diff_bits.bitwiseAND(bit_pattern(m)) == 0 for m in config.masks)
    )
    is_near = bit_count(diff_bits) <= config.far_bits
    matched_df = _semi_join_within_bucket(
        bucketed_df.filter(~is_hot), is_near & config.may_link(a, b) & shares_bucket
    )
    return (
        matched_df.union(bucketed_df.filter(is_hot))
        .select("id", "length", "simhash")
        .distinct()
    )


def _is_hot_bucket(bucketed_df: DataFrame) -> Column:
    """Check whether a ``bucket`` is too large for one task. Its lines bypass the semi-join."""
    hot_keys = HotKeys(bucketed_df, ["bucket"])
    return hot_keys.pieces > 1 if hot_keys else lit(False)


def _semi_join_within_bucket(bucketed_df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows ``a`` with a matching ``b`` in their bucket, stopping at the first match."""
    same_bucket = expr("a.bucket = b.bucket")
    return bucketed_df.alias("a").join(
        bucketed_df.alias("b"), same_bucket & condition, "left_semi"
    )


def _join_side_structs(*col_names: str) -> list[Column]:
    """Return a struct of the given columns for each of the join sides ``a`` and ``b``."""
    return [struct(*(f"{side}.{name}" for name in col_names)) for side in "ab"]


def _keys(masks: list[int]) -> Column:
    """Explode to one bucket key per mask, hashing the masked ``simhash`` with the mask itself."""
    simhash = col("simhash")
    return explode(
        array(*(xxhash64(simhash.bitwiseAND(m), m) for m in map(bit_pattern, masks)))
    )


def _find_unresolved_members(
    members_df: DataFrame, components_df: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Materialise the members of buckets that span several components, with the bucket ``size``.

    ``stray`` flags members outside the bucket's largest ``component``. ``crowded`` flags large
    buckets whose lines are all at least ``MIN_LINE_LENGTH`` long.
    """
    with IntermediateTables() as temp_tables:
        labelled_df = members_df.join(
            components_df.withColumnRenamed("node", "id"), "id", "left"
        )
        labelled_df = temp_tables.store(
            labelled_df.withColumn("component", coalesce("component", "id"))
        )
        unresolved_buckets_df = temp_tables.store(
            labelled_df.groupBy("bucket", "component")
            .agg(count("*").alias("count"), F.min("length").alias("shortest"))
            .groupBy("bucket")
            .agg(
                max_by("component", "count").alias("largest"),
                F.sum("count").alias("size"),
                count("*").alias("components"),
                F.min("shortest").alias("shortest"),
            )
            .filter("components > 1")
        )
        return tables.store(
            lookup(labelled_df, unresolved_buckets_df, ["bucket"], "inner")
            .withColumn("stray", expr("component != largest"))
            .withColumn(
                "crowded",
                expr(f"size >= {_LARGE_BUCKET_SIZE} AND shortest >= {MIN_LINE_LENGTH}"),
            )
            .select("bucket", "size", "crowded", "id", "length", "component", "stray")
        )


def _generate_candidate_pairs(
    members_df: DataFrame,
    texts_df: DataFrame,
    config: LineMatchConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Return unconnected ids ``a`` and ``b`` that share a bucket and are not pruned by a bound.

    Each pair is evaluated once, in the first bucket it shares. Large buckets are sharded, and each
    shard is joined with the bucket's ``stray`` rows in a separate task.
    """
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    line_buckets_df = members_df.groupBy("id").agg(
        collect_list("bucket").alias("buckets")
    )
    members_df = tables.store(
        members_df.join(line_buckets_df, "id")
        .withColumn("earlier", expr("filter(buckets, other -> other < bucket)"))
        .withColumn(
            "pieces", least(ceil(col("size") / _LINES_PER_SHARD), lit(num_partitions))
        )
        .drop("buckets")
    )
    prefixes_df = texts_df.select(
        "id", comparison_prefix(col("normal"), config.similarity).alias("head")
    )
    replicated_df, sharded_df = _shard_buckets(members_df.join(prefixes_df, "id"))
    should_compare = _should_compare(config)
    if not (large_buckets_df := members_df.filter("crowded")).isEmpty():
        bitmasks_df = tables.store(
            _build_candidate_bitmasks(
                large_buckets_df, texts_df, config, num_partitions
            )
        )
        replicated_df = replicated_df.join(
            bitmasks_df, ["bucket", "piece", "id"], "left"
        )
        replicated_df = replicated_df.filter("NOT crowded OR marks IS NOT NULL")
        should_compare = (
            expr(f"NOT a.crowded OR a.marks & {_line_bit_sql('b.id')} != 0")
            & should_compare
        )
    a, b = _join_side_structs("length", "head")
    is_candidate = when(
        should_compare, heads_allow_link(a, b, config.similarity)
    ).otherwise(False)
    return _join_within_shards(
        replicated_df, sharded_df, is_candidate, num_partitions
    ).selectExpr("a.id AS a", "b.id AS b")


def _build_candidate_bitmasks(
    large_buckets_df: DataFrame,
    texts_df: DataFrame,
    config: LineMatchConfig,
    num_partitions: int,
) -> DataFrame:
    """Return a bitmask of possible matches, ``marks``, per ``bucket``, ``piece`` and ``id``.

    Only ``stray`` rows with at least one candidate are included. The bitmask is a single long,
    regardless of the number of candidates.
    """
    texts_df = texts_df.repartition(num_partitions, "id").join(
        large_buckets_df.select("id"), "id", "left_semi"
    )
    replicated_df, _ = _shard_buckets(
        large_buckets_df.join(encode_blocks(texts_df).hint("merge"), "id")
    )
    _, sharded_df = _shard_buckets(
        large_buckets_df.join(build_ngram_filters(texts_df).hint("merge"), "id")
    )
    budget = edit_budget(col("a.length"), col("b.length"), config.similarity)
    pairs_df = _join_within_shards(
        replicated_df, sharded_df, _should_compare(config), num_partitions
    ).select(
        *(f"a.{name}" for name in ("bucket", "piece", "id", "length", "blocks")),
        col("b.id").alias("other"),
        col("b.length").alias("other_length"),
        "b.runs",
        budget.alias("budget"),
    )
    bitmask = expr(f"bit_or({_line_bit_sql('other')}) AS marks")
    return prune_by_edit_bound(pairs_df).groupBy("bucket", "piece", "id").agg(bitmask)


def _line_bit_sql(line_id: str) -> str:
    """Return SQL that hashes a line id to one of 64 bits. A few lines per shard share each bit."""
    return f"shiftleft(1L, pmod(hash({line_id}), {SIMHASH_BITS}))"


def _shard_buckets(members_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``stray`` rows replicated to every shard, and all members hashed to one each."""
    replicated_df = members_df.filter("stray").withColumn(
        "piece", expr("explode(sequence(0, pieces - 1))")
    )
    return replicated_df, members_df.withColumn(
        "piece", expr("pmod(xxhash64(id), pieces)")
    )


def _join_within_shards(
    replicated_df: DataFrame,
    sharded_df: DataFrame,
    condition: Column,
    num_partitions: int,
) -> DataFrame:
    """Join replicated rows ``a`` with sharded rows ``b`` on bucket, shard and ``condition``."""
    replicated_df, sharded_df = (
        df.repartition(num_partitions, "bucket", "piece")
        for df in (replicated_df, sharded_df)
    )
    same_shard = expr("a.bucket = b.bucket AND a.piece = b.piece")
    return replicated_df.alias("a").join(
        sharded_df.alias("b").hint("merge"), same_shard & condition
    )


def _should_compare(config: LineMatchConfig) -> Column:
    """Check that ``a`` and ``b`` need comparing and that this is their first shared bucket."""
    return (
        expr("a.component != b.component")
        # Prefer the longer line as side a, since its blocks give a tighter lower bound.
        & expr(
            "NOT b.stray OR a.length > b.length OR a.length = b.length AND a.id < b.id"
        )
        & config.may_link(*_join_side_structs("id", "length"))
        & ~arrays_overlap("a.earlier", "b.earlier")
    )


def _verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    config: LineMatchConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Materialise the candidate pairs whose normalised texts meet the similarity threshold."""
    with IntermediateTables() as temp_tables:
        pairs_df = temp_tables.store(candidates_df)
        if pairs_df.isEmpty():
            return tables.store(pairs_df)
        for side in ("a", "b"):
            pairs_df = lookup(
                pairs_df, texts_df.toDF(side, f"{side}_normal"), [side], "inner"
            )
        is_similar = is_edit_similar(
            col("a_normal"), col("b_normal"), config.similarity
        )
        return tables.store(pairs_df.filter(is_similar).select("a", "b"))
