"""Column expressions for document keys and words, and helpers to deduplicate and filter documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    least,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    transform,
    try_add,
    xxhash64,
)

from tablecraft.functions.columns import column

_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the ``doc`` join key from the id and a text hash, to handle null or duplicate ids."""
    # Make the hash nullable to match its stored schema. Otherwise a join would cast the key and
    # shuffle the texts again.
    text_hash = try_add(xxhash64(text_or_empty()), lit(0))
    return struct("doc_id", text_hash.alias("text_hash")).alias("doc")


def id_sort_key(doc_key: Column) -> Column:
    """Return a sort key that orders a :func:`document_key` by ascending id, nulls last."""
    return struct(doc_key["doc_id"].isNull().alias("nameless"), doc_key.alias("doc"))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with helper columns."""
    return struct(*(column(name).alias(name) for name in df.columns)).alias("row")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"{_NON_WHITESPACE}+")).cast("bigint")


def split_word_chunks(text: Column, chunk_size: Column) -> Column:
    """Split ``text`` into chunks of up to ``chunk_size`` words that concatenate to the original."""
    pattern = format_string(
        f"(?:{_WHITESPACE}*+{_NON_WHITESPACE}++{_WHITESPACE}*+){{1,%d}}+", chunk_size
    )
    return regexp_extract_all(text, pattern, lit(0))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def replicate_rows(df: DataFrame, count: Column, block_size: int) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based ``number`` column.

    Requires a ``doc`` column and a positive ``count``. Rows with a count above ``block_size`` are
    first split into blocks and repartitioned across tasks. Other rows are not shuffled.
    """
    zero = lit(0).cast("bigint")
    block_start = col("first")
    blocks = (
        df.filter(count > block_size)
        .withColumn("first", explode(sequence(zero, count - 1, lit(block_size))))
        .repartition("doc", "first")
        .union(df.filter(count <= block_size).withColumn("first", zero))
    )
    replica_indices = sequence(block_start, least(block_start + block_size, count) - 1)
    return blocks.withColumn("number", explode(replica_indices)).drop("first")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ``row`` per ``doc``, keeping the one whose non-text columns sort first as JSON."""
    non_text_columns = [column(name) for name in docs.columns if name.lower() != "text"]
    return (
        docs.select(
            document_key(),
            row_struct(docs),
            to_json(struct(*non_text_columns)).alias("others"),
        )
        .groupBy("doc")
        .agg(min_by("row", "others").alias("row"))
    )


def filter_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per document whose ``doc`` is in ``selected_keys``, shuffling texts once."""
    return (
        deduplicate_documents(docs)
        .join(selected_keys.select("doc"), "doc", "left_semi")
        .select("row.*")
    )
