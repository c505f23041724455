"""Exact substring deduplication of a corpus, using suffix arrays over text segments.

Building one index for the whole corpus column by column is impractical: a single long text would
need one iteration per byte. Instead, texts are split into short overlapping segments that are
partitioned by content, so that identical windows always land in the same task (``anchors``). Each
task indexes its segments (``collection_bwt``) and finds repeats from their longest common prefixes
(``repeated_windows``).

Hashes are only used to partition segments and to prune those that cannot match. Every removed byte
was matched exactly in an index. Duplicate segments are pre-aggregated into counts before the
shuffle. A skewed anchor, one with more distinct segments than the per-task limit (such as a common
line in many different contexts), is split by re-segmenting with a longer anchor, up to the full
window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from tablecraft.errors import SettingError
from tablecraft.llm.anchors import (
    MAX_WINDOW_BYTES,
    SYMBOL_BYTES,
    find_anchored_segments,
)
from tablecraft.llm.batches import map_groups
from tablecraft.llm.corpus import document_key, text_or_empty
from tablecraft.llm.repeated_windows import find_repeated_windows
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage, get_checkpoint_dir

_SMALL_GROUP_SEGMENTS = 256
_SEGMENT_COLUMN_TYPES = {
    "offset": "int",
    "length": "int",
    "anchor": "bigint",
    "minimizers": "int",
    "phases": "int",
}


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 200,
    task_segments: int = 10_000,
    index_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including repeats within one text. Matches may overlap but never
    cross text boundaries. Each output row has ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as byte offsets, the ``kept`` bytes, and those bytes decoded as ``text``, where a
    partially removed character becomes U+FFFD. Null text is treated as empty, and text shorter than
    the window is unchanged. A duplicate row counts as another occurrence of its text.

    ``task_segments`` only controls partitioning and does not affect the result. Tasks write
    temporary index files under ``index_dir``, which defaults to the shared checkpoint directory
    and must be accessible to PyArrow.
    """
    spans = find_repeated_spans(docs, window, task_segments, index_dir)
    empty_spans = array().cast(spans.schema["spans"].dataType.simpleString())
    retained_parts = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", col("n_bytes")),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return (
        docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))
        .join(spans, "doc", "left")
        .withColumns(
            {"spans": coalesce("spans", empty_spans), "n_bytes": length("bytes")}
        )
        .withColumn("kept", array_join(retained_parts, ""))
        .selectExpr(
            "doc.doc_id",
            "bigint(n_bytes) AS n_bytes",
            "spans",
            "binary(kept) AS kept",
            "make_valid_utf8(kept) AS text",
        )
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = 200,
    task_segments: int = 10_000,
    index_dir: str | None = None,
) -> DataFrame:
    """Return each ``doc`` that has repeats, with its maximal ``spans`` as ``[start, end)`` offsets."""
    if not SYMBOL_BYTES <= window <= MAX_WINDOW_BYTES:
        raise SettingError(
            f"The window must have from {SYMBOL_BYTES} to {MAX_WINDOW_BYTES} bytes"
        )
    folder = index_dir or get_checkpoint_dir(docs.sparkSession)
    text_bytes = text_or_empty().cast("binary").alias("bytes")
    texts = docs.select(document_key(), lit(0).alias("start"), text_bytes)

    span_dfs = []
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with IntermediateTables() as intermediates:
        for anchor_bytes in (window // 3, window * 4 // 5, window):
            segments = _find_shared_segments(texts, window, anchor_bytes, intermediates)
            segment_counts = (
                segments.select("anchor", "digest").distinct().groupBy("anchor").count()
            )
            skew_threshold = min(
                task_segments,
                max(_SMALL_GROUP_SEGMENTS, segments.count() // num_partitions),
            )
            skewed_anchors = intermediates.store(
                segment_counts.filter(col("count") > skew_threshold)
            )
            is_last_pass = anchor_bytes == window or skewed_anchors.isEmpty()
            segments_to_index = (
                segments
                if is_last_pass
                else lookup(segments, skewed_anchors, ["anchor"], "left_anti")
            )
            span_dfs.append(
                _find_spans_with_index(segments_to_index, window, folder, intermediates)
            )
            if is_last_pass:
                break
            texts = intermediates.store(
                lookup(segments, skewed_anchors, ["anchor"], "left_semi")
            )
            intermediates.release(segments)
        return truncate_lineage(_merge_spans(reduce(DataFrame.unionByName, span_dfs)))


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int, intermediates: IntermediateTables
) -> DataFrame:
    """Materialise the segments whose anchor occurs more than once, including their bytes."""
    texts = texts.select("doc", "start", "bytes")
    schema = ", ".join(
        [
            texts.drop("bytes").schema.toDDL(),
            *map(" ".join, _SEGMENT_COLUMN_TYPES.items()),
        ]
    )
    extract_segments = partial(
        _extract_segments, window=window, anchor_bytes=anchor_bytes
    )
    with IntermediateTables() as temp_tables:
        segments = temp_tables.store(texts.mapInArrow(extract_segments, schema))
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("minimizers").alias("total"))
            .filter("total > 1")
        )
        candidate_segments = temp_tables.store(
            lookup(segments, shared_anchors, ["anchor"], "left_semi")
            .groupBy("doc", "start")
            .agg(
                collect_set(struct("offset", "length", "anchor", "phases")).alias(
                    "marks"
                )
            )
        )
        return intermediates.store(
            texts.join(candidate_segments, ["doc", "start"])
            .selectExpr(
                "doc",
                """inline(transform(marks, mark -> named_struct(
                    'start', start + mark.offset,
                    'anchor', mark.anchor,
                    'phases', mark.phases,
                    'bytes', substring(bytes, mark.offset + 1, mark.length))))""",
            )
            .withColumn("digest", unhex(sha2("bytes", 256)))
        )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments_per_text = [
            find_anchored_segments(text.as_py(), window, anchor_bytes)
            for text in batch["bytes"]
        ]
        row_indices = np.arange(len(segments_per_text)).repeat(
            [segments.shape[1] for segments in segments_per_text]
        )
        output_batch = batch.drop_columns("bytes").take(row_indices)
        for (name, data_type), values in zip(
            _SEGMENT_COLUMN_TYPES.items(), np.concatenate(segments_per_text, axis=1)
        ):
            output_batch = output_batch.append_column(
                name, values.astype("i4" if data_type == "int" else "i8")
            )
        yield output_batch


def _find_spans_with_index(
    segments: DataFrame, window: int, folder: str, intermediates: IntermediateTables
) -> DataFrame:
    """Index the distinct segments and materialise their repeated spans for every occurrence."""
    distinct_segments = segments.groupBy("anchor", "digest", "phases", "bytes").count()
    search = partial(_search_collection, window=window, folder=folder)
    with IntermediateTables() as temp_tables:
        repeats = temp_tables.store(
            map_groups(
                distinct_segments,
                ["anchor"],
                search,
                "digest binary, first int, end int",
            )
        )
        occurrences = lookup(
            segments.select("doc", "start", "digest"), repeats, ["digest"], "inner"
        )
        return intermediates.store(
            occurrences.selectExpr(
                "doc", "start + first AS start", "start + end AS end"
            )
        )


def _search_collection(
    rows: pa.Table, _: np.ndarray, window: int, folder: str
) -> pa.RecordBatch:
    """Return the byte range ``[first, end)`` of each run of repeated windows in each segment."""
    phases = rows["phases"].to_numpy()
    counts = rows["count"].to_numpy()
    is_repeated = find_repeated_windows(
        rows["bytes"].to_pylist(), phases, counts, window, folder
    )
    segment_indices, run_boundaries = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    return pa.record_batch(
        {
            "digest": rows["digest"].combine_chunks().take(segment_indices[::2]),
            "first": run_boundaries[::2].astype(np.int32),
            "end": run_boundaries[1::2].astype(np.int32) + window - 1,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("reached").isNull() | (col("start") > col("reached"))

    def collect_at_span_starts(name: str) -> Column:
        return sort_array(collect_list(when(is_span_start, col(name))))

    return (
        spans.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("doc")
        .agg(
            collect_at_span_starts("start").alias("start"),
            array_append(collect_at_span_starts("reached"), F.max("end")).alias("end"),
        )
        .select("doc", arrays_zip("start", "end").alias("spans"))
    )
