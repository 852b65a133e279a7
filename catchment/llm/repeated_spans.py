"""Exact substring deduplication across documents using suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), except that
the first document keeps its copy. No machine holds the full corpus or its suffix array:
``passages`` partitions the candidate suffixes into buckets, and each task sorts a few buckets at a
time with ``suffix_array``. Suffixes that start with the same window are then adjacent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.llm.arrays import is_run_start, concat_ranges, find_runs
from catchment.llm.batches import (
    arrow_schema_of,
    flatten_bytes,
    to_record_batch,
    release_memory,
)
from catchment.llm.frames import (
    join_results,
    releasing_shuffles,
    row_key,
    temp_column_name,
)
from catchment.llm.passages import (
    MIN_WINDOW_BYTES,
    MemoryLimits,
    extract_candidate_passages,
)
from catchment.llm.suffix_array import SuffixSorter
from catchment.sources.scratch import materialize

# Buckets are buffered until they reach this many bytes of text, then sorted together.
_SORT_BYTES = 256 << 10

# A span's ``offset`` is relative to each of the passage's ``starts``.
_MATCH_SCHEMA = "id long, hash long, starts array<int>, offset int, length int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    limits: MemoryLimits = MemoryLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``spans`` (maximal runs of repeated bytes) and ``kept_bytes`` (the remaining bytes).

    A byte of the UTF-8 text is repeated if it is part of a ``min_bytes``-long substring that also
    occurs in a document with a smaller id. Spans are sorted and have a zero-based ``start`` and an
    exclusive ``end``. Rows that share an id are not matched against each other, and rows with a
    null id are excluded from matching. A null text has no spans and no bytes.
    """
    joined = join_results(
        docs,
        row_key(doc_id, text),
        _compute_spans(docs, min_bytes, limits, doc_id, text),
    )
    joined = joined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    kept_text = F.array_join(_split_around_spans(F.col(text), F.col("spans")), "")
    return joined.withColumn("kept_bytes", kept_text.cast("binary"))


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    limits: MemoryLimits = MemoryLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, without adding or dropping rows or columns.

    Characters only partly covered by a span are kept, so the texts remain valid UTF-8. Null texts
    stay null, and fully repeated texts become empty.
    """
    spans_col = temp_column_name()
    spans = _compute_spans(docs, min_bytes, limits, doc_id, text).withColumnRenamed(
        "spans", spans_col
    )
    fragments = _split_around_spans(
        F.col(text), F.col(spans_col), whole_characters=True
    )
    cleaned_text = F.when(F.isnull(spans_col), F.col(text)).otherwise(
        F.array_join(fragments, "")
    )
    return (
        join_results(docs, row_key(doc_id, text), spans)
        .withColumn(text, cleaned_text)
        .drop(spans_col)
    )


def _compute_spans(
    docs: DataFrame, window_bytes: int, limits: MemoryLimits, doc_id: str, text: str
) -> DataFrame:
    """Materialize ``key, spans`` for documents with at least one repeated span."""
    if window_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long.")
    texts = (
        docs.select(
            row_key(doc_id, text).alias("key"),
            F.col(text).cast("binary").alias("content"),
        )
        .select("key.*", "content")
        .filter("id IS NOT NULL")
    )
    schema = arrow_schema_of(_MATCH_SCHEMA)
    matches = extract_candidate_passages(texts, window_bytes, limits).mapInArrow(
        lambda batches: _search_buckets(batches, window_bytes, schema), _MATCH_SCHEMA
    )
    spans = matches.select("*", F.explode("starts").alias("base")).selectExpr(
        "id", "hash", "base + offset AS start", "base + offset + length AS end"
    )

    doc_window = Window.partitionBy("id", "hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("id", "hash", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id", "hash")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .select(F.struct("id", "hash").alias("key"), "spans")
    )
    with releasing_shuffles(docs.sparkSession):
        return materialize(merged_spans)


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a partition of passages sorted by bucket."""
    pending = None
    for batch in batches:
        duplicates = batch.filter(pc.is_null(batch["passage"]))
        full_spans = np.zeros(len(duplicates), np.int32), duplicates["length"]
        yield to_record_batch(
            [duplicates["id"], duplicates["hash"], duplicates["starts"], *full_spans],
            schema,
        )

        passages = batch.filter(pc.is_valid(batch["passage"]))
        passages = (
            passages if pending is None else pa.concat_batches([pending, passages])
        )
        bucket_starts, _ = find_runs(passages["bucket"].to_numpy())
        lengths = passages["length"].to_numpy()
        byte_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        slice_start = 0
        for slice_end in bucket_starts[
            is_run_start(byte_offsets[bucket_starts] // _SORT_BYTES)
        ][1:]:
            yield _search_passages(
                passages[slice_start:slice_end], window_bytes, schema
            )
            slice_start = slice_end
        pending = passages[slice_start:]
    if pending is not None:
        yield _search_passages(pending, window_bytes, schema)
    release_memory()


def _search_passages(
    passages: pa.RecordBatch, window_bytes: int, schema: pa.Schema
) -> pa.RecordBatch:
    """Find spans whose windows also occur under a smaller id. Requires complete buckets."""
    _, bucket_sizes = find_runs(passages["bucket"].to_numpy())
    passages = passages.filter(pa.array(np.repeat(bucket_sizes > 1, bucket_sizes)))
    content, offsets = flatten_bytes(passages["passage"])
    is_repeated = np.zeros(len(content), bool)
    if len(passages):
        suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)
        sorted_suffixes, is_group_start = _group_by_window(
            content, suffixes, window_bytes
        )
        ids = np.repeat(passages["id"].to_numpy(), np.diff(offsets))[sorted_suffixes]
        group_starts = np.flatnonzero(is_group_start)
        min_ids = np.repeat(
            np.minimum.reduceat(ids, group_starts),
            np.diff(group_starts, append=len(ids)),
        )
        is_repeated[sorted_suffixes] = ids > min_ids

    starts, counts = find_runs(is_repeated)
    starts, counts = starts[is_repeated[starts]], counts[is_repeated[starts]]
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    location_columns = (
        passages.select(["id", "hash", "starts"]).take(passage_idx).columns
    )
    return to_record_batch(
        [*location_columns, starts - offsets[passage_idx], counts + window_bytes - 1],
        schema,
    )


def _group_by_window(
    content: np.ndarray, suffixes: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and a mask of suffixes whose first window differs from the previous."""
    windows = np.ndarray(
        len(content) - window_bytes + 1, f"S{window_bytes}", content, strides=(1,)
    )
    sorted_parts = []
    start_masks = []
    prev_suffix = suffixes[:0]
    for bucket in SuffixSorter(content).sorted_buckets(suffixes):
        bucket_with_prev = np.concatenate([prev_suffix, bucket])
        sorted_parts.append(bucket)
        start_masks.append(is_run_start(windows[bucket_with_prev])[len(prev_suffix) :])
        prev_suffix = bucket_with_prev[-1:]
    return np.concatenate(sorted_parts), np.concatenate(start_masks)


def _split_around_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the fragments of ``text`` that lie outside ``spans``."""

    def split_content(content: Column) -> Column:
        def count_continuation_bytes(position: Column, direction: int) -> Column:
            count = F.lit(3)
            for distance in (2, 1, 0):
                byte = content.substr(position + direction * distance + 1, F.lit(1))
                count = F.when(byte.between(b"\x80", b"\xbf"), count).otherwise(
                    distance
                )
            return count

        def extract_fragment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = start - count_continuation_bytes(start, -1)
                end = end + count_continuation_bytes(end, 1)
            return content.substr(start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], 0)
        return F.zip_with(
            starts, F.array_append(spans["start"], F.length(content)), extract_fragment
        )

    # Bind the text as a lambda argument so it is copied to binary once, not once per fragment.
    return F.transform(F.array(text.cast("binary")), split_content)[0]
