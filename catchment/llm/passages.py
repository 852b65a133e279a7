"""Partition a corpus into bounded-size buckets so that identical byte windows are co-located.

A window's anchor (its minimizer) is the smallest hash of the short substrings it contains.
Identical windows have the same anchor and adjacent windows usually share one, so there are few
anchors to count. Windows whose anchor occurs in only one document cannot repeat elsewhere and are
filtered out. The rest are bucketed according to their anchor's total bytes across the corpus:

- Rare anchors use the bucket of the text range (``stretch``) where the anchor first occurs. The
  anchors of a copied passage map to the same range, so the passage is shuffled in one piece.
- Common anchors each get a dedicated bucket.
- Skewed anchors are too large for one bucket, so their windows are hash-partitioned over all tasks.

The limits only affect which bucket is used; identical windows are always co-located.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment.llm.arrays import is_run_start, merge_spans, mix64, find_runs
from catchment.llm.batches import (
    arrow_schema_of,
    limit_arrow_batch_size,
    unflatten_bytes,
    flatten_bytes,
    to_record_batch,
)

MIN_WINDOW_BYTES = 8

_ANCHOR_BYTES = 22
_POSITIONS_PER_STEP = 1 << 15
_BY_WINDOW = -1

# Record layouts for a block's per-anchor statistics and the routes returned for shared anchors.
# An anchor's upper 32 bits identify the group that aggregates it, so reports store only the lower.
_REPORT_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("bytes", "u4"),
        ("shared", "?"),
        ("block", "u4"),
        ("stretch", "i8"),
    ]
)
_ROUTE_DTYPE = np.dtype([("anchor", "i8"), ("bucket", "i8")])
_PACKED_SCHEMA = "target long, records binary"
_PASSAGES_SCHEMA = (
    "id long, hash long, bucket long, passage binary, length int, starts array<int>"
)


class MemoryLimits(NamedTuple):
    """Size limits in bytes that bound per-task memory. They do not affect results."""

    block: int = 8 << 20
    stretch: int = 8 << 10
    rare_anchor: int = 4 << 10
    common_anchor: int = 256 << 10


def extract_candidate_passages(
    texts: DataFrame, window_bytes: int, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Extract potentially duplicated passages from rows of ``id, hash, content``.

    Returns ``id, hash, bucket, passage, length, starts``, partitioned and sorted by bucket. Any
    window that occurs under two ids is contained in passages of a single bucket. If a smaller id
    has an identical passage, only the location is returned and ``passage`` is null.
    """
    limit_arrow_batch_size(texts.sparkSession)
    texts = texts.filter(F.octet_length("content") >= window_bytes)
    key_counts = texts.groupBy(
        "id", "hash", F.octet_length("content").alias("size")
    ).count()
    total_bytes, has_duplicates = key_counts.agg(
        F.sum("size"), F.max("count") > 1
    ).first()
    num_blocks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // limits.block,
    )
    router = _PassageRouter(window_bytes, num_blocks, limits)

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("id", "hash"), F.lit(num_blocks))
    )
    if has_duplicates:
        # Deduplicate to avoid skew: all copies of a row hash to the same block.
        blocks = blocks.dropDuplicates(["block", "id", "hash"])
    reports = blocks.groupBy("block").applyInArrow(
        lambda docs: router.report(docs), _PACKED_SCHEMA
    )
    routes = reports.groupBy("target").applyInArrow(
        lambda packed_reports: router.route(packed_reports), _PACKED_SCHEMA
    )
    passages = (
        blocks.groupBy("block")
        .cogroup(routes.groupBy("target"))
        .applyInArrow(
            lambda docs, packed_routes: router.cut(docs, packed_routes),
            _PASSAGES_SCHEMA,
        )
    )

    passage_hash = F.when(F.isnotnull("passage"), F.xxhash64("passage"))
    bucket = F.coalesce("bucket", passage_hash, F.xxhash64("id", "hash"))
    min_id = F.min("id").over(Window.partitionBy("bucket", "passage"))
    return (
        passages.withColumn("bucket", bucket)
        .repartition("bucket")
        .withColumn("passage", F.when(F.col("id") == min_id, F.col("passage")))
        .sortWithinPartitions("bucket")
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows sharing an anchor: document row, byte offset and window count."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


class _PassageRouter:
    """Executor-side steps: ``report`` per block, ``route`` per anchor group, ``cut`` per block."""

    def __init__(self, window_bytes: int, num_groups: int, limits: MemoryLimits):
        self._window = window_bytes
        self._groups = num_groups
        self._limits = limits
        self._packed = arrow_schema_of(_PACKED_SCHEMA)
        self._passages = arrow_schema_of(_PASSAGES_SCHEMA)

    def report(self, docs: pa.Table) -> pa.Table:
        """Aggregate a block into one record per distinct anchor."""
        segments = self._segments(docs)
        sort_order = np.argsort(segments.anchor)
        anchor, row, start, window_counts = (column[sort_order] for column in segments)
        run_starts, _ = find_runs(anchor)
        anchor_sizes = np.add.reduceat(window_counts + self._window - 1, run_starts)
        range_ids = (docs["id"].to_numpy()[row] << 16) + start // self._limits.stretch

        reports = np.empty(len(run_starts), _REPORT_DTYPE)
        reports["anchor"] = anchor[run_starts] & 0xFFFFFFFF
        reports["bytes"] = np.minimum(anchor_sizes, 0xFFFFFFFF)
        reports["shared"] = np.minimum.reduceat(row, run_starts) < np.maximum.reduceat(
            row, run_starts
        )
        reports["block"] = docs["block"][0].as_py()
        reports["stretch"] = np.minimum.reduceat(
            range_ids & np.iinfo(np.int64).max, run_starts
        )
        return self._pack(anchor[run_starts] >> 32, reports)

    def route(self, packed_reports: pa.Table) -> pa.Table:
        """Assign buckets to a group's shared anchors and emit routes for the blocks they are in."""
        reports = _unpack(packed_reports, _REPORT_DTYPE)
        reports = reports[np.argsort(reports["anchor"])]
        run_starts, block_counts = find_runs(reports["anchor"])
        anchors = packed_reports["target"][0].as_py() << 32 | reports["anchor"].astype(
            np.int64
        )
        anchor_sizes = np.add.reduceat(reports["bytes"].astype(np.int64), run_starts)
        buckets = np.select(
            [
                anchor_sizes <= self._limits.rare_anchor,
                anchor_sizes <= self._limits.common_anchor,
            ],
            [
                np.minimum.reduceat(reports["stretch"], run_starts),
                _BY_WINDOW - 1 - anchors[run_starts],
            ],
            _BY_WINDOW,
        )

        shared_idx = np.flatnonzero(
            reports["shared"] | np.repeat(block_counts > 1, block_counts)
        )
        shared_idx = shared_idx[np.argsort(reports["block"][shared_idx])]
        routes = np.empty(len(shared_idx), _ROUTE_DTYPE)
        routes["anchor"], routes["bucket"] = (
            anchors[shared_idx],
            np.repeat(buckets, block_counts)[shared_idx],
        )
        return self._pack(reports["block"][shared_idx], routes)

    def cut(self, docs: pa.Table, packed_routes: pa.Table) -> pa.Table:
        """Extract a block's passages, emitting each passage's bytes only for its smallest id."""
        if not packed_routes.num_rows:
            return self._passages.empty_table()
        docs = docs.sort_by("id")
        ids = docs["id"].to_pylist()
        hashes = docs["hash"].to_pylist()
        min_ids, output_rows = {}, []
        for row, locations in self._places(docs, _unpack(packed_routes, _ROUTE_DTYPE)):
            content = docs["content"][row].as_py()
            doc_id = ids[row]
            starts_by_passage, duplicate_spans = {}, []
            for bucket, start, end in locations:
                passage = bucket, content[start:end]
                if min_ids.setdefault(passage, doc_id) == doc_id:
                    starts_by_passage.setdefault(passage, []).append(start)
                else:
                    duplicate_spans.append((start, end))
            for (bucket, passage), starts in starts_by_passage.items():
                output_rows.append(
                    (doc_id, hashes[row], bucket, passage, len(passage), starts)
                )
            if duplicate_spans:
                for start, end in np.transpose(
                    merge_spans(*np.transpose(duplicate_spans))
                ).tolist():
                    output_rows.append(
                        (doc_id, hashes[row], None, None, end - start, [start])
                    )
        return pa.table(to_record_batch(list(zip(*output_rows)), self._passages))

    def _places(
        self, docs: pa.Table, routes: np.ndarray
    ) -> Iterator[tuple[int, Iterator]]:
        """Yield each document row with shared anchors and its passages' bucket, start and end."""
        routes = routes[np.argsort(routes["anchor"])]
        shared_anchors = np.ascontiguousarray(routes["anchor"])
        anchor, row, start, window_counts = self._segments(docs)
        route_idx = np.minimum(
            np.searchsorted(shared_anchors, anchor), len(shared_anchors) - 1
        )
        is_shared = shared_anchors[route_idx] == anchor
        bucket = routes["bucket"][route_idx]

        run_starts, _ = find_runs(row, is_shared, bucket)
        ends = (
            start[run_starts]
            + np.add.reduceat(window_counts, run_starts)
            + self._window
            - 1
        )
        run_starts, ends = (
            run_starts[is_shared[run_starts]],
            ends[is_shared[run_starts]],
        )
        locations = np.column_stack([bucket[run_starts], start[run_starts], ends])
        for first, count in zip(*find_runs(row[run_starts])):
            yield int(row[run_starts[first]]), self._split_crowded(
                locations[first : first + count]
            )

    def _split_crowded(
        self, locations: np.ndarray
    ) -> Iterator[tuple[int | None, int, int]]:
        for bucket, start, end in locations.tolist():
            if bucket == _BY_WINDOW:
                for position in range(start, end - self._window + 1):
                    yield None, position, position + self._window
            else:
                yield bucket, start, end

    def _segments(self, docs: pa.Table) -> _Segments:
        content, offsets = flatten_bytes(docs["content"].combine_chunks())
        # Windows starting at or after a document's stop offset would cross into the next document.
        stops = offsets[1:] - self._window + 1
        boundaries = np.column_stack([offsets[:-1], stops]).ravel()
        starts, hashes = [], []
        for begin in range(0, stops[-1], _POSITIONS_PER_STEP):
            end = min(begin + _POSITIONS_PER_STEP, stops[-1])
            min_hashes = _min_anchor_hashes(
                content[begin : end + self._window - 1], self._window
            )
            is_segment_start = is_run_start(min_hashes)
            is_segment_start[
                boundaries[slice(*np.searchsorted(boundaries, [begin, end]))] - begin
            ] = True
            starts.append(begin + np.flatnonzero(is_segment_start))
            hashes.append(min_hashes[is_segment_start])

        start = np.concatenate(starts)
        mixed_hashes = mix64(np.concatenate(hashes)).view(np.int64)
        anchor = (mixed_hashes >> 32) % self._groups << 32 | mixed_hashes & 0xFFFFFFFF
        row = np.searchsorted(offsets, start, "right") - 1
        columns = anchor, row, start - offsets[row], np.diff(start, append=stops[-1])
        in_bounds = start < stops[row]
        return _Segments(*(column[in_bounds] for column in columns))

    def _pack(self, targets: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize records into one row per target. The records must be sorted by target."""
        run_starts, _ = find_runs(targets)
        offsets = np.append(run_starts, len(records)) * records.itemsize
        columns = targets[run_starts].astype(np.int64), unflatten_bytes(
            records.view(np.uint8), offsets
        )
        return pa.table(to_record_batch(columns, self._packed))


def _unpack(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    content, _ = flatten_bytes(packed["records"].combine_chunks())
    return content.view(dtype)


def _min_anchor_hashes(content: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return the minimum hash of the anchor-sized substrings in each window of ``content``."""
    anchor_bytes = min(_ANCHOR_BYTES, window_bytes)
    words = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)).copy()
    num_positions = len(content) - anchor_bytes + 1
    hashes = np.zeros(num_positions, np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        hashes += words[offset : offset + num_positions]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    covered_bytes = anchor_bytes
    while covered_bytes < window_bytes:
        step = min(covered_bytes - anchor_bytes + 1, window_bytes - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes
