"""Shared merge helpers for idempotent loads and selective partition rewrites.

A feed's load history is committed atomically with the tables, so a load is either both applied and
recorded or neither. A job restarted after a failure can therefore tell whether to apply it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.operators.combine import join_null_safe, union_all
from catchment.operators.dedup import FEW_KEYS
from catchment.operators.sieve import Sieve
from catchment.silver.filing import (
    PARTITION_COLUMN,
    ReplacedPartitions,
    target_table_column,
    get_quarantine_table_name,
)
from catchment.sources.layer import Change, Layer, Snapshot


def apply_load_once(
    layer: Layer, feed: str, load_no: int, apply_fn: Callable[[Change], None]
) -> Snapshot:
    """Run ``apply_fn`` and commit its changes, unless this load has already been applied."""
    snapshot = layer.snapshot()
    if is_load_applied(snapshot, feed, load_no):
        return snapshot
    with layer.change() as change:
        apply_fn(change)
        record_applied(change, feed, load_no)
    return change


def is_load_applied(snapshot: Snapshot, feed: str, load_no: int) -> bool:
    """Return whether the load is recorded in the feed's load history."""
    return any(
        start <= load_no <= end
        for start, end in snapshot.notes.get(_applied_loads_key(feed), [])
    )


def record_applied(change: Change, feed: str, load_no: int) -> None:
    """Add a load to the history, merging consecutive load numbers into ranges to keep it small."""
    ranges: list[list[int]] = []
    for start, end in sorted(
        [*change.notes.get(_applied_loads_key(feed), []), [load_no, load_no]]
    ):
        if ranges and start <= ranges[-1][1] + 1:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    change.notes[_applied_loads_key(feed)] = ranges


def require_raw_values(snapshot: Snapshot, table: str) -> None:
    """Raise ``ValueError`` if the table lacks the raw values needed to deduplicate incoming rows."""
    if PARTITION_COLUMN not in snapshot.schema(table).names:
        raise ValueError(
            f"{table} in {snapshot.folder} keeps no raw values; do a full load first."
        )


def row_location(table: str) -> Column:
    """Return a struct of an existing row's ``table`` (main or quarantine) and ``partition``."""
    return F.struct(
        target_table_column(table).alias("table"),
        F.col(PARTITION_COLUMN).alias("partition"),
    )


def plan_partition_rewrite(
    snapshot: Snapshot, table: str, changed_df: DataFrame, key: str
) -> tuple[ReplacedPartitions, DataFrame]:
    """Return the partitions to replace, taken from ``old_place``, and the rows to write."""
    old_locations = changed_df.select("old_place.*").dropna().distinct().collect()
    replaced_partitions = {
        name: [
            location.partition for location in old_locations if location.table == name
        ]
        for name in (table, get_quarantine_table_name(table))
    }
    existing_df = union_all(
        snapshot.read(name, partitions)
        for name, partitions in replaced_partitions.items()
    )
    unchanged_df = _anti_join_keys(
        existing_df, changed_df.filter("old_place IS NOT NULL").select(key), key
    )
    return replaced_partitions, changed_df.unionByName(
        unchanged_df, allowMissingColumns=True
    )


def _anti_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti join ``df`` with ``keys_df``, shuffling only the rows that might match."""
    if keys_df.count() <= FEW_KEYS:
        return join_null_safe(df, F.broadcast(keys_df), key, "anti")
    key_filter = Sieve.of(keys_df, key)
    return key_filter.passed(df).union(
        join_null_safe(key_filter.caught(df), keys_df, key, "anti")
    )


def _applied_loads_key(feed: str) -> str:
    return f"{feed}_applied_loads"
