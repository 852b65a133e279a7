"""Incremental merge of POS extracts into the silver table.

After each load, the table matches a full refresh over all data received so far. A late-arriving row
can insert a line item, replace or quarantine an existing one, move it to another date or basket, or
change its basket's imputed values. Every affected basket is therefore reprocessed with the batch
rules, using the load and the state that ``silver.filing`` persists for this purpose.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.parsing import parse_date
from catchment.functions.sales import sale_date_column
from catchment.incremental.loads import (
    apply_load_once,
    plan_partition_rewrite,
    row_location,
    require_raw_values,
)
from catchment.operators.combine import join_null_safe
from catchment.operators.screening import RAW_ROW_COLUMN, REASON_COLUMN
from catchment.operators.sieve import Sieve
from catchment.silver import filing
from catchment.silver.filing import (
    CHANGED_IN_LOAD_COLUMN,
    PARTITION_COLUMN,
    LOAD_TIMESTAMP_COLUMN,
    RESENT_DATES_TABLE,
)
from catchment.silver.pos import (
    deduplicate_lines,
    validate_lines,
    split_duplicate_lines,
)
from catchment.sources.layer import Change, Layer, Snapshot
from catchment.sources.schemas import SILVER_COLUMNS
from catchment.sources.scratch import materialize, scratch_scope

TABLE = "pos"

# A small load that changes more days than this is treated as a backfill and partitioned by month.
MAX_SPARSE_DAYS = 100

_MAX_ID_RANGES = 64
_MAX_DATE_FOLDERS = 32


def merge_pos_load(
    load: DataFrame, layer: Layer, load_no: int, feed: str = TABLE
) -> Snapshot:
    """Atomically merge one load of raw POS rows, skipping it if already applied.

    Load numbers are tracked separately for each ``feed``.
    """
    return apply_load_once(
        layer, feed, load_no, lambda change: merge_lines(change, load, load_no)
    )


def merge_lines(change: Change, load: DataFrame, load_no: int) -> None:
    """Merge raw POS rows into ``pos`` and its quarantine table within ``change``.

    New line items are appended as new files; a partition is rewritten only if one of its existing
    rows changes. ``load`` is scanned several times, so it should be materialized.
    """
    with scratch_scope():
        if TABLE not in change:
            filing.write_cleaned_lines(change, load, load_no)
            return
        require_raw_values(change, TABLE)
        existing_df, previous_dates_df = _read_affected_baskets(load, change)
        candidates_df = existing_df.select(*filing.restore_raw_columns()).unionByName(
            load
        )
        duplicate_split = split_duplicate_lines(candidates_df)
        deduplicated_df = deduplicate_lines(
            candidates_df, previous_dates_df, duplicate_split
        )
        if _is_mostly_new(load, existing_df):
            existing_id_filter = Sieve.of(existing_df, "line_item_id")
            changed_df = materialize(
                _find_changed_lines(
                    existing_df,
                    _to_storage_format(existing_id_filter.caught(deduplicated_df)),
                    load_no,
                )
            )
            added_df = _to_storage_format(
                existing_id_filter.passed(deduplicated_df)
            ).withColumns(_audit_columns(load_no))
            _apply_bulk_merge(change, changed_df, added_df, load)
        else:
            _apply_merge(
                change,
                materialize(
                    _find_changed_lines(
                        existing_df, _to_storage_format(deduplicated_df), load_no
                    )
                ),
            )
        change.append(
            RESENT_DATES_TABLE,
            filing.build_resent_dates(candidates_df, duplicate_split),
        )
    if len(change.folders(RESENT_DATES_TABLE)) > _MAX_DATE_FOLDERS:
        change.compact(RESENT_DATES_TABLE)


def read_merged_lines(snapshot: Snapshot) -> DataFrame:
    """Read the silver POS columns and the number of the load that last changed each line item."""
    return snapshot.read(TABLE).select(*SILVER_COLUMNS[TABLE], CHANGED_IN_LOAD_COLUMN)


def build_id_range_filter(ids: DataFrame) -> Column:
    """Build a predicate of a few ranges covering all ``ids``, for Parquet data skipping.

    IDs increase over time, so each file holds a narrow range. They are grouped by the longest
    prefix that keeps the range count small, so an old outlier gets its own range instead of
    widening the others.
    """
    (id_column,) = ids.columns
    prefix_lengths = range(0, 25, 2)
    prefix_counts = ids.selectExpr(
        *(f"approx_count_distinct(left({id_column}, {n}), 0.2)" for n in prefix_lengths)
    )
    prefix_length = max(
        n
        for n, count in zip(prefix_lengths, prefix_counts.first())
        if count <= _MAX_ID_RANGES
    )
    ranges = (
        ids.groupBy(F.substring(id_column, 1, prefix_length))
        .agg(F.min(id_column), F.max(id_column))
        .collect()
    )
    predicates = (
        (
            F.isnull(id_column)
            if min_id is None
            else F.col(id_column).between(min_id, max_id)
        )
        for _, min_id, max_id in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def _read_affected_baskets(
    load: DataFrame, snapshot: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Read the existing line items and resent dates of the baskets affected by the load.

    A basket is affected if it appears in the load or the load resends one of its line items. Only
    IDs are scanned to find these baskets; full rows are read from the matching partitions.
    """
    all_lines_df = filing.read_with_quarantine(snapshot, TABLE)
    line_ids = load.select("line_item_id")
    resent_df = all_lines_df.filter(build_id_range_filter(line_ids))
    resent_df = join_null_safe(resent_df, line_ids.distinct(), "line_item_id", "semi")
    basket_ids = load.select("transaction_id").union(resent_df.select("transaction_id"))
    basket_ids = materialize(basket_ids.distinct())
    range_filter = build_id_range_filter(basket_ids)
    key_filter = Sieve.of(basket_ids, "transaction_id")

    def filter_to_baskets(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df.filter(range_filter), basket_ids, "transaction_id", "semi"
        )

    partitions = [
        row[0]
        for row in filter_to_baskets(all_lines_df)
        .select(PARTITION_COLUMN)
        .distinct()
        .collect()
    ]
    affected_df = filter_to_baskets(
        key_filter.caught(filing.read_with_quarantine(snapshot, TABLE, partitions))
    )
    return materialize(affected_df), filter_to_baskets(snapshot[RESENT_DATES_TABLE])


def _find_changed_lines(
    before_df: DataFrame, after_df: DataFrame, load_no: int
) -> DataFrame:
    """Return new and updated line items, with their previous location in ``old_place``."""
    audit_columns = _audit_columns(load_no)
    cleaned_values = F.struct(*SILVER_COLUMNS[TABLE], REASON_COLUMN)
    old_state = F.struct(
        cleaned_values.alias("cleaned"),
        RAW_ROW_COLUMN,
        *audit_columns,
        row_location(TABLE).alias("place"),
    )
    has_same_values = cleaned_values.eqNullSafe(F.col("old.cleaned"))
    # A higher-ranked duplicate with identical cleaned values is written but keeps the old audit values.
    for name, new_value in audit_columns.items():
        audit_columns[name] = (
            F.when(has_same_values, F.col(f"old.{name}"))
            .otherwise(new_value)
            .alias(name)
        )
    return (
        join_null_safe(
            after_df,
            before_df.select("line_item_id", old_state.alias("old")),
            "line_item_id",
            "left",
        )
        .filter(
            ~(
                has_same_values
                & F.col(RAW_ROW_COLUMN).eqNullSafe(F.col(f"old.{RAW_ROW_COLUMN}"))
            )
        )
        .select(
            *after_df.columns,
            *audit_columns.values(),
            F.col("old.place").alias("old_place"),
        )
    )


def _to_storage_format(deduplicated_df: DataFrame) -> DataFrame:
    return validate_lines(deduplicated_df).withColumn(
        RAW_ROW_COLUMN, filing.compact_raw_row()
    )


def _audit_columns(load_no: int) -> dict[str, Column]:
    return {
        CHANGED_IN_LOAD_COLUMN: F.lit(load_no),
        LOAD_TIMESTAMP_COLUMN: F.current_timestamp(),
    }


def _is_mostly_new(load: DataFrame, existing_df: DataFrame) -> bool:
    """Return whether the load is bulk-sized and over twice the size of the affected existing rows."""
    load_partition_count = filing.estimate_partition_count(load)
    return (
        load_partition_count >= filing.BULK_PARTITIONS
        and load_partition_count > 2 * filing.estimate_partition_count(existing_df)
    )


def _apply_merge(change: Change, changed_df: DataFrame) -> None:
    replaced_partitions, output_df = plan_partition_rewrite(
        change, TABLE, changed_df, "line_item_id"
    )
    codebook = filing.build_product_codebook(
        changed_df, change.read(TABLE, replaced_partitions[TABLE])
    )
    partition_by_day = _is_partitioned_by_day(
        changed_df.select(sale_date_column()), changed_df
    )
    filing.write_line_partitions(
        change, output_df, partition_by_day, replaced_partitions, codebook
    )


def _apply_bulk_merge(
    change: Change, changed_df: DataFrame, added: DataFrame, load: DataFrame
) -> None:
    """Merge a bulk load. ``added`` rows are known to be new, so they skip comparison and staging."""
    replaced_partitions, output_df = plan_partition_rewrite(
        change, TABLE, changed_df, "line_item_id"
    )
    output_df = output_df.unionByName(added, allowMissingColumns=True)
    codebook = filing.build_product_codebook(
        load, change.read(TABLE, replaced_partitions[TABLE])
    )
    days = load.selectExpr("left(trim(transaction_date), 10) AS day").distinct()
    partition_by_day = _is_partitioned_by_day(days.select(parse_date("day")), load)
    filing.write_line_partitions(
        change, output_df, partition_by_day, replaced_partitions, codebook
    )


def _is_partitioned_by_day(days: DataFrame, incoming_df: DataFrame) -> Column:
    """Return a predicate for rows to partition by day, given the ``days`` of the incoming rows."""
    (day_count,) = days.toDF("day").agg(F.count_distinct("day")).first()
    is_dense = day_count <= max(
        MAX_SPARSE_DAYS, filing.estimate_partition_count(incoming_df)
    )
    # Unchanged rows in a rewrite go to daily partitions, since their month is now known to get updates.
    return F.lit(is_dense) | F.isnotnull(PARTITION_COLUMN)
