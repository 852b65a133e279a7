"""Storage layout for silver tables, partitioned so that reads and merges scan little data.

Full loads and merges share this layout, so all readers see one current ``pos`` and ``crm`` table.

- POS lines are partitioned by sale date. Small tables are partitioned by month instead to avoid
  small files; the first merge that changes a monthly partition splits it into daily partitions.
- Customers are bucketed by a hash of their ID.

Both tables keep each row's raw values, hidden from readers, to deduplicate later arrivals against.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.operators.codebook import Codebook
from catchment.operators.combine import join_null_safe, union_all
from catchment.operators.dedup import DuplicateSplit
from catchment.operators.screening import RAW_ROW_COLUMN, REASON_COLUMN
from catchment.session import run_concurrently
from catchment.silver.pos import (
    PASSTHROUGH_COLUMNS,
    NUMERIC_COLUMNS,
    clean_pos,
    split_duplicate_lines,
)
from catchment.silver.tables import build_silver_table
from catchment.sources.layer import Change, Snapshot
from catchment.sources.schemas import RAW_COLUMNS, SILVER_COLUMNS, get_raw_table_name
from catchment.sources.tables import Tables

LOAD_TIMESTAMP_COLUMN = "load_timestamp"
CHANGED_IN_LOAD_COLUMN = "changed_in_load"
PARTITION_COLUMN = "filed_under"
QUARANTINE_COLUMNS = (REASON_COLUMN, RAW_ROW_COLUMN, LOAD_TIMESTAMP_COLUMN)

# Per basket, the maximum date string among lines resent with a different date or transaction ID.
# Deduplication may have dropped the row with that date, but it still counts for date imputation.
RESENT_DATES_TABLE = "pos_resent_dates"

ROWS_PER_PARTITION_SETTING = "spark.catchment.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 20_000

# At this many partitions, it pays to run a few extra jobs that make the large jobs cheaper.
BULK_PARTITIONS = 25

# Approximate number of days of sales history, and the bounds on the customer bucket count.
_HISTORY_DAYS = 1000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 4096

# Columns that are usually constant within a basket. Keeping them adjacent improves shuffle
# compression.
_BASKET_COLUMNS = (
    PARTITION_COLUMN,
    REASON_COLUMN,
    LOAD_TIMESTAMP_COLUMN,
    CHANGED_IN_LOAD_COLUMN,
    "data_source",
    "transaction_date",
    "shift",
    "payment_method",
    "store_format",
    "store_county",
    "store_id",
    "staff_id",
    "customer_id",
    "transaction_id",
)

_PRODUCT_COLUMNS = ("product_id", "category", "subcategory", "product_name")

ReplacedPartitions = Mapping[str, Sequence[str]]


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for a silver table."""
    return f"{table}_quarantine"


def target_table_column(table: str) -> Column:
    """Return each validated row's target table name: ``table`` or its quarantine table."""
    return F.when(F.isnull(REASON_COLUMN), table).otherwise(
        get_quarantine_table_name(table)
    )


def write_cleaned_table(
    change: Change, table: str, bronze: Tables, parents: Tables, load_date: date
) -> None:
    """Overwrite a silver table and its quarantine with the :func:`build_silver_table` result."""
    raw = bronze[get_raw_table_name(table)]
    if table == "pos":
        write_cleaned_lines(change, raw)
    else:
        write_validated_table(
            change, table, build_silver_table(table, bronze, parents, load_date), raw
        )


def write_cleaned_lines(change: Change, raw: DataFrame, load_number: int = 0) -> None:
    """Overwrite all POS lines, detecting duplicates once for cleaning and ``RESENT_DATES_TABLE``."""
    split = split_duplicate_lines(raw)
    write_validated_table(
        change, "pos", clean_pos(raw, split=split), raw, load_number, split
    )


def write_validated_table(
    change: Change,
    table: str,
    validated_df: DataFrame,
    raw: DataFrame,
    load_number: int = 0,
    split: DuplicateSplit | None = None,
) -> None:
    """Overwrite a silver table and its quarantine with ``validated_df``, built from all of ``raw``."""
    output_df = validated_df.withColumn(LOAD_TIMESTAMP_COLUMN, F.current_timestamp())
    change.drop(table, get_quarantine_table_name(table))
    if table == "pos":
        lines_df = output_df.withColumns(
            {
                RAW_ROW_COLUMN: compact_raw_row(),
                CHANGED_IN_LOAD_COLUMN: F.lit(load_number),
            }
        )
        partition_by_day = F.lit(estimate_partition_count(raw) >= _HISTORY_DAYS)
        write_jobs = (
            lambda: write_line_partitions(
                change, lines_df, partition_by_day, codebook=build_product_codebook(raw)
            ),
            lambda: change.replace(RESENT_DATES_TABLE, build_resent_dates(raw, split)),
        )
        run_concurrently(change.spark, lambda write: write(), write_jobs)
    elif table == "crm":
        change.notes["crm_buckets"] = min(
            max(estimate_partition_count(raw), _MIN_BUCKETS), _MAX_BUCKETS
        )
        write_customer_buckets(change, output_df)
    else:
        output_df = output_df.withColumn(
            RAW_ROW_COLUMN, F.when(F.isnotnull(REASON_COLUMN), F.col(RAW_ROW_COLUMN))
        )
        change.replace_several(
            output_df, target_table_column(table), _get_visible_columns(table)
        )


def estimate_partition_count(df: DataFrame) -> int:
    """Return how many partitions ``df`` would fill at the configured rows per partition."""
    rows_per_partition = df.sparkSession.conf.get(
        ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION)
    )
    return df.count() // int(rows_per_partition)


def build_product_codebook(*dfs: DataFrame) -> Codebook | None:
    """Build a dictionary encoding for the product columns of stored raw or cleaned POS lines.

    Return ``None`` if the lines would fill fewer than ``BULK_PARTITIONS`` partitions.
    """
    products_df = union_all(df.select(*_PRODUCT_COLUMNS) for df in dfs)
    if estimate_partition_count(products_df) < BULK_PARTITIONS:
        return None
    return Codebook(products_df, _PRODUCT_COLUMNS)


def write_line_partitions(
    change: Change,
    lines_df: DataFrame,
    partition_by_day: Column,
    replaced_partitions: ReplacedPartitions | None = None,
    codebook: Codebook | None = None,
) -> None:
    """Write validated POS lines, overwriting ``replaced_partitions`` in ``pos`` and its quarantine.

    Quarantined lines are rare, so their partitions are one level coarser: monthly instead of
    daily, or yearly instead of monthly.
    """
    prefix_length = F.when(partition_by_day, 10).otherwise(7) - F.when(
        F.isnull(REASON_COLUMN), 0
    ).otherwise(3)
    partition_key = F.left(
        F.col("transaction_date").cast("date").cast("string"), prefix_length
    )
    leading_columns = (
        *_BASKET_COLUMNS,
        "line_item_id",
        "extracted_timestamp",
        RAW_ROW_COLUMN,
    )
    columns = *leading_columns, *(
        name for name in SILVER_COLUMNS["pos"] if name not in leading_columns
    )
    _write_partitions(
        change,
        "pos",
        lines_df.withColumn(PARTITION_COLUMN, partition_key).select(*columns),
        replaced_partitions,
        codebook,
    )


def write_customer_buckets(
    change: Change,
    customers_df: DataFrame,
    replaced_partitions: ReplacedPartitions | None = None,
) -> None:
    """Write validated customers, overwriting ``replaced_partitions`` in ``crm`` and its quarantine."""
    columns = (
        *SILVER_COLUMNS["crm"],
        REASON_COLUMN,
        RAW_ROW_COLUMN,
        LOAD_TIMESTAMP_COLUMN,
    )
    bucket = customer_bucket(change).alias(PARTITION_COLUMN)
    _write_partitions(
        change, "crm", customers_df.select(*columns, bucket), replaced_partitions
    )


def customer_bucket(snapshot: Snapshot) -> Column:
    """Return the hash bucket of ``customer_id``, used as the partition key."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(snapshot.notes["crm_buckets"])).cast(
        "string"
    )


def read_with_quarantine(
    snapshot: Snapshot, table: str, partitions: Sequence[str] | None = None
) -> DataFrame:
    """Return the union of ``pos`` or ``crm`` and its quarantine, including hidden columns."""
    return snapshot.read(table, partitions).union(
        snapshot.read(get_quarantine_table_name(table), partitions)
    )


def read_sales_partitions(
    snapshot: Snapshot, start_date: date, end_date: date
) -> DataFrame:
    """Read the POS partitions that overlap an inclusive date range."""
    start = start_date.isoformat()
    end = end_date.isoformat()
    matching_partitions = [
        p for p in snapshot.partitions("pos") if start[: len(p)] <= p <= end[: len(p)]
    ]
    return snapshot.read("pos", matching_partitions).select(*SILVER_COLUMNS["pos"])


def get_latest_sales_month(snapshot: Snapshot, as_of: date) -> date:
    """Return the first day of the latest month with sales, up to the month of ``as_of``.

    Only partition metadata is read.
    """
    months = (partition[:7] for partition in snapshot.partitions("pos"))
    latest_month = max(
        (month for month in months if month <= f"{as_of:%Y-%m}"), default=""
    )
    return date.fromisoformat(f"{latest_month}-01") if latest_month else date.min


def build_resent_dates(
    raw: DataFrame, split: DuplicateSplit | None = None
) -> DataFrame:
    """Build the ``RESENT_DATES_TABLE`` rows from raw POS lines."""
    version_hash = F.xxhash64("transaction_id", "transaction_date")
    _, duplicates_df = split or split_duplicate_lines(raw)
    conflict_flags_df = duplicates_df.groupBy("line_item_id").agg(
        (F.min(version_hash) < F.max(version_hash)).alias("differs")
    )
    return (
        join_null_safe(
            duplicates_df, conflict_flags_df.filter("differs"), "line_item_id", "semi"
        )
        .groupBy("transaction_id")
        .agg(F.max("transaction_date").alias("transaction_date"))
    )


def compact_raw_row() -> Column:
    """Return ``raw_row``, nulling the fields that a valid line can restore from its own columns."""

    def build_field_sql(name: str) -> str:
        raw_field = f"{RAW_ROW_COLUMN}.{name}"
        if name in NUMERIC_COLUMNS:
            return f"if({REASON_COLUMN} IS NULL AND {raw_field} = string({name}), NULL, {raw_field}) AS {name}"
        return (
            f"if({REASON_COLUMN} IS NULL, NULL, {name}) AS {name}"
            if name in PASSTHROUGH_COLUMNS
            else raw_field
        )

    return F.expr(
        f"struct({', '.join(map(build_field_sql, RAW_COLUMNS[get_raw_table_name('pos')]))})"
    )


def restore_raw_columns() -> list[Column]:
    """Return expressions that reconstruct the raw columns of a stored POS line."""

    def restore_column(name: str) -> Column:
        raw_value = F.col(
            name if name in PASSTHROUGH_COLUMNS else f"{RAW_ROW_COLUMN}.{name}"
        )
        return (
            F.coalesce(raw_value, F.col(name).cast("string"))
            if name in NUMERIC_COLUMNS
            else raw_value
        )

    return [
        restore_column(name).alias(name)
        for name in RAW_COLUMNS[get_raw_table_name("pos")]
    ]


def _write_partitions(
    change: Change,
    table: str,
    df: DataFrame,
    replaced_partitions: ReplacedPartitions | None,
    codebook: Codebook | None = None,
) -> None:
    visible_columns = _get_visible_columns(table)
    replaced_partitions = dict.fromkeys(visible_columns, ()) | dict(
        replaced_partitions or {}
    )
    change.replace_partitions(
        df,
        target_table_column(table),
        F.col(PARTITION_COLUMN),
        replaced_partitions,
        codebook,
    )
    for table_name, columns in visible_columns.items():
        change.show_only(table_name, columns)


def _get_visible_columns(table: str) -> dict[str, Sequence[str]]:
    return {
        table: [*SILVER_COLUMNS[table], LOAD_TIMESTAMP_COLUMN],
        get_quarantine_table_name(table): QUARANTINE_COLUMNS,
    }
