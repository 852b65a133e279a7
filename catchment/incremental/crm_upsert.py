"""Incremental upsert of CRM extracts into the silver table.

After each load, the table matches a full refresh over all data received so far. Every customer
record, including quarantined ones, retains the ``raw_row`` selected by deduplication, which is
ranked against incoming rows using the batch rules. A stale version therefore never overwrites a
higher-ranked one, regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import holds
from catchment.incremental.loads import (
    apply_load_once,
    plan_partition_rewrite,
    row_location,
    require_raw_values,
)
from catchment.operators.screening import RAW_ROW_COLUMN, REASON_COLUMN
from catchment.silver import filing
from catchment.silver.crm import clean_crm
from catchment.silver.filing import LOAD_TIMESTAMP_COLUMN
from catchment.sources.layer import Change, Layer, Snapshot
from catchment.sources.schemas import SILVER_COLUMNS
from catchment.sources.scratch import materialize, scratch_scope

TABLE = "crm"
LOAD_REPORT_TABLE = "crm_loads"


def upsert_crm_load(load: DataFrame, layer: Layer, load_no: int) -> Snapshot:
    """Atomically upsert one load of raw customer rows, skipping it if already applied."""
    return apply_load_once(
        layer, TABLE, load_no, lambda change: upsert_customers(change, load, load_no)
    )


def upsert_customers(change: Change, load: DataFrame, load_no: int) -> None:
    """Upsert raw customer rows into ``crm`` and its quarantine table within ``change``.

    Only the buckets of incoming customers are read, and only those where an existing customer
    changes are rewritten. Inserted, updated and quarantined counts are appended to ``crm_loads``.
    """
    if TABLE in change:
        require_raw_values(change, TABLE)
        with scratch_scope():
            inserted, updated, removed = map(F.lit, _apply_upsert(change, load))
    else:
        filing.write_validated_table(change, TABLE, clean_crm(load), load)
        inserted = F.count("*")
        updated = F.lit(0)
        removed = F.lit(0)
    counts = {
        "rows_received": F.lit(load.count()),
        "inserted": inserted,
        "updated": updated,
        "removed": removed,
        "table_rows": F.count("*"),
        "active_customers": F.count_if(F.col("customer_status") == "Active"),
    }
    metrics = (count.cast("bigint").alias(name) for name, count in counts.items())
    change.append(
        LOAD_REPORT_TABLE, change[TABLE].agg(F.lit(load_no).alias("load_no"), *metrics)
    )


def _apply_upsert(change: Change, load: DataFrame) -> tuple[int, int, int]:
    buckets = [
        row[0]
        for row in load.select(filing.customer_bucket(change)).distinct().collect()
    ]
    changed_df = materialize(
        _find_changed_customers(
            filing.read_with_quarantine(change, TABLE, buckets), load
        )
    )
    replaced_partitions, output_df = plan_partition_rewrite(
        change, TABLE, changed_df, "customer_id"
    )
    filing.write_customer_buckets(change, output_df, replaced_partitions)

    is_valid = F.isnull(REASON_COLUMN)
    was_valid = holds(F.col("old_place.table") == TABLE)
    change_type_conditions = (
        is_valid & ~was_valid,
        is_valid & was_valid,
        ~is_valid & was_valid,
    )
    return (
        changed_df.filter("differs")
        .agg(*map(F.count_if, change_type_conditions))
        .first()
    )


def _find_changed_customers(existing_df: DataFrame, load: DataFrame) -> DataFrame:
    """Return customers whose top-ranked raw row is new or has changed.

    ``differs`` flags a change in the cleaned values, and ``old_place`` is the previous location.
    """
    before_df = existing_df.join(
        load.select("customer_id").distinct(), "customer_id", "semi"
    )
    after_df = clean_crm(before_df.select(f"{RAW_ROW_COLUMN}.*").unionByName(load))

    cleaned_values = F.struct(*SILVER_COLUMNS[TABLE], REASON_COLUMN)
    old_state = F.struct(
        cleaned_values.alias("cleaned"),
        RAW_ROW_COLUMN,
        LOAD_TIMESTAMP_COLUMN,
        row_location(TABLE).alias("place"),
    )
    has_changed = ~cleaned_values.eqNullSafe(F.col("old.cleaned"))
    load_timestamp = F.when(has_changed, F.current_timestamp()).otherwise(
        F.col(f"old.{LOAD_TIMESTAMP_COLUMN}")
    )
    return (
        after_df.join(
            before_df.select("customer_id", old_state.alias("old")),
            "customer_id",
            "left",
        )
        .filter(~F.col(RAW_ROW_COLUMN).eqNullSafe(F.col(f"old.{RAW_ROW_COLUMN}")))
        .withColumns(
            {
                LOAD_TIMESTAMP_COLUMN: load_timestamp,
                "differs": has_changed,
                "old_place": F.col("old.place"),
            }
        )
        .drop("old")
    )
