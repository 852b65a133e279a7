"""Daily incremental load of one delivery of POS lines and customers into bronze, silver and gold.

A delivery is a folder containing any of the following:

- ``pos_raw.csv`` and ``crm_raw.csv``: exports in the full-refresh format; must be well-formed.
- ``tills/``: raw CSV files from the POS terminals. Malformed lines are quarantined individually.
- ``csv_drop_lines.parquet``: the same kind of files, already split into numbered lines.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.gold.tables import DAILY_MARTS
from catchment.incremental.crm_upsert import upsert_customers
from catchment.incremental.loads import apply_load_once
from catchment.incremental.pos_merge import merge_lines
from catchment.operators.combine import union_all
from catchment.plans.bronze_load import DELIVERIES
from catchment.plans.gold_refresh import (
    control_total,
    get_up_to_date_marts,
    compute_dated_control_totals,
    refresh_gold,
    require_silver,
)
from catchment.plans.layers import open_layers
from catchment.reports.sales import summarise_by_category, summarise_monthly_by_county
from catchment.session import run_concurrently
from catchment.sources.csv_files import read_csv, read_numbered_lines
from catchment.sources.delivered_lines import BAD_LINE_COLUMNS, parse_lines
from catchment.sources.files import StoragePath
from catchment.sources.layer import Change, Layer
from catchment.sources.schemas import RAW_COLUMNS, get_raw_schema
from catchment.sources.scratch import materialize, scratch_scope
from catchment.sources.tables import DELIVERED_LINES_FILE, read_delivered_lines
from catchment.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MARTS_AFTER_DELIVERY = (*DAILY_MARTS, "store_monthly")

_MERGE_FUNCTIONS = {"pos_raw": merge_lines, "crm_raw": upsert_customers}


def load_delivery(delivery_path: str, warehouse: Warehouse, as_of: date) -> None:
    """Append a delivery to bronze, merge it into silver, and rebuild the daily marts for ``as_of``.

    The load is idempotent: each layer commits atomically and tracks whether it has the delivery,
    so a rerun only performs the unfinished steps. A delivery is identified by its files' names,
    sizes and timestamps. Other marts keep their rows and as-of date until the next gold refresh.
    """
    require_silver(warehouse.silver.snapshot())
    load_no = _append_to_bronze(
        StoragePath(warehouse.spark, delivery_path), warehouse.bronze
    )
    bronze = warehouse.bronze.snapshot()

    def merge_tables(change: Change) -> None:
        def merge_table(table: str) -> None:
            if table in bronze and _delivery_partition_name(
                load_no
            ) in bronze.partitions(table):
                _MERGE_FUNCTIONS[table](
                    change,
                    bronze.read(table, [_delivery_partition_name(load_no)]),
                    load_no,
                )

        run_concurrently(warehouse.spark, merge_table, _MERGE_FUNCTIONS)
        change.notes["load_date"] = as_of.isoformat()

    silver = apply_load_once(warehouse.silver, DELIVERIES, load_no, merge_tables)
    fresh_marts = get_up_to_date_marts(warehouse.gold.snapshot(), silver, as_of)
    if stale_marts := [
        name for name in MARTS_AFTER_DELIVERY if name not in fresh_marts
    ]:
        refresh_gold(silver, warehouse.gold, as_of, marts=stale_marts)


def get_warehouse_status(warehouse: Warehouse) -> DataFrame:
    """Return the as-of date, row count and control total of each mart, pos, crm and two reports."""
    layers = open_layers(warehouse.spark, warehouse.folder)
    pos_df = layers.silver["pos"]
    load_date = warehouse.silver.snapshot().notes.get("load_date")
    control_sources = {
        "pos": (pos_df, "final_price_kes"),
        "crm": (layers.silver["crm"], "lifetime_value_kes"),
        "category_sales": (summarise_by_category(pos_df), "revenue_kes"),
        "county_monthly_sales": (
            summarise_monthly_by_county(pos_df, layers.as_of),
            "total_revenue_kes",
        ),
    }
    non_mart_totals_df = union_all(
        control_total(name, *source) for name, source in control_sources.items()
    )
    return (
        compute_dated_control_totals(warehouse.gold.snapshot())
        .unionByName(
            non_mart_totals_df.withColumn("as_of", F.lit(load_date).cast("date"))
        )
        .selectExpr("table_name AS name", "as_of", "row_count", "control_total")
    )


def _append_to_bronze(delivery_path: StoragePath, bronze: Layer) -> int:
    """Idempotently append a delivery to the raw tables and return its load number."""
    fingerprint = delivery_path.fingerprint()
    spark = bronze.spark
    if existing_load_no := bronze.snapshot().notes.get(DELIVERIES, {}).get(fingerprint):
        log.info("%s is already in bronze as load %d.", delivery_path, existing_load_no)
        return existing_load_no

    exported_tables = [
        table for table in _MERGE_FUNCTIONS if (delivery_path / f"{table}.csv").exists()
    ]
    with scratch_scope(), bronze.change() as change:
        load_no = change.notes.setdefault(DELIVERIES, {})[fingerprint] = change.version
        pos_line_dfs = _read_pos_lines(spark, delivery_path)
        if not exported_tables and not pos_line_dfs:
            raise FileNotFoundError(
                f"{delivery_path} holds no till lines and no customers."
            )
        for table in exported_tables:
            raw_df = read_csv(
                spark, str(delivery_path / f"{table}.csv"), get_raw_schema(table)
            )
            change.append(table, raw_df, _delivery_partition_name(load_no))
        for lines_df in pos_line_dfs:
            parsed_df = materialize(parse_lines(lines_df, "pos"))
            valid_df, malformed_df = parsed_df.filter(
                "line_text IS NULL"
            ), parsed_df.filter("line_text IS NOT NULL")
            change.append(
                "pos_raw",
                valid_df.select(*RAW_COLUMNS["pos_raw"]),
                _delivery_partition_name(load_no),
            )
            change.append(
                "pos_bad_lines",
                malformed_df.select(*BAD_LINE_COLUMNS),
                _delivery_partition_name(load_no),
            )
    return load_no


def _read_pos_lines(spark: SparkSession, delivery_path: StoragePath) -> list[DataFrame]:
    line_dfs = []
    if (delivery_path / "tills").exists():
        lines_df = read_numbered_lines(spark, str(delivery_path / "tills"))
        line_dfs.append(lines_df.withColumn("feed", F.lit("pos")))
    if (delivery_path / DELIVERED_LINES_FILE).exists():
        line_dfs.append(read_delivered_lines(spark, str(delivery_path)))
    return line_dfs


def _delivery_partition_name(load_no: int) -> str:
    return f"delivery-{load_no}"
