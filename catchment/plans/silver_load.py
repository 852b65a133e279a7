"""Rebuild the silver layer from bronze."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.session import run_concurrently
from catchment.silver.diagnostics import (
    run_load_diagnostics,
    sample_unparseable_products,
)
from catchment.silver.filing import get_quarantine_table_name, write_cleaned_table
from catchment.silver.tables import CONSTRAINTS
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.schemas import SILVER_COLUMNS, get_raw_table_name
from catchment.sources.scratch import scratch_scope
from catchment.sources.tables import Tables, create_small_dataframe

log = logging.getLogger(__name__)

_ROW_COUNTS_KEY = "row_counts"


def load_silver(
    bronze: Tables,
    silver: Layer,
    load_date: date,
    *,
    debug: bool = False,
    tables: Sequence[str] = tuple(SILVER_COLUMNS),
    run_id: str | None = None,
) -> Snapshot:
    """Clean, write and validate the silver tables, then publish them atomically.

    Any failure, including a constraint violation, is raised and leaves the previous version in
    place. With ``debug``, the data quality issues to be fixed are logged first. ``tables`` limits
    the load to a subset; a table with a foreign key needs its parent loaded now or earlier.
    """
    if debug:
        _log_diagnostics(bronze)

    with silver.change(load_date=load_date.isoformat(), run_id=run_id) as change:
        row_counts = change.notes.setdefault(_ROW_COUNTS_KEY, {})

        def load_table(table: str) -> None:
            raw_df = bronze[get_raw_table_name(table)]
            with scratch_scope():
                write_cleaned_table(change, table, bronze, change, load_date)
            row_counts[table] = _validate_and_count(table, raw_df, change)
            log.info(
                "Checked %s: %d rows in, %d loaded, %d quarantined.",
                table,
                *row_counts[table],
            )
            for child in tables:
                if _get_parent_table(child) == table:
                    load_table(child)

        run_concurrently(
            silver.spark,
            load_table,
            [t for t in tables if _get_parent_table(t) not in tables],
        )
    return change


def reconcile_row_counts(silver: Snapshot) -> DataFrame:
    """Reconcile bronze and silver row counts, as recorded by each table's last full load.

    ``rows_in = rows_loaded + rows_quarantined + rows_dropped``.
    """
    rows = (
        (table, *counts)
        for table, counts in silver.notes.get(_ROW_COUNTS_KEY, {}).items()
    )
    schema = "table_name string, rows_in long, rows_loaded long, rows_quarantined long"
    return create_small_dataframe(silver.spark, sorted(rows), schema).withColumn(
        "rows_dropped", F.expr("rows_in - rows_loaded - rows_quarantined")
    )


def _validate_and_count(table: str, raw_df: DataFrame, snapshot: Snapshot) -> list[int]:
    """Concurrently enforce a table's constraints and count its raw, loaded and quarantined rows."""
    jobs = (
        lambda: CONSTRAINTS[table].enforce(table, snapshot),
        raw_df.count,
        snapshot.read(table).count,
        lambda: snapshot.read(get_quarantine_table_name(table)).count(),
    )
    return run_concurrently(snapshot.spark, lambda job: job(), jobs)[1:]


def _get_parent_table(table: str) -> str | None:
    foreign_key = CONSTRAINTS[table].foreign_key
    return foreign_key.parent if foreign_key else None


def _log_diagnostics(bronze: Tables) -> None:
    for diagnostic in run_load_diagnostics(
        bronze["products_raw"], bronze["hr_raw"]
    ).collect():
        log.warning(
            "%s, %s: %d cases", diagnostic.probe, diagnostic.finding, diagnostic.cases
        )
    for product in sample_unparseable_products(bronze["products_raw"]).collect():
        log.warning("Unreadable number in %s", product.asDict())
