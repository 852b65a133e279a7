"""Ingest the source systems' CSV files into the bronze layer without transformation."""

import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from catchment.session import run_concurrently
from catchment.sources.csv_files import CsvFormatError, read_csv, write_csv
from catchment.sources.files import StoragePath
from catchment.sources.layer import Change, Layer, Snapshot
from catchment.sources.schemas import RAW_COLUMNS, get_raw_schema
from catchment.sources.scratch import scratch_scope
from catchment.sources.tables import Tables, create_small_dataframe

log = logging.getLogger(__name__)

# No mart depends on these tables, so the load continues even if they are missing.
OPTIONAL_TABLES = ("products_raw", "employee_shifts_raw")

# Metadata key in the layer's notes for the daily deliveries appended since the last full load.
DELIVERIES = "deliveries"

LOAD_REPORT = "load_report"
_REPORT_SCHEMA = (
    "table_name string, status string, rows_loaded bigint, null_cells bigint,"
    " text_length bigint, seconds double"
)


class BronzeLoadError(RuntimeError):
    """Raised when a required source is missing or fails to load."""


def load_bronze(
    source_folder: str, bronze: Layer, run_id: str | None = None
) -> Snapshot:
    """Atomically overwrite all bronze tables from ``<source_folder>/<table>.csv``, as strings.

    Also publishes a ``load_report`` with each table's status, row count and duration, plus two
    control totals for source reconciliation: null cells and characters excluding line breaks.
    If an optional source is missing or fails to load, a warning is logged and its table is left
    empty. For a required source, :class:`BronzeLoadError` is raised and nothing is published.
    """
    with bronze.change(run_id=run_id) as change:
        change.notes.pop(DELIVERIES, None)
        report_rows = run_concurrently(
            bronze.spark,
            lambda table: _load_table(source_folder, table, change),
            RAW_COLUMNS,
        )
        change.replace(
            LOAD_REPORT,
            create_small_dataframe(bronze.spark, report_rows, _REPORT_SCHEMA).coalesce(
                1
            ),
        )
    return change


def export_sources(tables: Tables, source_folder: str, gzip: bool = False) -> None:
    """Write raw tables as the CSV files that :func:`load_bronze` reads, optionally gzipped."""

    def export_table(name: str) -> None:
        write_csv(tables[name], _get_source_path(source_folder, name), gzip)

    run_concurrently(
        tables[next(iter(RAW_COLUMNS))].sparkSession, export_table, RAW_COLUMNS
    )


def _get_source_path(source_folder: str, table: str) -> str:
    return f"{source_folder}/{table}.csv"


def _load_table(source_folder: str, table: str, change: Change) -> tuple:
    spark = change.spark
    path = _get_source_path(source_folder, table)
    schema = get_raw_schema(table)
    start_time = time.monotonic()
    status = "missing"
    cause = None
    metrics = (0, 0, 0)
    if StoragePath(spark, path).exists():
        try:
            with scratch_scope():
                status, metrics = "ok", _store(
                    table, read_csv(spark, path, schema), change
                )
        except (CsvFormatError, PySparkException, Py4JJavaError) as error:
            status, cause = "failed", error

    if status != "ok":
        if table not in OPTIONAL_TABLES:
            raise BronzeLoadError(
                f"Required table {table}: {status}, {path}"
            ) from cause
        log.warning("Optional table %s is left empty: %s, %s", table, status, path)
        change.replace(table, create_small_dataframe(spark, [], schema))
    return (table, status, *metrics, time.monotonic() - start_time)


def _store(table: str, df: DataFrame, change: Change) -> tuple[int, int, int]:
    """Write a table and return the row count, null count and text length of the written data."""
    null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
    text_expr = (
        f"replace(replace(concat_ws('', {', '.join(df.columns)}), char(13)), char(10))"
    )
    change.replace(table, df)
    sum_exprs = (
        f"coalesce(sum({expr}), 0)"
        for expr in (null_count_expr, f"length({text_expr})")
    )
    return tuple(change[table].selectExpr("count(*)", *sum_exprs).first())
