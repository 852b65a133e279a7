"""Ingest the delivered CSV lines from an extracts folder.

Tables are written to the bronze layer of the warehouse at ``output``, a temporary one by default.
"""

from pyspark.sql import DataFrame, SparkSession

from catchment.sources.delivered_lines import reconcile_pos_files, ingest_lines
from catchment.sources.positional import (
    COMPETITOR_STORES_FEED,
    POS_FEED,
    PositionalFeed,
    load_by_position,
    sample_remapped_rows,
    repair_column_shift,
)
from catchment.sources.tables import read_delivered_lines
from catchment.sources.warehouse import Warehouse


def pos_csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse POS files into bronze rows, quarantine malformed lines, and reconcile each file."""
    lines_df = read_delivered_lines(spark, folder)
    return reconcile_pos_files(
        lines_df, ingest_lines(lines_df, "pos", Warehouse(spark, output).bronze)
    )


def pos_positional_load_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load POS files by position into a table without ``brand``, then repair the column shift."""
    return repair_column_shift(
        _load_positional_feed(spark, folder, output, POS_FEED), POS_FEED
    )


def competitor_stores_positional_load_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load competitor stores into a table without ``competitor_name``, then repair the shift."""
    loaded_df = _load_positional_feed(spark, folder, output, COMPETITOR_STORES_FEED)
    return repair_column_shift(loaded_df, COMPETITOR_STORES_FEED)


def competitor_stores_remap_sample(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return five competitor stores before and after column remapping, for a manual spot check."""
    loaded_df = _load_positional_feed(spark, folder, output, COMPETITOR_STORES_FEED)
    return sample_remapped_rows(loaded_df, COMPETITOR_STORES_FEED)


def _load_positional_feed(
    spark: SparkSession, folder: str, output: str | None, feed: PositionalFeed
) -> DataFrame:
    bronze = Warehouse(spark, output).bronze
    return load_by_position(read_delivered_lines(spark, folder), feed, bronze)[
        feed.table
    ]
