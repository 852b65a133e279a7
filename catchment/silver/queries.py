"""Silver jobs that read from a folder of extracts or from a warehouse's bronze layer.

Jobs that write tables use ``output`` as the warehouse directory, or a temporary one by default.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from catchment.plans.layers import open_layers
from catchment.plans.silver_load import reconcile_row_counts, load_silver
from catchment.silver import diagnostics
from catchment.silver.filing import LOAD_TIMESTAMP_COLUMN, write_cleaned_table
from catchment.silver.hr import parse_pay_terms
from catchment.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def silver_pos(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return one typed row per POS line, with missing values imputed from its basket."""
    return _replace_table(spark, folder, output, "pos")


def silver_crm(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return one typed row per customer, from their latest record."""
    return _replace_table(spark, folder, output, "crm")


def silver_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the product catalogue with defaults applied and numbers clamped."""
    return _replace_table(spark, folder, output, "products")


def silver_hr(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write and return one typed row per employee, with normalized strings and numeric pay."""
    return _replace_table(spark, folder, output, "hr")


def silver_stores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the company's stores, excluding those with an invalid floor area."""
    return _replace_table(spark, folder, output, "stores")


def silver_gis_counties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return typed county demographics, with density recomputed."""
    return _replace_table(spark, folder, output, "gis_counties")


def silver_gis_locations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return candidate sites with unique IDs and missing coordinates imputed."""
    return _replace_table(spark, folder, output, "gis_locations")


def silver_economic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return monthly county indicators, with missing rates imputed by running means."""
    return _replace_table(spark, folder, output, "economic")


def silver_competitors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return competitor chains, excluding those with unparseable values."""
    return _replace_table(spark, folder, output, "competitors")


def silver_competitor_stores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return one typed row per store of a known competitor."""
    return _replace_table(spark, folder, output, "competitor_stores")


def hr_pay_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-text salaries, overtime values, ratings and shift ranges as numbers."""
    return parse_pay_terms(open_layers(spark, folder).bronze["hr_raw"])


def silver_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild all ten silver tables in one load and return the row count reconciliation."""
    layers = open_layers(spark, folder)
    silver = load_silver(layers.bronze, Warehouse(spark, output).silver, layers.as_of)
    return reconcile_row_counts(silver)


def silver_constraint_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count raw-table violations of each silver key, range and foreign key constraint."""
    bronze = open_layers(spark, folder).bronze
    return diagnostics.audit_constraints(
        bronze, Warehouse(spark, output).layer("diagnostics")
    )


def silver_load_probes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count unparseable product values, shift-hour formats and duplicate employee IDs.

    Also write a sample of the unparseable product rows to the diagnostics layer.
    """
    bronze = open_layers(spark, folder).bronze
    sample_df = diagnostics.sample_unparseable_products(bronze["products_raw"])
    Warehouse(spark, output).layer("diagnostics").store(
        unreadable_product_examples=sample_df
    )
    return diagnostics.run_load_diagnostics(bronze["products_raw"], bronze["hr_raw"])


def silver_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the type, row count and null count of every silver column.

    Also write and log five sample rows from each table.
    """
    warehouse = Warehouse(spark, output)
    silver = open_layers(spark, folder).stored_silver(warehouse)
    stored_tables = warehouse.layer("diagnostics").store(
        examples=diagnostics.sample_rows(silver)
    )
    for row in stored_tables["examples"].collect():
        log.info("Example of %s: %s", row.table_name, row.example)
    return diagnostics.profile_columns(silver)


def silver_quarantine_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the quarantined rows of each silver table by reason."""
    silver = open_layers(spark, folder).stored_silver(Warehouse(spark, output))
    return diagnostics.summarise_quarantine(silver)


def _replace_table(
    spark: SparkSession, folder: str, output: str | None, table: str
) -> DataFrame:
    layers = open_layers(spark, folder)
    with Warehouse(spark, output).silver.change() as change:
        write_cleaned_table(change, table, layers.bronze, layers.silver, layers.as_of)
    return change[table].drop(LOAD_TIMESTAMP_COLUMN)
