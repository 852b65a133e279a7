"""Entry points for running the quality checks on a folder of extracts or on a warehouse.

Each ``dq_`` query reports on both bronze and silver to show the effect of cleaning. Jobs that
write tables use the warehouse folder ``output``, which defaults to a temporary directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catchment.gold.tables import SILVER_INPUTS
from catchment.plans.layers import open_layers
from catchment.quality import checks, verification
from catchment.quality.anonymous import cap_anonymous_share
from catchment.quality.assessment import assess_quality
from catchment.quality.checks import CheckedLayer, build_checked_layers
from catchment.sources.layer import Snapshot
from catchment.sources.warehouse import Warehouse


def dq_crm(spark: SparkSession, folder: str) -> DataFrame:
    """Check customers for duplicate ids, missing contact details and invalid dates."""
    return _check_bronze_and_silver(spark, folder, checks.check_crm)


def dq_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Check POS lines for invalid amounts, invalid dates and missing product details."""
    return _check_bronze_and_silver(spark, folder, checks.check_pos)


def dq_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Check for missing or out-of-bounds site coordinates, and county data gaps and outliers."""
    return _check_bronze_and_silver(spark, folder, checks.check_geography)


def dq_economic(spark: SparkSession, folder: str) -> DataFrame:
    """Check the monthly economic series for coverage, gaps and out-of-range indicators."""
    return _check_bronze_and_silver(spark, folder, checks.check_economic)


def dq_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Check competitors for outliers in revenue per square metre and incomplete chain profiles."""
    return _check_bronze_and_silver(spark, folder, checks.check_competitors)


def dq_market_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each county with active customers has a plausible number of our stores."""
    return _check_bronze_and_silver(spark, folder, checks.check_market_coverage)


def dq_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Check for POS lines whose ``store_id`` has no match in the stores table."""
    return _check_bronze_and_silver(spark, folder, checks.check_orphan_sales)


def dq_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compare four data quality metrics with their targets."""
    return _check_bronze_and_silver(spark, folder, checks.monitor)


def quality_assessment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all checks on both layers, store the results and return the scorecard per layer."""
    return _run_assessment(spark, folder, output)["scorecard"]


def quality_repair_actions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all checks, store the results and return the ranked issues with their remediations."""
    return _run_assessment(spark, folder, output)["repair_actions"]


def pos_load_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Report issue counts, staff id and shift validity, and summary metrics for the POS extract."""
    return verification.verify_pos(open_layers(spark, folder).bronze["pos_raw"])


def staff_load_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Report headcounts by workplace and role, malformed ids and hours in the staff extracts."""
    bronze = open_layers(spark, folder).bronze
    return verification.verify_staff(bronze["hr_raw"], bronze["employee_shifts_raw"])


def key_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many foreign keys in POS lines and shifts have a match in the master tables."""
    layers = open_layers(spark, folder)
    return verification.compute_key_match_rates(layers.bronze, layers.as_of)


def value_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Report value frequencies for the main raw categorical columns and for the hour of sale."""
    return verification.compute_value_distributions(open_layers(spark, folder).bronze)


def pos_anonymous_cap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the POS rows with anonymous rows capped at 5% and return the basket-to-id mapping."""
    pos_raw = open_layers(spark, folder).bronze["pos_raw"]
    return cap_anonymous_share(pos_raw, Warehouse(spark, output).bronze)[
        "anonymous_baskets"
    ]


def _check_bronze_and_silver(
    spark: SparkSession, folder: str, check: Callable[[CheckedLayer], DataFrame]
) -> DataFrame:
    layers = open_layers(spark, folder)
    bronze, silver = build_checked_layers(layers.bronze, layers.silver, layers.as_of)
    return check(bronze).unionByName(check(silver))


def _run_assessment(spark: SparkSession, folder: str, output: str | None) -> Snapshot:
    layers = open_layers(spark, folder)
    warehouse = Warehouse(spark, output)
    silver = layers.stored_silver(warehouse, SILVER_INPUTS)
    return assess_quality(
        build_checked_layers(layers.bronze, silver, layers.as_of), warehouse.quality
    )
