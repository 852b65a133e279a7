"""Entry points for gold marts and intermediate datasets, run on raw extracts or a warehouse.

Jobs that write tables use the warehouse directory ``output``, which defaults to a temporary one.
"""

from pyspark.sql import DataFrame, SparkSession

from catchment.gold.locations import with_format_potential
from catchment.gold.market_gaps import COVERAGE_COLUMNS
from catchment.gold.stores import build_sales_profile
from catchment.gold.tables import (
    SILVER_INPUTS,
    build_county_profile,
    build_county_structure,
)
from catchment.plans.gold_refresh import compute_control_totals, refresh_gold
from catchment.plans.layers import open_layers
from catchment.sources.warehouse import Warehouse


def gold_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild all seven marts from persisted silver tables; return row counts and control totals."""
    layers = open_layers(spark, folder)
    warehouse = Warehouse(spark, output)
    silver = layers.stored_silver(warehouse, SILVER_INPUTS)
    return compute_control_totals(refresh_gold(silver, warehouse.gold, layers.as_of))


def gold_customer_value(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each purchasing customer's scores, value tier, payment mix and flags."""
    return _rebuild_mart(spark, folder, output, "customer_value")


def gold_dim_county(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each county's attractiveness, readiness, risk and expansion priority."""
    return _rebuild_mart(spark, folder, output, "dim_county")


def gold_store_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return metrics for stores with sales, benchmarked by county and chain-wide."""
    return _rebuild_mart(spark, folder, output, "store_performance", reuses_sales=True)


def gold_store_monthly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return transactions, revenue and units per store and month."""
    return _rebuild_mart(spark, folder, output, "store_monthly")


def gold_location_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each candidate site's scores and recommendation."""
    return _rebuild_mart(spark, folder, output, "location_scoring")


def gold_market_gap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each county's opportunity score and recommended action."""
    return _rebuild_mart(spark, folder, output, "market_gap", reuses_sales=True)


def gold_competitive_intensity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each county's competitive pressure, entry barrier and strategy."""
    return _rebuild_mart(spark, folder, output, "competitive_intensity")


def county_market_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's customers, own and competitor stores, and latest economic indicators."""
    layers = open_layers(spark, folder)
    return build_county_profile(layers.silver, layers.gold)


def county_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's shortfall against the store, customer and revenue targets."""
    layers = open_layers(spark, folder, reuses_sales=True)
    return layers.gold["market_gap"].select(*COVERAGE_COLUMNS)


def county_market_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's own-store share, market concentration and top three competitors."""
    return build_county_structure(open_layers(spark, folder).silver)


def store_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's sales to identified customers, per square metre, customer and basket."""
    layers = open_layers(spark, folder)
    return build_sales_profile(
        layers.silver["pos"], layers.silver["stores"], layers.as_of
    )


def site_format_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate site's suggested store format and estimated monthly revenue."""
    silver = open_layers(spark, folder).silver
    return with_format_potential(
        silver["gis_locations"], silver["gis_counties"]
    ).select(
        "location_id",
        "suggested_store_format",
        "estimated_monthly_potential_kes",
        "infrastructure_ready_flag",
    )


def _rebuild_mart(
    spark: SparkSession,
    folder: str,
    output: str | None,
    name: str,
    reuses_sales: bool = False,
) -> DataFrame:
    layers = open_layers(spark, folder, reuses_sales=reuses_sales)
    gold = Warehouse(spark, output).gold
    return refresh_gold(layers.silver, gold, layers.as_of, marts=[name])[name]
