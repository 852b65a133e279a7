"""Report entry points. Each reads a warehouse or derives its inputs from a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.screening import get_valid_rows
from catchment.plans.layers import open_layers
from catchment.reports import (
    counties,
    customers,
    estimates,
    locations,
    sales,
    staff,
    stores,
)
from catchment.silver.products import clean_products
from catchment.sources.warehouse import Warehouse


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by value score."""
    return customers.get_top_customers(
        open_layers(spark, folder).gold["customer_value"]
    )


def county_tiers_and_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per county and value tier, flagging counties with many at risk of churn."""
    return customers.summarise_tiers_and_churn(
        open_layers(spark, folder).gold["customer_value"]
    )


def crm_segment_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime value, purchase frequency and retention per county-segment and per county."""
    return customers.compute_segment_retention(open_layers(spark, folder).silver["crm"])


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue share of the top 20% of customers, overall and per county."""
    return customers.compute_spend_concentration(
        open_layers(spark, folder).buying_customers()
    )


def customer_travel_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spend and distance per pair of home county and shopping county."""
    silver = open_layers(spark, folder).silver
    return customers.compute_travel_flows(
        silver["pos"], silver["crm"], silver["gis_counties"]
    )


def customer_discount_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute discount frequency and average discount rate per customer."""
    return customers.compute_discount_usage(open_layers(spark, folder).silver["pos"])


def county_shortlists(spark: SparkSession, folder: str) -> DataFrame:
    """Build eight ranked county shortlists, such as top expansion targets and easiest entry."""
    return counties.build_shortlists(open_layers(spark, folder, reuses_sales=True).gold)


def expansion_plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise stores needed and revenue opportunity by action and by competitive intensity."""
    return counties.summarise_expansion_plan(
        open_layers(spark, folder, reuses_sales=True).gold["market_gap"]
    )


def competition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise counties by market concentration class and by recommended strategy."""
    return counties.summarise_competition(
        open_layers(spark, folder).gold["competitive_intensity"]
    )


def county_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare own store count with competitor count and revenue in counties with an own store."""
    silver = open_layers(spark, folder).silver
    return counties.compute_saturation(silver["stores"], silver["competitor_stores"])


def rival_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile competitor store counts in the county GIS data with surveyed stores."""
    silver = open_layers(spark, folder).silver
    return counties.reconcile_competitor_counts(
        silver["gis_counties"], silver["competitors"], silver["competitor_stores"]
    )


def store_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten most efficient stores, those at cannibalisation risk, and all by opening date."""
    return stores.build_watchlists(open_layers(spark, folder).benchmarked_stores())


def store_format_county_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise store efficiency by format, and underperforming stores by county."""
    return stores.summarise_by_format_and_county(
        open_layers(spark, folder).benchmarked_stores()
    )


def store_recent_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and customers per sqm for the last three months; flag the best and worst."""
    layers = open_layers(spark, folder)
    silver = layers.silver_for_recent_months(stores.RECENT_MONTHS)
    return stores.compute_recent_efficiency(
        silver["pos"], silver["stores"], layers.as_of
    )


def store_opening_cannibalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue and customers that older stores lost after each opening in their county."""
    layers = open_layers(spark, folder)
    return stores.compute_cannibalisation(
        layers.silver["pos"], layers.silver["stores"], layers.as_of
    )


def top_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring sites recommended for a new store."""
    return locations.get_top_recommended_sites(
        open_layers(spark, folder).gold["location_scoring"]
    )


def site_county_format_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise candidate sites by county, and recommended sites by suggested format."""
    return locations.summarise_by_county_and_format(
        open_layers(spark, folder).gold["location_scoring"]
    )


def cashier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise transactions, sales and most frequent shift per cashier; flag the five busiest."""
    return staff.summarise_cashier_sales(open_layers(spark, folder).silver["pos"])


def cashier_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilisation and transaction load of active cashiers per shift group."""
    layers = open_layers(spark, folder)
    return staff.compute_cashier_utilisation(
        layers.silver["hr"], layers.silver["pos"], layers.as_of
    )


def store_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """Count employees, managers, cashiers and day and night shift cashiers per store."""
    layers = open_layers(spark, folder)
    return staff.summarise_staffing(layers.silver["hr"], layers.as_of)


def employee_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each employee's shifts, hours and overtime with the average; flag the five busiest."""
    return staff.summarise_workload(
        open_layers(spark, folder).bronze["employee_shifts_raw"]
    )


def sales_roster_match(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the sales that cashiers made outside their recorded shifts, per store."""
    layers = open_layers(spark, folder)
    return staff.match_sales_to_shifts(
        layers.silver["pos"], layers.bronze["employee_shifts_raw"]
    )


def county_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, transactions, stores and revenue per county-month, ranked per month."""
    layers = open_layers(spark, folder)
    return sales.summarise_monthly_by_county(layers.silver["pos"], layers.as_of)


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, units and transactions per product category."""
    return sales.summarise_by_category(open_layers(spark, folder).silver["pos"])


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by POS line count."""
    silver = open_layers(spark, folder).silver
    return sales.get_best_sellers(silver["pos"], silver["products"])


def product_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise prices, margins, inventory value and sales coverage per non-null source category."""
    layers = open_layers(spark, folder)
    categorised_products = layers.bronze["products_raw"].dropna(subset="category")
    products = get_valid_rows(clean_products(categorised_products, layers.as_of))
    return sales.summarise_catalog(products, layers.silver["pos"])


def approx_customer_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per county and month and in total, and store the sketches."""
    sketches = estimates.build_customer_sketches(
        open_layers(spark, folder).silver["pos"]
    )
    stored_tables = (
        Warehouse(spark, output).layer("summaries").store(customer_sketches=sketches)
    )
    return estimates.estimate_distinct_customers(stored_tables["customer_sketches"])


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of basket value, per store and overall."""
    return estimates.estimate_basket_quantiles(open_layers(spark, folder).silver["pos"])
