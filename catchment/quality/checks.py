"""Data quality checks. Each runs unchanged on bronze and on silver, so the two can be compared.

Each check returns its metrics and a severity per category, using one aggregation per table.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.business import FIRST_TRADING_DAY
from catchment.functions.geo import is_within_country_bounds
from catchment.functions.measures import (
    label_above_threshold,
    label_at_or_above_threshold,
    first_match,
    mean,
    or_zero,
    percent,
    safe_divide,
)
from catchment.functions.sales import sale_date_column
from catchment.functions.text import county_key, folded, is_blank
from catchment.operators.combine import (
    join_by_county,
    per_county,
    join_single_rows,
    union_all,
)
from catchment.operators.screening import RAW_ROW_COLUMN, conform_to_schema
from catchment.sources.schemas import SILVER_COLUMNS, get_raw_table_name
from catchment.sources.tables import Tables

# Ordered from most to least severe.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

MIN_REGISTRATION_DATE = date(2020, 1, 1)

# The monitored metrics and their targets in percent.
EMAIL_METRIC = "Data Completeness (CRM Email)"
AMOUNT_METRIC = "Transaction Data Validity"
COORDINATE_METRIC = "Geographic Data Completeness"
CONTINUITY_METRIC = "Time Series Continuity"
TARGETS = {
    EMAIL_METRIC: Decimal("95"),
    AMOUNT_METRIC: Decimal("99.9"),
    COORDINATE_METRIC: Decimal("98"),
    CONTINUITY_METRIC: Decimal("100"),
}
NEAR_TARGET_RATIO = Decimal("0.9")


@dataclass(frozen=True)
class CheckedLayer:
    """The ``'bronze'`` or ``'silver'`` tables to check, together with the as-of date."""

    name: str
    tables: Tables
    as_of: date

    def read(self, table: str) -> DataFrame:
        """Return the table with typed columns and the original values in ``raw_row``."""
        if self.name == "bronze":
            return conform_to_schema(self.tables[get_raw_table_name(table)], table)
        return self.tables[table].withColumn(
            RAW_ROW_COLUMN, F.struct(*SILVER_COLUMNS[table])
        )

    @property
    def label(self) -> Column:
        """The layer name as a literal ``layer`` column for check results."""
        return F.lit(self.name).alias("layer")


def build_checked_layers(
    bronze: Tables, silver: Tables, as_of: date
) -> list[CheckedLayer]:
    """Wrap the bronze and silver tables as inputs for the quality checks."""
    return [
        CheckedLayer("bronze", bronze, as_of),
        CheckedLayer("silver", silver, as_of),
    ]


def check_crm(layer: CheckedLayer) -> DataFrame:
    """Check customers for duplicate ids, missing contact details and invalid dates."""
    row_count = F.count("*")
    customer_count = F.count_distinct("customer_id")
    missing_emails, missing_phones, missing_counties = (
        F.count_if(is_blank(name)) for name in ("email", "phone", "county")
    )
    registration_date = F.col("registration_date")
    last_purchase_date = F.col("last_purchase_date")
    invalid_dates = F.count_if(
        ~registration_date.between(MIN_REGISTRATION_DATE, layer.as_of)
    )
    email_severity = label_above_threshold(
        percent(missing_emails, row_count), {30: "HIGH", 10: "MEDIUM"}, "LOW"
    )
    return layer.read("crm").agg(
        layer.label,
        row_count.alias("total_records"),
        customer_count.alias("unique_customers"),
        (row_count - customer_count).alias("duplicate_count"),
        percent(row_count - customer_count, row_count).alias("duplicate_pct"),
        missing_emails.alias("missing_emails"),
        missing_phones.alias("missing_phones"),
        missing_counties.alias("missing_counties"),
        percent(missing_emails, row_count).alias("email_missing_pct"),
        percent(missing_phones, row_count).alias("phone_missing_pct"),
        percent(missing_counties, row_count).alias("county_missing_pct"),
        email_severity.alias("email_severity"),
        F.count_if(registration_date.isNull()).alias("missing_registration_dates"),
        F.count_if(last_purchase_date.isNull()).alias("missing_purchase_dates"),
        F.count_if(registration_date > layer.as_of).alias("future_registration_dates"),
        F.count_if(last_purchase_date > layer.as_of).alias("future_purchase_dates"),
        F.count_if(last_purchase_date < registration_date).alias(
            "purchase_before_registration"
        ),
        invalid_dates.alias("invalid_registration_dates"),
        classify_severity(HIGH=invalid_dates > 0).alias("date_severity"),
    )


def check_pos(layer: CheckedLayer) -> DataFrame:
    """Check POS lines for invalid amounts, invalid dates and missing product details."""
    line_count, sale_date = F.count("*"), F.col("day")
    negative_amounts = F.count_if(F.col("final_price_kes") < 0)
    excessive_discounts = F.count_if(F.col("discount_kes") > F.col("total_price_kes"))
    invalid_prices = F.count_if(F.col("unit_price_kes") <= 0)
    valid_dates = F.count_if(sale_date.between(FIRST_TRADING_DAY, layer.as_of))
    missing_names = F.count_if(is_blank("product_name"))
    amount_severity = classify_severity(
        CRITICAL=negative_amounts + excessive_discounts > 0, HIGH=invalid_prices > 0
    )
    pos_df = layer.read("pos").withColumn("day", sale_date_column())
    return pos_df.agg(
        layer.label,
        line_count.alias("total_lines"),
        negative_amounts.alias("negative_amounts"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
        excessive_discounts.alias("excessive_discounts"),
        invalid_prices.alias("zero_unit_prices"),
        mean("final_price_kes").alias("avg_line_value"),
        amount_severity.alias("amount_severity"),
        valid_dates.alias("valid_dates"),
        F.count_if(sale_date.isNull()).alias("invalid_format"),
        F.count_if(sale_date < FIRST_TRADING_DAY).alias("out_of_range_low"),
        F.count_if(sale_date > layer.as_of).alias("future_dates"),
        F.min(sale_date).alias("earliest_date"),
        F.max(sale_date).alias("latest_date"),
        classify_severity(HIGH=valid_dates < line_count).alias("date_severity"),
        F.count_if(is_blank("product_id")).alias("missing_product_ids"),
        missing_names.alias("missing_product_names"),
        F.count_if(is_blank("category")).alias("missing_categories"),
        classify_severity(HIGH=percent(missing_names, line_count) > 5).alias(
            "product_severity"
        ),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("category").alias("unique_categories"),
        F.count_distinct("subcategory").alias("unique_subcategories"),
    )


def check_geography(layer: CheckedLayer) -> DataFrame:
    """Check for missing or out-of-bounds site coordinates, and county data gaps and outliers."""
    missing_coords = F.count_if(_is_missing("latitude") | _is_missing("longitude"))
    invalid_coords = F.count_if(
        ~is_within_country_bounds(F.col("latitude"), F.col("longitude"))
    )
    site_metrics_df = layer.read("gis_locations").agg(
        layer.label,
        F.count("*").alias("total_locations"),
        missing_coords.alias("missing_coords"),
        invalid_coords.alias("invalid_coords"),
        mean("latitude").alias("avg_latitude"),
        mean("longitude").alias("avg_longitude"),
        classify_severity(HIGH=missing_coords + invalid_coords > 0).alias(
            "site_severity"
        ),
    )
    has_extreme_density = F.col("population_density_psqkm") > 10_000
    has_high_unemployment = F.col("unemployment_rate") > 50
    extreme_values = F.count_if(has_extreme_density | has_high_unemployment)
    data_gaps = F.count_if(_is_missing("population_2023") | _is_missing("area_sqkm"))
    county_metrics_df = layer.read("gis_counties").agg(
        F.count("*").alias("county_count"),
        F.count_if(F.col("population_2023") <= 0).alias("zero_population"),
        F.count_if(F.col("area_sqkm") <= 0).alias("zero_area"),
        F.count_if(has_extreme_density).alias("extreme_density"),
        F.count_if(has_high_unemployment).alias("high_unemployment"),
        extreme_values.alias("extreme_values"),
        data_gaps.alias("data_gaps"),
        classify_severity(MEDIUM=extreme_values + data_gaps > 0).alias(
            "county_severity"
        ),
    )
    return join_single_rows(site_metrics_df, county_metrics_df)


def check_economic(layer: CheckedLayer) -> DataFrame:
    """Check the monthly economic series for coverage, gaps and out-of-range indicators."""
    growth = F.col("gdp_growth_rate")
    inflation = F.col("inflation_rate")
    unemployment = F.col("unemployment_rate")
    is_growth_outlier = ~growth.between(-10, 20)
    is_inflation_outlier = ~inflation.between(0, 50)
    is_unemployment_outlier = ~unemployment.between(0, 50)
    missing_months = F.count_if(F.isnull("year") | F.isnull("month"))
    data_gaps = F.count_if(growth.isNull() | inflation.isNull() | unemployment.isNull())
    extreme_inflation = F.count_if(~inflation.between(-20, 20))
    outlier_count = F.count_if(
        is_growth_outlier | is_inflation_outlier | is_unemployment_outlier
    )
    return layer.read("economic").agg(
        layer.label,
        F.count("*").alias("total_records"),
        F.count_distinct(F.nullif(county_key("county"), F.lit(""))).alias(
            "counties_with_data"
        ),
        F.count_distinct("year_month").alias("unique_months"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        mean(inflation).alias("avg_inflation_rate"),
        F.min(inflation).alias("min_inflation_rate"),
        F.max(inflation).alias("max_inflation_rate"),
        F.stddev_samp(inflation).alias("inflation_volatility"),
        missing_months.alias("missing_months"),
        data_gaps.alias("data_gaps"),
        extreme_inflation.alias("extreme_volatility"),
        F.count_if(is_growth_outlier).alias("unrealistic_gdp"),
        F.count_if(is_inflation_outlier).alias("unrealistic_inflation"),
        F.count_if(is_unemployment_outlier).alias("unrealistic_unemployment"),
        outlier_count.alias("unrealistic_values"),
        classify_severity(
            HIGH=missing_months + data_gaps > 0, MEDIUM=extreme_inflation > 0
        ).alias("series_severity"),
        classify_severity(MEDIUM=outlier_count > 0).alias("indicator_severity"),
    )


def check_competitors(layer: CheckedLayer) -> DataFrame:
    """Check competitors for outliers in revenue per square metre and incomplete chain profiles."""
    revenue_col = "estimated_monthly_revenue_kes"
    revenue_per_sqm = F.col("per_sqm")
    extreme_outliers = F.count_if(~revenue_per_sqm.between(1000, 50_000))
    potential_outliers = F.count_if(~revenue_per_sqm.between(2000, 30_000))
    stores_df = layer.read("competitor_stores").withColumn(
        "per_sqm", safe_divide(revenue_col, "store_size_sqm")
    )
    store_metrics_df = stores_df.agg(
        layer.label,
        F.count_if(~_is_missing(revenue_col)).alias("stores_with_revenue_data"),
        mean(revenue_col).alias("avg_monthly_revenue"),
        F.avg(revenue_per_sqm).alias("avg_revenue_per_sqm"),
        F.min(revenue_per_sqm).alias("min_revenue_per_sqm"),
        F.max(revenue_per_sqm).alias("max_revenue_per_sqm"),
        extreme_outliers.alias("extreme_outliers"),
        potential_outliers.alias("potential_outliers"),
        classify_severity(
            HIGH=extreme_outliers > 0, MEDIUM=potential_outliers > 0
        ).alias("revenue_severity"),
    )
    missing_names = F.count_if(is_blank("competitor_name"))
    missing_types = F.count_if(is_blank("competitor_type"))
    is_store_count_missing = _is_missing("total_stores") | (F.col("total_stores") <= 0)
    chain_metrics_df = layer.read("competitors").agg(
        F.count("*").alias("total_competitors"),
        missing_names.alias("missing_names"),
        missing_types.alias("missing_types"),
        F.count_if(is_store_count_missing).alias("missing_store_counts"),
        F.count_if(_is_missing("estimated_market_share")).alias("missing_market_share"),
        classify_severity(MEDIUM=missing_names + missing_types > 0).alias(
            "profile_severity"
        ),
    )
    return join_single_rows(store_metrics_df, chain_metrics_df)


def check_market_coverage(layer: CheckedLayer) -> DataFrame:
    """Check that each county with active customers has a plausible number of our stores."""

    def count_distinct_by_county(df: DataFrame, column: str, alias: str) -> DataFrame:
        return per_county(df, "county", F.count_distinct(column).alias(alias))

    active_customers_df = layer.read("crm").filter(
        folded("customer_status") == "active"
    )
    markets_df = join_by_county(
        count_distinct_by_county(active_customers_df, "customer_id", "customers"),
        "county_key",
        count_distinct_by_county(layer.read("stores"), "store_id", "stores"),
        count_distinct_by_county(
            layer.read("competitor_stores"), "competitor_id", "chains"
        ),
    ).fillna(0)
    customers_per_store = safe_divide("customers", "stores")
    without_stores = F.count_if(F.col("stores") == 0)
    underserved = F.count_if(customers_per_store > 10_000)
    overserved = F.count_if(customers_per_store < 1000)
    return markets_df.agg(
        layer.label,
        classify_severity(MEDIUM=without_stores + underserved + overserved > 0).alias(
            "severity"
        ),
        F.count("*").alias("counties_with_customers"),
        F.sum("customers").alias("total_customers"),
        F.sum("stores").alias("total_our_stores"),
        F.sum("chains").alias("total_competitor_chains"),
        F.avg(customers_per_store).alias("avg_customers_per_store"),
        without_stores.alias("markets_without_stores"),
        underserved.alias("underserved_markets"),
        overserved.alias("overserved_markets"),
    )


def check_orphan_sales(layer: CheckedLayer) -> DataFrame:
    """Check for POS lines whose ``store_id`` has no match in the stores table."""
    store_ids_df = (
        layer.read("stores").select("store_id", F.lit(True).alias("listed")).distinct()
    )
    line_counts_df = (
        layer.read("pos")
        .groupBy("store_id")
        .count()
        .join(store_ids_df, "store_id", "left")
    )
    line_count = or_zero(F.sum("count"))
    orphan_count = or_zero(F.sum(F.when(F.isnull("listed"), F.col("count"))))
    return line_counts_df.agg(
        layer.label,
        classify_severity(HIGH=orphan_count > 0).alias("severity"),
        line_count.alias("total_lines"),
        F.count("store_id").alias("stores_in_transactions"),
        F.count("listed").alias("stores_matched"),
        (F.count("store_id") - F.count("listed")).alias("store_id_gap"),
        orphan_count.alias("orphaned_lines"),
        percent(orphan_count, line_count).alias("orphaned_pct"),
    )


def monitor(layer: CheckedLayer) -> DataFrame:
    """Compare four completeness and validity percentages with their targets."""

    def percent_of_rows(condition: Column) -> Column:
        return percent(F.count_if(condition), F.count("*"))

    has_coords = ~(_is_missing("latitude") | _is_missing("longitude"))
    first_year_month = F.when(
        F.col("year") == FIRST_TRADING_DAY.year, F.col("year_month")
    )
    metrics = {
        EMAIL_METRIC: ("crm", percent_of_rows(F.isnotnull("email"))),
        AMOUNT_METRIC: ("pos", percent_of_rows(F.col("final_price_kes") >= 0)),
        COORDINATE_METRIC: ("gis_locations", percent_of_rows(has_coords)),
        CONTINUITY_METRIC: (
            "economic",
            percent(F.count_distinct(first_year_month), F.lit(12)),
        ),
    }
    return union_all(
        layer.read(table).agg(
            layer.label,
            F.lit(name).alias("metric_name"),
            value.alias("current_value"),
            F.lit(float(TARGETS[name])).alias("target_value"),
            classify_target_status(value, TARGETS[name]).alias("status"),
            percent(value, F.lit(TARGETS[name])).alias("achievement_pct"),
        )
        for name, (table, value) in metrics.items()
    )


CHECKS = {
    "crm": check_crm,
    "pos": check_pos,
    "geography": check_geography,
    "economic": check_economic,
    "competitors": check_competitors,
    "market_coverage": check_market_coverage,
    "orphan_sales": check_orphan_sales,
    "monitoring": monitor,
}


def classify_severity(**conditions: Column) -> Column:
    """Return the first severity whose condition is true, defaulting to LOW."""
    return first_match(
        [(condition, severity) for severity, condition in conditions.items()], "LOW"
    )


def classify_target_status(value: Column, target: Decimal) -> Column:
    """Classify a higher-is-better percentage as MET, NEAR_MISS or FAILED against its target."""
    status_by_threshold = {
        float(target): "MET",
        float(target * NEAR_TARGET_RATIO): "NEAR_MISS",
    }
    return label_at_or_above_threshold(value, status_by_threshold, "FAILED")


def _is_missing(column: str) -> Column:
    """Return whether the raw value is null, as opposed to present but unparseable."""
    return F.isnull(f"{RAW_ROW_COLUMN}.{column}")
