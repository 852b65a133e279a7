"""Store marts: sales metrics for the chain's stores, with county and chain-wide benchmarks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    label_above_threshold,
    as_flag,
    mean,
    sum_money,
    or_zero,
    percent,
    safe_divide,
)
from catchment.functions.sales import is_identified_customer, sale_date_column
from catchment.operators.combine import join_by_county, per_county
from catchment.operators.ranking import window_aggregate

# The stores table has no opening date, so it is estimated as this many days before the first sale.
DAYS_FROM_OPENING_TO_FIRST_SALE = 2

REVENUE_TIERS = {1_000_000: "High", 500_000: "Medium"}
BENCHMARK_PERCENTILE = 0.9

CUSTOMER_QUALITY_COLUMNS = ("avg_customer_value", "premium_customer_ratio")
BENCHMARK_COLUMNS = (
    "competitors_in_county",
    "avg_competitor_size",
    "revenue_tier",
    "vs_county_average",
    "efficiency_score",
    "underperforming_flag",
    "cannibalization_risk",
    "at_risk_flag",
)


def store_monthly(pos: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and units by store and month, including anonymous sales."""
    monthly_totals = pos.groupBy(
        "store_id",
        F.year(sale_date_column()).alias("year"),
        F.month(sale_date_column()).alias("month"),
    ).agg(
        F.count_distinct("transaction_id").alias("transactions"),
        sum_money("final_price_kes").alias("monthly_revenue"),
        mean("final_price_kes").alias("avg_transaction_value"),
        F.sum("quantity").alias("units_sold"),
    )
    return monthly_totals.join(stores, "store_id").select(
        "store_id",
        "store_name",
        "format",
        "county",
        *monthly_totals.columns[1:],
        safe_divide("monthly_revenue", "size_sqm").alias("revenue_per_sqm"),
    )


def build_sales_profile(pos: DataFrame, stores: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each store's sales to identified customers, excluding stores that have none.

    Anonymous sales still count towards the opening date because they show the store was open.
    """
    metric_columns = ("transaction_id", "customer_id", "final_price_kes", "quantity")
    line_items = pos.select(
        "store_id",
        sale_date_column().alias("any_sale_day"),
        F.when(is_identified_customer(), sale_date_column()).alias("sale_day"),
        *(
            F.when(is_identified_customer(), F.col(name)).alias(name)
            for name in metric_columns
        ),
    )
    store_totals = line_items.groupBy("store_id").agg(
        F.date_sub(F.min("any_sale_day"), DAYS_FROM_OPENING_TO_FIRST_SALE).alias(
            "opening_date"
        ),
        F.count_distinct("transaction_id").alias("total_transactions"),
        sum_money("final_price_kes").alias("total_revenue_kes"),
        mean("final_price_kes").alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.max("sale_day").alias("last_transaction_date"),
        F.sum("quantity").alias("units"),
    )
    return stores.join(store_totals.filter("unique_customers > 0"), "store_id").select(
        "store_id",
        "store_name",
        "county",
        F.col("format").alias("store_format"),
        "size_sqm",
        "opening_date",
        "total_transactions",
        "total_revenue_kes",
        "avg_transaction_value",
        safe_divide("total_revenue_kes", "total_transactions").alias("avg_basket_kes"),
        "unique_customers",
        "last_transaction_date",
        F.datediff(F.lit(as_of), "last_transaction_date").alias("days_since_last_sale"),
        or_zero(safe_divide("total_revenue_kes", "size_sqm")).alias("revenue_per_sqm"),
        safe_divide("total_revenue_kes", "unique_customers").alias(
            "revenue_per_customer"
        ),
        safe_divide("units", "total_transactions").alias("avg_items_per_transaction"),
    )


def with_store_benchmarks(
    profile: DataFrame, competitor_stores: DataFrame
) -> DataFrame:
    """Add competitor stats, peer benchmarks and risk flags to :func:`build_sales_profile` output."""
    competitor_stats = per_county(
        competitor_stores,
        "county",
        F.count("*").alias("competitors_in_county"),
        mean("store_size_sqm").alias("avg_competitor_size"),
    )
    revenue = F.col("total_revenue_kes")
    revenue_per_sqm = F.col("revenue_per_sqm")
    county_revenue = window_aggregate(F.sum(revenue), within=["county_key"])
    county_store_count = window_aggregate(F.count(revenue), within=["county_key"])
    has_county_baseline = (F.col("county_key") != "") & (county_revenue > 0)
    pct_above_county_avg = percent(
        revenue * county_store_count - county_revenue, county_revenue
    )
    benchmark = window_aggregate(
        F.percentile(F.when(revenue_per_sqm > 0, revenue_per_sqm), BENCHMARK_PERCENTILE)
    )
    efficiency = F.least(percent(revenue_per_sqm, benchmark), F.lit(100))

    vs_county_avg = F.col("vs_county_average")
    is_at_risk = (F.col("days_since_last_sale") > 30) | (F.col("unique_customers") < 10)
    return (
        join_by_county(profile, "county", competitor_stats)
        .fillna(0, ["competitors_in_county", "avg_competitor_size"])
        .withColumns(
            {
                "revenue_tier": label_above_threshold(revenue, REVENUE_TIERS, "Low"),
                "vs_county_average": F.when(
                    has_county_baseline, pct_above_county_avg
                ).otherwise(0),
                "efficiency_score": F.when(revenue_per_sqm > 0, efficiency).otherwise(
                    0
                ),
            }
        )
        .withColumns(
            {
                "underperforming_flag": as_flag(vs_county_avg < -20),
                "cannibalization_risk": as_flag(
                    (vs_county_avg < -10) & (F.col("competitors_in_county") > 3)
                ),
                "at_risk_flag": as_flag(is_at_risk),
            }
        )
        .select(*profile.columns, *BENCHMARK_COLUMNS)
    )


def compute_customer_quality(pos: DataFrame, customer_value: DataFrame) -> DataFrame:
    """Return each store's mean customer score and premium ratio, weighted by line item count."""
    line_counts = (
        pos.filter(is_identified_customer()).groupBy("store_id", "customer_id").count()
    )

    def weighted_mean(column_name: str) -> Column:
        return safe_divide(F.sum(F.col("count") * F.col(column_name)), F.sum("count"))

    return (
        line_counts.join(customer_value, "customer_id")
        .groupBy("store_id")
        .agg(
            weighted_mean("customer_value_score").alias("avg_customer_value"),
            weighted_mean("premium_customer_flag").alias("premium_customer_ratio"),
        )
    )


def store_performance(
    pos: DataFrame,
    stores: DataFrame,
    competitor_stores: DataFrame,
    customer_value: DataFrame,
    as_of: date,
) -> DataFrame:
    """Combine each store's sales profile with its customer quality metrics and benchmarks."""
    profile = build_sales_profile(pos, stores, as_of)
    return (
        with_store_benchmarks(profile, competitor_stores)
        .join(compute_customer_quality(pos, customer_value), "store_id", "left")
        .fillna(0, CUSTOMER_QUALITY_COLUMNS)
        .select(*profile.columns, *CUSTOMER_QUALITY_COLUMNS, *BENCHMARK_COLUMNS)
    )
