"""Market gap mart: each county's shortfall against coverage targets and its recommended action."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    as_double,
    label_above_threshold,
    first_match,
    as_flag,
    sum_money,
    or_zero,
    per_capita_rate,
    safe_divide,
    round_score,
)
from catchment.operators.combine import join_by_county, per_county

# Chain targets: stores per 100,000 people, customers as a share of the population, and the share
# of household income spent in this retail category.
TARGET_STORES_PER_100K = 2
TARGET_CUSTOMER_SHARE = Decimal("0.3")
RETAIL_SHARE_OF_INCOME = Decimal("0.05")

# Saturation score keyed by an exclusive lower bound on own stores per 100,000 people.
SATURATION_STEPS = {5: 100, 3: 80, 2: 60, 1: 40, 0: 20}

# Points added to the opportunity score when competition is weak.
COMPETITION_POINTS = {"Low": 15.0, "Moderate": 7.5}

COVERAGE_COLUMNS = (
    "county_name",
    "population_2023",
    "avg_household_income_kes",
    "store_count",
    "competitor_density",
    "total_customers",
    "current_revenue_kes",
    "stores_per_100k",
    "competitors_per_100k",
    "customer_penetration_rate",
    "store_coverage_gap",
    "customer_penetration_gap",
    "revenue_gap_kes",
    "estimated_market_potential_kes",
    "competitive_intensity",
    "market_saturation",
    "estimated_new_stores_needed",
)


def market_gap(dim_county: DataFrame, pos: DataFrame) -> DataFrame:
    """Return each county's store, customer and revenue gaps, opportunity score and action."""
    store_gap = round_score("store_coverage_gap")
    customer_gap = _customer_shortfall()
    attractiveness = F.col("market_attractiveness_score")
    intensity = F.col("competitive_intensity")
    is_saturated = F.col("market_saturation") > 80

    customer_gap_ratio = safe_divide(customer_gap, "population_2023")
    opportunity_score = (
        15 * F.col("store_coverage_gap")
        + 0.25 * attractiveness
        + F.when(customer_gap > 0, 3000 * customer_gap_ratio).otherwise(0)
        + first_match(
            [
                (intensity == level, points)
                for level, points in COMPETITION_POINTS.items()
            ],
            0,
        )
    )
    is_high_priority = F.col("expansion_priority") == "High"
    action = first_match(
        [
            (
                (store_gap > 1) & (customer_gap > 10_000),
                "High Priority - Open New Store",
            ),
            (
                (store_gap > 0.5) & (round_score(attractiveness) > 70),
                "Medium Priority - Expand Existing",
            ),
            (
                (customer_gap > 5000) & (intensity == "Low"),
                "High Priority - Market Entry",
            ),
            ((store_gap > 0) & is_high_priority, "Consider - Market Development"),
            (is_saturated, "Monitor - Market Saturated"),
        ],
        "Maintain - Adequate Coverage",
    )
    is_underserved = (store_gap > 0.5) & (F.col("customer_penetration_rate") < 20)
    return _with_coverage_gaps(dim_county, pos).select(
        *COVERAGE_COLUMNS,
        "market_attractiveness_score",
        "expansion_priority",
        opportunity_score.alias("opportunity_score"),
        action.alias("recommended_action"),
        F.col("revenue_gap_kes").alias("revenue_opportunity_kes"),
        as_flag(is_underserved).alias("underserved_flag"),
        as_flag(is_saturated).alias("overserved_flag"),
        as_flag(round_score(opportunity_score) > 70).alias("high_opportunity_flag"),
    )


def _with_coverage_gaps(dim_county: DataFrame, pos: DataFrame) -> DataFrame:
    """Add coverage gap metrics to the county dimension.

    Values that get truncated or rounded up are computed as decimals, so floating-point error
    cannot push them across an integer boundary.
    """
    county_revenue = per_county(
        pos, "store_county", sum_money("final_price_kes").alias("revenue")
    )
    population = F.col("population_2023")
    store_count = F.col("store_count")
    competitor_count = F.col("competitor_density")
    stores_per_100k = per_capita_rate(store_count, population)
    market_potential = (
        RETAIL_SHARE_OF_INCOME * population * F.col("avg_household_income_kes")
    )
    target_stores = population * (Decimal(TARGET_STORES_PER_100K) / 100_000)
    store_shortfall = F.greatest(target_stores - store_count, F.lit(0))
    return join_by_county(dim_county, "county_name", county_revenue).withColumns(
        {
            "current_revenue_kes": or_zero("revenue"),
            "stores_per_100k": stores_per_100k,
            "competitors_per_100k": per_capita_rate(competitor_count, population),
            "customer_penetration_rate": per_capita_rate(
                "total_customers", population, 100
            ),
            "store_coverage_gap": F.greatest(
                TARGET_STORES_PER_100K - stores_per_100k, F.lit(0)
            ),
            "customer_penetration_gap": _customer_shortfall().cast("bigint"),
            "revenue_gap_kes": as_double(market_potential - or_zero("revenue")),
            "estimated_market_potential_kes": as_double(market_potential),
            "competitive_intensity": first_match(
                [
                    (competitor_count == 0, "Low"),
                    (competitor_count <= store_count, "Moderate"),
                ],
                "High",
            ),
            "market_saturation": label_above_threshold(
                stores_per_100k, SATURATION_STEPS, 0
            ),
            "estimated_new_stores_needed": F.ceil(
                F.when(population > 0, store_shortfall).otherwise(target_stores)
            ).cast("bigint"),
        }
    )


def _customer_shortfall() -> Column:
    population = F.col("population_2023")
    shortfall = TARGET_CUSTOMER_SHARE * population - F.col("total_customers")
    return F.when(population > 0, shortfall).otherwise(0)
