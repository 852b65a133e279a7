"""Scoring candidate sites: what to build there, what it might take, and whether to open."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    as_double,
    label_above_threshold,
    label_at_or_above_threshold,
    first_match,
    as_flag,
    mean,
    round_score,
)
from catchment.functions.parsing import MONEY_TYPE
from catchment.functions.text import folded
from catchment.operators.combine import build_county_lookup, join_by_county, per_county
from catchment.sources.schemas import SILVER_COLUMNS
from catchment.sources.scratch import materialize

HIGH_INCOME_KES = 150_000
MIDDLE_INCOME_KES = 80_000

# Shillings a month that each daily passer-by is worth, by the county's household income.
MONTHLY_KES_PER_PEDESTRIAN = {HIGH_INCOME_KES: 750, MIDDLE_INCOME_KES: 270}
LOW_INCOME_KES_PER_PEDESTRIAN = 120

# Zonings and building conditions that need no work before opening, in lower case.
READY_ZONINGS = ("commercial", "mixed use")
READY_CONDITIONS = ("good", "excellent")

# The competition score from so many rival stores, and without any.
COMPETITION_SCORES = {5: 0.0, 3: 20.0, 1: 40.0}
NO_COMPETITION_SCORE = 80.0

# The county dimension's columns, under the names that they have on a site.
COUNTY_CONTEXT_COLUMNS = {
    "county_population": "population_2023",
    "county_income_kes": "avg_household_income_kes",
    "county_unemployment_rate": "latest_unemployment_rate",
    "county_store_count": "store_count",
    "county_competitor_density": "competitor_density",
    "county_market_score": "market_attractiveness_score",
}


def with_format_potential(sites: DataFrame, counties: DataFrame) -> DataFrame:
    """Add the store format that suits each site, its monthly revenue and its readiness."""
    incomes = build_county_lookup(
        counties, county_income_kes="avg_household_income_kes"
    )
    return join_by_county(sites, "county", incomes).select(
        *sites.columns,
        _suggested_format(),
        _monthly_potential(),
        _infrastructure_ready_flag(),
    )


def location_scoring(
    sites: DataFrame,
    dim_county: DataFrame,
    competitor_stores: DataFrame,
    points_per_rating: float = 3,
) -> DataFrame:
    """Score each site on its own quality, its county's market and the competition there.

    Visibility and accessibility are rated from 1 to 10; at three ``points_per_rating`` they give
    up to 60 points of quality, and parking the other 40. Rival stores have no coordinates, so all
    of a county's count as nearby. A site in an unknown county gets no overall score.
    """
    rivals = per_county(
        competitor_stores,
        "county",
        F.count("*").alias("nearby_competitors"),
        mean("estimated_monthly_revenue_kes").alias("avg_competitor_revenue"),
    )
    # Once stored, the per-county figures are known to be small and the sites are never shuffled.
    context = build_county_lookup(dim_county, **COUNTY_CONTEXT_COLUMNS), materialize(
        rivals
    )
    matched = join_by_county(sites, "county", *context).fillna(0, rivals.columns[1:])

    ratings = as_double("visibility_score") + F.col("accessibility_score")
    quality = points_per_rating * ratings + 2.0 * F.least("parking_capacity", F.lit(20))
    market = F.col("county_market_score")
    competition = label_at_or_above_threshold(
        "nearby_competitors", COMPETITION_SCORES, NO_COMPETITION_SCORE
    )

    def exceeds(least_quality: int, least_market: int) -> Column:
        return (quality > least_quality) & (round_score(market) > least_market)

    recommendation = first_match(
        [
            (market.isNull(), "Insufficient data"),
            (exceeds(70, 70) & (competition > 60), "Recommended"),
            (exceeds(50, 60) & (competition > 40), "Consider"),
        ],
        "Not Recommended",
    )
    return matched.select(
        *(name for name in SILVER_COLUMNS["gis_locations"] if name != "data_source"),
        *COUNTY_CONTEXT_COLUMNS,
        "nearby_competitors",
        "avg_competitor_revenue",
        quality.alias("site_quality_score"),
        market.alias("market_potential_score"),
        competition.alias("competition_score"),
        (0.4 * quality + 0.4 * market + 0.2 * competition).alias(
            "overall_location_score"
        ),
        recommendation.alias("recommendation"),
        _suggested_format(),
        _monthly_potential(),
        as_flag(exceeds(80, 80)).alias("quick_win_flag"),
        as_flag(exceeds(60, 90)).alias("long_term_flag"),
        _infrastructure_ready_flag(),
    )


def _suggested_format() -> Column:
    income = F.col("county_income_kes")
    size = F.col("property_size_sqm")
    formats = [
        ((income > HIGH_INCOME_KES) & (size > 500), "Supermarket"),
        ((income > MIDDLE_INCOME_KES) & (size > 200), "Neighborhood Store"),
        (size > 100, "Convenience Store"),
    ]
    return first_match(formats, "Express Store").alias("suggested_store_format")


def _monthly_potential() -> Column:
    worth = label_above_threshold(
        "county_income_kes", MONTHLY_KES_PER_PEDESTRIAN, LOW_INCOME_KES_PER_PEDESTRIAN
    )
    revenue = F.col("estimated_daily_traffic").cast("bigint") * worth
    return revenue.cast(MONEY_TYPE).alias("estimated_monthly_potential_kes")


def _infrastructure_ready_flag() -> Column:
    zoned = folded("zoning").isin(*READY_ZONINGS)
    sound = folded("building_condition").isin(*READY_CONDITIONS)
    return as_flag(zoned & sound).alias("infrastructure_ready_flag")
