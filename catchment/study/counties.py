"""County-level market, economic and infrastructure metrics for the expansion study."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    MONEY_TOTAL_TYPE,
    as_double,
    mean,
    or_zero,
    safe_divide,
)
from catchment.functions.text import county_key
from catchment.operators.combine import join_by_county, per_county
from catchment.operators.ranking import window_aggregate, rank_by, normalize_by_max
from catchment.operators.regression import fit_least_squares
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

INDICATORS = (
    "gdp_growth_rate",
    "inflation_rate",
    "retail_sales_index",
    "consumer_confidence_index",
    "retail_vacancy_rate",
)

# Component weights for the composite infrastructure score.
INFRASTRUCTURE_WEIGHTS = {
    "road_infrastructure_score": Decimal("0.4"),
    "public_transport_score": Decimal("0.3"),
    "internet_penetration": Decimal("0.3"),
}

TREND_POINTS = 100


def build_county_master(silver: Tables) -> DataFrame:
    """Join demographics, store and competitor counts, and the latest indicators by county.

    The market gap score is high for populous, urban counties with few own stores or competitors.
    A county with no data for the latest month gets null indicators rather than stale ones.
    """
    latest_indicators = (
        silver["economic"]
        .withColumn("newest_month", window_aggregate(F.max("year_month")))
        .filter("year_month = newest_month")
        .select(county_key("county"), "year_month", *INDICATORS)
    )
    competitor_count = F.count_distinct("competitor_id").alias("rival_chains")
    counties = silver["gis_counties"].withColumnsRenamed(
        {
            "population_2023": "population",
            "avg_household_income_kes": "avg_household_income",
        }
    )
    joined = join_by_county(
        counties,
        "county_name",
        per_county(silver["stores"], "county", F.count("*").alias("own_stores")),
        per_county(silver["competitor_stores"], "county", competitor_count),
        latest_indicators,
    ).fillna(0, ["own_stores", "rival_chains"])
    market_gap_score = (
        0.3 * normalize_by_max("population")
        + 0.002 * F.col("urbanization_rate")
        + 0.25 / (F.col("own_stores") + 1)
        + 0.25 / (F.col("rival_chains") + 1)
    )
    market_size = F.col("avg_household_income") * F.col("population")
    return joined.withColumn("market_gap_score", market_gap_score).select(
        "county_id",
        "county_name",
        "population",
        "avg_household_income",
        "urbanization_rate",
        "own_stores",
        "rival_chains",
        *INDICATORS,
        F.isnotnull("year_month").alias("has_economic_data"),
        "market_gap_score",
        rank_by("market_gap_score", "county_name").alias("market_gap_rank"),
        _infrastructure_composite().alias("infrastructure_composite"),
        market_size.cast(MONEY_TOTAL_TYPE).alias("market_size_kes"),
    )


def score_resilience(economic: DataFrame) -> DataFrame:
    """Score and rank counties on inflation and unemployment stability, retail sales and growth."""
    county_stats = per_county(
        economic,
        "county",
        F.stddev_samp("inflation_rate").alias("inflation_volatility"),
        F.stddev_samp("unemployment_rate").alias("unemployment_volatility"),
        F.stddev_samp("consumer_confidence_index").alias("confidence_volatility"),
        mean("retail_sales_index").alias("avg_retail_sales_index"),
        mean("gdp_growth_rate").alias("avg_gdp_growth"),
    )
    score = (
        (100 - or_zero("inflation_volatility")) / 100
        + (100 - or_zero("unemployment_volatility")) / 100
        + F.col("avg_retail_sales_index") / 200
        + (F.col("avg_gdp_growth") + 5) / 10
    ) / 4
    return county_stats.withColumns(
        {"resilience_score": score, "resilience_rank": rank_by(score, "county_key")}
    )


def fit_infrastructure_trend(
    counties: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Fit a quadratic trend of latest-month revenue on infrastructure and return points to plot.

    The fit uses only counties with sales. The correlation uses all counties, treating missing
    revenue as 0. The result is empty if the fit is underdetermined.
    """
    revenue_millions = (as_double("total_revenue_kes") / 1e6).alias("y")
    latest_sales = monthly_sales.filter("is_latest_month").select(
        "county_key", revenue_millions
    )
    joined = join_by_county(counties, "county_name", latest_sales)
    points = materialize(joined.select(_infrastructure_composite().alias("x"), "y"))

    x, y = F.col("x"), or_zero("y")
    fitted_x = F.when(F.isnotnull("y"), x)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    summary = points.agg(
        F.min(fitted_x).alias("lowest"),
        F.max(fitted_x).alias("highest"),
        F.count("y").alias("counties_fitted"),
        F.when(has_variance, correlation).alias("correlation"),
    )
    training_points = points.dropna().withColumn("x_squared", x * x)
    model = fit_least_squares(training_points, ["x", "x_squared"], "y")
    step = (F.col("highest") - F.col("lowest")) / (TREND_POINTS - 1)
    return (
        summary.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(TREND_POINTS - 1)))
        )
        .withColumn("x", F.col("lowest") + F.col("point_no") * step)
        .withColumn("x_squared", x * x)
        .select(
            "point_no",
            x.alias("infrastructure_composite"),
            model.prediction().alias("trend_revenue_millions"),
            "counties_fitted",
            "correlation",
        )
        .dropna(subset="trend_revenue_millions")
    )


def _infrastructure_composite() -> Column:
    return as_double(
        sum(weight * F.col(name) for name, weight in INFRASTRUCTURE_WEIGHTS.items())
    )
