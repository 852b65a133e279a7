"""County dimension with market profiles and attractiveness, readiness and risk scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    as_double,
    first_match,
    as_flag,
    mean,
    or_zero,
    per_capita_rate,
    safe_divide,
    round_score,
)
from catchment.operators.combine import join_by_county, per_county

LATEST_INDICATORS = (
    "unemployment_rate",
    "inflation_rate",
    "gdp_growth_rate",
    "retail_sales_index",
)
LATEST_COLUMNS = tuple(f"latest_{name}" for name in LATEST_INDICATORS)

CUSTOMER_COLUMNS = (
    "total_customers",
    "avg_customer_value_score",
    "high_value_customer_ratio",
    "churn_risk_ratio",
)
STORE_COLUMNS = (
    "store_count",
    "competitor_density",
    "store_density",
    "market_saturation",
)


def build_market_profile(
    counties: DataFrame,
    economic: DataFrame,
    customer_value: DataFrame,
    stores: DataFrame,
    competitor_stores: DataFrame,
) -> DataFrame:
    """Aggregate customers, own and competitor stores, and latest economic indicators per county."""
    customer_stats = per_county(
        customer_value,
        "primary_county",
        F.count("*").alias("total_customers"),
        mean("customer_value_score").alias("avg_customer_value_score"),
        mean("premium_customer_flag").alias("high_value_customer_ratio"),
        mean("churn_risk_flag").alias("churn_risk_ratio"),
    )
    latest_indicators = (
        F.max_by(name, "year_month").alias(f"latest_{name}")
        for name in LATEST_INDICATORS
    )
    joined = join_by_county(
        counties.select("county_id", "county_name", "population_2023"),
        "county_name",
        customer_stats,
        per_county(stores, "county", F.count("*").alias("store_count")),
        per_county(
            competitor_stores, "county", F.count("*").alias("competitor_density")
        ),
        per_county(economic, "county", *latest_indicators),
    )
    return (
        joined.fillna(0, [*CUSTOMER_COLUMNS, "store_count", "competitor_density"])
        .withColumns(
            {
                "store_density": per_capita_rate("store_count", "population_2023"),
                "market_saturation": or_zero(
                    safe_divide("competitor_density", "store_count")
                ),
            }
        )
        .select(
            "county_id",
            "county_name",
            *CUSTOMER_COLUMNS,
            *STORE_COLUMNS,
            *LATEST_COLUMNS,
        )
    )


def with_infrastructure_score(counties: DataFrame) -> DataFrame:
    """Add ``infrastructure_score``, a weighted sum of road, internet and public transport metrics."""
    score = (
        4 * F.col("road_infrastructure_score")
        + 3 * F.col("internet_penetration")
        + 3 * F.col("public_transport_score")
    )
    return counties.withColumn("infrastructure_score", as_double(score))


def dim_county(counties: DataFrame, market_profile: DataFrame) -> DataFrame:
    """Score each county for expansion from demographics and :func:`build_market_profile` output.

    Scores are neither rounded nor capped. Counties without economic data get a null risk score,
    and therefore a null final score, so that unknown risk is not mistaken for low risk.
    """
    urbanization = as_double("urbanization_rate")
    income = F.col("avg_household_income_kes")
    inflation = F.col("latest_inflation_rate")
    unemployment = F.col("latest_unemployment_rate")

    infrastructure = F.col("infrastructure_score")
    attractiveness = (
        as_double("population_density_psqkm") / 50
        + urbanization
        + F.least(as_double(income) / 2000, F.lit(100))
        + F.col("avg_customer_value_score")
    ) / 4
    readiness = 0.6 * infrastructure + 0.4 * urbanization
    risk = as_double(inflation) + 0.6 * unemployment + 20 * F.col("churn_risk_ratio")
    priority = first_match(
        [
            (round_score(attractiveness) > 70, "High"),
            (round_score(attractiveness) >= 40, "Medium"),
        ],
        "Low",
    )
    is_premium_store_viable = (
        (income >= 80_000)
        & (F.col("high_value_customer_ratio") >= 0.25)
        & (F.col("market_saturation") < 3)
    )
    scored_counties = with_infrastructure_score(counties)
    return scored_counties.join(market_profile.drop("county_name"), "county_id").select(
        "county_id",
        "county_name",
        "population_2023",
        "population_density_psqkm",
        "urbanization_rate",
        "poverty_rate",
        "literacy_rate",
        "avg_household_income_kes",
        *LATEST_COLUMNS,
        "road_infrastructure_score",
        "internet_penetration",
        "public_transport_score",
        "commercial_rent_kes_psqm",
        "business_registration_days",
        "security_index",
        *CUSTOMER_COLUMNS,
        *STORE_COLUMNS,
        infrastructure.alias("infrastructure_score"),
        attractiveness.alias("market_attractiveness_score"),
        readiness.alias("expansion_readiness_score"),
        risk.alias("risk_score"),
        (0.4 * attractiveness + 0.4 * readiness - 0.2 * risk).alias(
            "final_location_score"
        ),
        priority.alias("expansion_priority"),
        as_flag(is_premium_store_viable).alias("premium_store_viable"),
        as_flag((inflation > 10) | (unemployment > 12)).alias("risk_flag"),
        "latitude",
        "longitude",
        "major_towns",
    )
