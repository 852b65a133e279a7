"""County risk/return classification and roadmap scorecard, derived from the priority ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    first_match,
    as_flag,
    holds,
    mean,
    percent,
    round_score,
)
from catchment.functions.sales import is_identified_customer, sale_date_column
from catchment.functions.text import county_key
from catchment.operators.combine import join_by_county, per_county
from catchment.operators.ranking import window_aggregate, rollout_tier

LOW_RISK_RESILIENCE = 0.90
HIGH_RISK_INFLATION_VOLATILITY = 1.2

# Maps (return class, risk class) to a county's role in the expansion portfolio.
PORTFOLIO_ROLES = {
    ("High", "Low"): "Focused priority",
    ("High", "Moderate"): "Growth potential",
    ("Moderate", "Low"): "Safe secondary",
}

# Roadmap targets: flag column -> (measure column, threshold it must exceed).
TARGETS = {
    "revenue_met": ("monthly_revenue_per_store_kes", 2_000_000),
    "retention_met": ("retention_pct", 70),
    "share_met": ("market_share_percentage", 15),
    "infrastructure_met": ("infrastructure_score", 50),
}


def classify_risk_and_return(
    priorities: DataFrame, resilience: DataFrame, master: DataFrame
) -> DataFrame:
    """Classify each county by return and risk, and count the counties with complete data.

    Return is high in the top quartile of all counties and moderate in the second quartile.
    """
    coverage = master.groupBy("county_name").agg(
        F.max("has_economic_data").alias("is_complete")
    )
    volatility = resilience.select("county_key", "inflation_volatility")
    counties = join_by_county(
        priorities.join(coverage, "county_name"), "county_name", volatility
    )

    tier = rollout_tier("roi_potential_score")
    risk_rules = [
        (F.isnull("resilience_score"), "Unknown"),
        (round_score("resilience_score") > LOW_RISK_RESILIENCE, "Low"),
        (round_score("inflation_volatility") > HIGH_RISK_INFLATION_VOLATILITY, "High"),
    ]
    class_columns = {
        "return_class": F.coalesce(
            F.lit(["High", "Moderate", "Low"])[tier - 1], F.lit("Unknown")
        ),
        "risk_class": first_match(risk_rules, "Moderate"),
    }
    role_rules = (
        (
            (F.col("return_class") == return_class)
            & (F.col("risk_class") == risk_class),
            role,
        )
        for (return_class, risk_class), role in PORTFOLIO_ROLES.items()
    )
    return counties.withColumns(class_columns).select(
        *(
            "county_name",
            "roi_potential_score",
            "resilience_score",
            "inflation_volatility",
        ),
        *class_columns,
        first_match(role_rules).alias("portfolio_role"),
        F.col("is_complete").alias("has_complete_data"),
        window_aggregate(F.count_if("is_complete")).alias("complete_counties"),
    )


def compute_yearly_retention(pos: DataFrame, stores: DataFrame, year: int) -> DataFrame:
    """Count each county's prior-year customers and how many bought at any store in ``year``.

    The set of counties collected per customer stays small, as the store count bounds its size.
    """
    sale_year = F.year(sale_date_column())
    line_items = pos.filter(
        is_identified_customer() & sale_year.between(year - 1, year)
    )
    store_counties = stores.select("store_id", county_key("county"))
    return (
        line_items.join(store_counties, "store_id", "left")
        .groupBy("customer_id")
        .agg(
            F.collect_set(F.when(sale_year < year, F.col("county_key"))).alias(
                "counties"
            ),
            F.bool_or(sale_year == year).alias("returned"),
        )
        .select(F.explode("counties").alias("county_key"), "returned")
        .groupBy("county_key")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("returned").alias("retained_customers"),
        )
    )


def build_success_scorecard(
    priorities: DataFrame,
    scenarios: DataFrame,
    market_structure: DataFrame,
    infrastructure: DataFrame,
    store_monthly: DataFrame,
    retention: DataFrame,
    year: int,
) -> DataFrame:
    """Evaluate each county against the roadmap targets for ``year``.

    The market share target applies only to tier 1. A county is ``on_track`` if it misses no
    target and stays in the top ten in every scenario.
    """
    counties = priorities.select("county_name", "tier")
    for table, column in (
        (market_structure, "market_share_percentage"),
        (infrastructure, "infrastructure_score"),
        (scenarios, "stable"),
    ):
        counties = counties.join(
            table.select("county_name", column), "county_name", "left"
        )
    avg_revenue = mean("monthly_revenue").alias("monthly_revenue_per_store_kes")
    county_revenue = per_county(
        store_monthly.filter(F.col("year") == year), "county", avg_revenue
    )

    flags = {
        name: as_flag(round_score(measure) > threshold)
        for name, (measure, threshold) in TARGETS.items()
    }
    flags["share_met"] = F.when(F.col("tier") == 1, flags["share_met"])
    return (
        join_by_county(counties, "county_name", county_revenue, retention)
        .fillna(0, ["customers", "retained_customers"])
        .withColumn("retention_pct", percent("retained_customers", "customers"))
        .withColumns(flags)
        .select(
            *("county_name", "tier", "monthly_revenue_per_store_kes"),
            F.col("customers").alias(f"customers_{year - 1}"),
            *("retained_customers", "retention_pct"),
            *("market_share_percentage", "infrastructure_score", "stable"),
            *flags,
            holds(F.col("stable") & (F.least(*flags) > 0)).alias("on_track"),
        )
    )
