"""Tables for the expansion dashboard. Rendering is left to a charting tool."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import mean, safe_divide
from catchment.functions.months import add_months
from catchment.functions.sales import is_sold_between
from catchment.functions.text import folded
from catchment.operators.combine import build_county_lookup, join_by_county, per_county
from catchment.operators.ranking import normalize_by_max
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.tables import Tables
from catchment.study.counties import build_county_master
from catchment.study.priority import (
    INCOME_DECLINE,
    INFLATION_SHOCK,
    NEUTRAL_RESILIENCE,
    priority_score,
    with_tier_and_rank,
)

NUM_RECOMMENDED_COUNTIES = 9


def build_county_feed(silver: Tables, month: date) -> DataFrame:
    """Return one row per county with sales for ``month``, customer metrics, scores and tier."""
    first_day = month.replace(day=1)
    last_day = add_months(first_day, 1) - timedelta(days=1)
    line_items = silver["pos"].filter(is_sold_between(first_day, last_day))
    sales = summarise_monthly_by_county(line_items, last_day).select(
        "county_key", "total_revenue_kes", "unique_customers", "total_transactions"
    )
    customers = per_county(
        silver["crm"],
        "county",
        F.count("*").alias("total_customers"),
        F.count_if(folded("customer_status") == "active").alias("active_customers"),
        mean("lifetime_value_kes").alias("avg_ltv_kes"),
        mean("purchase_frequency_monthly").alias("avg_purchase_frequency"),
    )
    score = F.col("expansion_priority_score")
    return join_by_county(
        _score_counties(silver), "county_name", sales, customers
    ).select(
        "county_name",
        "population",
        "avg_household_income",
        "own_stores",
        "rival_chains",
        "inflation_rate",
        "retail_sales_index",
        "market_gap_score",
        "infrastructure_composite",
        *sales.columns[1:],
        *customers.columns[1:],
        "roi_potential_score",
        score,
        (score * INFLATION_SHOCK).alias("inflation_score"),
        (score * INCOME_DECLINE).alias("income_score"),
        safe_divide("rival_chains", F.col("own_stores") + 1).alias("competition_ratio"),
        "tier",
        "priority_rank",
    )


def build_map_points(silver: Tables) -> DataFrame:
    """Return map points for own stores and recommended counties.

    Stores have no coordinates of their own, so they use their county's.
    """
    counties = silver["gis_counties"]
    location_columns = ("county_name", "latitude", "longitude")
    county_lookup = build_county_lookup(
        counties, **{name: name for name in location_columns}
    )
    joined = join_by_county(silver["stores"], "county", county_lookup).dropna(
        subset="county_name"
    )
    store_points = joined.select(
        F.lit("store").alias("point_type"),
        F.col("store_id").alias("point_id"),
        F.col("store_name").alias("label"),
        *location_columns,
    )
    top_ranked = _score_counties(silver).filter(
        F.col("priority_rank") <= NUM_RECOMMENDED_COUNTIES
    )
    targets = counties.join(
        top_ranked.select("county_id", "expansion_priority_score"), "county_id"
    )
    expansion_points = targets.select(
        F.lit("expansion").alias("point_type"),
        F.col("county_id").alias("point_id"),
        F.col("county_name").alias("label"),
        *location_columns,
        F.col("expansion_priority_score").alias("score"),
    )
    return store_points.unionByName(expansion_points, allowMissingColumns=True)


def _score_counties(silver: Tables) -> DataFrame:
    """Compute a simplified priority score using population-based ROI and neutral resilience."""
    roi = (
        0.4 * normalize_by_max("avg_household_income")
        + 0.35 * normalize_by_max("population")
        + 0.25 / (F.col("rival_chains") + 1)
    )
    score = priority_score(F.col("roi_potential_score"), F.lit(NEUTRAL_RESILIENCE))
    scored = build_county_master(silver).withColumn("roi_potential_score", roi)
    return with_tier_and_rank(scored.withColumn("expansion_priority_score", score))
