"""Projection of next year's retail demand per town, to guide site selection within a county.

Towns also serve the surrounding rural areas, so a county's population is allocated to its major
towns in proportion to their customer counts. Demand is the retail share of that population's
income, adjusted for the county's recent growth and inflation. Residents' current spend at the chain
is projected at the same rate, and the remainder is the unserved demand available to a new store.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import as_double, mean, sum_money, safe_divide
from catchment.functions.months import add_months
from catchment.functions.sales import is_identified_customer, is_sold_between
from catchment.functions.text import county_key, folded
from catchment.gold.market_gaps import RETAIL_SHARE_OF_INCOME
from catchment.operators.combine import join_by_county, per_county
from catchment.operators.ranking import window_aggregate, rank_by
from catchment.sources.tables import Tables

# Catch-all label for customers who live outside their county's major towns.
REST_OF_COUNTY = "Rest of county"

# Additive smoothing: a pseudo-count per town, so that no town is allocated zero population.
PRIOR_CUSTOMERS = 1


def project_town_demand(silver: Tables, as_of: date) -> DataFrame:
    """Return projected demand per county and town, ranked within the county by unserved demand."""
    towns = _get_county_towns(silver["gis_counties"])
    town_customers = _aggregate_customers_by_town(
        silver["pos"], silver["crm"], towns, as_of
    )
    town_metrics = join_by_county(
        towns.join(town_customers, ["county_key", "town_key"], "left"),
        "county_name",
        _compute_nominal_growth(silver["economic"], as_of),
    ).fillna(0, ["customers", "revenue_last_year_kes", "growth_rate"])

    weight = F.col("customers") + PRIOR_CUSTOMERS
    population = F.greatest("population_2023", F.lit(0)) * safe_divide(
        weight, window_aggregate(F.sum(weight), within=["county_id"])
    )
    growth_factor = F.greatest(1 + F.col("growth_rate"), F.lit(0))
    spend_per_capita = as_double(
        RETAIL_SHARE_OF_INCOME * F.col("avg_household_income_kes")
    )
    demand = population * F.greatest(spend_per_capita, F.lit(0)) * growth_factor
    own_revenue = F.col("revenue_last_year_kes") * growth_factor
    return town_metrics.select(
        "county_id",
        "county_name",
        "town",
        "customers",
        population.alias("estimated_population"),
        "revenue_last_year_kes",
        "growth_rate",
        demand.alias("projected_demand_kes"),
        own_revenue.alias("projected_own_revenue_kes"),
        F.greatest(demand - own_revenue, F.lit(0)).alias("unserved_demand_kes"),
    ).withColumn(
        "rank_in_county", rank_by("unserved_demand_kes", "town", within=["county_id"])
    )


def _get_county_towns(counties: DataFrame) -> DataFrame:
    """Return each county's distinct major towns, plus a catch-all row with an empty ``town_key``."""
    county_cols = (
        "county_id",
        "county_name",
        "population_2023",
        "avg_household_income_kes",
    )
    town_names = F.split(F.concat_ws("|", "major_towns", F.lit("")), r"\|")
    exploded = counties.select(*county_cols, F.explode(town_names).alias("town"))
    display_name = F.coalesce(
        F.nullif(F.min(F.trim("town")), F.lit("")), F.lit(REST_OF_COUNTY)
    )
    return exploded.groupBy(
        *county_cols, county_key("county_name"), folded("town").alias("town_key")
    ).agg(display_name.alias("town"))


def _aggregate_customers_by_town(
    pos: DataFrame, crm: DataFrame, towns: DataFrame, as_of: date
) -> DataFrame:
    """Return the customer count and trailing twelve-month spend per county and town."""
    in_last_year = is_sold_between(add_months(as_of, -12) + timedelta(days=1), as_of)
    customer_spend = (
        pos.filter(is_identified_customer() & in_last_year)
        .groupBy("customer_id")
        .agg(F.sum("final_price_kes").alias("spend"))
    )
    area_totals = (
        crm.join(customer_spend, "customer_id", "left")
        .groupBy(county_key("county"), folded("area").alias("area"))
        .agg(F.count("*").alias("customers"), F.sum("spend").alias("spend"))
    )
    town_lookup = towns.select(
        "county_key", F.col("town_key").alias("area"), "town_key"
    ).distinct()
    return (
        area_totals.join(town_lookup, ["county_key", "area"], "left")
        .fillna({"town_key": ""})
        .groupBy("county_key", "town_key")
        .agg(
            F.sum("customers").alias("customers"),
            sum_money("spend").alias("revenue_last_year_kes"),
        )
    )


def _compute_nominal_growth(economic: DataFrame, as_of: date) -> DataFrame:
    """Compound real growth with inflation per county, each averaged over the last twelve months."""
    in_last_year = F.col("year_month").between(
        f"{add_months(as_of, -11):%Y-%m}", f"{as_of:%Y-%m}"
    )
    growth_rate = (1 + mean("gdp_growth_rate") / 100) * (
        1 + mean("inflation_rate") / 100
    ) - 1
    return per_county(
        economic.filter(in_last_year), "county", growth_rate.alias("growth_rate")
    )
