"""Estimate the revenue that a store at each candidate site would cannibalise from existing stores.

Uses the Huff (1964) gravity model: shoppers split their spend among stores in proportion to each
store's attraction, which grows with floor area and decays with the square of distance. A new
store competes for two pools of current revenue:

* Resident spend: what residents of its county spend at any own store, inside or outside the
  county. It competes against the combined attraction of all the stores they use.
* Visitor spend: what everyone else, including anonymous shoppers, spends at the county's stores.
  They have already made the trip, so it competes on floor area alone.

Its share of both pools is the exposed revenue. A store can't cannibalise more than it sells, so
cannibalised revenue is the exposed revenue capped at the site's revenue potential.

The model needs no map tables: customers and own stores are located at their county's centre. It
is intended for comparing sites and has not been calibrated on real store openings.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.geo import haversine_km, is_within_country_bounds
from catchment.functions.measures import as_double, or_zero, safe_divide
from catchment.functions.months import add_months
from catchment.functions.sales import is_identified_customer, is_sold_between
from catchment.functions.text import county_key
from catchment.gold.locations import with_format_potential
from catchment.operators.combine import build_county_lookup, join_by_county
from catchment.operators.ranking import window_aggregate
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

HISTORY_MONTHS = 12

# Added to every distance because residents are spread across a county, not located at its centre.
TYPICAL_TRIP_DISTANCE_KM = 20.0


def estimate_cannibalisation(silver: Tables, as_of: date) -> DataFrame:
    """Estimate each site's cannibalised revenue, most affected store and net new revenue.

    Amounts are monthly, except for ``cannibalised_kes``, which is annual.
    """
    centres = build_county_lookup(
        silver["gis_counties"], centre_lat="latitude", centre_lon="longitude"
    )
    markets = materialize(_aggregate_county_markets(silver, centres, as_of))
    sites = with_format_potential(silver["gis_locations"], silver["gis_counties"])

    floor_area = F.greatest(as_double("property_size_sqm"), F.lit(0))
    coordinates = F.col("latitude"), F.col("longitude")
    distance_km = F.when(
        is_within_country_bounds(*coordinates), _km_from_centre(*coordinates)
    )
    attraction = _gravity_attraction(floor_area, distance_km)
    shares = join_by_county(sites, "county", centres, markets).withColumns(
        {
            "resident_share": or_zero(
                safe_divide(attraction, attraction + F.col("existing_pull"))
            ),
            "visitor_share": or_zero(
                safe_divide(floor_area, floor_area + F.col("local_floor"))
            ),
        }
    )

    def compute_store_loss(store: Column) -> Column:
        loss = (
            F.col("resident_share") * store.residents
            + F.col("visitor_share") * store.visitors
        )
        return F.struct(loss.alias("loss"), store.store_id.alias("store_id"))

    losses = F.filter(
        F.transform("stores", compute_store_loss), lambda store: store.loss > 0
    )
    exposed_revenue = or_zero(
        F.aggregate("losses", F.lit(0.0), lambda acc, store: acc + store.loss)
    )
    potential = F.col("estimated_monthly_potential_kes")
    cannibalised = F.least("drawn", F.greatest(as_double(potential), F.lit(0)))
    most_affected = F.when(cannibalised > 0, F.array_max("losses"))
    return (
        shares.withColumn("losses", losses)
        .withColumn("drawn", exposed_revenue)
        .select(
            "location_id",
            "county_key",
            potential,
            "resident_share",
            "visitor_share",
            F.col("drawn").alias("exposed_monthly_kes"),
            cannibalised.alias("cannibalised_monthly_kes"),
            (12 * cannibalised).alias("cannibalised_kes"),
            (potential - cannibalised).alias("net_new_monthly_kes"),
            safe_divide(cannibalised, potential).alias("cannibalisation_rate"),
            F.when(cannibalised > 0, F.size("losses"))
            .otherwise(0)
            .alias("stores_affected"),
            most_affected.store_id.alias("most_affected_store_id"),
            (cannibalised * safe_divide(most_affected.loss, "drawn")).alias(
                "most_affected_loss_kes"
            ),
        )
    )


def _aggregate_county_markets(
    silver: Tables, centres: DataFrame, as_of: date
) -> DataFrame:
    """Per county, collect the own stores exposed to a new store there and sum their attraction."""
    # Impute missing store sizes with the mean.
    floor_area = as_double(F.coalesce("size_sqm", window_aggregate(F.avg("size_sqm"))))
    stores = join_by_county(silver["stores"], "county", centres).select(
        "store_id",
        floor_area.alias("floor"),
        F.col("county_key").alias("store_county"),
        F.col("centre_lat").alias("store_lat"),
        F.col("centre_lon").alias("store_lon"),
    )
    revenue_by_origin = _monthly_revenue_by_origin(
        silver["pos"], silver["crm"], as_of
    ).join(stores, "store_id")
    revenue_pools = revenue_by_origin.selectExpr(
        *stores.columns,
        "stack(2, home_county, revenue, 0D,"
        " store_county, 0D, if(home_county <=> store_county, 0D, revenue))"
        " AS (county_key, residents, visitors)",
    )
    exposed_stores = revenue_pools.groupBy("county_key", *stores.columns).agg(
        F.sum("residents").alias("residents"), F.sum("visitors").alias("visitors")
    )
    attraction = _gravity_attraction(
        F.col("floor"), _km_from_centre(F.col("store_lat"), F.col("store_lon"))
    )
    local_floor_area = F.when(
        F.col("store_county") == F.col("county_key"), F.col("floor")
    )
    store_exposure = F.struct("store_id", "residents", "visitors")
    return (
        join_by_county(exposed_stores, "county_key", centres)
        .groupBy("county_key")
        .agg(
            F.sum(attraction).alias("existing_pull"),
            F.sum(local_floor_area).alias("local_floor"),
            F.sort_array(F.collect_list(store_exposure)).alias("stores"),
        )
    )


def _monthly_revenue_by_origin(
    pos: DataFrame, crm: DataFrame, as_of: date
) -> DataFrame:
    """Return mean monthly revenue per store and customer home county (null if unknown)."""
    start_date = add_months(as_of, -HISTORY_MONTHS) + timedelta(days=1)
    home_counties = crm.filter(is_identified_customer()).select(
        "customer_id", county_key("county")
    )
    return (
        pos.filter(is_sold_between(start_date, as_of))
        .groupBy("customer_id", "store_id")
        .agg(F.sum("final_price_kes").alias("spend"))
        .join(home_counties, "customer_id", "left")
        .groupBy("store_id", F.col("county_key").alias("home_county"))
        .agg((as_double(or_zero(F.sum("spend"))) / HISTORY_MONTHS).alias("revenue"))
    )


def _km_from_centre(latitude: Column, longitude: Column) -> Column:
    return haversine_km(F.col("centre_lat"), F.col("centre_lon"), latitude, longitude)


def _gravity_attraction(floor_area: Column, distance_km: Column) -> Column:
    """Return the Huff attraction, treating a null distance as zero (the county centre)."""
    return floor_area / (or_zero(distance_km) + TYPICAL_TRIP_DISTANCE_KM) ** 2
