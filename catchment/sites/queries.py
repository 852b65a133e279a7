"""Site selection queries that run against a warehouse or a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from catchment.gold.counties import with_infrastructure_score
from catchment.gold.locations import with_format_potential
from catchment.plans.layers import open_layers
from catchment.sites import places, proximity
from catchment.sites.cannibalisation import HISTORY_MONTHS, estimate_cannibalisation
from catchment.sites.rollout import RolloutRules, plan_rollout, get_rollout_candidates
from catchment.sources.warehouse import Warehouse
from catchment.study.priority import rank_counties


def site_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each candidate site's neighbours within 1 km and identify the nearest one."""
    return proximity.compute_neighbour_stats(
        open_layers(spark, folder).silver["gis_locations"]
    )


def site_trade_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster candidate sites that would share customers, linking those at most 1 km apart."""
    return proximity.assign_trade_areas(
        open_layers(spark, folder).silver["gis_locations"]
    )


def site_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Select sites to open by descending revenue potential, with no two within 1 km."""
    silver = open_layers(spark, folder).silver
    sites = with_format_potential(silver["gis_locations"], silver["gis_counties"])
    return proximity.select_portfolio(sites)


def candidate_site_cannibalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly revenue that each candidate site would cannibalise from own stores."""
    layers = open_layers(spark, folder)
    return estimate_cannibalisation(
        layers.silver_for_recent_months(HISTORY_MONTHS), layers.as_of
    )


def site_competitor_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate site, report competitors within 1 km and the nearest competitor and own store."""
    layers = open_layers(spark, folder)
    silver, maps = layers.silver, layers.maps
    return proximity.compute_nearby_competition(
        silver["gis_locations"],
        places.geocode_competitor_stores(
            silver["competitor_stores"], maps["competitor_positions_raw"]
        ),
        places.get_open_stores(
            silver["stores"], maps["store_register_raw"], layers.as_of
        ),
    )


def expansion_rollout_plan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: RolloutRules = RolloutRules(),
) -> DataFrame:
    """Write and return the sites to open in each phase, ranked by revenue net of cannibalisation."""
    layers = open_layers(spark, folder, reuses_sales=True)
    silver = layers.silver
    maps = layers.maps
    as_of = layers.as_of
    candidates = get_rollout_candidates(
        silver["gis_locations"],
        estimate_cannibalisation(
            layers.silver_for_recent_months(HISTORY_MONTHS), as_of
        ),
        with_infrastructure_score(silver["gis_counties"]),
        rank_counties(layers.silver_for_latest_month(), as_of),
    )
    stores = places.get_open_stores(silver["stores"], maps["store_register_raw"], as_of)
    plan = plan_rollout(
        candidates, stores, places.clean_towns(maps["gis_towns_raw"]), rules
    )
    return (
        Warehouse(spark, output)
        .layer("rollout")
        .store(rollout_plan=plan)["rollout_plan"]
    )
