"""Proximity analysis for candidate sites that are close enough to share customers.

Two sites are neighbours if their great-circle distance is within a radius, regardless of county.
Sites outside the country bounds have no valid coordinates and are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.business import LATITUDE_RANGE
from catchment.functions.measures import (
    MONEY_TOTAL_TYPE,
    label_at_or_above_threshold,
    or_zero,
)
from catchment.gold.locations import COMPETITION_SCORES, NO_COMPETITION_SCORE
from catchment.operators.graph import connected_components
from catchment.operators.nearest import nearest
from catchment.operators.spacing import join_selected_points, select_spaced_points
from catchment.operators.spatial import Grid, PointIndex, aggregate_weight
from catchment.sites.places import project_to_grid
from catchment.sources.scratch import materialize

NEIGHBOUR_RADIUS_KM = 1.0

# Distances that differ by at most a millimetre are treated as ties.
_DISTANCE_TOLERANCE_KM = 1e-6


def compute_neighbour_stats(
    sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute each site's neighbour count, total neighbour traffic and nearest neighbour.

    The search runs once per distinct position, regardless of how many sites share it.
    """
    grid_sites = _project_sites_to_grid(sites, "estimated_daily_traffic")
    positions = grid_sites.groupBy("y", "x").agg(
        F.min("location_id").alias("label"),
        F.count("*").alias("sites"),
        F.sum("estimated_daily_traffic").alias("traffic"),
    )
    index = PointIndex(positions, build_country_grid(radius_km), ["sites", "traffic"])

    query_points = index.points.select("y", "x", "company_km")
    totals = materialize(
        index.search(
            query_points, reach_km=F.lit(radius_km), itemise_km=F.col("company_km")
        )
        .groupBy("y", "x")
        .agg(
            F.sum("sites").alias("sites_in_reach"),
            F.sum("traffic").alias("traffic_in_reach"),
            F.min(F.when(F.col("km") > 0, F.col("km"))).alias("least_km"),
        )
    )
    tie_radius_km = F.least(
        F.col("least_km") + _DISTANCE_TOLERANCE_KM, F.lit(radius_km)
    )
    nearest_other_position = (
        index.search(
            totals.select("y", "x", "least_km").dropna(), tie_radius_km, tie_radius_km
        )
        .filter("km > 0")
        .groupBy("y", "x")
        .agg(F.min(F.struct("label", "km")).alias("elsewhere"))
    )
    first_site_ids = index.points.select("y", "x", F.col("label").alias("first_here"))
    second_site_ids = (
        grid_sites.join(first_site_ids, ["y", "x"])
        .filter("location_id <> first_here")
        .groupBy("y", "x", "first_here")
        .agg(F.min("location_id").alias("second_here"))
    )
    position_stats = materialize(
        totals.join(nearest_other_position, ["y", "x"], "left").join(
            second_site_ids, ["y", "x"], "left"
        )
    )

    colocated_id = F.expr("if(location_id = first_here, second_here, first_here)")
    return grid_sites.join(position_stats, ["y", "x"]).select(
        "location_id",
        (F.col("sites_in_reach") - 1).alias("neighbours"),
        (F.col("traffic_in_reach") - F.col("estimated_daily_traffic")).alias(
            "neighbour_traffic"
        ),
        F.coalesce(colocated_id, "elsewhere.label").alias("nearest_location_id"),
        F.when(colocated_id.isNotNull(), 0.0)
        .otherwise(F.col("elsewhere.km"))
        .alias("nearest_km"),
    )


def assign_trade_areas(
    sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Assign each site to a trade area: its connected component in the neighbour graph.

    All sites in a grid patch are mutual neighbours, so components are computed over patches. This
    bounds the graph by the size of the country rather than the number of sites.
    """
    grid = build_country_grid(radius_km)
    grid_sites = _project_sites_to_grid(sites, "estimated_daily_traffic").withColumn(
        "node", grid.patch()
    )
    index = PointIndex(
        grid_sites.select("y", "x", F.lit("").alias("label")).distinct(), grid
    )
    matches = index.search(index.points.select("y", "x"), F.lit(radius_km), F.lit(-1))
    components = connected_components(
        matches.select(grid.patch(), grid.patch("south", "west")).distinct()
    )
    members = grid_sites.join(components.hint("merge"), "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    areas = members.groupBy("component").agg(
        F.min("location_id").alias("area_id"),
        F.count("*").alias("area_sites"),
        F.sum("estimated_daily_traffic").alias("area_traffic"),
    )
    return members.join(materialize(areas), "component").select(
        "location_id", *areas.columns[1:]
    )


def select_portfolio(
    sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Greedily select sites by descending revenue potential, skipping neighbours of selected sites.

    ``sites`` must contain ``estimated_monthly_potential_kes``. For a skipped site, ``blocked_by``
    is its highest-ranked selected neighbour.
    """
    grid = build_country_grid(radius_km)
    potential_col = "estimated_monthly_potential_kes"
    grid_sites = _project_sites_to_grid(sites, potential_col).withColumn(
        "precedence", -F.col(potential_col)
    )
    selected = select_spaced_points(grid_sites, ["precedence", "location_id"], grid)

    # Every site joins to at least one selected site, and a selected site joins only to itself.
    best_match_id = F.min(F.struct("picked.precedence", "picked.location_id"))[
        "location_id"
    ]
    return (
        join_selected_points(grid_sites, selected, grid)
        .groupBy("location_id", potential_col)
        .agg(
            (best_match_id == F.col("location_id")).alias("selected"),
            F.nullif(best_match_id, "location_id").alias("blocked_by"),
        )
    )


def compute_nearby_competition(
    sites: DataFrame, competitor_stores: DataFrame, stores: DataFrame
) -> DataFrame:
    """Per site, aggregate competitor stores within 1 km and find the nearest competitor and own store.

    ``competitor_stores`` and ``stores`` must have coordinates. ``survey_difference`` is the
    competitor count from the map data minus the count from the site survey.
    """
    grid_sites = _project_sites_to_grid(sites, "competition_within_1km")
    query_points = grid_sites.select("y", "x").distinct()
    positions = project_to_grid(
        competitor_stores, "store_id", "competitor_id", "estimated_monthly_revenue_kes"
    )
    weights = {
        "rivals": F.count("*"),
        "chains": F.sort_array(F.collect_set("competitor_id")),
        "revenue": F.sum("estimated_monthly_revenue_kes"),
    }
    positions = positions.groupBy("y", "x").agg(
        F.min("store_id").alias("label"),
        *(expr.alias(name) for name, expr in weights.items()),
    )
    index = PointIndex(positions, build_country_grid(NEIGHBOUR_RADIUS_KM), weights)
    matches = index.search(
        query_points, F.lit(NEIGHBOUR_RADIUS_KM), itemise_km=F.lit(-1)
    )
    totals = matches.groupBy("y", "x").agg(
        *(aggregate_weight(matches, name) for name in weights)
    )

    position_stats = query_points.join(totals, ["y", "x"], "left")
    nearest_columns = []
    own_stores = project_to_grid(stores, "store_id").withColumnRenamed(
        "store_id", "label"
    )
    for kind, points in (("rival", index.points), ("store", own_stores)):
        nearest_columns += [f"nearest_{kind}_id", f"nearest_{kind}_km"]
        nearest_df = nearest(query_points, points, _DISTANCE_TOLERANCE_KM).toDF(
            "y", "x", *nearest_columns[-2:]
        )
        position_stats = position_stats.join(nearest_df, ["y", "x"], "left")

    competitor_count = or_zero("rivals")
    score = label_at_or_above_threshold(
        competitor_count, COMPETITION_SCORES, NO_COMPETITION_SCORE
    )
    return grid_sites.join(materialize(position_stats), ["y", "x"]).select(
        "location_id",
        competitor_count.alias("rivals_within_1km"),
        or_zero(F.array_size("chains")).cast("bigint").alias("rival_chains"),
        or_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("rival_revenue_kes"),
        (competitor_count - F.col("competition_within_1km")).alias("survey_difference"),
        score.cast("int").alias("competition_score"),
        *nearest_columns,
    )


def build_country_grid(radius_km: float) -> Grid:
    """Build a spatial grid that supports radius searches anywhere in the country."""
    return Grid(radius_km, max(map(abs, LATITUDE_RANGE)))


def _project_sites_to_grid(sites: DataFrame, measure_col: str) -> DataFrame:
    """Materialize the grid coordinates, ID and one measure of sites within the country bounds."""
    return materialize(project_to_grid(sites, "location_id", measure_col))
