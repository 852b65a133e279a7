"""Phased rollout plan: which sites to open and the population coverage that each opening adds."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from catchment.functions.measures import as_double, or_zero, percent, round_score
from catchment.operators.combine import build_county_lookup, join_by_county
from catchment.operators.ranking import window_aggregate
from catchment.operators.spatial import distance_km
from catchment.sites.places import project_to_grid
from catchment.sites.proximity import build_country_grid
from catchment.sources.scratch import materialize
from catchment.sources.tables import create_small_dataframe

MIN_INFRASTRUCTURE_SCORE = 50

# Sites whose monthly net revenues differ by at most this amount are treated as tied.
NET_REVENUE_TOLERANCE_KES = 0.001

_PICKS_SCHEMA = """pick_no int, phase int, location_id string, county_name string, tier int,
    net_monthly_kes double, y bigint, x bigint"""


class RolloutRules(NamedTuple):
    """Rollout settings: picks per phase, maximum picks per county and store coverage radius."""

    phase_sizes: Sequence[int] = (12, 13, 15)
    per_county: int = 3
    reach_km: float = 25.0


def get_rollout_candidates(
    sites: DataFrame,
    cannibalisation: DataFrame,
    counties: DataFrame,
    priorities: DataFrame,
) -> DataFrame:
    """Return in-bounds sites with positive net revenue in tiered counties with enough infrastructure."""
    counties = build_county_lookup(
        counties, county_name="county_name", score="infrastructure_score"
    )
    eligible_counties = counties.filter(round_score("score") > MIN_INFRASTRUCTURE_SCORE)
    tiers = priorities.groupBy("county_name").agg(F.min("tier").alias("tier"))
    net_revenue = (
        as_double("estimated_monthly_potential_kes") - F.col("cannibalised_kes") / 12
    )
    net_revenue_df = cannibalisation.select(
        "location_id", net_revenue.alias("net_monthly_kes")
    )
    grid_sites = project_to_grid(sites, "location_id", "county").join(
        net_revenue_df, "location_id"
    )
    return (
        join_by_county(
            grid_sites, "county", eligible_counties.join(tiers, "county_name")
        )
        .filter("tier IS NOT NULL AND net_monthly_kes > 0")
        .select("location_id", "county_name", "tier", "net_monthly_kes", "y", "x")
    )


def plan_rollout(
    candidates: DataFrame,
    stores: DataFrame,
    towns: DataFrame,
    rules: RolloutRules = RolloutRules(),
) -> DataFrame:
    """Return one row per pick, with cumulative net revenue and town population coverage.

    Each pick takes the remaining site with the highest net revenue whose county has a tier no
    greater than the phase and is below its cap. Ties go to the smallest ID. A pick with no
    eligible site is skipped.
    """
    pick_rows = _select_sites_greedily(
        _shortlist_sites_per_county(
            materialize(candidates), rules.per_county
        ).collect(),
        rules,
    )
    picks = create_small_dataframe(candidates.sparkSession, pick_rows, _PICKS_SCHEMA)
    all_stores = (
        project_to_grid(stores)
        .withColumn("pick_no", F.lit(0))
        .union(picks.select("y", "x", "pick_no"))
    )
    running_window = Window.orderBy("pick_no")
    population = F.sum("inhabitants")
    return (
        picks.join(
            _population_by_first_covering_pick(towns, all_stores, rules.reach_km),
            "pick_no",
            "full",
        )
        .select(
            *picks.drop("y", "x").columns,
            F.sum("net_monthly_kes").over(running_window).alias("cumulative_net_kes"),
            percent(
                or_zero(F.sum("reached").over(running_window)),
                window_aggregate(population),
            ).alias("coverage_pct"),
        )
        .dropna(subset="location_id")
    )


def _shortlist_sites_per_county(
    candidates: DataFrame, max_per_county: int
) -> DataFrame:
    """Prune the candidates to the few sites in each county that could be picked.

    Spark applies the rank filter as a group limit before the shuffle, so no task receives all of
    a county's rows.
    """

    def top_n_per_group(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("net_monthly_kes"), "location_id"
        )
        ranked = df.withColumn("place", F.row_number().over(window))
        return ranked.filter(F.col("place") <= max_per_county).drop("place")

    cutoff = (F.min("net_monthly_kes") - NET_REVENUE_TOLERANCE_KES).alias("border")
    county_cutoffs = (
        top_n_per_group(candidates, "county_name").groupBy("county_name").agg(cutoff)
    )
    above_cutoff = candidates.join(county_cutoffs, "county_name").filter(
        "net_monthly_kes >= border"
    )
    return top_n_per_group(above_cutoff, "county_name", "net_monthly_kes").select(
        candidates.columns
    )


def _select_sites_greedily(sites: list[Row], rules: RolloutRules) -> list[tuple]:
    phases = (
        phase for phase, size in enumerate(rules.phase_sizes, 1) for _ in range(size)
    )
    picks, county_counts = [], Counter()
    for pick_no, phase in enumerate(phases, 1):
        eligible = [
            s
            for s in sites
            if s.tier <= phase and county_counts[s.county_name] < rules.per_county
        ]
        if eligible:
            cutoff = (
                max(site.net_monthly_kes for site in eligible)
                - NET_REVENUE_TOLERANCE_KES
            )
            top_sites = (site for site in eligible if site.net_monthly_kes >= cutoff)
            site = min(top_sites, key=lambda site: site.location_id)
            sites.remove(site)
            county_counts[site.county_name] += 1
            picks.append((pick_no, phase, *site))
    return picks


def _population_by_first_covering_pick(
    towns: DataFrame, stores: DataFrame, radius_km: float
) -> DataFrame:
    """Sum town ``inhabitants`` by the first ``pick_no`` that covers the town (null if uncovered)."""
    grid = build_country_grid(radius_km)
    store_cells = stores.select(grid.cells_around(), "*").toDF(
        "zone", "shop_y", "shop_x", "pick_no"
    )
    first_picks = (
        project_to_grid(towns, "town_id")
        .join(store_cells, grid.cell() == F.col("zone"))
        .filter(distance_km("y", "x", "shop_y", "shop_x") <= radius_km)
        .groupBy("town_id")
        .agg(F.min("pick_no").alias("pick_no"))
    )
    return (
        towns.join(first_picks, "town_id", "left")
        .groupBy("pick_no")
        .agg(F.sum("inhabitants").alias("inhabitants"))
        .withColumn("reached", F.when(F.isnotnull("pick_no"), F.col("inhabitants")))
    )
