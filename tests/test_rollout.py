"""Tests for open-store filtering and the phased rollout plan for new stores."""

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.sites import places, queries
from catchment.sites.rollout import RolloutRules, plan_rollout
from catchment.sources.schemas import MAP_SCHEMAS
from catchment.sources.tables import create_small_dataframe
from tests.rows import assert_table, collect_column_by_key


def test_store_is_open_on_opening_date_but_not_on_closing_date(spark):
    store_dates = {
        "A": ("2025-12-31", "2026-01-01"),
        "B": ("2026-01-01", None),
        "C": ("N/A", "12/31/2025"),
    }
    register = [
        (store_id, "1", "36", *dates, None) for store_id, dates in store_dates.items()
    ]
    stores = places.get_open_stores(
        create_small_dataframe(spark, "ABCD", "store_id string"),
        create_small_dataframe(spark, register, MAP_SCHEMAS["store_register_raw"]),
        DEFAULT_AS_OF,
    )
    assert collect_column_by_key(stores, "store_id", "latitude") == {"A": 1, "D": None}


def test_rollout_respects_phases_county_limits_and_tie_tolerance(spark):
    candidates = [
        ("B", "North", 1, 100.0, 1_000_000, 36_000_000),
        ("C", "North", 1, 100.0, 0, 40_000_000),
        ("A", "North", 1, 99.9995, 0, 40_000_000),
        ("D", "South", 2, 500.0, 2_000_000, 36_000_000),
        ("E", "West", 3, 900.0, 0, 40_000_000),
    ]
    towns = [
        (1, "North", "Served", "10", "0", "36", None),
        (2, "North", "24 km off", "20", "1.22", "36", None),
        (3, " north", "24 KM OFF", "999", "1", "36", None),
        (4, "North", "26 km off", "25", "1.23", "36", None),
        (5, "South", "Ash", "40", "2", "36", None),
        (6, "South", "Unplaced", "5", None, None, None),
        (7, "South", "Miscounted", "-7", "2", "36", None),
    ]
    schema = "location_id string, county_name string, tier int, net_monthly_kes double"
    plan = plan_rollout(
        create_small_dataframe(spark, candidates, f"{schema}, y bigint, x bigint"),
        spark.sql("SELECT 0.0 AS latitude, 36.0 AS longitude"),
        places.clean_towns(
            create_small_dataframe(spark, towns, MAP_SCHEMAS["gis_towns_raw"])
        ),
        RolloutRules(phase_sizes=(3, 2), per_county=2),
    )
    assert_table(
        plan,
        """pick_no int, phase int, location_id string, cumulative_net_kes double,
        coverage_pct double""",
        (1, 1, "A", 99.9995, 10.0),
        (2, 1, "B", 199.9995, 30.0),
        (4, 2, "D", 699.9995, 70.0),
    )


@pytest.mark.parametrize("data", ["sample", "corrupted"])
def test_rollout_matches_greedy_selection_over_all_sites(spark, request, data):
    dataset = request.getfixturevalue(data)
    losses = queries.candidate_site_cannibalisation(spark, dataset.warehouse.folder)
    losses = collect_column_by_key(losses, "location_id", "cannibalised_kes")
    sites = dataset.answers.query(
        "SELECT location_id, c.county_name, tier, estimated_monthly_potential_kes::DOUBLE"
        " FROM silver_gis_locations AS s JOIN site_format_potential USING (location_id)"
        " JOIN gold_dim_county AS c ON lower(trim(c.county_name)) = lower(trim(s.county, ' '))"
        " JOIN expansion_priority USING (county_name) WHERE infrastructure_score > 50"
        " AND s.latitude BETWEEN -4.5 AND 4 AND s.longitude BETWEEN 34 AND 41",
        *("site_format_potential", "gold_dim_county", "expansion_priority"),
    ).fetchall()
    sites = sorted(
        (losses[site_id] / 12 - gross, site_id, *rest)
        for site_id, *rest, gross in sites
    )
    expected = []
    for pick_no, phase in enumerate([1] * 12 + [2] * 13 + [3] * 15, 1):
        selected_counties = [county for *_, county in expected]
        for site in sites:
            if (
                site[0] < 0
                and site[3] <= phase
                and selected_counties.count(site[2]) < 3
            ):
                expected.append((pick_no, -site[0], *site[1:3]))
                sites.remove(site)
                break
    assert expected
    assert_table(
        queries.expansion_rollout_plan(spark, dataset.warehouse.folder),
        "pick_no int, net_monthly_kes double, location_id string, county_name string",
        *expected,
    )
