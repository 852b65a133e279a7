"""Compare proximity jobs with all-pairs brute force on dense clusters, chains and boundaries."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment.business import DEFAULT_AS_OF
from catchment.operators import spacing
from catchment.operators.spatial import Grid
from catchment.sites import proximity, queries
from catchment.sites.cannibalisation import estimate_cannibalisation
from catchment.sources.tables import create_small_dataframe
from tests.rows import collect_by_key, collect_column_by_key

SCHEMA = (
    "location_id string, latitude decimal(10,6), longitude decimal(10,6),"
    " estimated_daily_traffic int, estimated_monthly_potential_kes decimal(18,2)"
)


@pytest.fixture(scope="module")
def sites():
    """Return synthetic sites in ID order. Coordinates are generated in microdegrees."""
    rng = random.Random(0)

    def scatter(count, y, x, max_offset):
        return [
            (
                y + rng.randint(-max_offset, max_offset),
                x + rng.randint(-max_offset, max_offset),
            )
            for _ in range(count)
        ]

    equator_cluster = scatter(1500, 0, 36_000_000, 16_000)
    dense_clusters = scatter(400, 3_000, 36_004_000, 40) + scatter(
        150, 9_000, 36_009_000, 6
    )
    colocated = [(-2_000_000, 38_000_000)] * 90 + scatter(
        20, -2_000_000, 38_000_000, 12_000
    )
    sparse = scatter(500, 3_800_000, 40_000_000, 150_000)
    equidistant = [(1_000_000, 35_000_000 + step) for step in (0, 700, -700)]
    radius_boundary = [
        (-4_500_000 + step, 41_000_000) for step in (0, 8_993, 8_993 + 8_994)
    ]
    points = equator_cluster + dense_clusters + colocated + sparse
    points += equidistant + radius_boundary
    rng.shuffle(points)
    values = [rng.randrange(-3, 40) for _ in points]

    # In this 100 km chain each site outranks the next, so each selection depends on the last.
    chain = [(2_000_000, 34_000_000 + 5_000 * step) for step in range(180)]
    return [
        (
            f"L{i:05d}",
            Decimal(y).scaleb(-6),
            Decimal(x).scaleb(-6),
            value,
            Decimal(value),
        )
        for i, ((y, x), value) in enumerate(
            zip(points + chain, values + [7] * len(chain))
        )
    ]


@pytest.fixture(scope="module")
def table(spark, sites):
    out_of_bounds = ("abroad", Decimal(0), Decimal(0), 1, Decimal(1))
    return create_small_dataframe(spark, [*sites, out_of_bounds], SCHEMA)


def compute_pairwise_distances(sites):
    lat, lon = (np.radians([float(site[axis]) for site in sites]) for axis in (1, 2))
    sin_y = np.sin((lat[:, None] - lat) / 2)
    sin_x = np.sin((lon[:, None] - lon) / 2)
    km = (
        2
        * 6371
        * np.arcsin(np.sqrt(sin_y**2 + np.outer(np.cos(lat), np.cos(lat)) * sin_x**2))
    )
    np.fill_diagonal(km, np.inf)
    return km


def reference_blocking_sites(sites):
    """Map each site ID to its blocking site, or None, using sequential greedy selection.

    ``sites`` must be in ID order so that ties are broken by ID.
    """
    km = compute_pairwise_distances(sites)
    selected = []
    blocked_by = {}
    for i in sorted(range(len(sites)), key=lambda i: -sites[i][4]):
        blocker = next((j for j in selected if km[i, j] <= 1), None)
        blocked_by[sites[i][0]] = None if blocker is None else sites[blocker][0]
        if blocker is None:
            selected.append(i)
    return blocked_by


def test_neighbour_stats_match_brute_force(table, sites):
    actual = collect_by_key(proximity.compute_neighbour_stats(table), "location_id")
    traffic = np.array([site[3] for site in sites])
    assert len(actual) == len(sites)
    for site, km in zip(sites, compute_pairwise_distances(sites)):
        in_radius = km <= 1
        nearest_idx = np.argmax(in_radius & (km <= km.min() + 1e-6))
        nearest = (None, None)
        if in_radius.any():
            nearest = (sites[nearest_idx][0], pytest.approx(km[nearest_idx], abs=1e-9))
        assert tuple(actual[site[0]])[1:] == (
            in_radius.sum(),
            traffic[in_radius].sum(),
            *nearest,
        )


def test_trade_areas_match_connected_components(table, sites):
    adjacency = compute_pairwise_distances(sites) <= 1
    expected = {}
    for start in range(len(sites)):
        if sites[start][0] in expected:
            continue
        members, frontier = {start}, [start]
        while frontier:
            frontier = list(
                set(np.flatnonzero(adjacency[frontier].any(axis=0))) - members
            )
            members.update(frontier)
        area = (
            sites[start][0],
            len(members),
            sum(sites[member][3] for member in members),
        )
        expected |= {sites[member][0]: area for member in members}
    actual = collect_by_key(proximity.assign_trade_areas(table), "location_id")
    assert {key: tuple(row)[1:] for key, row in actual.items()} == expected


def test_portfolio_matches_greedy_selection(table, sites):
    actual = collect_by_key(proximity.select_portfolio(table), "location_id")
    assert {
        key: row.blocked_by for key, row in actual.items()
    } == reference_blocking_sites(sites)
    assert all(row.selected == (row.blocked_by is None) for row in actual.values())


def test_spacing_converges_in_few_passes_on_dense_ordered_chain(spark, monkeypatch):
    passes, original_tiles = [], spacing._tiles
    monkeypatch.setattr(
        spacing, "_tiles", lambda *args: passes.append(1) or original_tiles(*args)
    )
    # 100 km of sites ten metres apart: 99 steps are within a kilometre, and 100 are not.
    chain = spark.range(10_000).selectExpr("id", "0L AS y", "34000000 + 90 * id AS x")
    selected = spacing.select_spaced_points(
        chain, ["id"], proximity.build_country_grid(1)
    )
    assert sorted(row.id for row in selected.collect()) == list(range(0, 10_000, 100))
    assert len(passes) <= 4


def test_nearby_competition_matches_brute_force(spark, sites):
    own_stores = sites[:7]
    competitors = sites[7:1500]
    candidates = sites[1500:]
    schema = "store_id string, latitude decimal(10,6), longitude decimal(10,6), competitor_id int"
    schema += ", estimated_monthly_revenue_kes decimal(18,2)"
    df = create_small_dataframe(spark, candidates, SCHEMA).withColumn(
        "competition_within_1km", F.lit(2)
    )
    result = proximity.compute_nearby_competition(
        df,
        create_small_dataframe(spark, competitors, schema),
        create_small_dataframe(spark, own_stores, schema),
    )

    def find_nearest(stores, km):
        nearest_idx = np.argmax(km <= km.min() + 1e-6)
        return stores[nearest_idx][0], pytest.approx(km[nearest_idx], abs=1e-9)

    expected = {}
    for site, km in zip(candidates, compute_pairwise_distances(sites)[1500:]):
        nearby = [competitors[index] for index in np.flatnonzero(km[7:1500] <= 1)]
        totals = (
            len(nearby),
            len({store[3] for store in nearby}),
            sum(store[4] for store in nearby),
        )
        score = [80, 40, 40, 20, 20, 0][min(len(nearby), 5)]
        nearest = *find_nearest(competitors, km[7:1500]), *find_nearest(
            own_stores, km[:7]
        )
        expected[site[0]] = (site[0], *totals, len(nearby) - 2, score, *nearest)
    assert collect_by_key(result, "location_id") == expected


def test_portfolio_matches_greedy_selection_on_sample_data(spark, sample):
    sites = sample.answers.query(
        "SELECT location_id, latitude, longitude, 0, estimated_monthly_potential_kes"
        " FROM silver_gis_locations JOIN site_format_potential USING (location_id)"
        " WHERE latitude BETWEEN -4.5 AND 4 AND longitude BETWEEN 34 AND 41 ORDER BY 1",
        "site_format_potential",
    ).fetchall()
    actual = queries.site_portfolio(spark, sample.warehouse.folder)
    assert collect_column_by_key(
        actual, "location_id", "blocked_by"
    ) == reference_blocking_sites(sites)


def test_grid_rejects_high_latitudes():
    with pytest.raises(ValueError):
        Grid(radius_km=1, max_latitude=60)


def test_cannibalisation_increases_with_size_and_decreases_with_distance(raw):
    def make_site(n, **overrides):
        defaults = {"latitude": 1, "longitude": 36, "estimated_daily_traffic": 9}
        return (
            defaults
            | {"location_id": f"LOC-NOR-{n}", "property_size_sqm": 100}
            | overrides
        )

    silver = raw.silver(
        gis_counties=[
            {"county_id": "K1", "county_name": "North", "latitude": 1, "longitude": 36}
        ],
        stores=[{"store_id": "S1", "size_sqm": 100}],
        crm=[{"customer_id": "C1"}],
        pos=[
            {"customer_id": "C1", "final_price_kes": 1200},
            {"customer_id": "ANONYMOUS", "final_price_kes": 240},
            {
                "customer_id": "C1",
                "final_price_kes": 9999,
                "transaction_date": "2024-12-31",
            },
        ],
        gis_locations=[
            make_site(1),
            make_site(2, property_size_sqm=300),
            make_site(3, latitude=2),
            make_site(4, county="Far"),
            make_site(5, estimated_daily_traffic=0),
        ],
    )
    actual = collect_by_key(
        estimate_cannibalisation(silver, DEFAULT_AS_OF), "location_id"
    )
    baseline, larger, remote = (
        actual[f"LOC-NORT-{n}"].cannibalised_monthly_kes for n in (1, 2, 3)
    )
    assert (baseline, larger) == pytest.approx((120 / 2, 120 * 3 / 4))
    assert 20 / 2 < remote < baseline / 4
    assert actual["LOC-NORT-1"].most_affected_store_id == "S1"
    assert (
        actual["LOC-FAR-4"].cannibalised_monthly_kes
        == actual["LOC-FAR-4"].stores_affected
        == 0
    )
    no_traffic = actual["LOC-NORT-5"]
    assert (no_traffic.exposed_monthly_kes, no_traffic.cannibalised_monthly_kes) == (
        baseline,
        0,
    )


def test_cannibalisation_covers_every_site_in_corrupted_data(spark, corrupted):
    df = queries.candidate_site_cannibalisation(spark, corrupted.warehouse.folder)
    actual = collect_by_key(df, "location_id")
    assert actual.keys() == {
        row[0] for row in corrupted.answers.result("silver_gis_locations")[1]
    }
    for row in actual.values():
        assert 0 <= (row.most_affected_loss_kes or 0) <= row.cannibalised_monthly_kes
        assert row.cannibalised_monthly_kes <= row.exposed_monthly_kes < np.inf
        assert (row.cannibalisation_rate or 0) <= 1
