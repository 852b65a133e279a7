"""Test the gold marts: hand-computed results, threshold boundaries and refreshes."""

from datetime import date

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.gold.tables import DAILY_MARTS, MARTS, derive_gold
from catchment.plans.gold_refresh import IncompleteSilverError, refresh_gold
from catchment.reports.counties import summarise_competition
from catchment.reports.locations import (
    get_top_recommended_sites,
    summarise_by_county_and_format,
)
from tests.rows import collect_by_key, collect_column_by_key

RICH_COUNTY = {
    "county_id": "K1",
    "county_name": "North",
    "population_2023": 150_000,
    "area_sqkm": 10,
    "avg_household_income_kes": 300_000,
    "urbanization_rate": 80,
    "road_infrastructure_score": 9,
    "public_transport_score": 8,
    "internet_penetration": "0.5",
}


def build_marts(raw, **tables):
    return derive_gold(raw.silver(**tables), DEFAULT_AS_OF)


def test_top_customers_get_highest_value_score(raw):
    lines = [
        {"customer_id": f"C{rank}", "transaction_id": f"T{rank}{visit}"}
        | {"transaction_date": f"2025-{rank + 7:02d}-01", "payment_method": " m-PESA"}
        for rank in range(1, 6)
        for visit in range(rank)
    ]
    customer_ids = [f"C{rank}" for rank in range(1, 7)] + ["ANONYMOUS"]
    crm = [
        {"customer_id": customer_id, "registration_date": "2025-11-30"}
        for customer_id in customer_ids
    ]
    gold = build_marts(raw, pos=[*lines, {"customer_id": "ANONYMOUS"}], crm=crm)
    customers = collect_by_key(gold["customer_value"], "customer_id")
    assert {
        customer_id: (c.customer_value_score, c.value_tier)
        for customer_id, c in customers.items()
    } == {
        "C1": (20, "Bronze"),
        "C2": (40, "Bronze"),
        "C3": (60, "Silver"),
        "C4": (80, "Gold"),
        "C5": (100, "Platinum"),
    }
    at_risk_customer = customers["C3"]
    assert (
        at_risk_customer.days_since_last_purchase,
        at_risk_customer.churn_risk_flag,
    ) == (91, 1)
    assert (at_risk_customer.customer_tenure_months, at_risk_customer.mpesa_ratio) == (
        1,
        1,
    )


def test_scores_high_income_county_without_competitors_end_to_end(raw):
    good_site = {
        "visibility_score": 9,
        "accessibility_score": 9,
        "parking_capacity": 50,
    }
    gold = build_marts(
        raw,
        gis_counties=[RICH_COUNTY],
        stores=[{"store_id": "S1", "county": " NORTH "}],
        gis_locations=[
            good_site | {"location_id": "LOC-NOR-2", "property_size_sqm": 501},
            good_site | {"location_id": "LOC-NOR-1", "estimated_daily_traffic": 100},
            good_site | {"location_id": "LOC-ELS-1", "county": "Elsewhere"},
            {
                "location_id": "LOC-NOR-3",
                "visibility_score": 10,
                "parking_capacity": 20,
            },
        ],
    )
    county = gold["dim_county"].first()
    assert (county.infrastructure_score, county.market_attractiveness_score) == (
        61.5,
        120,
    )
    assert (county.risk_score, county.final_location_score, county.risk_flag) == (
        None,
        None,
        0,
    )

    # In double precision, (2 - 1 / 1.5) * 1.5 is slightly above 2 and would round up to 3 stores.
    gap = gold["market_gap"].first()
    assert (gap.estimated_new_stores_needed, gap.customer_penetration_gap) == (
        2,
        45_000,
    )
    assert gap.opportunity_score == pytest.approx(20 + 30 + 900 + 15)
    assert gap.recommended_action == "High Priority - Open New Store"

    sites_df = gold["location_scoring"]
    assert collect_column_by_key(sites_df, "location_id", "recommendation") == {
        "LOC-NORT-1": "Recommended",
        "LOC-NORT-2": "Recommended",
        "LOC-NORT-3": "Consider",
        "LOC-ELSE-1": "Insufficient data",
    }
    top_sites = get_top_recommended_sites(sites_df).collect()
    assert [row[:2] for row in top_sites] == [(1, "LOC-NORT-1"), (2, "LOC-NORT-2")]
    assert (top_sites[0].overall_location_score, top_sites[0][-1]) == (
        pytest.approx(101.6),
        75_000,
    )
    formats_df = summarise_by_county_and_format(sites_df).filter(
        "summary_by = 'format'"
    )
    counts = collect_column_by_key(formats_df, "group_value", "locations")
    assert counts == {"Supermarket": 1, "Express Store": 1}


def test_concentration_at_threshold_gets_lower_class(raw):
    names = {"R1": "Zed", "R2": "Abe", "R3": None, "R4": "Bee"}
    competitors = [
        {"competitor_id": key, "competitor_name": name} for key, name in names.items()
    ]
    competitor_stores = [
        {"store_id": n, "competitor_id": key} for n, key in enumerate(["R1", *names])
    ]
    gold = build_marts(
        raw,
        gis_counties=[RICH_COUNTY],
        competitors=competitors,
        competitor_stores=competitor_stores,
    )
    intensity_df = gold["competitive_intensity"]
    county = intensity_df.first()
    assert (county.herfindahl_index, county.top_3_competitors) == (
        0.2,
        "Zed (2), Abe (1), Bee (1)",
    )
    classes = collect_column_by_key(
        summarise_competition(intensity_df), "summary_by", "group_value"
    )
    assert classes == {
        "concentration": "Fragmented",
        "strategy": "Enter - Low Competition",
    }


def test_store_exactly_20_percent_below_county_average_is_not_underperforming(raw):
    revenues = {"S1": "0.24", "S2": "0.36"}
    performance_df = build_marts(
        raw,
        stores=[{"store_id": store_id} for store_id in (*revenues, "idle")],
        pos=[
            {"store_id": store_id, "final_price_kes": amount}
            for store_id, amount in revenues.items()
        ]
        + [
            {
                "customer_id": "ANONYMOUS",
                "transaction_id": "T0",
                "transaction_date": "2024-01-03",
            }
        ],
    )["store_performance"]
    stores = collect_by_key(performance_df, "store_id")
    assert stores.keys() == revenues.keys()
    assert (stores["S1"].vs_county_average, stores["S1"].underperforming_flag) == (
        -20,
        0,
    )
    assert (stores["S1"].opening_date, stores["S2"].efficiency_score) == (
        date(2024, 1, 1),
        100,
    )


def test_gold_refresh_requires_complete_silver_layer(sample, layer):
    silver = dict(sample.warehouse.silver.snapshot())
    del silver["economic"]
    with pytest.raises(IncompleteSilverError, match="economic"):
        refresh_gold(silver, layer, DEFAULT_AS_OF)
    assert not layer.snapshot()


def test_daily_refresh_replaces_daily_marts_and_registers_all_views(
    spark, sample, layer
):
    before = layer.store(**sample.warehouse.gold.snapshot())
    silver = sample.warehouse.silver.snapshot()
    after = refresh_gold(silver, layer, date(2026, 1, 1), marts=DAILY_MARTS)
    assert {name for name in MARTS if after.folders(name) != before.folders(name)} == {
        *DAILY_MARTS
    }

    max_recency_expr = "max(days_since_last_purchase)"
    expected_days = before["customer_value"].selectExpr(max_recency_expr).first()[0] + 1
    assert (
        spark.sql(f"SELECT {max_recency_expr} FROM gold_customer_value").first()[0]
        == expected_days
    )
    assert spark.table("gold_dim_county").count() == before["dim_county"].count()
