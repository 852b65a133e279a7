"""Test the expansion study on three counties against manually calculated expected values."""

from datetime import date
from decimal import Decimal
from math import sqrt

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.tables import create_small_dataframe
from catchment.study import counties, dashboard, outlook, priority
from catchment.study.correlations import compute_indicator_correlations
from catchment.study.leaderboards import build_leaderboards
from tests.rows import RawTableBuilder, assert_table, make_records, materialize_tables

COUNTIES = make_records(
    """county_id county_name population_2023 avg_household_income_kes urbanization_rate
    road_infrastructure_score public_transport_score internet_penetration latitude longitude""",
    ("K1", "North", 99, 1000, 50, 10, 10, 0, 1, 36),
    ("K2", "South", 199, 500, 25, 5, 10, 0, 2, 37),
    ("K3", "West", 398, 250, 0, 3, 5, 1, 3, 38),
)
# South is missing the latest month, and West has no economic data.
ECONOMY = make_records(
    """county year_month inflation_rate unemployment_rate retail_sales_index gdp_growth_rate
    consumer_confidence_index""",
    ("North", "2025-10", 4, 7, 100, 5, 10),
    ("north", "2025-11", 6, 7, 100, 5, 30),
    (" NORTH", "2025-12", 8, 7, 100, 5, 20),
    ("South", "2025-11", 6, 3, 160, 5, 20),
)
# November is the latest sales month: October is earlier, and 2035 is after the as-of date.
SALES = make_records(
    "store_county customer_id final_price_kes transaction_date",
    ("North", "C1", 3_000_000, "2025-11-01"),
    ("north", "ANONYMOUS", 2_000_000, "2025-11-30 23:59:59"),
    ("South", "C2", 2_000_000, "2025-11-15"),
    ("West", None, 1_000_000, "2025-11-15"),
    ("West", "C3", 9, "2025-10-31 23:59:59"),
    ("West", "C3", 9, "2035-01-01"),
)
NORTH_ROI = 0.3 + 0.25 * 2 / 3 + 0.25 / 3 + 0.1
SOUTH_ROI = 0.15 + 0.25 * 0.5 / 3 + 0.25 / 2 + 0.05
WEST_ROI = 0.075 + 0 + 0.25 + 0


@pytest.fixture(scope="module")
def silver(spark):
    competitor_rows = [
        (1, "R1", "North"),
        (2, "R1", "North"),
        (3, "R2", "north"),
        (4, "R2", "South"),
    ]
    tables = RawTableBuilder(spark).silver(
        gis_counties=COUNTIES,
        economic=ECONOMY,
        pos=[sale | {"transaction_id": i} for i, sale in enumerate(SALES)],
        stores=make_records(
            "store_id store_name county", ("S1", "One", " north"), ("S2", "Two", "Far")
        ),
        competitors=make_records("competitor_id", ("R1",), ("R2",)),
        competitor_stores=make_records(
            "store_id competitor_id county", *competitor_rows
        ),
        crm=make_records(
            "customer_id customer_status lifetime_value_kes purchase_frequency_monthly",
            ("C1", " ACTIVE", 100, 1),
            ("C2", "Inactive", 201, 2),
        ),
    )
    return materialize_tables(tables)


@pytest.fixture(scope="module")
def ranked(silver):
    return materialize_tables(
        {"ranked": priority.rank_counties(silver, DEFAULT_AS_OF)}
    )["ranked"]


def test_county_master_table(silver):
    assert_table(
        counties.build_county_master(silver),
        """county_id string, own_stores bigint, rival_chains bigint, inflation_rate decimal(5,2),
        has_economic_data boolean, market_gap_score double, market_gap_rank int,
        infrastructure_composite double, market_size_kes decimal(38,2)""",
        ("K1", 1, 2, 8, True, 0.3 * 99 / 398 + 0.1 + 0.125 + 0.25 / 3, 3, 7.0, 99_000),
        ("K2", 0, 1, None, False, 0.575, 2, 5.0, 99_500),
        ("K3", 0, 0, None, False, 0.8, 1, 3.0, 99_500),
    )


def test_resilience_scores_single_month_as_zero_volatility(silver):
    assert_table(
        counties.score_resilience(silver["economic"]),
        """county_key string, inflation_volatility double, confidence_volatility double,
        resilience_score double, resilience_rank int""",
        ("north", 2.0, 10.0, (0.98 + 1 + 0.5 + 1) / 4, 2),
        ("south", None, None, (1 + 1 + 0.8 + 1) / 4, 1),
    )


def test_priority_puts_the_median_county_in_the_second_tier(ranked):
    assert_table(
        ranked,
        """county_name string, unique_customers bigint, roi_potential_score double,
        resilience_score double, expansion_priority_score double, tier int, priority_rank int""",
        ("North", 2, NORTH_ROI, 0.87, 0.582, 1, 1),
        ("South", 1, SOUTH_ROI, 0.95, 0.4 * SOUTH_ROI + 0.3325 + 0.0125, 2, 2),
        ("West", 0, WEST_ROI, None, 0.3125, 3, 3),
    )


def test_stress_test_does_not_scale_missing_resilience(ranked):
    assert_table(
        priority.stress_test_ranking(
            ranked, resilience_factor=0.2, roi_factor=0.5, top=2
        ),
        """county_name string, inflation_score double, income_score double, base_rank int,
        inflation_rank int, income_rank int, stable boolean""",
        ("North", 0.3384, 0.452, 1, 1, 1, True),
        ("South", 0.4 * SOUTH_ROI + 0.079, 0.2 * SOUTH_ROI + 0.345, 2, 3, 2, False),
        ("West", 0.3125, 0.2475, 3, 2, 3, False),
    )


def test_infrastructure_trend_fits_three_counties_exactly(silver):
    monthly_sales_df = summarise_monthly_by_county(silver["pos"], DEFAULT_AS_OF)
    sample_points = ((point_no, 4 * point_no / 99) for point_no in range(100))
    assert_table(
        counties.fit_infrastructure_trend(silver["gis_counties"], monthly_sales_df),
        """point_no int, infrastructure_composite double, trend_revenue_millions double,
        counties_fitted bigint, correlation double""",
        *(
            (point_no, 3 + x, 1 + x * x / 4, 3, 8 / sqrt(8 * 26 / 3))
            for point_no, x in sample_points
        ),
    )


def test_leaderboards_break_ties_by_name(silver):
    assert_table(
        build_leaderboards(silver, DEFAULT_AS_OF, length=1),
        "measure string, position int, county_name string, amount double",
        ("population", 1, "West", 398.0),
        ("market_size_kes", 1, "South", 99_500.0),
        ("market_gap_score", 1, "West", 0.8),
        ("infrastructure_composite", 1, "North", 7.0),
        ("total_revenue_kes", 1, "North", 5e6),
        ("avg_transaction_value_kes", 1, "North", 2.5e6),
        ("avg_ltv_kes", 1, "North", 150.5),
        ("retention_rate", 1, "North", 50.0),
        ("resilience_score", 1, "South", 0.95),
        ("inflation_volatility", 1, "North", 2.0),
    )


def test_dashboard_filters_to_one_month_and_stores_in_known_counties(silver):
    north_score = 0.4 * (0.4 + 0.35 * 99 / 398 + 0.25 / 3) + 0.175 + 0.0175
    assert_table(
        dashboard.build_county_feed(silver, date(2025, 10, 9)),
        """county_name string, total_revenue_kes decimal(38,2), active_customers bigint,
        avg_purchase_frequency double, income_score double, competition_ratio double, tier int""",
        ("North", None, 1, 1.5, 0.85 * north_score, 1.0, 2),
        ("South", None, None, None, 0.85 * 0.3875, 1.0, 3),
        ("West", 9, None, None, 0.85 * 0.4625, 0.0, 1),
    )
    assert_table(
        dashboard.build_map_points(silver),
        "point_type string, point_id string, label string, latitude decimal(10,6), score double",
        ("store", "S1", "One", 1, None),
        ("expansion", "K1", "North", 1, north_score),
        ("expansion", "K2", "South", 2, 0.3875),
        ("expansion", "K3", "West", 3, 0.4625),
    )


def test_correlations_keep_a_row_for_constant_indicators(silver):
    correlations_df = compute_indicator_correlations(silver["economic"])
    assert correlations_df.count() == 3 * 15
    assert_table(
        correlations_df.filter("indicator_b = 'inflation_rate'"),
        """level string, county_key string, indicator_a string, observations bigint,
        correlation double""",
        ("all", "*", "consumer_confidence_index", 4, 0.5),
        ("all", "*", "gdp_growth_rate", 4, None),
        ("county", "north", "consumer_confidence_index", 3, 0.5),
        ("county", "north", "gdp_growth_rate", 3, None),
        ("county", "south", "consumer_confidence_index", 1, None),
        ("county", "south", "gdp_growth_rate", 1, None),
    )


def test_classifies_risk_and_return(silver, ranked):
    resilience_df = counties.score_resilience(silver["economic"])
    master_df = counties.build_county_master(silver)
    assert_table(
        outlook.classify_risk_and_return(ranked, resilience_df, master_df),
        """county_name string, return_class string, risk_class string, portfolio_role string,
        has_complete_data boolean, complete_counties bigint""",
        ("North", "High", "High", None, True, 1),
        ("South", "Moderate", "Low", "Safe secondary", False, 1),
        ("West", "Low", "Unknown", None, False, 1),
    )


def test_retention_counts_repeat_purchases_at_any_store(raw):
    silver = raw.silver(
        stores=make_records(
            "store_id county", ("S1", "North"), ("S2", "north"), ("S3", "South")
        ),
        pos=make_records(
            "customer_id store_id transaction_date",
            *(("C1", store_id, "2024-01-01") for store_id in ("S1", "S2", "S3")),
            ("C1", "unlisted", "2025-12-31"),
            ("C2", "S1", "2024-12-31"),
            ("C2", "S1", "2026-01-01"),
            ("C3", "S1", "2025-01-01"),
            ("ANONYMOUS", "S1", "2024-06-01"),
        ),
    )
    assert_table(
        outlook.compute_yearly_retention(silver["pos"], silver["stores"], 2025),
        "county_key string, customers bigint, retained_customers bigint",
        ("north", 2, 1),
        ("south", 1, 1),
    )


def test_scorecard_target_is_met_only_above_threshold(spark):
    metrics_df = create_small_dataframe(
        spark,
        [
            ("a", 1, True, 15.0, 50.0, Decimal(2_000_000), 10, 7),
            ("b", 2, True, 0.0, 50.1, Decimal("2000000.01"), 10, 8),
            ("c", 1, False, 15.1, 50.1, Decimal(3_000_000), 1, 1),
            ("d", None, True, None, None, None, None, None),
        ],
        """county_name string, tier int, stable boolean, market_share_percentage double,
        infrastructure_score double, monthly_revenue decimal(38,2), customers bigint,
        retained_customers bigint""",
    )
    monthly_revenue_df = metrics_df.selectExpr(
        "county_name AS county", "2025 AS year", "monthly_revenue"
    )
    retention_df = metrics_df.selectExpr(
        "county_name AS county_key", "customers", "retained_customers"
    )
    assert_table(
        outlook.build_success_scorecard(
            *[metrics_df] * 4, monthly_revenue_df, retention_df, 2025
        ),
        """county_name string, customers_2024 bigint, retention_pct double, revenue_met int,
        retention_met int, share_met int, infrastructure_met int, on_track boolean""",
        ("a", 10, 70.0, 0, 0, 0, 0, False),
        ("b", 10, 80.0, 1, 1, None, 1, True),
        ("c", 1, 100.0, 1, 1, 1, 1, False),
        ("d", 0, None, 0, 0, None, 0, False),
    )
