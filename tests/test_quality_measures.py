"""Test the data quality checks on raw boundary values against hand-calculated results."""

from datetime import date

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.quality import checks
from catchment.quality.assessment import assess_quality
from catchment.quality.checks import CheckedLayer
from catchment.quality.verification import verify_staff
from tests.rows import assert_table, make_records


@pytest.fixture
def bronze(raw):
    return lambda **tables: CheckedLayer("bronze", raw.bronze(**tables), DEFAULT_AS_OF)


def test_crm_metrics(bronze):
    customers = make_records(
        "customer_id email registration_date last_purchase_date",
        ("C1", None, "2019-12-31", "2025-12-31"),
        ("C1", " ", "2026-01-01", "2025-12-31"),
        (None, "", "soon", "2026-01-01"),
        *((f"c{i}", "given", "2020-01-01", None) for i in range(7)),
    )
    assert_table(
        checks.check_crm(bronze(crm=customers)),
        """duplicate_count bigint, duplicate_pct double, email_missing_pct double,
        email_severity string, missing_registration_dates bigint, missing_purchase_dates bigint,
        future_registration_dates bigint, future_purchase_dates bigint,
        purchase_before_registration bigint, invalid_registration_dates bigint,
        date_severity string""",
        (2, 20.0, 30.0, "MEDIUM", 1, 7, 1, 1, 1, 2, "HIGH"),
    )


def test_pos_metrics(bronze):
    line_items = make_records(
        "transaction_date unit_price_kes quantity total_price_kes discount_kes final_price_kes",
        ("2023-01-01", 0, -1, 5, 5, 0),
        ("2025-12-31 23:59:59", "0.01", 0, 5, 0, 5),
        ("2022-12-31 23:59:59", "free", 1, None, 9, "n/a"),
        ("01/01/2026", 1, 1, 1, 0, 1),
        ("2025-02-29", 1, 1, 1, 0, None),
    )
    assert_table(
        checks.check_pos(bronze(pos=[*line_items, {"category": "", "store_id": "s1"}])),
        """negative_amounts bigint, negative_quantities bigint, excessive_discounts bigint,
        zero_unit_prices bigint, avg_line_value double, amount_severity string, valid_dates bigint,
        invalid_format bigint, out_of_range_low bigint, future_dates bigint, latest_date date,
        missing_categories bigint, unique_categories bigint, unique_stores bigint""",
        (0, 1, 0, 1, 4.0, "HIGH", 3, 1, 1, 1, date(2026, 1, 1), 6, 1, 2),
    )


def test_geography_counts_unparseable_values_as_neither_missing_nor_invalid(bronze):
    layer = bronze(
        gis_locations=make_records(
            "latitude longitude", (-4.5, 41), (4.5, None), ("x", "y"), (3, 33)
        ),
        gis_counties=make_records(
            "population_2023 area_sqkm population_density_psqkm unemployment_rate",
            (0, "wide", 10_000, 50),
            (1, None, "10000.01", "50.01"),
        ),
    )
    assert_table(
        checks.check_geography(layer),
        """missing_coords bigint, invalid_coords bigint, avg_latitude double, site_severity string,
        zero_population bigint, extreme_density bigint, high_unemployment bigint,
        extreme_values bigint, data_gaps bigint, county_severity string""",
        (1, 2, 1.0, "HIGH", 1, 1, 1, 1, 1, "MEDIUM"),
    )


def test_economic_metrics(bronze):
    monthly_records = make_records(
        "county year_month year month gdp_growth_rate inflation_rate unemployment_rate",
        ("North", "2023-01", 2023, 1, -10, 20, 50),
        (" north", "2023-02", 2023, 2, 21, -1, 0),
        (" ", "2023-02", 2023, 2, 20, 41, 0),
    )
    assert_table(
        checks.check_economic(bronze(economic=monthly_records)),
        """counties_with_data bigint, unique_months bigint, avg_inflation_rate double,
        min_inflation_rate decimal(5,2), inflation_volatility double, extreme_volatility bigint,
        unrealistic_gdp bigint, unrealistic_inflation bigint, unrealistic_values bigint,
        series_severity string, indicator_severity string""",
        (1, 2, 20.0, -1, 21.0, 1, 1, 1, 1, "MEDIUM", "MEDIUM"),
    )


def test_competitor_metrics(bronze):
    layer = bronze(
        competitor_stores=make_records(
            "estimated_monthly_revenue_kes store_size_sqm",
            *((1000, 1), (50_000, 1), (30_000, 1), (3000, 0), ("Ksh 5", 1), (None, 1)),
        ),
        competitors=make_records(
            "competitor_name competitor_type total_stores",
            ("A", "B", "many"),
            ("A", "B", 0),
        ),
    )
    assert_table(
        checks.check_competitors(layer),
        """stores_with_revenue_data bigint, avg_monthly_revenue double, avg_revenue_per_sqm double,
        extreme_outliers bigint, potential_outliers bigint, revenue_severity string,
        missing_store_counts bigint, missing_market_share bigint, profile_severity string""",
        (5, 21_000.0, 27_000.0, 0, 2, "MEDIUM", 1, 2, "LOW"),
    )


def test_market_coverage_and_orphan_sales_metrics(bronze):
    layer = bronze(
        crm=make_records(
            "customer_id county customer_status",
            *((i, "North", " ACTIVE") for i in range(1000)),
            *(("a", "South", "Active"), ("b", " ", "Active"), ("c", "West", "Churned")),
        ),
        stores=make_records(
            "store_id county", ("S1", "north"), ("S2", "South"), ("S3", "")
        ),
        pos=make_records("store_id", ("S1",), ("s1",), ("s1",), ("S9",)),
    )
    assert_table(
        checks.check_market_coverage(layer),
        """severity string, counties_with_customers bigint, total_our_stores bigint,
        avg_customers_per_store double, markets_without_stores bigint, overserved_markets bigint""",
        ("MEDIUM", 3, 2, 500.5, 1, 1),
    )
    assert_table(
        checks.check_orphan_sales(layer),
        "severity string, stores_matched bigint, store_id_gap bigint, orphaned_pct double",
        ("HIGH", 1, 2, 75.0),
    )


def test_monitoring_treats_value_equal_to_target_as_met(bronze):
    layer = bronze(
        crm=[{"email": ""}] * 19 + [{}],
        pos=[{"final_price_kes": 0}] * 9 + [{"final_price_kes": "x"}],
        economic=make_records(
            "year year_month", *((2023, month) for month in "abca"), (2024, "d")
        ),
    )
    assert_table(
        checks.monitor(layer),
        "metric_name string, current_value double, status string, achievement_pct double",
        (checks.EMAIL_METRIC, 95.0, "MET", 100.0),
        (checks.AMOUNT_METRIC, 90.0, "NEAR_MISS", 9000 / 99.9),
        (checks.COORDINATE_METRIC, None, "FAILED", None),
        (checks.CONTINUITY_METRIC, 25.0, "FAILED", 25.0),
    )


def test_repair_actions_are_ranked_by_severity_then_fault_count(bronze, layer):
    invalid_layer = bronze(
        stores=[{"store_id": "S1"}],
        crm=[
            {"customer_id": n, "email": "given" if n > 3 else None} for n in range(20)
        ],
        pos=make_records(
            "final_price_kes store_id transaction_date product_name",
            (-1, "S9", "2025-01-01", "Tea"),
            (1, "S9", "2035-01-01", "Tea"),
            (1, "S9", "2035-01-01", "Tea"),
        ),
    )
    actions_df = assess_quality([invalid_layer], layer)["repair_actions"]
    assert_table(
        actions_df,
        "priority_rank int, check_name string, fault string, severity string, faults bigint",
        (1, "pos", "negative_amounts", "CRITICAL", 1),
        (2, "orphan_sales", "orphaned_lines", "HIGH", 3),
        (3, "pos", "future_dates", "HIGH", 2),
        (4, "crm", "missing_emails", "MEDIUM", 4),
    )
    assert "clocks" in actions_df.filter("fault = 'future_dates'").first().remedy


def test_staff_verification_metrics(raw):
    staff = make_records(
        "employee_id job_title store_id",
        *[("TL-2021-AAB-0042", "Cashier", "S1")] * 2,
        ("TL2021AAB0043", "Store Manager", "S1"),
        (None, "cashier", None),
    )
    shifts = make_records(
        "employee_id hours_worked overtime_hours",
        ("A", 8, 0),
        ("A", "x", 2),
        (None, -1, None),
    )
    assert_table(
        verify_staff(raw("hr", *staff), raw("employee_shifts", *shifts)),
        """distinct_employee_ids bigint, malformed_ids bigint, head_office_staff bigint,
        managers bigint, cashiers bigint, employees_with_shifts bigint, total_hours decimal(15,2),
        overtime_shift_pct double""",
        (2, 2, 1, 1, 2, 1, 7, 100 / 3),
    )
