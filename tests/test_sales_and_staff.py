"""Tests for the sales and staff reports on a small dataset with hand-calculated results."""

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.catalog import QUERIES
from catchment.plans.silver_load import load_silver
from catchment.sources.warehouse import Warehouse
from tests.rows import RawTableBuilder, assert_table, make_records

LINES = make_records(
    """transaction_id transaction_date store_county customer_id staff_id shift product_id category
    quantity total_price_kes discount_kes final_price_kes""",
    (
        "T1",
        "2025-11-30 23:59:59",
        "North",
        "C1",
        "E1",
        "Night",
        "P1",
        "Food",
        -2,
        10,
        5,
        5,
    ),
    (
        "T1",
        "2025-11-30 23:59:59",
        " north",
        "C1",
        "E1",
        "Day",
        "P2",
        "Food",
        1,
        0,
        0,
        0,
    ),
    ("T1", "2025-11-30 23:59:59", "North", "C1", "E2", None, "P2", "", 1, 4, 0, None),
    ("T2", "2025-11-01", "South", "ANONYMOUS", "E1", None, "P1", "Food", 1, 5, 0, 5),
    ("T3", "2026-01-01", None, None, None, None, None, None, 1, 7, 0, 7),
)
STAFF = make_records(
    "employee_id job_title store_id shift termdate",
    ("E1", "Cashier", "S1", "Late", "2026-01-01"),
    ("E2", "Cashier", "S1", "Night", None),
    ("E3", "Cashier", "S2", "Early", None),
    ("E4", "Cashier", "S2", "Day", "2025-12-31"),
    ("E5", "Store Manager", "S2", "Day", None),
    ("E6", "Cashier", None, "Day", None),
)
SHIFTS = make_records(
    "shift_id employee_id hours_worked overtime_hours",
    *(("H1", "E1", 8, 1), ("H1", "E1", 9, 1), ("H1-dup", "E1", 8, 1)),
    *(("H2", "E1", -2, None), ("H3", "E2", "long", None), ("H4", None, 8, 0)),
)
PRODUCTS = make_records(
    "product_id product_name category retail_price_kes stock_level",
    *[("P1", "Tea", "Food", 10, 3)] * 2,
    ("P3", "Jam", "Food", 20, 1),
    ("P4", "Soap", "Home", 60, 0),
    ("P5", "Unsorted", None, 99, 9),
)

EXPECTED = {
    "county_monthly_sales": (
        """county_key string, month int, unique_customers bigint, total_transactions bigint,
        total_revenue_kes decimal(38,2), avg_transaction_value_kes double, revenue_rank int,
        ticket_rank int, is_latest_month boolean""",
        ("north", 11, 1, 1, 5, 2.5, 1, 2, True),
        ("south", 11, 1, 1, 5, 5.0, 2, 1, True),
        ("", 1, 0, 1, 7, 7.0, 1, 1, False),
    ),
    "category_sales": (
        "category string, revenue_kes decimal(38,2), units bigint, transactions bigint",
        ("Food", 10, 4, 2),
        ("", None, 1, 1),
    ),
    "top_products": (
        "position int, product_id string, product_name string, line_count bigint",
        (1, "P1", "Tea", 2),
        (2, "P2", "Generic Product", 2),
    ),
    "product_catalog_summary": (
        """category string, product_rows bigint, inventory_value_kes double,
        total_inventory_value_kes double, products_sold bigint, coverage_pct double""",
        ("Food", 2, 60.0, 120.0, 1, 50.0),
        ("Home", 1, 0.0, 120.0, 0, 0.0),
    ),
    "customer_discount_usage": (
        """customer_id string, line_count bigint, discount_usage_ratio double,
        avg_discount_rate double, total_discount_kes decimal(38,2)""",
        ("C1", 3, 1 / 3, 0.25, 5),
    ),
    "cashier_performance": (
        "staff_id string, transactions bigint, total_sales_kes decimal(38,2), usual_shift string",
        ("E1", 2, 10, "Day"),
        ("E2", 1, None, "Unknown"),
    ),
    "cashier_utilisation": (
        """shift_group string, pool_size bigint, cashiers_used bigint, avg_transactions double,
        most_active_id string, least_active_id string""",
        ("All", 3, 2, 1.5, "E1", "E2"),
        ("Night", 2, 2, 1.5, "E1", "E2"),
        ("Day", 1, 0, None, None, None),
    ),
    "store_staffing": (
        """store_id string, is_head_office boolean, cashiers bigint, active_employees bigint,
        day_cashiers bigint, night_cashiers bigint, avg_store_managers double""",
        ("", True, 1, 1, 0, 0, 0.5),
        ("S1", False, 2, 2, 0, 2, 0.5),
        ("S2", False, 2, 2, 1, 0, 0.5),
    ),
    "employee_workload": (
        """employee_id string, total_shifts bigint, total_hours decimal(18,2),
        invalid_hour_shifts bigint, avg_hours double, avg_overtime double""",
        ("E1", 2, 6, 1, 3.0, 0.5),
        ("E2", 1, 0, 1, 3.0, 0.5),
    ),
}


@pytest.fixture(scope="module")
def folder(spark):
    raw = RawTableBuilder(spark)
    warehouse = Warehouse(spark)
    tables = {
        "pos": LINES,
        "hr": STAFF,
        "products": PRODUCTS,
        "employee_shifts": SHIFTS,
    }
    bronze = warehouse.bronze.store(
        **{f"{t}_raw": raw(t, *rows) for t, rows in tables.items()}
    )
    load_silver(
        bronze, warehouse.silver, DEFAULT_AS_OF, tables=["pos", "hr", "products"]
    )
    return warehouse.folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert_table(QUERIES[name](spark, folder), *EXPECTED[name])
