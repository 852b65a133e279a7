"""Tests for the silver cleaning rules on hand-written rows, and for the silver load."""

import logging
from datetime import date, datetime
from decimal import Decimal

import pytest

from catchment.business import DEFAULT_AS_OF
from catchment.operators.constraints import ConstraintError
from catchment.operators.screening import (
    REASON_COLUMN,
    get_valid_rows,
    get_quarantined_rows,
)
from catchment.plans.silver_load import load_silver
from catchment.silver import queries
from catchment.silver.crm import clean_crm
from catchment.silver.diagnostics import audit_constraints
from catchment.silver.filing import LOAD_TIMESTAMP_COLUMN
from catchment.silver.hr import parse_pay_terms
from catchment.silver.pos import clean_pos
from catchment.sources.schemas import SILVER_COLUMNS
from tests.rows import collect_by_key, collect_column_by_key


def test_deduplication_keeps_null_date_row_and_fills_date_from_dropped_duplicate(raw):
    lines = raw(
        "pos",
        {"line_item_id": "A", "transaction_date": "2024-05-01 09:00:00", "quantity": 1},
        {"line_item_id": "A", "transaction_date": None, "quantity": -2},
        {"line_item_id": "B", "transaction_id": "T2", "transaction_date": None},
        {"line_item_id": "C", "transaction_id": "T3", "transaction_date": "2024-02-30"},
        {"line_item_id": "D", "transaction_id": "T3", "transaction_date": "2024-02-01"},
    )
    cleaned = collect_by_key(get_valid_rows(clean_pos(lines)), "line_item_id")
    assert (cleaned["A"].transaction_date, cleaned["A"].quantity) == (
        datetime(2024, 5, 1, 9),
        2,
    )
    assert (
        cleaned["B"].transaction_date
        == cleaned["C"].transaction_date
        == datetime(2023, 1, 1, 7)
    )


def test_customer_ids_are_filled_only_from_adjacent_lines_including_quarantined(raw):
    lines = raw(
        "pos",
        {"customer_id": "CUST-0000000001-DUP", "final_price_kes": "-1"},
        *[{"customer_id": None}] * 3,
        {"customer_id": "B"},
    )
    filled = get_valid_rows(clean_pos(lines)).orderBy("line_item_id").collect()
    assert [line.customer_id for line in filled] == ["CUST-0000000001", None, "B", "B"]


def test_nulls_in_large_basket_are_filled_across_block_boundaries(raw, tiny_blocks):
    customers = [None if n % 4 else f"C{n}" for n in range(81)]
    sparse_rows = [
        {"customer_id": customer, "transaction_date": None} for customer in customers
    ]
    lines = raw("pos", *sparse_rows, {"transaction_date": "2024-07-01"})
    filled = get_valid_rows(clean_pos(lines)).orderBy("line_item_id").collect()
    expected = [[f"C{n}", f"C{n - 1}", None, f"C{n + 1}"][n % 4] for n in range(81)]
    assert [line.customer_id for line in filled[:81]] == expected
    assert {line.transaction_date for line in filled} == {datetime(2024, 7, 1)}


def test_invalid_lines_are_quarantined_with_raw_values(raw):
    cases = {
        "unreadable_quantity": {"quantity": "two"},
        "unreadable_final_price_kes": {"final_price_kes": ""},
        "negative_amount": {"unit_price_kes": "-0.01"},
        "discount_above_total": {"discount_kes": "5", "total_price_kes": "4.99"},
        "missing_line_item_id": {"line_item_id": None},
    }
    validated = clean_pos(
        raw("pos", *cases.values(), {"final_price_kes": None, "discount_kes": 9})
    )
    quarantined = collect_column_by_key(
        get_quarantined_rows(validated), REASON_COLUMN, "raw_row"
    )
    assert quarantined.keys() == cases.keys()
    assert all(
        cases[reason].items() <= row.asDict().items()
        for reason, row in quarantined.items()
    )
    assert get_valid_rows(validated).count() == 1


def test_deduplication_selects_latest_customer_record_even_if_quarantined(raw):
    records = raw(
        "crm",
        {"customer_id": "A", "registration_date": "2021-01-01", "record_version": 9},
        {"customer_id": "A", "registration_date": "01/01/2022", "record_version": 2},
        {"customer_id": "A", "registration_date": "2022-01-01", "record_version": 10},
        {"customer_id": "B", "record_version": 1},
        {"customer_id": "B", "record_version": 2, "feedback_score": "10.1"},
        {
            "customer_id": "C",
            "record_version": "x",
            "lifetime_value_kes": "x",
            "phone": " ",
        },
        {"customer_id": "A-dup"},
        {"customer_id": None},
    )
    customers = collect_by_key(get_valid_rows(clean_crm(records)), "customer_id")
    assert {key: row.record_version for key, row in customers.items()} == {
        "A": 10,
        "C": None,
    }
    sparse = customers["C"]
    assert (sparse.lifetime_value_kes, sparse.phone, sparse.email) == (
        0,
        " ",
        "email@unknown",
    )


def test_parse_pay_terms(raw):
    cases = {
        ("Ksh 12,500.05", " Y ", "Very Good", "22:00-06:20"): (
            "12500.05",
            "1250.01",
            "4",
            "8.33",
        ),
        ("kes 1 000", "KSH 50", "4.55/5", "7.5"): ("1000", "50", "4.6", "7.5"),
        ("-3", "no", "11", "00:00-00:00"): ("0", "0", "9.9", "0"),
        ("abc", None, "/5", "25:00-26:00"): ("0", "0", "3", "8"),
    }
    cols = ("salary", "overtime", "performance_rating", "shift_hours")
    terms = parse_pay_terms(
        raw("hr", *(dict(zip(cols, case)) for case in cases))
    ).select(*cols)
    assert terms.collect() == [
        tuple(map(Decimal, expected)) for expected in cases.values()
    ]


def test_site_coordinates_are_imputed_only_from_observed_values_in_same_county(raw):
    sites = raw.silver(
        gis_locations=[
            {"location_id": "LOC-NOR-1"},
            {"location_id": "LOC-NOR-2", "latitude": "1", "longitude": "36"},
            {"location_id": "LOC-NOR-3", "latitude": "2", "county": " NORTH"},
            {"location_id": "LOC-NOR-4", "longitude": "x"},
            {"location_id": "LOC-NOR-5", "county": "Norway"},
            {"location_id": "LOC-NOR-6", "county": " "},
        ]
    )["gis_locations"]
    assert {
        row.location_id: (row.latitude, row.longitude) for row in sites.collect()
    } == {
        "LOC-NORT-1": (0, 0),
        "LOC-NORT-2": (1, 36),
        "LOC-NORT-3": (2, Decimal("36.000134")),
        "LOC-NORT-4": (Decimal("1.000034"), Decimal("36.000134")),
        "LOC-NORW-5": (0, 0),
    }


def test_missing_economic_values_are_imputed_with_mean_of_reported_months(raw):
    reported = [None, "1.00", "2.01", None, "6.00", "x"]
    records = [
        {"county": "north", "year_month": f"2024-0{month}", "inflation_rate": rate}
        for month, rate in enumerate(reported, start=1)
    ]
    rows = raw.silver(economic=records)["economic"].orderBy("year_month").collect()
    expected = ["0", "1.00", "2.01", "1.51", "6.00", "3.00"]
    assert [row.inflation_rate for row in rows] == list(map(Decimal, expected))


def test_load_adds_timestamp_and_stores_quarantined_rows(sample):
    silver = sample.warehouse.silver.snapshot()
    for table, schema in SILVER_COLUMNS.items():
        assert dict(silver[table].dtypes) == schema | {
            LOAD_TIMESTAMP_COLUMN: "timestamp"
        }
        assert silver[table].filter(f"{LOAD_TIMESTAMP_COLUMN} IS NULL").isEmpty()

    summary = queries.silver_quarantine_summary(sample.spark, sample.warehouse.folder)
    query = "SELECT table_name, rows_quarantined FROM silver_load WHERE rows_quarantined > 0"
    counts = summary.dropna().groupBy("table_name").sum("row_count")
    assert dict(counts.collect()) == dict(
        sample.answers.query(query, "silver_load").fetchall()
    )


def test_load_publishes_nothing_on_constraint_violation(raw, layer):
    tables = ["stores", "hr"]
    valid_bronze = raw.bronze(stores=[{"store_id": "S1"}], hr=[{"employee_id": "old"}])
    load_silver(valid_bronze, layer, DEFAULT_AS_OF, tables=tables)

    invalid_bronze = raw.bronze(
        stores=[{"store_id": "S2"}] * 2, hr=[{"employee_id": "new"}]
    )
    with pytest.raises(ConstraintError, match="stores"):
        load_silver(invalid_bronze, layer, DEFAULT_AS_OF, tables=tables)
    assert [row.employee_id for row in layer.snapshot()["hr"].collect()] == ["old"]


def test_debug_load_logs_diagnostics_and_uses_load_date(raw, layer, caplog):
    bronze = raw.bronze(products=[{"product_id": "P1", "unit_cost_kes": "free"}])
    silver = load_silver(
        bronze, layer, date(2024, 4, 1), debug=True, tables=["products"]
    )
    assert "unit_cost_kes: 1 cases" in caplog.text and "'free'" in caplog.text
    assert silver["products"].first().extracted_date == date(2024, 4, 1)


def test_constraint_audit_stores_violating_rows(raw, layer):
    stores = [
        {"store_id": "S1", "size_sqm": "0"},
        {"store_id": "S2", "size_sqm": "big"},
    ]
    report = audit_constraints(raw.bronze(stores=stores), layer).collect()
    assert len(report) == 16
    assert [tuple(row) for row in report if row.violations] == [
        ("stores_raw", "range", 2, 1)
    ]
    (violation,) = layer.snapshot()["constraint_violations"].collect()
    assert '"store_id":"S1"' in violation.raw_row


def test_profile_counts_rows_and_nulls_per_column_and_logs_examples(
    spark, sample, caplog
):
    caplog.set_level(logging.INFO, "catchment")
    profile = queries.silver_profile(spark, sample.warehouse.folder).collect()
    expected = [
        (table, column, data_type)
        + sample.answers.query(
            f"SELECT count(*), count(*) - count({column}) FROM silver_{table}",
            f"silver_{table}",
        ).fetchall()[0]
        for table, schema in SILVER_COLUMNS.items()
        for column, data_type in schema.items()
    ]
    assert sorted(profile) == sorted(expected)
    assert caplog.text.count("Example of") == 5 * len(SILVER_COLUMNS)
