"""Tests for legacy warehouse behaviour and the parity report of the differences it causes."""

from decimal import Decimal

from catchment.business import DEFAULT_AS_OF
from catchment.migration import legacy
from catchment.migration.parity import (
    DOWNSTREAM_REASON,
    ROUNDING_REASON,
    compare_tables,
)
from catchment.migration.queries import warehouse_legacy_parity
from catchment.sources.scratch import materialize
from catchment.sources.tables import create_small_dataframe
from catchment.sources.warehouse import Warehouse
from tests.shuffles import count_shuffled_rows


def test_compare_tables_counts_missing_duplicate_and_changed_rows(spark):
    schema = "id int, amount int, name string"
    duplicates = [(9, 0, "x"), (9, 1, "y")]
    old_df = create_small_dataframe(
        spark, [(1, 5, "a"), (2, 5, None), (3, 0, "c"), *duplicates], schema
    )
    new_df = create_small_dataframe(
        spark, [(1, 8, "a"), (2, 5, "b"), (4, 0, "d"), (9, 70, "z")], schema
    )
    assert sorted(compare_tables(old_df, new_df, ["id"]).collect()) == [
        (legacy.ROW_COUNT_LABEL, 5, 3, 1),
        ("amount", 3, 2, 69.5),
        ("name", 3, 2, None),
    ]


def test_duplicate_keys_are_compared_by_value_and_doubles_with_tolerance(spark):
    schema = "id int, score double, name string"
    old_rows = [
        (None, 0.3, "a"),
        (None, 0.3, "a"),
        (None, 0.3, "b"),
        (2, 0.3, None),
        (3, 1.0, "c"),
    ]
    new_rows = [(None, 0.1 + 0.2, name) for name in "abb"] + [
        (2, 0.1 + 0.2, None),
        *[(3, 1.0, "c")] * 2,
    ]
    report_df = compare_tables(
        *(create_small_dataframe(spark, rows, schema) for rows in (old_rows, new_rows)),
        ["id"]
    )
    assert sorted(row[:3] for row in report_df.collect()) == [
        (legacy.ROW_COUNT_LABEL, 3, 1),
        ("name", 3, 1),
        ("score", 3, 0),
    ]


def test_expression_comparison_matches_keyed_comparison_without_shuffling_line_items(
    raw,
):
    records = [
        {"data_source": "Till_Feeds"},
        {"transaction_date": "2024-01-01"},
        {"quantity": 2},
    ]
    pos_df = materialize(raw.silver(pos=records)["pos"])
    legacy_exprs = legacy.legacy_pos_expressions()
    by_key_df = compare_tables(
        pos_df.withColumns(legacy_exprs), pos_df, ["line_item_id"]
    )
    by_expr_df = compare_tables(legacy_exprs, pos_df, ["line_item_id"])
    assert count_shuffled_rows(by_expr_df, "key") == 0
    assert by_expr_df.dtypes == by_key_df.dtypes
    assert sorted(by_expr_df.collect()) == sorted(by_key_df.collect())
    assert ("transaction_date", 3, 2, None) in by_expr_df.collect()


def test_legacy_silver_applies_legacy_cleaning_rules(raw):
    tables = {
        "pos": [
            {
                "data_source": "Till_Feeds",
                "extracted_timestamp": "2025-06-02 02:00:00.000001",
            }
        ],
        "hr": [
            {
                "employee_id": "E1",
                "performance_rating": "5",
                "shift_hours": "22:00-06:00",
            }
        ],
        "products": [{"product_id": "P1-DUP", "popularity_score": "80"}],
        "competitors": [{"competitor_id": "R1"}],
        "competitor_stores": [
            {"store_id": 7, "store_size_sqm": 1, "estimated_daily_customers": 2}
        ],
    }
    legacy_silver = legacy.build_legacy_silver(
        raw.bronze(**tables), raw.silver(**tables), DEFAULT_AS_OF
    )
    employee = legacy_silver["hr"].first()
    competitor_store = legacy_silver["competitor_stores"].first()
    assert (employee.performance_rating, employee.shift_hours) == (Decimal("4.5"), -16)
    assert (
        competitor_store.store_size_sqm,
        competitor_store.estimated_daily_customers,
    ) == (2, 1)
    assert tuple(legacy_silver["pos"].first())[-2:] == (
        "Till_Feeds",
        ",2025-06-02 02:00:00.000001",
    )
    assert legacy_silver["products"].first().popularity_score == Decimal("9.99")


def test_legacy_reports_reproduce_legacy_calculations(spark):
    saturation_df = spark.sql("SELECT 3 AS own_stores, 10 AS rival_revenue_kes")
    assert (
        legacy.build_legacy_report("county_saturation", saturation_df)
        .first()
        .rival_revenue_kes
        == 30
    )
    metrics_df = spark.sql(
        "SELECT explode(array(10, 99)) AS current_value, 95 AS target_value"
    )
    statuses = [
        row.status
        for row in legacy.build_legacy_report("dq_monitoring", metrics_df).collect()
    ]
    assert statuses == ["MET", "NEAR_MISS"]


def test_every_silver_difference_has_a_known_cause(spark, sample, tmp_path):
    report = warehouse_legacy_parity(
        spark, sample.warehouse.folder, str(tmp_path)
    ).collect()
    report_by_column = {(row.table_name, row.column_name): row for row in report}
    assert len({row.table_name for row in report}) == 10 + 7 + 3
    assert legacy.KNOWN_DIFFERENCES.keys() <= report_by_column.keys()
    assert not [
        row
        for row in report
        if row.layer == "silver" and row.cause == DOWNSTREAM_REASON
    ]
    assert report_by_column["customer_value", "value_tier"].cause == DOWNSTREAM_REASON
    assert report_by_column["customer_value", "cash_ratio"].cause == ROUNDING_REASON
    assert report_by_column["store_monthly", "monthly_revenue"].keys_differing == 0

    non_midnight_sql = (
        "FROM silver_pos WHERE transaction_date <> transaction_date::DATE"
    )
    non_midnight_count = len(sample.answers.query(non_midnight_sql, "silver_pos"))
    assert (
        report_by_column["pos", "transaction_date"].keys_differing == non_midnight_count
    )
    legacy_gold = Warehouse(spark, str(tmp_path)).layer("migration/old_gold").snapshot()
    assert (
        legacy_gold["customer_value"]
        .orderBy("total_spend_kes")
        .tail(1)[0]
        .monetary_score
        == 1
    )
