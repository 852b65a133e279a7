"""Test line-by-line ingestion and column shift repair using literal input lines."""

from decimal import Decimal

from catchment.sources.delivered_lines import reconcile_pos_files, ingest_lines
from catchment.sources.positional import (
    COMPETITOR_STORES_FEED,
    POS_FEED,
    load_by_position,
    sample_remapped_rows,
    repair_column_shift,
)
from catchment.sources.schemas import DELIVERED_LINES_SCHEMA
from catchment.sources.tables import create_small_dataframe
from tests.rows import assert_table

POS_LINE_TEMPLATE = "T1,2025-01-01,S1,North,,C1,L1,P1,{},Food,Hot,Own,2.50,2,5.00,0.50,{},Cash,E1,Day,Tills,noon"
COMPETITOR_LINE_TEMPLATE = (
    "{},R1,Chain,North,Ash,500,Mini,2020-01-01,900,80,7,Yes,No,2025-06-01,Survey\r"
)


def make_delivered_lines(spark, feed_name, *raw_lines):
    rows = (
        ("f.csv", line_no, feed_name, line)
        for line_no, line in enumerate(["header", *raw_lines], 1)
    )
    return create_small_dataframe(spark, rows, DELIVERED_LINES_SCHEMA)


def test_ingest_loads_or_quarantines_every_line(spark, layer):
    lines_df = make_delivered_lines(
        spark,
        "pos",
        POS_LINE_TEMPLATE.format("Tea", "4.50") + "\r",
        POS_LINE_TEMPLATE.format('"Tea, ""green"""', "free"),
        POS_LINE_TEMPLATE.format('5" pie', 1),
        POS_LINE_TEMPLATE.format("Tea", 1) + ",extra",
        "",
    )
    snapshot = ingest_lines(lines_df, "pos", layer)
    assert_table(
        snapshot["pos_lines"],
        "line_no bigint, product_name string, store_format string, extracted_timestamp string",
        (2, "Tea", None, "noon"),
        (3, 'Tea, "green"', None, "noon"),
    )
    assert_table(
        reconcile_pos_files(lines_df, snapshot),
        """data_lines bigint, good_lines bigint, quarantined_lines bigint, transactions bigint,
        product_names bigint, revenue_kes decimal(38,2)""",
        (5, 2, 3, 1, 2, Decimal("4.50")),
    )


def test_repairs_shifted_pos_columns(spark, layer):
    raw_lines = (
        POS_LINE_TEMPLATE.format("Tea", "4.50"),
        POS_LINE_TEMPLATE.format('"Tea, green"', "4.50"),
        "cut,short",
    )
    snapshot = load_by_position(
        make_delivered_lines(spark, "pos", *raw_lines), POS_FEED, layer
    )
    assert snapshot["pos_positional_rejected"].collect() == [("f.csv", 4, "cut,short")]
    assert_table(
        repair_column_shift(snapshot[POS_FEED.table], POS_FEED),
        """product_name string, category string, final_price_kes string, data_source string,
        extracted_timestamp string, suspect boolean""",
        ("Tea", "Food", "4.50", "Tills", "noon", False),
        ('"Tea', ' green"', "0.50", "Day", "Tills,noon", True),
    )


def test_repairs_shifted_competitor_columns_and_samples_remapped_rows(spark, layer):
    feed = COMPETITOR_STORES_FEED
    raw_lines = COMPETITOR_LINE_TEMPLATE.format("V1-DUP").removesuffix(
        ",Survey\r"
    ), COMPETITOR_LINE_TEMPLATE.format("V1")
    loaded_df = load_by_position(
        make_delivered_lines(spark, feed.name, *raw_lines), feed, layer
    )[feed.table]
    assert_table(
        repair_column_shift(loaded_df, feed),
        """store_id string, county string, store_size_sqm string, estimated_daily_customers string,
        last_verified string, data_source string, suspect boolean""",
        ("V1-DUP", "North", "500", "80", "2025-06-01", None, True),
        ("V1", "North", "500", "80", "2025-06-01", "Survey", False),
    )
    assert_table(
        sample_remapped_rows(loaded_df, feed).filter(
            "column_name IN ('county', 'location_score')"
        ),
        "line_no bigint, column_name string, loaded string, repaired string",
        (3, "county", "Chain", "North"),
        (3, "location_score", "80", "7"),
    )
