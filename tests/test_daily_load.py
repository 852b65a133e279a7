"""Test that a daily load updates every report and marts are served only for their as-of date."""

from datetime import date

import pytest

from catchment.catalog import QUERIES
from catchment.cli import main
from catchment.gold.tables import MARTS
from catchment.plans import daily_load
from catchment.plans.bronze_load import export_sources
from catchment.plans.daily_load import (
    MARTS_AFTER_DELIVERY,
    load_delivery,
    get_warehouse_status,
)
from catchment.plans.layers import open_layers
from catchment.plans.silver_load import load_silver
from catchment.plans.warehouse_refresh import refresh_warehouse
from catchment.sources.csv_files import write_csv
from catchment.sources.warehouse import Warehouse
from tests.rows import collect_by_key, collect_column_by_key

FIRST_DAY = date(2025, 6, 1)
NEXT_DAY = date(2025, 12, 1)


def make_sale(line_item_id, customer_id, amount, sale_date):
    values = {
        "customer_id": customer_id,
        "final_price_kes": amount,
        "transaction_date": sale_date,
    }
    return {
        "line_item_id": line_item_id,
        "transaction_id": f"T-{line_item_id}",
        "category": "Food",
    } | values


def test_daily_load_after_full_refresh(spark, raw, tmp_path, monkeypatch):
    source_dir = str(tmp_path / "source")
    delivery_dir = tmp_path / "delivery"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    initial_tables = raw.bronze(
        gis_counties=[{"county_id": "K1", "county_name": "North"}],
        stores=[{"store_id": "S1"}],
        crm=[{"customer_id": "C1", "lifetime_value_kes": 5}],
        pos=[make_sale("A", "C1", 1, FIRST_DAY)],
    )
    export_sources(initial_tables, source_dir)
    refresh_warehouse(source_dir, warehouse, FIRST_DAY)
    assert open_layers(spark, warehouse.folder).stored_marts == set(MARTS)

    corrected_sale = make_sale("A", "C1", 2, "2025-05-31")
    new_sale = make_sale("B", "C2", 30, NEXT_DAY)
    write_csv(
        raw("pos", corrected_sale, new_sale, make_sale("C", "C2", -1, NEXT_DAY)),
        f"{delivery_dir}/pos_raw.csv",
    )
    write_csv(
        raw("crm", {"customer_id": "C2", "lifetime_value_kes": 7}),
        f"{delivery_dir}/crm_raw.csv",
    )
    pos_row = raw("pos", make_sale("D", "C2", 400, NEXT_DAY)).first()
    pos_line = ",".join(value or "" for value in pos_row)
    (delivery_dir / "tills").mkdir()
    (delivery_dir / "tills" / "till-7.csv").write_bytes(
        f"header\r\ncut,short\r\n{pos_line}".encode()
    )

    def raise_connection_error(*_, **__):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setitem(daily_load._MERGE_FUNCTIONS, "pos_raw", raise_connection_error)
        load_delivery(str(delivery_dir), warehouse, NEXT_DAY)
    assert warehouse.silver.snapshot()["crm"].count() == 1

    main(
        [
            "daily",
            warehouse.folder,
            "--delivery",
            str(delivery_dir),
            "--as-of",
            str(NEXT_DAY),
        ],
        spark,
    )
    load_delivery(str(delivery_dir), warehouse, NEXT_DAY)
    bronze = warehouse.bronze.snapshot()
    silver = warehouse.silver.snapshot()
    assert bronze.version == silver.version == warehouse.gold.snapshot().version == 2
    assert bronze["pos_raw"].count() == 5
    assert bronze["pos_bad_lines"].collect() == [("till-7.csv", 2, "cut,short")]
    assert [row.raw_row.line_item_id for row in silver["pos_quarantine"].collect()] == [
        "C"
    ]

    status = collect_by_key(get_warehouse_status(warehouse), "name")
    stale_marts = {name for name, row in status.items() if row.as_of == FIRST_DAY}
    assert stale_marts == set(MARTS) - set(MARTS_AFTER_DELIVERY)
    for name in ("pos", "store_monthly", "category_sales", "county_monthly_sales"):
        assert (status[name].as_of, status[name].control_total) == (NEXT_DAY, 432)
    assert (status["crm"].row_count, status["crm"].control_total) == (2, 12)
    top_customers_df = QUERIES["top_customers"](spark, warehouse.folder)
    assert collect_column_by_key(
        top_customers_df, "customer_id", "total_spend_kes"
    ) == {"C1": 2, "C2": 430}

    # The stored county mart is still as of the first day, so it is recomputed for the new date.
    layers = open_layers(spark, warehouse.folder)
    assert layers.stored_marts == set(MARTS_AFTER_DELIVERY)
    assert warehouse.gold.snapshot()["dim_county"].first().churn_risk_ratio == 0
    assert layers.gold["dim_county"].first().churn_risk_ratio == 0.5

    load_silver(bronze, warehouse.silver, NEXT_DAY, tables=["stores"])
    assert not open_layers(spark, warehouse.folder).stored_marts
