"""Tests for the CSV-to-gold refresh: loading, failure handling, stopping and resuming."""

from pathlib import Path

import pytest
from catchment.plans import warehouse_refresh
from catchment.plans.bronze_load import LOAD_REPORT, BronzeLoadError, load_bronze
from catchment.sources.csv_files import read_csv, write_csv
from catchment.sources.schemas import RAW_COLUMNS, get_raw_schema
from tests.rows import collect_by_key, collect_column_by_key

# Synthetic edge cases for CSV writing and parsing.
EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    '"',
    " padded ",
    "#hash",
    "back\\",
    '\\"',
    "Côte 😀",
    "x" * 5000,
]


@pytest.fixture
def source(tmp_path):
    """Create a source directory with a header-only CSV file for each raw table."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for table, columns in RAW_COLUMNS.items():
        (source_dir / f"{table}.csv").write_bytes(",".join(columns).encode() + b"\r\n")
    return source_dir


def append_lines(path: Path, text: str) -> None:
    path.write_bytes(path.read_bytes() + text.encode())


@pytest.mark.parametrize(
    "values",
    [EDGE_CASE_VALUES, [*EDGE_CASE_VALUES, "two\nlines", "7\r", "both\r\nends"]],
)
def test_csv_round_trip_is_exact(spark, raw, tmp_path, values):
    expected_df = raw(
        "stores", *({"store_id": value, "size_sqm": value} for value in values)
    )
    write_csv(expected_df, str(tmp_path / "stores"))
    actual_df = read_csv(spark, str(tmp_path / "stores"), get_raw_schema("stores_raw"))
    assert collect_by_key(actual_df, "store_id") == collect_by_key(
        expected_df, "store_id"
    )


def test_load_report_matches_stored_rows(source, layer):
    append_lines(source / "stores_raw.csv", 'S1,"Côte, ""A""\r\nB",,"", 7 \r\n' * 2)
    bronze = load_bronze(str(source), layer)
    assert (
        bronze["stores_raw"].collect()
        == [("S1", 'Côte, "A"\r\nB', None, None, " 7 ")] * 2
    )
    report = collect_by_key(bronze[LOAD_REPORT], "table_name")
    assert tuple(report["stores_raw"])[1:5] == ("ok", 2, 4, 30)
    assert tuple(report["pos_raw"])[1:5] == ("ok", 0, 0, 0)


def test_load_tolerates_missing_or_malformed_optional_sources(source, layer, caplog):
    (source / "products_raw.csv").unlink()
    append_lines(source / "employee_shifts_raw.csv", "too,few\r\n")
    bronze = load_bronze(str(source), layer)
    statuses = collect_column_by_key(
        bronze[LOAD_REPORT].filter("status <> 'ok'"), "table_name", "status"
    )
    assert statuses == {"products_raw": "missing", "employee_shifts_raw": "failed"}
    assert all(bronze[table].isEmpty() and table in caplog.text for table in statuses)


@pytest.mark.parametrize(
    "content", [None, "county,store_name,store_id,format,size_sqm\na,b,c,d,e"]
)
def test_load_fails_when_required_source_is_missing_or_reordered(
    source, layer, content
):
    (source / "stores_raw.csv").unlink()
    if content:
        (source / "stores_raw.csv").write_text(content)
    with pytest.raises(BronzeLoadError, match="stores_raw"):
        load_bronze(str(source), layer)
    assert not layer.snapshot()
