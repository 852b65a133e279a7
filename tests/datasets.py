"""Test datasets built from full sets of extracts, either unmodified or deliberately corrupted."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row, SparkSession

from catchment.business import DEFAULT_AS_OF
from catchment.catalog import QUERIES
from catchment.plans.gold_refresh import refresh_gold
from catchment.plans.silver_load import load_silver
from catchment.session import MAX_CONCURRENT_JOBS
from catchment.sources import queries as line_loads
from catchment.sources.schemas import MAP_SCHEMAS, RAW_COLUMNS, SILVER_COLUMNS
from catchment.sources.tables import read_extracts, read_map_extracts
from catchment.sources.warehouse import Warehouse
from tests.sql_check import SqlReferenceResults

# Synthetic malformed and edge-case values to inject into the extracts.
BAD_TEXT = [
    *(
        None,
        "",
        " ",
        "  Padded ",
        "ÉCOLE côte",
        "a,b",
        'say "hi"',
        "Unknown",
        "😀",
        "\tTab",
        "*",
    ),
    *(
        "ANONYMOUS",
        "x-dup",
        " active",
        "YES",
        "n",
        "0",
        "Cashier",
        "Off",
        "22:30-06:15",
        "24:00",
    ),
]
BAD_NUMBERS = [
    *(
        None,
        "",
        " 7 ",
        "7\r",
        "1\n2",
        "+3",
        "-0.004",
        "-2.5",
        "0",
        "0.005",
        "9.95",
        "10.04",
        "1e3",
    ),
    *(
        ".5",
        "5.",
        "007",
        "٣",
        "1,200",
        "Ksh 1,200.50",
        "4.5/5",
        "999.995",
        "12345",
        "2147483648",
    ),
    *("9" * 20, "-" + "9" * 50, "NaN", "0." + "4" * 45),
    *("9999999999999999.99", "-9999999999999999.99", "2147483647", "-2147483647", "-1"),
]
BAD_DATES = [
    *(
        None,
        "",
        "n/a",
        " 2024-02-29 ",
        "2023-02-29",
        "2024-1-5",
        "12/31/2025",
        "31/12/2025",
    ),
    *(
        "2024-03-10T02:30:00",
        "2025-12-31 23:59:59.999999",
        "2025-01-01 10:00:00.1234567",
    ),
    *("2025-06-01 24:00:00", "2025-06-01 10:00", "2025-06-01T10:00:00Z"),
    *("1500-01-01", "2999-01-01"),
]
BAD_LINE_FRAGMENTS = ['"', '""', ",", ',"",', ',"a,""b""",', "\r", " ", "\\"]

# The source systems always populate these columns and never duplicate rows in the tables below.
REQUIRED_COLUMNS = {
    "pos_raw": {"extracted_timestamp", "line_item_id", "store_id", "transaction_id"},
    "employee_shifts_raw": {"shift_id"},
    "gis_locations_raw": {"location_id"},
    "competitor_stores_raw": {"store_id"},
    "stores_raw": {"store_id"},
    "gis_counties_raw": {"county_id", "county_name"},
    "competitors_raw": {"competitor_id"},
    "economic_raw": {"year_month"},
}
TABLES_WITHOUT_DUPLICATES = ("stores_raw", "gis_counties_raw", "competitors_raw")


class Dataset:
    """A folder of extracts with its SQL reference results and a lazily built warehouse."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.extracts = str(folder)
        self.bronze = read_extracts(spark, self.extracts)
        self.answers = SqlReferenceResults(folder)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse with its bronze, silver and gold layers written."""
        warehouse = Warehouse(self.spark)
        warehouse.bronze.store(**self.bronze)
        warehouse.maps.store(**read_map_extracts(self.spark, self.extracts))
        silver = load_silver(self.bronze, warehouse.silver, DEFAULT_AS_OF)
        refresh_gold(silver, warehouse.gold, DEFAULT_AS_OF)
        return warehouse

    def run_selected(
        self, request: pytest.FixtureRequest, test_name: str
    ) -> dict[str, Future]:
        """Run the query given by the ``name`` parameter of each selected case of ``test_name``.

        Returns futures of ``(columns, rows)`` keyed by query name. Queries on small data are
        latency-bound, so running them concurrently is much faster.
        """
        warehouse_dir = self.warehouse.folder
        items = (
            item for item in request.session.items if item.originalname == test_name
        )
        query_names = dict.fromkeys(item.callspec.params["name"] for item in items)

        def run_query(name: str) -> tuple[list[str], list[Row]]:
            df = QUERIES[name](
                self.spark,
                self.extracts if hasattr(line_loads, name) else warehouse_dir,
            )
            return df.columns, df.collect()

        with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
            return {name: pool.submit(run_query, name) for name in query_names}


def write_corrupted_copy(
    source: Path, target: Path, seed: int, corruption_rate: float = 0.04
) -> None:
    """Copy the extracts, randomly corrupting values and adding exact and near-duplicate rows."""
    rng = random.Random(seed)
    for table in RAW_COLUMNS:
        original = pq.read_table(source / f"{table}.parquet")
        rows = original.to_pylist()
        if table not in TABLES_WITHOUT_DUPLICATES:
            duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 4 + 40)]
            for row in duplicates[::2]:
                column = rng.choice(original.column_names)
                row[column] = rng.choice(rows)[column]
            rows += duplicates
        optional_columns = [
            c for c in original.column_names if c not in REQUIRED_COLUMNS.get(table, ())
        ]
        for row in rows:
            for column in optional_columns:
                if rng.random() < corruption_rate:
                    row[column] = rng.choice(_get_bad_values(table, column))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{table}.parquet"
        )

    original = pq.read_table(source / "csv_drop_lines.parquet")
    lines = original.to_pylist()
    for line in rng.sample(lines, len(lines) // 2):
        fields = line["line_text"].split(",")
        index = rng.randrange(len(fields))
        fragment = rng.choice(BAD_LINE_FRAGMENTS)
        line["line_text"] = (
            ",".join(fields[:index]) + fragment + ",".join(fields[index + 1 :])
        )
    pq.write_table(
        pa.Table.from_pylist(lines, original.schema), target / "csv_drop_lines.parquet"
    )

    for table in MAP_SCHEMAS:
        original = pq.read_table(source / f"{table}.parquet")
        rows = original.to_pylist()
        for row, column in product(rows, original.column_names[1:]):
            if rng.random() < corruption_rate:
                row[column] = rng.choice(BAD_DATES if "date" in column else BAD_NUMBERS)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{table}.parquet"
        )


def _get_bad_values(table: str, column: str) -> list:
    data_type = SILVER_COLUMNS.get(table.removesuffix("_raw"), {}).get(column, "string")
    if data_type in ("date", "timestamp_ntz") or column.endswith("_date"):
        return BAD_DATES
    return BAD_TEXT if data_type == "string" and "hours" not in column else BAD_NUMBERS
