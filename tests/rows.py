"""Small raw tables for tests. All names, IDs and contact details are synthetic."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from catchment.business import DEFAULT_AS_OF
from catchment.silver.tables import derive_silver
from catchment.sources.schemas import RAW_COLUMNS, get_raw_table_name, get_raw_schema
from catchment.sources.scratch import materialize
from catchment.sources.tables import LazyTables, Tables, create_small_dataframe
from tests.sql_check import assert_same_rows

# Minimal defaults for a row to pass validation. Other columns are null unless a test sets them.
DEFAULTS = {
    "pos_raw": {
        "transaction_id": "T1",
        "transaction_date": "2025-06-01 10:00:00",
        "store_id": "S1",
        "store_county": "North",
        "customer_id": "C1",
        "final_price_kes": "10",
        "extracted_timestamp": "2025-06-02 02:00:00",
    },
    "crm_raw": {"first_name": "Ada", "last_name": "Test", "county": "North"},
    "stores_raw": {"county": "North", "size_sqm": "100"},
    "gis_locations_raw": {"county": "North"},
    "competitor_stores_raw": {"county": "North", "competitor_id": "R1"},
}


class RawTableBuilder:
    """Builds raw tables from partial rows, filling in defaults."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __call__(self, table: str, *rows: dict) -> DataFrame:
        """Build the raw source table for a silver table, converting values to strings."""
        name = get_raw_table_name(table)
        assert all(set(row) <= set(RAW_COLUMNS[name]) for row in rows)
        rows_with_defaults = (
            {"line_item_id": f"L{i:06d}"} | DEFAULTS.get(name, {}) | row
            for i, row in enumerate(rows)
        )
        values = [
            [
                None if row.get(column) is None else str(row[column])
                for column in RAW_COLUMNS[name]
            ]
            for row in rows_with_defaults
        ]
        return create_small_dataframe(self._spark, values, get_raw_schema(name))

    def bronze(self, **tables: list[dict]) -> Tables:
        """Build a bronze layer from the given rows. Omitted tables are empty."""

        def build_table(name: str) -> DataFrame:
            table = name.removesuffix("_raw")
            return self(table, *tables.get(table, []))

        return LazyTables(RAW_COLUMNS, build_table)

    def silver(self, **tables: list[dict]) -> Tables:
        """Derive the silver layer from a bronze layer built from the given rows."""
        return derive_silver(self.bronze(**tables), DEFAULT_AS_OF)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build :class:`RawTableBuilder` rows from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def materialize_tables(tables: Tables) -> Tables:
    """Materialize each table on first access so it is computed only once."""
    return LazyTables(tables, lambda name: materialize(tables[name]))


def assert_table(actual: DataFrame, schema_ddl: str, *expected: tuple) -> None:
    """Assert that the ``schema_ddl`` columns have the expected types and rows, in any row order."""
    schema = StructType.fromDDL(schema_ddl)
    selected_df = actual.select(schema.names)
    assert selected_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(
        schema.names, selected_df.collect(), schema.names, expected, check_types=False
    )


def collect_by_key(df: DataFrame, key: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by ``key``, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    """Collect one column into a dict indexed by ``key``, which must be unique."""
    return {
        key_value: row[column] for key_value, row in collect_by_key(df, key).items()
    }
