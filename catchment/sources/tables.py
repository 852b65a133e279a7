"""Collections of named tables, and small DataFrames built from Python values."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.sources.schemas import (
    DELIVERED_LINES_SCHEMA,
    MAP_SCHEMAS,
    RAW_COLUMNS,
    get_raw_schema,
)

Tables = Mapping[str, DataFrame]

DELIVERED_LINES_FILE = "csv_drop_lines.parquet"


class LazyTables(Tables):
    """Tables that are built on first access, so a job skips those it doesn't read."""

    def __init__(self, names: Iterable[str], build_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._build = build_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_extracts(spark: SparkSession, folder: str) -> Tables:
    """Read the raw extracts, each stored as ``<table>.parquet`` in ``folder``."""
    return LazyTables(
        RAW_COLUMNS,
        lambda table: spark.read.schema(get_raw_schema(table)).parquet(
            f"{folder}/{table}.parquet"
        ),
    )


def read_map_extracts(spark: SparkSession, folder: str) -> Tables:
    """Read the raw store location and town tables from an extracts folder."""
    return LazyTables(
        MAP_SCHEMAS,
        lambda table: spark.read.schema(MAP_SCHEMAS[table]).parquet(
            f"{folder}/{table}.parquet"
        ),
    )


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the delivered CSV files from an extracts folder."""
    return spark.read.schema(DELIVERED_LINES_SCHEMA).parquet(
        f"{folder}/{DELIVERED_LINES_FILE}"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as a load report or model coefficients.

    The rows are serialized with Arrow, so executors don't need to start Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
