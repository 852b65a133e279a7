"""Run the SQL definitions in DuckDB and compare the results with Spark's."""

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from catchment.sql_definitions import load_definitions, get_dependencies


class SqlReferenceResults:
    """Lazily computed, cached results of the SQL definitions for one folder of extracts."""

    def __init__(
        self, folder: str | Path, definitions: Mapping[str, str] | None = None
    ):
        self._definitions = definitions or load_definitions()
        self._computed: set[str] = set()
        self._connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.read_parquet(str(files)).create_view(path.stem)

    def query(self, sql: str, *dependencies: str) -> duckdb.DuckDBPyRelation:
        """Run SQL against the raw tables and the definitions named in ``dependencies``."""
        for name in dependencies:
            if name not in self._computed:
                definition = self._definitions[name]
                self.query(
                    f"CREATE TABLE {name} AS {definition}",
                    *get_dependencies(definition),
                )
                self._computed.add(name)
        return self._connection.sql(sql)

    def result(self, name: str) -> tuple[list[str], list[tuple]]:
        """Return the column names and rows of the named definition."""
        table = self.query(f"FROM {name}", name)
        return table.columns, table.fetchall()

    def check(self, name: str, actual_df: DataFrame) -> None:
        """Assert that a DataFrame matches the result of the named definition."""
        assert_same_rows(actual_df.columns, actual_df.collect(), *self.result(name))


def assert_same_rows(
    columns: Sequence[str],
    rows: Sequence[tuple],
    expected_columns: Sequence[str],
    expected_rows: Sequence[tuple],
    check_types: bool = True,
) -> None:
    """Assert that rows match in any order: doubles within 1e-9, all other values exactly.

    With ``check_types``, types must also match, so integers, decimals, doubles and booleans
    never compare equal to one another.
    """
    assert list(columns) == list(
        expected_columns
    ), f"columns {columns} != {expected_columns}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows, expected {len(expected_rows)}"
    for row, expected in zip(
        sorted(rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        if check_types:
            type_diffs = [
                c for c, a, b in zip(columns, row, expected) if type(a) is not type(b)
            ]
            assert (
                not type_diffs
            ), f"{type_diffs} differ in type: {tuple(row)} != {expected}"
        if tuple(row) != tuple(expected):
            diffs = {
                c: (a, b)
                for c, a, b in zip(columns, row, expected)
                if not _values_match(a, b)
            }
            assert not diffs, f"(actual, expected) {diffs} in {tuple(row)[:3]}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    """Return a sort key that ignores doubles, whose last digits may differ between engines."""
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
