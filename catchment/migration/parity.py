"""Report where, and by how much, the legacy warehouse's tables differ from the new ones."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField

from catchment.functions.measures import first_match
from catchment.gold.tables import MARTS
from catchment.migration.legacy import (
    KNOWN_DIFFERENCES,
    ROW_COUNT_LABEL,
    legacy_pos_expressions,
    build_legacy_mart,
    build_legacy_report,
    build_legacy_silver,
    get_legacy_decimal_scales,
)
from catchment.plans.gold_refresh import build_marts
from catchment.quality.checks import CheckedLayer, monitor
from catchment.reports.counties import compute_saturation
from catchment.reports.stores import compute_recent_efficiency
from catchment.session import run_concurrently
from catchment.silver.filing import LOAD_TIMESTAMP_COLUMN
from catchment.silver.tables import CONSTRAINTS
from catchment.sources.layer import Snapshot
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables
from catchment.sources.warehouse import Warehouse

DOWNSTREAM_REASON = "follows from other differences"
ROUNDING_REASON = "the old mart stores it rounded"

# Relative tolerance for doubles; smaller differences are caused by summation order.
TOLERANCE = 1e-9

_DUPLICATE_KEY_CONDITION = "old_rows * new_rows > 1"

REPORT_KEYS = {
    "county_saturation": ["county_key"],
    "store_recent_efficiency": ["store_id"],
    "dq_monitoring": ["metric_name"],
}

# A legacy table, or column expressions that derive each legacy row from the new table.
LegacySource = DataFrame | Mapping[str, Column]


class TableComparison(NamedTuple):
    """The legacy and new versions of a table, and the key to compare them on."""

    layer: str
    table: str
    old: LegacySource
    new: DataFrame
    key: Sequence[str]

    def report(self) -> DataFrame:
        """Return this table's parity report rows, with the cause of each difference."""
        causes = [
            (F.col("column_name") == column, cause)
            for (table, column), cause in KNOWN_DIFFERENCES.items()
            if table == self.table
        ]
        if (
            self.layer == "silver"
            and (self.table, ROW_COUNT_LABEL) in KNOWN_DIFFERENCES
        ):
            causes.append((F.lit(True), KNOWN_DIFFERENCES[self.table, ROW_COUNT_LABEL]))
        for column, scale in (
            get_legacy_decimal_scales(self.new).items() if self.layer == "gold" else ()
        ):
            is_rounding_error = F.col("largest_difference") <= 0.501 / 10**scale
            causes.append(
                ((F.col("column_name") == column) & is_rounding_error, ROUNDING_REASON)
            )
        return compare_tables(self.old, self.new, self.key).select(
            F.lit(self.layer).alias("layer"),
            F.lit(self.table).alias("table_name"),
            "*",
            F.when(
                F.col("keys_differing") > 0, first_match(causes, DOWNSTREAM_REASON)
            ).alias("cause"),
        )


def check_parity(
    bronze: Tables, silver: Tables, workspace: Warehouse, as_of: date
) -> DataFrame:
    """Build silver and gold with the legacy logic and report differences per table and column.

    ``silver`` is the stored layer built with the new logic. Both sets of marts and the report are
    written to ``workspace`` so that individual rows can be inspected afterwards.
    """
    old_silver = build_legacy_silver(bronze, silver, as_of)

    def build_gold(side: str) -> Snapshot:
        with workspace.layer(f"migration/{side}_gold").change() as transaction:
            if side == "old":
                build_marts(
                    transaction,
                    lambda name: build_legacy_mart(
                        name, old_silver, transaction, as_of
                    ),
                )
            else:
                build_marts(
                    transaction,
                    lambda name: MARTS[name].build(silver, transaction, as_of),
                )
        return transaction

    old_gold, new_gold = run_concurrently(workspace.spark, build_gold, ("old", "new"))
    old_reports = _build_reports(old_silver, as_of)
    new_reports = _build_reports(silver, as_of)
    old_sources = ChainMap({"pos": legacy_pos_expressions()}, old_silver)
    comparisons = [
        # The product catalogue has no primary key, but product_id is nearly unique.
        TableComparison(
            "silver",
            name,
            old_sources[name],
            silver[name],
            constraints.key or ["product_id"],
        )
        for name, constraints in CONSTRAINTS.items()
    ]
    for name, mart in MARTS.items():
        comparisons.append(
            TableComparison("gold", name, old_gold[name], new_gold[name], mart.key)
        )
    for name, key in REPORT_KEYS.items():
        old_report = build_legacy_report(name, old_reports[name])
        comparisons.append(
            TableComparison("reports", name, old_report, new_reports[name], key)
        )

    with workspace.layer("migration/report").change() as transaction:
        transaction.drop("parity")
        run_concurrently(
            workspace.spark,
            lambda comparison: transaction.append("parity", comparison.report()),
            comparisons,
        )
    return transaction["parity"]


def compare_tables(old: LegacySource, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return, per column, the number of keys compared and differing, and the largest difference.

    An extra ``(rows)`` entry compares the row counts of all keys. Values are compared for keys
    present on both sides. A duplicate key differs in a column unless its values have the same
    relative frequencies on both sides. Doubles are compared to nine digits.

    If the legacy table has the same rows and unique key, ``old`` can be a mapping of only the
    differing columns, as expressions on ``new``. Rows are then compared without a shuffle.
    """
    schema = (new if isinstance(old, Mapping) else old).schema
    value_fields = [
        field for field in schema if field.name not in (*key, LOAD_TIMESTAMP_COLUMN)
    ]
    value_struct = F.struct(*(field.name for field in value_fields))
    key_struct = F.struct(*key).alias("key")
    if isinstance(old, Mapping):
        pairs = (
            new.withColumn("new", value_struct)
            .withColumns(dict(old))
            .select(value_struct.alias("old"), "new")
        )
        per_key_df = pairs.selectExpr("*", "1 AS old_rows", "1 AS new_rows")
        return _summarise(per_key_df, value_fields).select(F.inline("lines"))

    combined_df = old.select(key_struct, value_struct.alias("old")).unionByName(
        new.select(key_struct, value_struct.alias("new")), allowMissingColumns=True
    )
    counts = F.count("old").alias("old_rows"), F.count("new").alias("new_rows")
    per_key_df = combined_df.groupBy("key").agg(
        F.min("old").alias("old"), F.min("new").alias("new"), *counts
    )
    summary = materialize(_summarise(per_key_df, value_fields))
    report = summary.select(F.inline("lines"))
    if not summary.first().repeats:
        return report

    duplicate_keys = materialize(
        combined_df.groupBy("key").agg(*counts).filter(_DUPLICATE_KEY_CONDITION)
    )
    return (
        report.union(
            _compare_duplicate_keys(
                combined_df.join(duplicate_keys, "key"), value_fields
            )
        )
        .groupBy("column_name")
        .agg(
            F.sum("keys_compared").alias("keys_compared"),
            F.sum("keys_differing").alias("keys_differing"),
            F.max("largest_difference").alias("largest_difference"),
        )
    )


def _summarise(per_key_df: DataFrame, value_fields: Sequence[StructField]) -> DataFrame:
    """Aggregate the report ``lines``. Duplicate keys skip value comparison and set ``repeats``."""

    def build_entry_sql(name: str, compared: str, differs: str, difference: str) -> str:
        return (
            f"struct('{name}' AS column_name, count_if({compared}) AS keys_compared,"
            f" count_if({compared} AND {differs}) AS keys_differing,"
            f" max(if({compared}, double({difference}), NULL)) AS largest_difference)"
        )

    entries = [
        build_entry_sql(
            ROW_COUNT_LABEL, "true", "old_rows <> new_rows", "abs(old_rows - new_rows)"
        )
    ]
    for field in value_fields:
        old_value = f"old.{field.name}"
        new_value = f"new.{field.name}"
        abs_diff = f"abs({_to_double_sql(field, old_value)} - {_to_double_sql(field, new_value)})"
        differs = f"{old_value} IS DISTINCT FROM {new_value}"
        if isinstance(field.dataType, DoubleType):
            differs = f"coalesce({abs_diff} > {TOLERANCE} * greatest(1, abs({new_value})), {differs})"
        entries.append(
            build_entry_sql(
                field.name, "old_rows = 1 AND new_rows = 1", differs, abs_diff
            )
        )
    return per_key_df.selectExpr(
        f"array({', '.join(entries)}) AS lines",
        f"bool_or({_DUPLICATE_KEY_CONDITION}) AS repeats",
    )


def _compare_duplicate_keys(
    df: DataFrame, value_fields: Sequence[StructField]
) -> DataFrame:
    """Compare keys with multiple rows, measuring the difference between the two sides' means."""
    column_structs = []
    for field in value_fields:
        value = f"coalesce(old, new).{field.name}"
        is_double = isinstance(field.dataType, DoubleType)
        text = f"format_string('%.8e', {value})" if is_double else f"string({value})"
        column_structs.append(
            f"struct('{field.name}', {text}, {_to_double_sql(field, value)})"
        )
    # Weight each row by the other side's row count, so equal relative frequencies cancel exactly.
    weighted_df = df.selectExpr(
        "key",
        "if(old IS NULL, -old_rows, new_rows) AS weight",
        "old_rows * new_rows AS whole",
        f"inline(array({', '.join(column_structs)})) AS (column_name, text, number)",
    )
    return (
        weighted_df.groupBy("key", "column_name", "text")
        .agg(
            F.expr("sum(weight) <> 0 AS differs"),
            F.expr("sum(number * weight / whole) AS gap"),
        )
        .groupBy("key", "column_name")
        .agg(F.bool_or("differs").alias("differs"), F.abs(F.sum("gap")).alias("gap"))
        .groupBy("column_name")
        .agg(F.count("*"), F.count_if("differs"), F.max("gap"))
    )


def _to_double_sql(field: StructField, value: str) -> str:
    return f"double({value if isinstance(field.dataType, NumericType) else 'NULL'})"


def _build_reports(silver: Tables, as_of: date) -> Tables:
    return {
        "county_saturation": compute_saturation(
            silver["stores"], silver["competitor_stores"]
        ),
        "store_recent_efficiency": compute_recent_efficiency(
            silver["pos"], silver["stores"], as_of
        ),
        "dq_monitoring": monitor(CheckedLayer("silver", silver, as_of)),
    }
