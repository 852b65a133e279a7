"""Pre-load data quality checks and post-load profiling for the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import first_match, or_zero
from catchment.functions.parsing import (
    RATE_TYPE,
    is_number,
    parse_as_type,
    parse_number,
)
from catchment.functions.text import contains_duplicate_marker, is_blank
from catchment.operators.combine import union_all
from catchment.operators.screening import REASON_COLUMN
from catchment.session import run_concurrently
from catchment.silver.filing import get_quarantine_table_name
from catchment.silver.tables import CONSTRAINTS
from catchment.sources.layer import Layer
from catchment.sources.schemas import RAW_COLUMNS, SILVER_COLUMNS, get_raw_table_name
from catchment.sources.tables import Tables

NUM_SAMPLE_ROWS = 5

PRODUCT_NUMERIC_COLUMNS = (
    "unit_cost_kes",
    "retail_price_kes",
    "margin_percentage",
    "popularity_score",
)

# Tables whose raw data is expected to satisfy the silver constraints without cleaning.
AUDITED_TABLES = (
    "pos",
    "crm",
    "stores",
    "gis_counties",
    "gis_locations",
    "competitor_stores",
    "competitors",
)


def run_load_diagnostics(products_raw: DataFrame, hr_raw: DataFrame) -> DataFrame:
    """Count common causes of unexpected load results, as ``probe, finding, cases`` rows."""
    unparseable_conditions = {
        name: ~is_number(name) for name in PRODUCT_NUMERIC_COLUMNS
    }

    format_labels = ("Time range format", "Numeric format", "Other format")
    shift_format = first_match(
        [
            (F.col("shift_hours").contains("-"), format_labels[0]),
            (parse_number("shift_hours", RATE_TYPE).isNotNull(), format_labels[1]),
            (~is_blank("shift_hours"), format_labels[2]),
        ]
    )
    id_counts_df = (
        hr_raw.filter(~contains_duplicate_marker("employee_id"))
        .groupBy("employee_id")
        .count()
    )
    return union_all(
        [
            _count_findings(products_raw, "unreadable_number", unparseable_conditions),
            _count_findings(
                hr_raw,
                "shift_hours_format",
                {label: shift_format == label for label in format_labels},
            ),
            _count_findings(
                id_counts_df, "repeated_id", {"employee_id": F.col("count") > 1}
            ),
        ]
    )


def sample_unparseable_products(products_raw: DataFrame) -> DataFrame:
    """Return a sample of product rows with an unparseable numeric value."""
    parseable_flags = F.array(*(is_number(name) for name in PRODUCT_NUMERIC_COLUMNS))
    return products_raw.filter(F.array_contains(parseable_flags, False)).limit(
        NUM_SAMPLE_ROWS
    )


def audit_constraints(bronze: Tables, layer: Layer) -> DataFrame:
    """Check raw tables against the silver constraints and count violations per table and rule.

    Violating rows are written to ``constraint_violations`` as JSON, so they can be reported to
    the source system owners.
    """
    raw_tables = {table: bronze[get_raw_table_name(table)] for table in AUDITED_TABLES}

    def find_violations(table: str) -> DataFrame:
        column_types = SILVER_COLUMNS[table]
        invalid_df = CONSTRAINTS[table].violations(
            table, raw_tables, lambda name: parse_as_type(name, column_types[name])
        )
        return invalid_df.select(
            F.lit(get_raw_table_name(table)).alias("table_name"),
            "rule",
            F.to_json(F.struct(*RAW_COLUMNS[get_raw_table_name(table)])).alias(
                "raw_row"
            ),
        )

    violations_df = union_all(
        run_concurrently(layer.spark, find_violations, AUDITED_TABLES)
    )
    stored_df = layer.store(constraint_violations=violations_df)[
        "constraint_violations"
    ]
    rules_df = union_all(
        df.agg(F.count("*").alias("rows_checked")).select(
            F.lit(get_raw_table_name(table)).alias("table_name"),
            F.explode(F.lit(CONSTRAINTS[table].rule_names)).alias("rule"),
            "rows_checked",
        )
        for table, df in raw_tables.items()
    )
    counts_df = stored_df.groupBy("table_name", "rule").count()
    return rules_df.join(counts_df, ["table_name", "rule"], "left").select(
        "table_name", "rule", "rows_checked", or_zero("count").alias("violations")
    )


def profile_columns(silver: Tables) -> DataFrame:
    """Return the type, row count and null count of every silver column, in one scan per table."""

    def profile_table(table: str) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{name}' AS column_name, '{data_type}' AS data_type,"
            f" count(*) AS row_count, count(*) - count(`{name}`) AS null_count)"
            for name, data_type in SILVER_COLUMNS[table].items()
        )
        stats_df = silver[table].selectExpr(f"array({stats_sql}) AS columns")
        return stats_df.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return union_all(map(profile_table, SILVER_COLUMNS))


def sample_rows(silver: Tables) -> DataFrame:
    """Return sample rows from every silver table as JSON."""
    return union_all(
        silver[table]
        .limit(NUM_SAMPLE_ROWS)
        .select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*columns)).alias("example"),
        )
        for table, columns in SILVER_COLUMNS.items()
    )


def summarise_quarantine(silver: Tables) -> DataFrame:
    """Count the quarantined rows of each stored silver table by reason."""
    reasons_df = union_all(
        silver[get_quarantine_table_name(table)].select(
            F.lit(table).alias("table_name"), REASON_COLUMN
        )
        for table in SILVER_COLUMNS
    )
    return reasons_df.groupBy("table_name", REASON_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def _count_findings(
    df: DataFrame, check_name: str, conditions: dict[str, Column]
) -> DataFrame:
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    wide_df = df.agg(F.lit(check_name).alias("probe"), *count_exprs)
    return wide_df.unpivot("probe", list(conditions), "finding", "cases")
