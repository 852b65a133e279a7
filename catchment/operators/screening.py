"""Cast raw rows to the silver schema and quarantine those that fail validation.

A cleaning job returns a *screened* DataFrame: the typed columns, the original ``raw_row`` and a
``quarantine_reason`` that is null for valid rows. Keeping valid and invalid rows in one DataFrame
lets a load write the table and its quarantine table in a single pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import first_match
from catchment.functions.parsing import Number, parse_as_type
from catchment.sources.schemas import RAW_COLUMNS, SILVER_COLUMNS, get_raw_table_name

RAW_ROW_COLUMN = "raw_row"
REASON_COLUMN = "quarantine_reason"


def conform_to_schema(
    raw_df: DataFrame,
    table: str,
    overrides: Mapping[str, Column] | None = None,
    number_default: Number | None = None,
) -> DataFrame:
    """Project raw rows onto a silver table's schema, with a null quarantine reason.

    Columns in ``overrides`` use the given expression. All others are parsed as their declared
    type, falling back to ``number_default`` for unparseable numbers.
    """
    types = SILVER_COLUMNS[table]
    exprs = dict(overrides or {})
    for name, data_type in types.items():
        if name not in exprs and data_type != "string":
            exprs[name] = parse_as_type(name, data_type, number_default)
    exprs[RAW_ROW_COLUMN] = F.expr(
        f"struct({', '.join(RAW_COLUMNS[get_raw_table_name(table)])})"
    )
    casts = (
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in types.items()
    )
    return raw_df.withColumns(exprs).selectExpr(
        *casts, RAW_ROW_COLUMN, f"string(NULL) AS {REASON_COLUMN}"
    )


def quarantine_where(
    screened_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Set each row's quarantine reason to the key of the first condition it matches."""
    rules = [(condition, reason) for reason, condition in conditions.items()]
    return screened_df.withColumn(REASON_COLUMN, first_match(rules))


def is_unparseable(column: str) -> Column:
    """Check whether a non-null raw value was parsed to null. Requires a screened DataFrame."""
    return F.isnotnull(f"{RAW_ROW_COLUMN}.{column}") & F.isnull(column)


def get_valid_rows(screened_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return screened_df.filter(F.isnull(REASON_COLUMN)).drop(
        RAW_ROW_COLUMN, REASON_COLUMN
    )


def get_quarantined_rows(screened_df: DataFrame) -> DataFrame:
    """Return the quarantine reason and original raw values of each rejected row."""
    return screened_df.filter(F.isnotnull(REASON_COLUMN)).select(
        REASON_COLUMN, RAW_ROW_COLUMN
    )
