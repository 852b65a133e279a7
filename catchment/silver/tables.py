"""Silver layer registry: the cleaning job and data quality constraints for each table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.operators.constraints import Constraints, ForeignKey, ColumnResolver
from catchment.operators.screening import get_valid_rows
from catchment.silver.competitors import clean_competitor_stores, clean_competitors
from catchment.silver.crm import clean_crm
from catchment.silver.economy import clean_economic
from catchment.silver.geography import COUNTY_SCORE_COLUMNS, clean_counties, clean_sites
from catchment.silver.hr import clean_hr
from catchment.silver.pos import clean_pos
from catchment.silver.products import clean_products
from catchment.silver.stores import clean_stores
from catchment.sources.schemas import SILVER_COLUMNS, get_raw_table_name
from catchment.sources.tables import LazyTables, Tables


def _any_out_of_range(
    col: ColumnResolver, columns: tuple[str, ...], low: int, high: int
) -> Column:
    return F.array_contains(
        F.array(*(col(name).between(low, high) for name in columns)), False
    )


CONSTRAINTS = {
    "pos": Constraints(
        key=["line_item_id"],
        row_rules={
            "not_null": lambda col: col("transaction_date").isNull(),
            "range": lambda col: (
                F.least(col("quantity"), col("unit_price_kes"), col("final_price_kes"))
                < 0
            ),
            "discount": lambda col: ~col("discount_kes").between(
                0, col("total_price_kes")
            ),
        },
    ),
    "crm": Constraints(
        key=["customer_id"],
        row_rules={
            "not_null": lambda col: col("first_name").isNull()
            | col("last_name").isNull(),
            "range": lambda col: (
                ~col("feedback_score").between(0, 10)
                | (col("purchase_frequency_monthly") < 0)
            ),
        },
    ),
    "products": Constraints(),
    "hr": Constraints(key=["employee_id"]),
    "stores": Constraints(
        key=["store_id"], row_rules={"range": lambda col: col("size_sqm") <= 0}
    ),
    "gis_counties": Constraints(
        key=["county_id"],
        row_rules={
            "range": lambda col: _any_out_of_range(col, COUNTY_SCORE_COLUMNS, 1, 10)
        },
    ),
    "gis_locations": Constraints(key=["location_id"]),
    "economic": Constraints(key=["county", "year_month"]),
    "competitors": Constraints(key=["competitor_id"]),
    "competitor_stores": Constraints(
        key=["store_id"],
        row_rules={"range": lambda col: ~col("location_score").between(1, 10)},
        foreign_key=ForeignKey("competitor_id", parent="competitors"),
    ),
}


def build_silver_table(
    table_name: str, bronze: Tables, parent_tables: Tables, load_date: date
) -> DataFrame:
    """Clean and validate one silver table; ``parent_tables`` holds the silver tables it references."""
    cleaners = {
        "pos": clean_pos,
        "crm": clean_crm,
        "products": lambda raw_df: clean_products(raw_df, load_date),
        "hr": clean_hr,
        "stores": clean_stores,
        "gis_counties": clean_counties,
        "gis_locations": clean_sites,
        "economic": clean_economic,
        "competitors": clean_competitors,
        "competitor_stores": lambda raw_df: clean_competitor_stores(
            raw_df, parent_tables["competitors"]
        ),
    }
    return cleaners[table_name](bronze[get_raw_table_name(table_name)])


def derive_silver(bronze: Tables, load_date: date) -> Tables:
    """Derive the silver tables lazily from bronze, without persisting them."""
    silver = LazyTables(
        SILVER_COLUMNS,
        lambda name: get_valid_rows(
            build_silver_table(name, bronze, silver, load_date)
        ),
    )
    return silver
