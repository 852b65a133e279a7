"""Clean the product catalogue."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.parsing import MAX_INT, MAX_MONEY, parse_date, parse_number
from catchment.functions.text import has_duplicate_suffix, trim_or_default
from catchment.operators.screening import conform_to_schema
from catchment.sources.schemas import SILVER_COLUMNS

# Default values for missing strings.
TEXT_DEFAULTS = {
    "product_id": "UNKNOWN",
    "product_name": "Unknown",
    "category": "General",
    "subcategory": "General",
    "brand": "Generic",
    "supplier": "Unknown",
    "seasonality": "Year-round",
    "data_source": "bronze.products_raw",
}

# The (min, max) bounds that each numeric column is clamped to.
NUMERIC_RANGES = {
    "unit_cost_kes": (0, MAX_MONEY),
    "retail_price_kes": (0, MAX_MONEY),
    "margin_percentage": (Decimal("-999.99"), Decimal("999.99")),
    "stock_level": (0, MAX_INT),
    "reorder_point": (0, MAX_INT),
    "popularity_score": (0, 100),
}


def clean_products(raw: DataFrame, load_date: date) -> DataFrame:
    """Return validated products, dropping marked duplicates but keeping unmarked ones."""
    return screen_products(
        raw.filter(~has_duplicate_suffix(trim_or_default("product_id"))), load_date
    )


def screen_products(raw: DataFrame, load_date: date) -> DataFrame:
    """Cast rows to the silver schema, filling nulls and clamping numbers; nothing is quarantined."""
    column_types = SILVER_COLUMNS["products"]
    column_exprs = {
        name: trim_or_default(name, default) for name, default in TEXT_DEFAULTS.items()
    }
    for name, bounds in NUMERIC_RANGES.items():
        column_exprs[name] = parse_number(
            name, column_types[name], clamp=bounds, default=0
        )
    column_exprs["extracted_date"] = F.coalesce(
        parse_date("extracted_date"), F.lit(load_date)
    )
    return conform_to_schema(raw, "products", column_exprs)
