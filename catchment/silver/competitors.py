"""Clean competitor chains and their stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.parsing import (
    MONEY_TYPE,
    clamp_between,
    truncate_outlier_digits,
    parse_date,
    parse_number,
)
from catchment.functions.text import (
    FALSE_VALUES,
    TRUE_VALUES,
    contains_duplicate_marker,
    map_synonyms,
    to_sentence_case,
    trim_or_default,
)
from catchment.operators.dedup import deduplicate
from catchment.operators.screening import (
    conform_to_schema,
    quarantine_where,
    is_unparseable,
)
from catchment.sources.schemas import SILVER_COLUMNS

MAX_STORE_SIZE_SQM = 10_000
MAX_DAILY_CUSTOMERS = 10_000
DEFAULT_DAILY_CUSTOMERS = 100
DEFAULT_LOCATION_SCORE = 5


def clean_competitors(raw: DataFrame) -> DataFrame:
    """Validate competitor profiles, quarantining unparseable values rather than imputing them."""
    non_string_columns = [
        name
        for name, data_type in SILVER_COLUMNS["competitors"].items()
        if data_type != "string"
    ]
    quarantine_conditions = {
        f"unreadable_{name}": is_unparseable(name) for name in non_string_columns
    }
    return quarantine_where(
        conform_to_schema(raw, "competitors"), quarantine_conditions
    )


def clean_competitor_stores(raw: DataFrame, competitors: DataFrame) -> DataFrame:
    """Drop marked duplicates and validate the most recently verified record for each store."""
    unmarked_df = raw.filter(~contains_duplicate_marker("store_id"))
    latest_first = parse_date("last_verified").desc_nulls_last()
    deduped_df = deduplicate(unmarked_df, [F.trim("store_id")], [latest_first])
    return validate_competitor_stores(deduped_df, competitors)


def validate_competitor_stores(raw: DataFrame, competitors: DataFrame) -> DataFrame:
    """Cast rows to the silver schema and quarantine those with no match in silver ``competitors``."""
    competitor_ids_df = competitors.select(F.col("competitor_id").alias("known_chain"))
    stores_df = raw.join(
        competitor_ids_df, F.trim("competitor_id") == F.col("known_chain"), "left"
    )

    size_sqm = F.greatest(parse_number("store_size_sqm", "int"), F.lit(0))
    revenue = parse_number(
        "estimated_monthly_revenue_kes", MONEY_TYPE, strip="(?i)ksh|,", default=0
    )
    daily_customers = parse_number(
        "estimated_daily_customers", "int", default=DEFAULT_DAILY_CUSTOMERS
    )
    location_score = parse_number(
        "location_score", "int", default=DEFAULT_LOCATION_SCORE
    )
    column_exprs = {
        "store_id": F.trim("store_id"),
        "competitor_id": F.col("known_chain"),
        "county": to_sentence_case("county"),
        "town": to_sentence_case("town"),
        "store_size_sqm": truncate_outlier_digits(size_sqm, MAX_STORE_SIZE_SQM),
        "store_format": trim_or_default("store_format", "Standard"),
        "estimated_monthly_revenue_kes": revenue,
        "estimated_daily_customers": clamp_between(
            daily_customers, 0, MAX_DAILY_CUSTOMERS
        ),
        "location_score": clamp_between(location_score, 1, 10),
        "parking_available": _normalize_yes_no("parking_available"),
        "has_delivery": _normalize_yes_no("has_delivery"),
        "data_source": trim_or_default("data_source", "competitor_stores_raw"),
    }
    conformed_df = conform_to_schema(stores_df, "competitor_stores", column_exprs)
    return quarantine_where(conformed_df, {"unknown_chain": F.isnull("competitor_id")})


def _normalize_yes_no(column: str) -> Column:
    fallback = F.coalesce(column, F.lit("Unknown"))
    return map_synonyms(
        F.lower(column), {"Yes": TRUE_VALUES, "No": FALSE_VALUES}, fallback
    )
