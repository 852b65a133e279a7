"""Reproduce the legacy warehouse's silver and gold tables, including its unintended behaviour.

Each quirk is applied as a wrapper around the regular jobs, so they stay free of legacy logic and
this package can be deleted once reconciliation with the legacy reports is no longer needed.
"""

from collections import ChainMap
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import first_match
from catchment.functions.parsing import RATE_TYPE, SCORE_TYPE
from catchment.functions.sales import sale_date_column
from catchment.functions.text import contains_duplicate_marker, has_duplicate_suffix
from catchment.gold import competition, customers, locations
from catchment.gold.tables import MARTS
from catchment.operators.dedup import deduplicate
from catchment.operators.screening import RAW_ROW_COLUMN, get_valid_rows
from catchment.silver.competitors import validate_competitor_stores
from catchment.silver.crm import validate_customers
from catchment.silver.economy import IMPUTED_RATE_COLUMNS, validate_economic
from catchment.silver.hr import clean_hr, shift_range_minutes
from catchment.silver.products import screen_products
from catchment.sources.scratch import materialize
from catchment.sources.tables import LazyTables, Tables

# Label of the parity report row that compares row counts per key.
ROW_COUNT_LABEL = "(rows)"

# Legacy behaviour, keyed by the table and column where the difference first appears.
KNOWN_DIFFERENCES = {
    ("pos", "transaction_date"): "the time of day is dropped",
    (
        "pos",
        "data_source",
    ): "the last two fields are cut apart by length, not at their comma",
    (
        "pos",
        "extracted_timestamp",
    ): "it is cut from the last two fields by length, comma included",
    ("crm", ROW_COUNT_LABEL): "repeated customer ids are all kept",
    ("products", ROW_COUNT_LABEL): "marked copies are kept",
    ("products", "popularity_score"): "popularity is capped at 9.99 instead of 100",
    ("hr", "performance_rating"): "a rating of 5 is read as the word Excellent, 4.5",
    ("hr", "shift_hours"): "shifts across midnight have negative hours",
    ("gis_counties", "security_index"): "the index is cut to a whole number",
    ("economic", ROW_COUNT_LABEL): "revisions and rows without a county are all kept",
    **{
        ("economic", name): "gaps become 0, not the running mean"
        for name in IMPUTED_RATE_COLUMNS
    },
    ("competitor_stores", ROW_COUNT_LABEL): "repeated store ids are all kept",
    ("competitor_stores", "store_size_sqm"): "size and daily customers are swapped",
    (
        "competitor_stores",
        "estimated_daily_customers",
    ): "size and daily customers are swapped",
    ("customer_value", "recency_score"): "the best fifth scores 1, not 5",
    ("customer_value", "frequency_score"): "the best fifth scores 1, not 5",
    ("customer_value", "monetary_score"): "the best fifth scores 1, not 5",
    ("store_performance", "avg_competitor_size"): "the mean is cut to a whole number",
    (
        "location_scoring",
        "site_quality_score",
    ): "ratings out of 10 are weighed as if out of 100",
    (
        "location_scoring",
        "recommendation",
    ): "sites without county data are Not Recommended",
    ("competitive_intensity", "top_3_competitors"): "all chains are listed, not three",
    (
        "competitive_intensity",
        "avg_competitor_size",
    ): "each chain's mean is cut to a whole number",
    (
        "county_saturation",
        "rival_revenue_kes",
    ): "rival revenue is added once per own store",
    ("store_recent_efficiency", ROW_COUNT_LABEL): "stores without sales are left out",
    ("dq_monitoring", "status"): "targets are taken for upper limits",
}

# Densities and indices that the legacy marts rounded to four decimals; all others used two.
FOUR_DECIMAL_COLUMNS = (
    "competitors_per_100k",
    "herfindahl_index",
    "market_saturation",
    "store_coverage_gap",
    "store_density",
    "stores_per_100k",
)


def build_legacy_silver(bronze: Tables, silver: Tables, load_date: date) -> Tables:
    """Build the legacy silver tables, falling back to ``silver`` for tables without differences."""
    builders = {
        "pos": lambda: silver["pos"].withColumns(legacy_pos_expressions()),
        "crm": lambda: _build_legacy_crm(bronze["crm_raw"]),
        "products": lambda: _build_legacy_products(bronze["products_raw"], load_date),
        "hr": lambda: _build_legacy_hr(bronze["hr_raw"]),
        "gis_counties": lambda: silver["gis_counties"].withColumn(
            "security_index", F.floor("security_index").cast(SCORE_TYPE)
        ),
        "economic": lambda: get_valid_rows(validate_economic(bronze["economic_raw"])),
        "competitor_stores": lambda: _build_legacy_competitor_stores(
            bronze["competitor_stores_raw"], silver["competitors"]
        ),
    }
    return ChainMap(LazyTables(builders, lambda table: builders[table]()), silver)


def legacy_pos_expressions() -> dict[str, Column]:
    """Return legacy expressions for the POS columns that differ; both warehouses keep the same rows.

    The legacy loader read the last two fields into one column and split it by fixed width.
    """
    combined_sql = (
        "concat(coalesce(data_source, ''), ',', coalesce(extracted_timestamp, ''))"
    )
    return {
        "transaction_date": sale_date_column().cast("timestamp_ntz"),
        "data_source": F.expr(f"left({combined_sql}, 10)"),
        "extracted_timestamp": F.expr(f"right({combined_sql}, 27)"),
    }


def build_legacy_mart(
    name: str, silver: Tables, gold: Tables, as_of: date
) -> DataFrame:
    """Build one legacy mart from the legacy silver tables and the rounded upstream legacy marts."""
    df = _build_unrounded_mart(name, silver, gold, as_of)
    return df.withColumns(
        {c: F.round(c, scale) for c, scale in get_legacy_decimal_scales(df).items()}
    )


def get_legacy_decimal_scales(mart: DataFrame) -> dict[str, int]:
    """Return the number of decimals the legacy warehouse stored for each double column of a mart."""
    double_columns = (name for name, data_type in mart.dtypes if data_type == "double")
    return {name: 4 if name in FOUR_DECIMAL_COLUMNS else 2 for name in double_columns}


def _build_unrounded_mart(
    name: str, silver: Tables, gold: Tables, as_of: date
) -> DataFrame:
    if name == "customer_value":
        # The legacy mart's primary key allowed only one record per customer.
        crm = deduplicate(silver["crm"], ["customer_id"])
        purchases = materialize(
            customers.aggregate_customer_purchases(silver["pos"], crm, as_of)
        )
        inverted_measures = {
            score: -measure for score, measure in customers.rfm_measures().items()
        }
        return customers.score_customers(purchases, inverted_measures)
    if name == "location_scoring":
        sites = locations.location_scoring(
            silver["gis_locations"],
            gold["dim_county"],
            silver["competitor_stores"],
            0.3,
        )
        return sites.replace("Insufficient data", "Not Recommended", "recommendation")
    if name == "competitive_intensity":
        presence = competition.compute_chain_presence(
            silver["competitors"], silver["competitor_stores"]
        )
        structure = competition.compute_market_structure(
            silver["gis_counties"],
            silver["stores"],
            _floor_column(presence, "mean_size"),
            None,
        )
        return competition.competitive_intensity(structure)
    df = MARTS[name].build(silver, gold, as_of)
    return (
        _floor_column(df, "avg_competitor_size") if name == "store_performance" else df
    )


def build_legacy_report(name: str, df: DataFrame) -> DataFrame:
    """Apply report-specific legacy behaviour to the output of one of the three affected reports."""
    if name == "county_saturation":
        return df.withColumn(
            "rival_revenue_kes", F.expr("rival_revenue_kes * own_stores")
        )
    if name == "store_recent_efficiency":
        return df.filter("line_count > 0")
    value = F.col("current_value")
    target = F.col("target_value")
    status = first_match(
        [(value <= target, "MET"), (value <= 1.1 * target, "NEAR_MISS")], "FAILED"
    )
    return df.withColumn("status", status)


def _build_legacy_crm(raw: DataFrame) -> DataFrame:
    return get_valid_rows(
        validate_customers(raw.filter(~has_duplicate_suffix("customer_id")))
    )


def _build_legacy_products(raw: DataFrame, load_date: date) -> DataFrame:
    capped_score = F.least("popularity_score", F.lit(Decimal("9.99")))
    return get_valid_rows(screen_products(raw, load_date)).withColumn(
        "popularity_score", capped_score
    )


def _build_legacy_hr(raw: DataFrame) -> DataFrame:
    is_rated_five = F.trim(f"{RAW_ROW_COLUMN}.performance_rating") == "5"
    signed_hours = (shift_range_minutes(f"{RAW_ROW_COLUMN}.shift_hours") / 60).cast(
        RATE_TYPE
    )
    overrides = {
        "performance_rating": F.coalesce(
            F.when(is_rated_five, Decimal("4.5")), "performance_rating"
        ),
        "shift_hours": F.coalesce(signed_hours, "shift_hours"),
    }
    return get_valid_rows(clean_hr(raw).withColumns(overrides))


def _build_legacy_competitor_stores(
    raw: DataFrame, competitors: DataFrame
) -> DataFrame:
    size_col = "store_size_sqm"
    customers_col = "estimated_daily_customers"
    swapped = raw.withColumns(
        {size_col: F.col(customers_col), customers_col: F.col(size_col)}
    )
    originals = swapped.filter(~contains_duplicate_marker("store_id"))
    return get_valid_rows(validate_competitor_stores(originals, competitors))


def _floor_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.floor(column).cast("double"))
