"""Approximate distinct counts and percentiles, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import sum_money
from catchment.functions.months import format_year_month
from catchment.functions.sales import is_identified_customer
from catchment.functions.text import county_key

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50_kes": 0.5, "p90_kes": 0.9, "p99_kes": 0.99}

# Quantile sketches store doubles, which preserve cent precision for amounts below this limit.
DOUBLE_PRECISION_LIMIT = 10**12

# Placeholder meaning "all" in a grouping column that has been rolled up.
ROLLUP_LABEL = "*"


def build_customer_sketches(pos: DataFrame) -> DataFrame:
    """Build a line count and mergeable HLL sketch of identified customers per county and month."""
    month = format_year_month("transaction_date").alias("year_month")
    return (
        pos.filter(is_identified_customer())
        .groupBy(county_key("store_county"), month)
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", SKETCH_REGISTER_BITS).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per county-month, county, month and overall."""
    levels = F.lit(["county_month", "county", "month", "total"])
    return (
        sketches.cube("county_key", "year_month")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .fillna(ROLLUP_LABEL)
        .select("level", "county_key", "year_month", "line_count", "approx_customers")
    )


def estimate_basket_quantiles(pos: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of basket value, per store and overall."""
    baskets = (
        pos.groupBy("store_id", "transaction_id")
        .agg(sum_money("final_price_kes").alias("value"))
        .dropna(subset="value")
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = (
        baskets.rollup("store_id")
        .agg(
            F.when(F.grouping("store_id") == 1, "all")
            .otherwise("store")
            .alias("scope"),
            F.count("*").alias("baskets"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .fillna(ROLLUP_LABEL)
        .select("scope", "store_id", "baskets", *QUANTILES)
    )
    return _snap_to_observed_values(estimates, baskets)


def _snap_to_observed_values(estimates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Replace estimates that may have lost precision as doubles with the nearest basket value."""
    group_keys = ["scope", "store_id"]
    large_baskets = baskets.filter(
        F.abs("value") >= DOUBLE_PRECISION_LIMIT // 2
    ).selectExpr(
        f"stack(2, 'store', store_id, 'all', '{ROLLUP_LABEL}') AS (scope, store_id)",
        "value",
    )
    nearest_exprs = (
        F.min(F.struct(F.abs(F.col("value") - F.col(name)), "value"))["value"].alias(
            f"real_{name}"
        )
        for name in QUANTILES
    )
    nearest_values = (
        large_baskets.join(estimates, group_keys)
        .groupBy(*group_keys)
        .agg(*nearest_exprs)
    )
    quantile_exprs = (
        f"if(abs({n}) < {DOUBLE_PRECISION_LIMIT}, {n}, real_{n}) AS {n}"
        for n in QUANTILES
    )
    return estimates.join(nearest_values, group_keys, "left").selectExpr(
        *group_keys, "baskets", *quantile_exprs
    )
