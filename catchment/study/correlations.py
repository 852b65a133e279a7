"""Pairwise correlations between economic indicators."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.text import county_key

INDICATORS = (
    "consumer_confidence_index",
    "gdp_growth_rate",
    "inflation_rate",
    "retail_sales_index",
    "retail_vacancy_rate",
    "unemployment_rate",
)


def compute_indicator_correlations(economic_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each indicator pair, per county and overall (``*``).

    The correlation is null when either indicator is constant.
    """
    pair_exprs = (
        f"struct('{a}', '{b}', double({a}), double({b}))"
        for a, b in combinations(INDICATORS, 2)
    )
    overall_group = F.struct(
        F.lit("all").alias("level"), F.lit("*").alias("county_key")
    )
    county_group = F.struct(F.lit("county").alias("level"), county_key("county"))
    correlation = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        economic_df.select(*INDICATORS, F.inline(F.array(overall_group, county_group)))
        .selectExpr(
            "*",
            f"inline(array({', '.join(pair_exprs)})) AS (indicator_a, indicator_b, a, b)",
        )
        .groupBy("level", "county_key", "indicator_a", "indicator_b")
        .agg(
            F.count("*").alias("observations"),
            F.expr(
                f"if(min(a) < max(a) AND min(b) < max(b), {correlation}, NULL) AS correlation"
            ),
        )
    )
