"""Top-ranked counties for each measure in the expansion study."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import as_double
from catchment.operators.combine import join_by_county
from catchment.operators.ranking import rank_by
from catchment.reports.customers import compute_segment_retention
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.tables import Tables
from catchment.study.counties import build_county_master, score_resilience

MARKET_MEASURES = (
    "population",
    "market_size_kes",
    "market_gap_score",
    "infrastructure_composite",
)
SALES_MEASURES = ("total_revenue_kes", "avg_transaction_value_kes")
CUSTOMER_MEASURES = ("avg_ltv_kes", "retention_rate")
ECONOMY_MEASURES = ("resilience_score", "inflation_volatility")
MEASURES = (*MARKET_MEASURES, *SALES_MEASURES, *CUSTOMER_MEASURES, *ECONOMY_MEASURES)


def build_leaderboards(silver: Tables, as_of: date, length: int = 10) -> DataFrame:
    """Return the top ``length`` counties per measure. Sales measures use the latest month."""
    sales = summarise_monthly_by_county(silver["pos"], as_of).filter("is_latest_month")
    customers = compute_segment_retention(silver["crm"]).filter("level = 'county'")
    counties = join_by_county(
        build_county_master(silver),
        "county_name",
        sales.select("county_key", *SALES_MEASURES),
        customers.select("county_key", *CUSTOMER_MEASURES),
        score_resilience(silver["economic"]).select("county_key", *ECONOMY_MEASURES),
    )
    measure_columns = [as_double(name).alias(name) for name in MEASURES]
    return (
        counties.unpivot("county_name", measure_columns, "measure", "amount")
        .dropna()
        .withColumn("position", rank_by("amount", "county_name", within=["measure"]))
        .filter(F.col("position") <= length)
        .select("measure", "position", "county_name", "amount")
    )
