"""Reports on the scored candidate sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import mean, round_score
from catchment.functions.text import county_key
from catchment.operators.combine import aggregate_by_groupings
from catchment.operators.ranking import get_top_n


def get_top_recommended_sites(
    location_scoring: DataFrame, count: int = 10
) -> DataFrame:
    """Return the recommended sites with the highest overall score."""
    recommended_sites = location_scoring.filter(_is_recommended()).select(
        "location_id",
        "site_name",
        "county",
        "overall_location_score",
        "estimated_monthly_potential_kes",
    )
    return get_top_n(
        recommended_sites,
        count,
        [round_score("overall_location_score").desc(), "location_id"],
    )


def summarise_by_county_and_format(location_scoring: DataFrame) -> DataFrame:
    """Aggregate all sites by county, and recommended sites by suggested store format."""
    return aggregate_by_groupings(
        location_scoring,
        {
            "county": county_key("county"),
            "format": F.when(_is_recommended(), F.col("suggested_store_format")),
        },
        F.count("*").alias("locations"),
        F.count_if(_is_recommended()).alias("recommended_locations"),
        F.count_if(F.col("quick_win_flag") == 1).alias("quick_wins"),
        F.avg("overall_location_score").alias("avg_score"),
        F.avg("competition_score").alias("avg_competition_score"),
        mean("estimated_monthly_potential_kes").alias("avg_potential_kes"),
    )


def _is_recommended() -> Column:
    return F.col("recommendation") == "Recommended"
