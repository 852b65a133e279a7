"""Rank counties for expansion and stress-test the ranking against economic shocks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import or_zero, percent, safe_divide
from catchment.operators.combine import join_by_county
from catchment.operators.ranking import (
    window_aggregate,
    rank_by,
    rollout_tier,
    normalize_by_max,
)
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.tables import Tables
from catchment.study.counties import build_county_master, score_resilience

# Default used when the resilience score is missing.
NEUTRAL_RESILIENCE = 0.5

# Stress-test multipliers for resilience (inflation shock) and ROI (income decline).
INFLATION_SHOCK = 0.90
INCOME_DECLINE = 0.85


def priority_score(roi: Column, resilience_score: Column) -> Column:
    """Return the weighted sum of ROI potential, economic resilience and infrastructure."""
    return (
        0.4 * roi
        + 0.35 * F.coalesce(resilience_score, F.lit(NEUTRAL_RESILIENCE))
        + 0.0025 * F.col("infrastructure_composite")
    )


def with_tier_and_rank(scored: DataFrame) -> DataFrame:
    """Add the rollout ``tier`` and ``priority_rank`` columns based on the priority score."""
    return scored.withColumns(
        {
            "tier": rollout_tier("expansion_priority_score"),
            "priority_rank": rank_by("expansion_priority_score", "county_name"),
        }
    )


def rank_counties(silver: Tables, as_of: date) -> DataFrame:
    """Compute each county's ROI potential, expansion priority score, tier and rank.

    ROI potential increases with household income, customer penetration and urbanisation, and
    decreases with the number of competitor chains.
    """
    latest_sales = summarise_monthly_by_county(silver["pos"], as_of).filter(
        "is_latest_month"
    )
    counties = join_by_county(
        build_county_master(silver),
        "county_name",
        latest_sales.select("county_key", F.col("unique_customers").alias("customers")),
        score_resilience(silver["economic"]).select("county_key", "resilience_score"),
    )
    penetration = percent(or_zero("customers"), F.col("population").cast("bigint") + 1)
    inverse_competition = 1 / (F.col("rival_chains") + 1)
    roi = (
        0.3 * normalize_by_max("avg_household_income")
        + 0.25 * safe_divide(penetration, window_aggregate(F.max(penetration)) + 1)
        + 0.25 * normalize_by_max(inverse_competition)
        + 0.002 * F.col("urbanization_rate")
    )
    score = priority_score(F.col("roi_potential_score"), F.col("resilience_score"))
    scored = counties.withColumn("roi_potential_score", roi).select(
        "county_name",
        "population",
        "avg_household_income",
        "own_stores",
        "rival_chains",
        or_zero("customers").alias("unique_customers"),
        "roi_potential_score",
        "resilience_score",
        "infrastructure_composite",
        score.alias("expansion_priority_score"),
    )
    return with_tier_and_rank(scored)


def stress_test_ranking(
    priorities: DataFrame,
    resilience_factor: float = INFLATION_SHOCK,
    roi_factor: float = INCOME_DECLINE,
    top: int = 10,
) -> DataFrame:
    """Rescore and rerank counties under the inflation shock and income decline scenarios.

    A county is ``stable`` if it ranks within ``top`` in the base case and in both scenarios.
    """
    roi = F.col("roi_potential_score")
    resilience_score = F.col("resilience_score")
    scores = {
        "base": F.col("expansion_priority_score"),
        "inflation": priority_score(roi, resilience_score * resilience_factor),
        "income": priority_score(roi * roi_factor, resilience_score),
    }
    ranks = {
        f"{name}_rank": rank_by(score, "county_name") for name, score in scores.items()
    }
    return priorities.select(
        "county_name",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        *(rank.alias(name) for name, rank in ranks.items()),
    ).withColumn("stable", F.greatest(*ranks) <= top)
