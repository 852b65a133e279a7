"""Expansion study queries that run against a warehouse or a folder of extracts.

Jobs that write tables use the warehouse folder ``output``, which defaults to a temporary folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from catchment.gold.counties import with_infrastructure_score
from catchment.gold.tables import build_county_structure
from catchment.plans.layers import open_layers
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.scratch import materialize
from catchment.sources.warehouse import Warehouse
from catchment.study import counties, dashboard, outlook, priority
from catchment.study.correlations import compute_indicator_correlations
from catchment.study.leaderboards import build_leaderboards


def county_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return county demographics, stores, competitors, latest indicators and market gap rank."""
    return counties.build_county_master(open_layers(spark, folder).silver)


def economic_resilience(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's economic volatility, resilience score and rank."""
    return counties.score_resilience(open_layers(spark, folder).silver["economic"])


def county_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten counties by population, revenue, lifetime value, volatility and more."""
    layers = open_layers(spark, folder)
    return build_leaderboards(layers.silver_for_latest_month(), layers.as_of)


def infrastructure_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation and a 100-point trend curve of county revenue on infrastructure."""
    layers = open_layers(spark, folder)
    sales = summarise_monthly_by_county(
        layers.silver_for_latest_month()["pos"], layers.as_of
    )
    return counties.fit_infrastructure_trend(layers.silver["gis_counties"], sales)


def expansion_priority(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute, write and return each county's priority score, rollout tier and rank."""
    layers = open_layers(spark, folder)
    ranked = priority.rank_counties(layers.silver_for_latest_month(), layers.as_of)
    study_layer = Warehouse(spark, output).layer("study")
    return study_layer.store(expansion_priority=ranked)["expansion_priority"]


def expansion_scenarios(
    spark: SparkSession,
    folder: str,
    resilience_factor: float = priority.INFLATION_SHOCK,
    roi_factor: float = priority.INCOME_DECLINE,
) -> DataFrame:
    """Rerank counties under inflation and income shocks, flagging those always in the top ten."""
    layers = open_layers(spark, folder)
    ranked = priority.rank_counties(layers.silver_for_latest_month(), layers.as_of)
    return priority.stress_test_ranking(ranked, resilience_factor, roi_factor)


def economic_indicator_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise correlations of six economic indicators, overall and per county."""
    return compute_indicator_correlations(open_layers(spark, folder).silver["economic"])


def county_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each county by return and risk, and assign its role in the expansion portfolio."""
    layers = open_layers(spark, folder)
    silver = layers.silver_for_latest_month()
    return outlook.classify_risk_and_return(
        priority.rank_counties(silver, layers.as_of),
        counties.score_resilience(silver["economic"]),
        counties.build_county_master(silver),
    )


def expansion_success_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate counties against revenue, retention, share, infrastructure and stability targets."""
    layers = open_layers(spark, folder, reuses_sales=True)
    year = layers.as_of.year
    silver = layers.silver_for_months(date(year - 1, 1, 1), date(year, 12, 31))
    ranked = materialize(
        priority.rank_counties(layers.silver_for_latest_month(), layers.as_of)
    )
    return outlook.build_success_scorecard(
        ranked,
        priority.stress_test_ranking(ranked),
        build_county_structure(silver),
        with_infrastructure_score(silver["gis_counties"]),
        layers.gold["store_monthly"],
        outlook.compute_yearly_retention(silver["pos"], silver["stores"], year),
        year,
    )


def dashboard_county_feed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write and return the dashboard's county table for ``month`` (default: the as-of month)."""
    layers = open_layers(spark, folder)
    month = month or layers.as_of
    feed = dashboard.build_county_feed(layers.silver_for_months(month, month), month)
    return (
        Warehouse(spark, output)
        .layer("dashboard")
        .store(county_feed=feed)["county_feed"]
    )


def dashboard_store_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's map points for own stores and the nine recommended counties."""
    return dashboard.build_map_points(open_layers(spark, folder).silver)
