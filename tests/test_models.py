"""Test the models against exact solutions where they exist, and on held-out data otherwise."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment.business import DEFAULT_AS_OF
from catchment.models import queries
from catchment.models.churn import predict_churn
from catchment.models.clusters import Z_SCORE_COLUMNS, cluster_customers
from catchment.models.demand import ChainCurve, forecast_demand
from catchment.models.towns import REST_OF_COUNTY, project_town_demand
from catchment.plans.layers import open_layers
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.tables import create_small_dataframe
from catchment.sources.warehouse import Warehouse
from tests.rows import collect_by_key, collect_column_by_key

SALES_SCHEMA = "county_key string, year int, month int, total_revenue_kes decimal(38,2)"


@pytest.fixture(scope="module")
def large_silver(spark, data_dir):
    """Return silver tables for the largest extracts, as accuracy tests need enough customers."""
    return open_layers(spark, str(data_dir / "sf0.1"), reuses_sales=True).silver


def area_under_roc(scores, labels):
    pairwise_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (pairwise_signs.mean() + 1) / 2


@pytest.mark.parametrize("data", ["sample", "corrupted"])
def test_site_revenue_matches_numpy_fit(spark, request, data):
    dataset = request.getfixturevalue(data)

    def fetch_with_features(subquery, size_column):
        return dataset.answers.query(
            f"SELECT p.*, 1, ln({size_column}), ln(avg_household_income_kes), urbanization_rate::DOUBLE"
            f" FROM ({subquery}) AS p JOIN keyed_counties ON county_key = lower(trim(county, ' '))"
            f" WHERE {size_column} > 0 AND avg_household_income_kes > 0",
            *("gold_store_monthly", "keyed_counties", "silver_gis_locations"),
        ).fetchall()

    stores = fetch_with_features(
        "SELECT avg(monthly_revenue) AS target, s.county, size_sqm"
        " FROM gold_store_monthly JOIN silver_stores AS s USING (store_id) WHERE year = 2025"
        " GROUP BY store_id, s.county, size_sqm HAVING target > 0",
        "size_sqm",
    )
    weights = np.linalg.lstsq([s[3:] for s in stores], np.log([s[0] for s in stores]))[
        0
    ]
    sites = fetch_with_features(
        "SELECT location_id, county, property_size_sqm FROM silver_gis_locations",
        "property_size_sqm",
    )
    actual_df = queries.site_revenue_model(spark, dataset.warehouse.folder)
    assert actual_df.count() == len(dataset.answers.result("silver_gis_locations")[1])
    assert {row.training_stores for row in actual_df.collect()} == {len(stores)}
    predicted = collect_column_by_key(
        actual_df.dropna(), "location_id", "predicted_monthly_revenue_kes"
    )
    assert predicted == pytest.approx(
        {s[0]: np.exp(weights @ s[3:]) for s in sites}, rel=1e-8
    )


def test_forecast_recovers_trend_and_seasonality_without_future_leakage(spark, layer):
    def simulate_revenue(scale, month):
        return Decimal(
            scale * 1.02**month * (1.5 if month % 12 == 11 else 1)
        ).quantize(Decimal(1))

    scales = {"north": 1e6, "south": 2e5, "": 7e5}
    history = [
        (county, 2023 + month // 12, month % 12 + 1, simulate_revenue(scale, month))
        for county, scale in scales.items()
        for month in range(33)
    ]
    future = [("north", 2025, 10, Decimal(5)), ("newcomer", 2025, 11, Decimal(9))]
    outputs = forecast_demand(
        create_small_dataframe(spark, history + future, SALES_SCHEMA),
        layer,
        DEFAULT_AS_OF,
    )
    rows = outputs["demand_forecast"].orderBy("county_key", "year_month").collect()
    expected = [
        float(simulate_revenue(scales[c], m))
        for c in ("north", "south")
        for m in range(33, 39)
    ]
    assert [row.forecast_kes for row in rows] == pytest.approx(expected, rel=1e-4)
    assert [row.actual_kes for row in rows[:6]] == [5, 0, 0, None, None, None]
    assert (rows[0].year_month, rows[5].year_month) == ("2025-10", "2026-03")
    assert rows[0].baseline_kes == pytest.approx(
        float(sum(row[3] for row in history[21:33])) / 12
    )


def test_steep_growth_is_not_capped():
    assert ChainCurve.fit(1.2 ** np.arange(30)).monthly_growth == pytest.approx(1.2)


def test_forecast_beats_yearly_mean_baseline_on_held_out_months(large_silver, layer):
    sales_df = summarise_monthly_by_county(large_silver["pos"], DEFAULT_AS_OF)
    outputs = forecast_demand(sales_df, layer, DEFAULT_AS_OF)
    rows = outputs["demand_forecast"].dropna().collect()
    model_error = sum(abs(row.forecast_kes - float(row.actual_kes)) for row in rows)
    baseline_error = sum(abs(row.baseline_kes - float(row.actual_kes)) for row in rows)
    assert model_error < 0.9 * baseline_error
    assert outputs["demand_back_test"].first().error_ratio == pytest.approx(
        model_error / baseline_error
    )


def test_churn_beats_recency_baseline_on_held_out_customers_and_is_calibrated(
    large_silver, layer
):
    outputs = predict_churn(
        large_silver["pos"], large_silver["crm"], layer, DEFAULT_AS_OF
    )
    held_out_df = (
        outputs["churn_scores"].filter("held_out").drop("customer_id", "held_out")
    )
    recency_days, labels, probabilities = np.array(held_out_df.collect()).T
    assert min(labels.sum(), (1 - labels).sum()) >= 500
    assert (
        area_under_roc(probabilities, labels)
        > area_under_roc(recency_days, labels) + 0.01
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)
    metrics = outputs["churn_quality"].first()
    assert metrics.model_auc == pytest.approx(
        area_under_roc(probabilities, labels), abs=0.005
    )


def test_held_out_labels_do_not_leak_into_churn_model(raw, layer):
    rng = random.Random(0)
    days = [date(2025, 1, 1) + timedelta(days=rng.randrange(365)) for _ in range(300)]
    line_items = [
        {"customer_id": f"C{rng.randrange(80)}", "transaction_date": day}
        for day in days
    ]
    silver = raw.silver(
        pos=line_items, crm=[{"customer_id": f"C{i}"} for i in range(80)]
    )
    is_held_out_outcome = F.expr(
        "customer_id RLIKE '[05]$' AND transaction_date >= '2025-10-02'"
    )

    def score_customers(pos_df):
        outputs = predict_churn(pos_df, silver["crm"], layer, DEFAULT_AS_OF)
        return collect_column_by_key(
            outputs["churn_scores"], "customer_id", "churn_probability"
        )

    assert score_customers(silver["pos"].filter(~is_held_out_outcome)) == pytest.approx(
        score_customers(silver["pos"]), abs=1e-6
    )


def test_single_class_churn_returns_smoothed_base_rate(raw, layer):
    line_items = [
        {"transaction_date": "2025-10-01 23:59:59"},
        {"transaction_date": "2026-01-01"},
    ]
    silver = raw.silver(pos=line_items, crm=[{"customer_id": "C1"}])
    outputs = predict_churn(silver["pos"], silver["crm"], layer, DEFAULT_AS_OF)
    assert outputs["churn_scores"].collect() == [
        ("C1", 0, 1, False, pytest.approx(2 / 3))
    ]


def test_clusters_converge_and_are_tighter_than_spend_bands(spark, sample, tmp_path):
    clusters_df = queries.customer_clusters(
        spark, sample.warehouse.folder, str(tmp_path)
    )
    rows = clusters_df.orderBy("customer_id").collect()
    reference = sample.answers.query(
        "SELECT greatest(days_since_last_purchase, 0), ln(1 + total_transactions),"
        " ln(1 + coalesce(total_spend_kes, 0)), monetary_score"
        " FROM gold_customer_value ORDER BY customer_id",
        "gold_customer_value",
    )
    *features, spend_bands = np.array(reference.fetchall(), dtype=float).T
    points = np.column_stack(
        [(values - values.mean()) / values.std() for values in features]
    )
    assert np.array(
        [[row[name] for name in Z_SCORE_COLUMNS] for row in rows]
    ) == pytest.approx(points)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return (
            centroids,
            distances,
            distances[np.arange(len(points)), labels.astype(int) - 1],
        )

    centroids, distances, assigned_distances = compute_squared_distances(
        np.array([row.cluster_id for row in rows])
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= compute_squared_distances(spend_bands)[2].sum()
    centroids_df = (
        Warehouse(spark, str(tmp_path)).layer("clusters").snapshot()["cluster_means"]
    )
    stored_centroids = (
        centroids_df.orderBy("cluster_id").select(*Z_SCORE_COLUMNS).collect()
    )
    assert np.array(stored_centroids) == pytest.approx(centroids)


def test_identical_customers_form_one_cluster(spark, layer):
    customers_df = spark.range(3).selectExpr(
        "string(id) AS customer_id",
        "-4 AS days_since_last_purchase",
        "2 AS total_transactions",
        "decimal(NULL) AS total_spend_kes",
    )
    clusters_df = cluster_customers(customers_df, layer)["customer_clusters"].drop(
        "customer_id"
    )
    assert clusters_df.collect() == [(0, 0, 0, 1)] * 3


def test_county_demand_is_allocated_across_towns(raw):
    county = {"population_2023": 7000, "avg_household_income_kes": 200}
    county |= {"county_id": "K1", "county_name": "North", "major_towns": "Ash|Elm| ash"}
    areas = [" ASH", "Ash", "Ash", "Hamlet"]
    silver = raw.silver(
        gis_counties=[county],
        crm=[{"customer_id": f"C{i}", "area": area} for i, area in enumerate(areas)],
        pos=[{"final_price_kes": 1000}, {"transaction_date": "2024-12-31"}],
        economic=[{"county": "North", "year_month": "2025-03", "gdp_growth_rate": 10}],
    )
    towns = collect_by_key(project_town_demand(silver, DEFAULT_AS_OF), "town")
    populations = {name: row.estimated_population for name, row in towns.items()}
    assert populations == pytest.approx(
        {"Ash": 4000, "Elm": 1000, REST_OF_COUNTY: 2000}
    )
    assert tuple(towns["Ash"])[-4:] == pytest.approx((44_000, 1100, 42_900, 1))
