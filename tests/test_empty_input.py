"""Test empty input for jobs that inspect their data before planning or fit a model to it."""

import pyarrow.parquet as pq
import pytest

from tests.datasets import Dataset

EMPTY_INPUT_ROW_COUNTS = {
    "pos_csv_ingest": 0,
    "silver_load_probes": 8,
    "silver_profile": 166,
    "quality_assessment": 2,
    "pos_load_verification": 1,
    "key_match_report": 6,
    "pos_anonymous_cap": 0,
    "infrastructure_revenue_trend": 0,
    "revenue_concentration": 0,
    "cashier_utilisation": 1,
    "employee_workload": 0,
    "approx_customer_reach": 0,
    "approx_basket_quantiles": 0,
    "site_neighbours": 0,
    "site_trade_areas": 0,
    "site_portfolio": 0,
    "site_competitor_proximity": 0,
    "expansion_rollout_plan": 0,
    "frequent_product_sets": 0,
    "site_revenue_model": 0,
    "county_demand_forecast": 0,
    "churn_prediction": 0,
    "customer_clusters": 0,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in (data_dir / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return Dataset(spark, folder).run_selected(request, "test_query_without_data")


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_query_without_data(outcomes, name):
    _, rows = outcomes[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS[name]
