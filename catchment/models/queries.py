"""Entry points that run the models on a warehouse or a folder of extracts.

Fitted models are persisted to the warehouse folder ``output``, a temporary folder by default.
"""

from pyspark.sql import DataFrame, SparkSession

from catchment.models.churn import predict_churn
from catchment.models.clusters import cluster_customers
from catchment.models.demand import forecast_demand
from catchment.models.site_revenue import fit_revenue_model, predict_revenue
from catchment.models.towns import project_town_demand
from catchment.operators.regression import LinearModel
from catchment.plans.layers import open_layers
from catchment.reports.sales import summarise_monthly_by_county
from catchment.sources.warehouse import Warehouse


def site_revenue_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each candidate site's monthly revenue with a model trained on this year's stores."""
    layers = open_layers(spark, folder)
    silver, year = layers.silver, layers.as_of.year
    counties = silver["gis_counties"]
    fitted_model = fit_revenue_model(
        layers.gold["store_monthly"], silver["stores"], counties, year
    )
    snapshot = (
        Warehouse(spark, output)
        .layer("site_revenue")
        .store(model=fitted_model.to_table(spark))
    )
    model = LinearModel.from_table(snapshot["model"])
    return predict_revenue(model, silver["gis_locations"], counties)


def county_demand_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast six months of revenue per county, with actuals for the first three."""
    layers = open_layers(spark, folder)
    monthly_sales = summarise_monthly_by_county(layers.silver["pos"], layers.as_of)
    layer = Warehouse(spark, output).layer("demand")
    return forecast_demand(monthly_sales, layer, layers.as_of)["demand_forecast"]


def town_demand_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project next year's total and unserved retail demand for each town."""
    layers = open_layers(spark, folder)
    return project_town_demand(layers.silver_for_recent_months(12), layers.as_of)


def churn_prediction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each customer's churn probability (no purchase for 90 days) and actual outcome."""
    layers = open_layers(spark, folder)
    silver = layers.silver
    layer = Warehouse(spark, output).layer("churn")
    return predict_churn(silver["pos"], silver["crm"], layer, layers.as_of)[
        "churn_scores"
    ]


def customer_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign each customer with purchases to one of five segments by recency, frequency and spend."""
    customers = open_layers(spark, folder).buying_customers()
    layer = Warehouse(spark, output).layer("clusters")
    return cluster_customers(customers, layer)["customer_clusters"]
