"""Monthly revenue prediction for candidate sites, trained on existing stores.

The model is log-linear: revenue is a power of floor size times a power of the county's household
income, scaled by its urbanisation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import as_double, mean
from catchment.operators.combine import build_county_lookup, join_by_county
from catchment.operators.regression import LinearModel, fit_least_squares

FEATURES = ("log_size", "log_income", "urbanization")


def fit_revenue_model(
    store_monthly: DataFrame, stores: DataFrame, counties: DataFrame, year: int
) -> LinearModel:
    """Fit the model to each store's mean monthly revenue in ``year``, weighting stores equally."""
    targets = (
        store_monthly.filter(F.col("year") == year)
        .groupBy("store_id")
        .agg(F.log(mean("monthly_revenue")).alias("log_revenue"))
    )
    examples = _add_features(stores, "size_sqm", counties).join(targets, "store_id")
    training_df = examples.dropna(subset=[*FEATURES, "log_revenue"])
    return fit_least_squares(training_df, FEATURES, "log_revenue")


def predict_revenue(
    model: LinearModel, sites: DataFrame, counties: DataFrame
) -> DataFrame:
    """Predict each site's monthly revenue; null if a feature is missing or the fit is undefined."""
    return _add_features(sites, "property_size_sqm", counties).select(
        "location_id",
        F.exp(model.prediction()).alias("predicted_monthly_revenue_kes"),
        F.lit(model.training_rows).cast("bigint").alias("training_stores"),
    )


def _add_features(
    locations: DataFrame, size_col: str, counties: DataFrame
) -> DataFrame:
    """Add the model features. A non-positive size or income yields a null log feature."""
    county_lookup = build_county_lookup(
        counties, income="avg_household_income_kes", urbanization="urbanization_rate"
    )
    return join_by_county(locations, "county", county_lookup).withColumns(
        {
            "log_size": F.log(size_col),
            "log_income": F.log("income"),
            "urbanization": as_double("urbanization"),
        }
    )
