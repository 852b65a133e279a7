"""Predict which customers will make no purchase in the next 90 days.

Labels come from the last 90 days up to the as-of date, and features use only data from before
that window. Inactivity is a weak signal for an infrequent shopper but a strong one for a regular,
so a logistic regression weighs recency against the customer's typical purchase interval.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.business import FIRST_TRADING_DAY
from catchment.functions.measures import as_double, as_flag, or_zero
from catchment.functions.sales import (
    is_identified_customer,
    sale_date_column,
    is_sold_between,
)
from catchment.operators.regression import LinearModel
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.scratch import materialize
from catchment.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

HORIZON_DAYS = 90

# Customers whose id ends in one of these digits are held out from training.
HOLDOUT_DIGITS = ("0", "5")

# Lookback windows, in days before the cutoff, for counting days with a purchase.
ACTIVITY_WINDOWS = {f"visits_{days}": days for days in (30, 90, 180, 365)}

REGULARIZATION = 1e-3

_QUALITY_SCHEMA = (
    "held_out_customers bigint, churn_rate double, mean_probability double,"
    " model_auc double, idle_days_auc double"
)


def predict_churn(
    pos: DataFrame, crm: DataFrame, layer: Layer, as_of: date
) -> Snapshot:
    """Publish ``churn_model``, all ``churn_scores`` and the holdout metrics in ``churn_quality``."""
    customers = materialize(build_customer_histories(pos, crm, as_of)).withColumns(
        _feature_columns()
    )
    with layer.change() as transaction:
        transaction.replace(
            "churn_model",
            _fit_model(customers.filter("NOT held_out")).to_table(layer.spark),
        )
        log_odds = LinearModel.from_table(transaction["churn_model"]).prediction()
        probability = (1 / (1 + F.exp(-log_odds))).alias("churn_probability")
        scores = customers.select(
            "customer_id", "idle_days", "churned", "held_out", probability
        )
        transaction.replace("churn_scores", scores)
        transaction.replace(
            "churn_quality",
            _evaluate_model(transaction["churn_scores"].filter("held_out")),
        )
    return transaction


def build_customer_histories(pos: DataFrame, crm: DataFrame, as_of: date) -> DataFrame:
    """Return the pre-cutoff history and churn label of each known customer who had bought by then."""
    cutoff = as_of - timedelta(days=HORIZON_DAYS + 1)
    daily_spend = (
        pos.filter(is_identified_customer() & is_sold_between(FIRST_TRADING_DAY, as_of))
        .groupBy(
            "customer_id",
            F.datediff(F.lit(cutoff), sale_date_column()).alias("days_ago"),
        )
        .agg(F.sum("final_price_kes").alias("spend"))
    )
    days_ago = F.col("days_ago")
    in_history = days_ago >= 0
    histories = daily_spend.groupBy("customer_id").agg(
        F.min(F.when(in_history, days_ago)).alias("idle_days"),
        F.max(days_ago).alias("known_days"),
        F.count_if(in_history).alias("visits"),
        as_double(or_zero(F.sum(F.when(in_history, F.col("spend"))))).alias("spend"),
        *(
            F.count_if(in_history & (days_ago < days)).alias(name)
            for name, days in ACTIVITY_WINDOWS.items()
        ),
        as_flag(F.bool_and(in_history)).alias("churned"),
    )
    members = crm.select(
        "customer_id",
        F.greatest(F.datediff(F.lit(cutoff), "registration_date"), F.lit(0)).alias(
            "member_days"
        ),
        F.substring("customer_id", -1, 1).isin(*HOLDOUT_DIGITS).alias("held_out"),
    )
    return histories.filter("visits > 0").join(members, "customer_id")


def _feature_columns() -> dict[str, Column]:
    # Mean days between visits, smoothed towards one visit per horizon when history is sparse.
    visit_interval = (F.col("known_days") - F.col("idle_days") + HORIZON_DAYS) / F.col(
        "visits"
    )
    base_columns = (
        "idle_days",
        "known_days",
        "member_days",
        "visits",
        "spend",
        *ACTIVITY_WINDOWS,
    )
    return {f"log_{name}": F.log1p(name) for name in base_columns} | {
        "log_usual_gap": F.log(visit_interval),
        "log_visits_missed": F.log1p(F.col("idle_days") / visit_interval),
        "idle_years": F.col("idle_days") / 365,
    }


def _fit_model(train_df: DataFrame) -> LinearModel:
    count, churned_count = train_df.agg(
        F.count("*"), F.count_if(F.col("churned") == 1)
    ).first()
    if churned_count in (0, count):
        # With only one class, fall back to an intercept-only model of the smoothed churn rate.
        return LinearModel(
            count, math.log((churned_count + 1) / (count - churned_count + 1)), {}
        )
    feature_names = list(_feature_columns())
    examples = train_df.select(
        array_to_vector(F.array(*feature_names)).alias("features"), "churned"
    )
    model = LogisticRegression(
        labelCol="churned", regParam=REGULARIZATION, tol=1e-4
    ).fit(examples)
    weights = dict(zip(feature_names, model.coefficients.toArray().tolist()))
    return LinearModel(count, model.intercept, weights)


def _evaluate_model(holdout_df: DataFrame) -> DataFrame:
    """Compute holdout metrics, comparing the model's AUC with a baseline ranked by idle days."""
    count, churn_rate, mean_probability = holdout_df.agg(
        F.count("*"), F.avg("churned"), F.avg("churn_probability")
    ).first()

    def compute_auc(score_col: str) -> float | None:
        if churn_rate in (None, 0, 1):
            return None
        scored = holdout_df.select(
            as_double(score_col).alias("rawPrediction"), "churned"
        )
        return BinaryClassificationEvaluator(labelCol="churned").evaluate(scored)

    metrics = (
        count,
        churn_rate,
        mean_probability,
        compute_auc("churn_probability"),
        compute_auc("idle_days"),
    )
    log.info(
        "Held out: %d customers, churn rate %s, predicted %s, AUC %s, by idle days %s",
        *metrics,
    )
    return create_small_dataframe(holdout_df.sparkSession, [metrics], _QUALITY_SCHEMA)
