"""Customer value mart: recency, frequency and monetary (RFM) scores for purchasing customers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    label_at_or_above_threshold,
    as_flag,
    mean,
    sum_money,
    fraction_where,
)
from catchment.functions.months import month_index, month_index_column
from catchment.functions.sales import is_identified_customer, sale_date_column
from catchment.functions.text import folded
from catchment.operators.ordering import add_ntiles
from catchment.sources.scratch import materialize

# Minimum sum of the three RFM scores for each tier; lower totals are Bronze.
VALUE_TIERS = {13: "Platinum", 10: "Gold", 7: "Silver"}
LOWEST_TIER = "Bronze"
PREMIUM_TIERS = ("Platinum", "Gold")

# Maps each ratio column to its lowercase payment method.
PAYMENT_RATIOS = {"mpesa_ratio": "m-pesa", "cash_ratio": "cash", "card_ratio": "card"}

CHURN_RISK_DAYS = 90


def customer_value(pos: DataFrame, crm: DataFrame, as_of: date) -> DataFrame:
    """Return RFM scores (1-5), a value tier and risk flags for each CRM customer with purchases."""
    return score_customers(
        materialize(aggregate_customer_purchases(pos, crm, as_of)), rfm_measures()
    )


def aggregate_customer_purchases(
    pos: DataFrame, crm: DataFrame, as_of: date
) -> DataFrame:
    """Join each customer's CRM record to their aggregated POS line items.

    Aggregating before the join avoids skew from trade customers that account for a large share of
    all sales.
    """
    payment_method = folded("payment_method")
    purchase_totals = (
        pos.filter(is_identified_customer())
        .groupBy("customer_id")
        .agg(
            sum_money("final_price_kes").alias("total_spend_kes"),
            mean("final_price_kes").alias("avg_transaction_value_kes"),
            F.count_distinct("transaction_id").alias("total_transactions"),
            F.datediff(F.lit(as_of), F.max(sale_date_column())).alias(
                "days_since_last_purchase"
            ),
            fraction_where(F.col("discount_kes") > 0).alias("discounted_share"),
            *(
                fraction_where(payment_method == method).alias(name)
                for name, method in PAYMENT_RATIOS.items()
            ),
        )
    )
    registration_month = month_index_column(
        F.year("registration_date"), F.month("registration_date")
    )
    customers = crm.select(
        "customer_id",
        F.col("county").alias("primary_county"),
        "customer_segment",
        "preferred_store_format",
        "registration_date",
        "lifetime_value_kes",
        "purchase_frequency_monthly",
        "feedback_score",
        (month_index(as_of) - registration_month).alias("customer_tenure_months"),
    )
    return customers.join(purchase_totals, "customer_id")


def rfm_measures() -> dict[str, Column]:
    """Map each RFM score column to the expression it is ranked by, where higher is better."""
    return {
        "recency_score": -F.col("days_since_last_purchase"),
        "frequency_score": F.col("total_transactions"),
        "monetary_score": F.col("total_spend_kes"),
    }


def score_customers(purchases: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Assign a quintile for each measure, then derive the overall score, tier and flags.

    ``purchases`` should be the materialized output of :func:`aggregate_customer_purchases`.
    """
    recency, frequency, monetary = map(F.col, measures)
    tier = label_at_or_above_threshold(
        recency + frequency + monetary, VALUE_TIERS, LOWEST_TIER
    )
    return add_ntiles(purchases, measures, "customer_id", tiles=5).select(
        "customer_id",
        "primary_county",
        "customer_segment",
        "preferred_store_format",
        "registration_date",
        "total_spend_kes",
        "avg_transaction_value_kes",
        "lifetime_value_kes",
        "total_transactions",
        "purchase_frequency_monthly",
        "days_since_last_purchase",
        "customer_tenure_months",
        "feedback_score",
        *PAYMENT_RATIOS,
        *measures,
        (6 * recency + 6 * frequency + 8 * monetary).alias("customer_value_score"),
        tier.alias("value_tier"),
        as_flag(F.col("days_since_last_purchase") > CHURN_RISK_DAYS).alias(
            "churn_risk_flag"
        ),
        as_flag((frequency >= 4) & (monetary >= 4)).alias("high_value_flag"),
        as_flag(F.col("discounted_share") > 0.5).alias("discount_sensitive_flag"),
        as_flag(tier.isin(*PREMIUM_TIERS)).alias("premium_customer_flag"),
    )
