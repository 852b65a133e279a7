"""Customer reports: value, churn, retention, spend concentration, travel flows and discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geo import haversine_km
from catchment.functions.measures import (
    mean,
    sum_money,
    or_zero,
    percent,
    safe_divide,
    round_score,
)
from catchment.functions.sales import is_identified_customer
from catchment.functions.text import county_key, folded
from catchment.gold.customers import LOWEST_TIER, VALUE_TIERS
from catchment.operators.combine import build_county_lookup, join_by_county, per_county
from catchment.operators.ordering import Ordering
from catchment.operators.ranking import window_aggregate, get_top_n
from catchment.sources.scratch import materialize

CHURN_ALERT_THRESHOLD = 10

# Maps each output column to the CRM estimate that it averages.
SEGMENT_MEANS = {
    "avg_ltv_kes": "lifetime_value_kes",
    "avg_purchase_frequency": "purchase_frequency_monthly",
    "avg_transaction_kes": "avg_transaction_value_kes",
}


def get_top_customers(customer_value: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by value score, breaking ties by highest total spend."""
    customers = customer_value.select(
        "customer_id",
        "primary_county",
        "customer_value_score",
        "value_tier",
        "total_spend_kes",
        "total_transactions",
    )
    order_by = [
        F.desc("customer_value_score"),
        F.desc_nulls_last("total_spend_kes"),
        "customer_id",
    ]
    return get_top_n(customers, count, order_by)


def summarise_tiers_and_churn(customer_value: DataFrame) -> DataFrame:
    """Count the customers in each value tier and those at risk of churn, per county."""
    at_risk_count = F.count_if(F.col("churn_risk_flag") == 1)
    return per_county(
        customer_value,
        "primary_county",
        F.count("*").alias("total_customers"),
        *(
            F.count_if(F.col("value_tier") == tier).alias(f"{tier.lower()}_customers")
            for tier in (*VALUE_TIERS.values(), LOWEST_TIER)
        ),
        at_risk_count.alias("at_risk_customers"),
        mean("customer_value_score").alias("avg_value_score"),
        (at_risk_count > CHURN_ALERT_THRESHOLD).alias("churn_alert"),
    )


def compute_segment_retention(crm: DataFrame) -> DataFrame:
    """Compute customer value and retention per county and segment, with a county-level rollup.

    County-level averages weight all segments equally.
    """
    status = folded("customer_status")
    segment = F.coalesce("customer_segment", F.lit("")).alias("customer_segment")
    count_exprs = {
        "customers": F.count("*"),
        "active_customers": F.count_if(status == "active"),
        "inactive_customers": F.count_if(status == "inactive"),
    }
    segment_stats = crm.groupBy(county_key("county"), segment).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        *(mean(source).alias(name) for name, source in SEGMENT_MEANS.items()),
    )
    group_keys = ["county_key", "customer_segment"]
    is_county_level = F.grouping("customer_segment") == 1
    rolled_up = segment_stats.groupingSets(
        [group_keys, group_keys[:1]], *group_keys
    ).agg(
        F.when(is_county_level, "county").otherwise("segment").alias("level"),
        *(F.sum(name).alias(name) for name in count_exprs),
        *(F.avg(name).alias(name) for name in SEGMENT_MEANS),
    )
    active_count = F.col("active_customers")
    # County and segment are free text, so cardinality may be too high to rank in a single task.
    sort_keys = {
        "has_no_ltv": F.isnull("avg_ltv_kes"),
        "descending_ltv": -round_score("avg_ltv_kes"),
    }
    group_stats = materialize(
        rolled_up.fillna({"customer_segment": "*"}).withColumns(sort_keys)
    )
    ordering = Ordering.fitted_to(group_stats, ["level"], [*sort_keys, *group_keys])
    return ordering.with_position(group_stats, "ltv_rank").select(
        "level",
        *group_keys,
        *count_exprs,
        *SEGMENT_MEANS,
        percent(active_count, active_count + F.col("inactive_customers")).alias(
            "retention_rate"
        ),
        F.col("ltv_rank").cast("int"),
    )


def compute_spend_concentration(customers: DataFrame) -> DataFrame:
    """Compute the share of spend from the top 20% of customers, per county and overall."""
    spend = or_zero("total_spend_kes").alias("spend")
    customer_spend = materialize(
        customers.select("customer_id", county_key("primary_county"), spend)
    )
    overall_spend = customer_spend.withColumns(
        {"scope": F.lit("all"), "county_key": F.lit("")}
    )
    scoped_spend = customer_spend.withColumn("scope", F.lit("county")).unionByName(
        overall_spend
    )
    scoped_spend = scoped_spend.withColumn("descending_spend", -F.col("spend"))

    group_keys = ["scope", "county_key"]
    totals = scoped_spend.groupBy(*group_keys).agg(
        F.count("*").alias("customers"),
        F.ceil(F.count("*") / 5).alias("top_customers"),
        sum_money("spend").alias("total_spend_kes"),
    )
    ordering = Ordering.fitted_to(
        scoped_spend, group_keys, ["descending_spend", "customer_id"]
    )
    return (
        ordering.with_position(scoped_spend, "position")
        .join(materialize(totals), group_keys)
        .filter("position <= top_customers")
        .groupBy(*totals.columns)
        .agg(
            sum_money("spend").alias("top_spend_kes"),
            F.min("spend").alias("top_threshold_kes"),
        )
        .withColumn("top_share", safe_divide("top_spend_kes", "total_spend_kes"))
    )


def compute_travel_flows(
    pos: DataFrame, crm: DataFrame, counties: DataFrame
) -> DataFrame:
    """Aggregate customers, transactions and spend per pair of home county and shopping county."""
    home_counties = crm.select("customer_id", county_key("county").alias("home_county"))
    baskets = (
        pos.filter(is_identified_customer())
        .groupBy(
            "customer_id",
            "transaction_id",
            county_key("store_county").alias("shop_county"),
        )
        .agg(F.sum("final_price_kes").alias("spend"))
    )
    # Materialize the lookup so the join can split a skewed key (a trade customer) across tasks.
    flows = (
        baskets.join(materialize(home_counties), "customer_id")
        .filter("home_county <> '' AND shop_county <> ''")
        .groupBy("home_county", "shop_county")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("transaction_id").alias("transactions"),
            or_zero(sum_money("spend")).alias("revenue_kes"),
        )
    )
    geocoded_flows = flows
    for prefix in ("home", "shop"):
        centroids = build_county_lookup(
            counties, **{f"{prefix}_lat": "latitude", f"{prefix}_lon": "longitude"}
        )
        geocoded_flows = join_by_county(geocoded_flows, f"{prefix}_county", centroids)
    home_revenue = window_aggregate(F.sum("revenue_kes"), within=["home_county"])
    distance = haversine_km(
        *map(F.col, ("home_lat", "home_lon", "shop_lat", "shop_lon"))
    )
    return geocoded_flows.select(
        *flows.columns,
        safe_divide("revenue_kes", home_revenue).alias("home_revenue_share"),
        distance.alias("distance_km"),
    )


def compute_discount_usage(pos: DataFrame) -> DataFrame:
    """Compute discount frequency and average discount rate per identified customer."""
    discounted_line_count = F.count_if(F.col("discount_kes") > 0)
    return (
        pos.filter(is_identified_customer())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("line_count"),
            safe_divide(discounted_line_count, F.count("*")).alias(
                "discount_usage_ratio"
            ),
            F.avg(safe_divide("discount_kes", "total_price_kes")).alias(
                "avg_discount_rate"
            ),
            sum_money("discount_kes").alias("total_discount_kes"),
        )
    )
