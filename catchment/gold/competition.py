"""Market structure and competitive intensity by county."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    label_above_threshold,
    label_at_or_above_threshold,
    first_match,
    as_flag,
    mean,
    or_zero,
    per_capita_rate,
    percent,
    safe_divide,
    round_score,
)
from catchment.functions.text import county_key
from catchment.operators.combine import join_by_county, per_county

# Intensity points by mean competitor store size (exclusive lower bounds) and by own market share
# percentage (inclusive lower bounds).
COMPETITOR_SIZE_POINTS = {300: 10, 200: 6, 100: 3}
OWN_SHARE_POINTS = {70: 0, 50: 10, 30: 20}
SMALL_SHARE_POINTS = 30

# Labels by intensity score (exclusive lower bounds); both default to Low.
INTENSITY_LEVELS = {80: "Very High", 60: "High", 40: "Moderate"}
PRICING_PRESSURE_LEVELS = {70: "High", 50: "Medium"}


def compute_chain_presence(
    competitors: DataFrame, competitor_stores: DataFrame
) -> DataFrame:
    """Return the ``chain`` name, ``stores`` count and ``mean_size`` per county and competitor."""
    presence = competitor_stores.groupBy(county_key("county"), "competitor_id").agg(
        F.count("*").alias("stores"), mean("store_size_sqm").alias("mean_size")
    )
    chain_name = F.coalesce("competitor_name", "competitor_id").alias("chain")
    joined = presence.join(competitors, "competitor_id", "left")
    return joined.select("county_key", chain_name, "stores", "mean_size")


def compute_market_structure(
    counties: DataFrame,
    stores: DataFrame,
    presence: DataFrame,
    top_n_chains: int | None = 3,
) -> DataFrame:
    """Compute own share of stores, store densities, concentration and top competitors per county.

    The Herfindahl index treats our chain as one firm and each competitor store as a separate firm,
    which reduces to (own stores squared + competitor stores) / total stores squared.
    """
    ranked_chains = F.sort_array(
        F.collect_list(F.struct(-F.col("stores"), "chain", "stores"))
    )
    top_chains = (
        F.slice(ranked_chains, 1, top_n_chains) if top_n_chains else ranked_chains
    )
    labels = F.transform(
        top_chains, lambda x: F.format_string("%s (%s)", x.chain, x.stores)
    )
    competitor_stats = presence.groupBy("county_key").agg(
        F.sum("stores").alias("competitor_store_count"),
        F.count("*").alias("distinct_competitors"),
        F.avg("mean_size").alias("avg_competitor_size"),
        F.array_join(labels, ", ").alias("top_3_competitors"),
    )
    joined = join_by_county(
        counties.select("county_name", F.col("population_2023").alias("population")),
        "county_name",
        per_county(stores, "county", F.count("*").alias("our_store_count")),
        competitor_stats,
    )
    own_count = F.col("our_store_count")
    competitor_count = F.col("competitor_store_count")
    total = own_count + competitor_count
    return joined.fillna(0).select(
        "county_name",
        total.alias("total_stores"),
        own_count,
        competitor_count,
        "distinct_competitors",
        or_zero(percent(own_count, total)).alias("market_share_percentage"),
        "population",
        per_capita_rate(total, "population").alias("stores_per_100k"),
        per_capita_rate(competitor_count, "population").alias("competitors_per_100k"),
        or_zero(
            safe_divide(own_count * own_count + competitor_count, F.pow(total, 2))
        ).alias("herfindahl_index"),
        F.coalesce("top_3_competitors", F.lit("No Competitors")).alias(
            "top_3_competitors"
        ),
        "avg_competitor_size",
    )


def competitive_intensity(market_structure: DataFrame) -> DataFrame:
    """Add a 0-100 intensity score and a strategy to :func:`compute_market_structure` output."""
    share = F.col("market_share_percentage")
    score_expr = (
        F.least(0.3 * F.col("competitors_per_100k"), F.lit(30))
        + F.least(2 * F.col("distinct_competitors"), F.lit(20))
        + label_above_threshold(
            round_score("avg_competitor_size"), COMPETITOR_SIZE_POINTS, 0
        )
        + label_at_or_above_threshold(share, OWN_SHARE_POINTS, SMALL_SHARE_POINTS)
    )
    raw_intensity = F.col("competitive_intensity_score")
    intensity = round_score(raw_intensity)
    has_no_competitors = F.col("competitor_store_count") == 0
    strategy = first_match(
        [
            (intensity > 80, "Avoid - High Competition"),
            ((intensity > 60) & (share < 20), "Defend - Strong Competition"),
            ((intensity > 40) & (share > 50), "Expand - Dominant Position"),
            ((intensity < 40) & (share < 30), "Enter - Low Competition"),
            (has_no_competitors, "Aggressive Expansion - No Competition"),
        ],
        "Selective Growth",
    )
    return market_structure.withColumn(
        "competitive_intensity_score", score_expr
    ).withColumns(
        {
            "competitive_intensity_level": label_above_threshold(
                intensity, INTENSITY_LEVELS, "Low"
            ),
            "entry_barrier_score": 0.6 * raw_intensity + 40 * F.col("herfindahl_index"),
            "recommended_strategy": strategy,
            "pricing_pressure_level": label_above_threshold(
                intensity, PRICING_PRESSURE_LEVELS, "Low"
            ),
            "market_growth_potential": 100 - raw_intensity,
            "saturated_market_flag": as_flag(intensity > 70),
            "underserved_market_flag": as_flag(
                has_no_competitors & (F.col("population") > 50_000)
            ),
            "dominant_position_flag": as_flag(share > 50),
        }
    )
