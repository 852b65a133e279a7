"""County reports: shortlists, expansion plan summary and competitor analysis."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import (
    as_double,
    label_above_threshold,
    mean,
    sum_money,
    percent,
    safe_divide,
)
from catchment.functions.text import county_key
from catchment.operators.combine import (
    join_by_county,
    per_county,
    aggregate_by_groupings,
    union_all,
)
from catchment.operators.ranking import rank_by
from catchment.sources.tables import Tables


class Shortlist(NamedTuple):
    """Shortlist definition: the source mart, a SQL filter and the column to rank counties by."""

    mart: str
    measure: str
    condition: str = "true"
    lowest_first: bool = False
    length: int | None = None
    percent_of: str | None = None


SHORTLISTS = {
    "top_expansion": Shortlist("dim_county", "final_location_score", length=10),
    "rich_few_rivals": Shortlist(
        "dim_county",
        "avg_household_income_kes",
        "avg_household_income_kes > 100000 AND competitor_density < 5",
    ),
    "at_risk": Shortlist("dim_county", "latest_inflation_rate", "risk_flag = 1"),
    "infrastructure_gap": Shortlist(
        "dim_county",
        "infrastructure_score",
        "infrastructure_score < 50",
        lowest_first=True,
    ),
    "top_underserved": Shortlist(
        "market_gap", "opportunity_score", "underserved_flag = 1", length=10
    ),
    "revenue_opportunity": Shortlist(
        "market_gap",
        "revenue_opportunity_kes",
        "revenue_opportunity_kes > 0",
        percent_of="estimated_market_potential_kes",
    ),
    "most_contested": Shortlist(
        "competitive_intensity", "competitive_intensity_score", length=10
    ),
    "easy_entry": Shortlist(
        "competitive_intensity",
        "entry_barrier_score",
        "underserved_market_flag = 1 OR competitive_intensity_level = 'Low'",
        lowest_first=True,
    ),
}

# Herfindahl index thresholds and their labels. Markets that exceed none are Fragmented.
CONCENTRATION_CLASSES = {
    0.6: "Highly Concentrated",
    0.4: "Moderately Concentrated",
    0.2: "Somewhat Concentrated",
}

# Match a JSON object of integers. Spark's parser alone also accepts single quotes and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}-?(?:0|[1-9][0-9]*+){_JSON_WHITESPACE}"
_JSON_COUNTS_PATTERN = rf"^{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?\}}{_JSON_WHITESPACE}\z"


def build_shortlists(gold: Tables) -> DataFrame:
    """Build all ``SHORTLISTS`` as one table, scanning each mart once."""

    def build_candidates(mart: str) -> DataFrame:
        entries = (
            F.struct(
                F.lit(name).alias("list_name"),
                F.expr(spec.condition).alias("qualifies"),
                as_double(spec.measure).alias("measure"),
                F.lit(-1 if spec.lowest_first else 1).alias("direction"),
                F.lit(spec.length).cast("int").alias("length"),
                percent(spec.measure, spec.percent_of or F.lit(None)).alias(
                    "opportunity_pct"
                ),
            )
            for name, spec in SHORTLISTS.items()
            if spec.mart == mart
        )
        return gold[mart].select("county_name", F.inline(F.array(*entries)))

    marts = dict.fromkeys(spec.mart for spec in SHORTLISTS.values())
    position = rank_by(
        F.col("direction") * F.col("measure"), "county_name", within=["list_name"]
    )
    return (
        union_all(map(build_candidates, marts))
        .filter("qualifies")
        .withColumn("position", position)
        .filter("length IS NULL OR position <= length")
        .select("list_name", "county_name", "position", "measure", "opportunity_pct")
    )


def summarise_expansion_plan(market_gap: DataFrame) -> DataFrame:
    """Aggregate stores needed, opportunity and saturation by action and by competitive intensity."""
    decimal_opportunity = F.col("revenue_opportunity_kes").cast("decimal(38,4)")
    return aggregate_by_groupings(
        market_gap,
        {name: F.col(name) for name in ("recommended_action", "competitive_intensity")},
        F.count("*").alias("county_count"),
        F.count_if(F.col("overserved_flag") == 1).alias("overserved_counties"),
        mean("market_saturation").alias("avg_saturation"),
        F.sum("estimated_new_stores_needed").alias("total_new_stores_needed"),
        as_double(F.sum(decimal_opportunity)).alias("total_revenue_opportunity"),
    )


def summarise_competition(competitive_intensity: DataFrame) -> DataFrame:
    """Aggregate county count, mean intensity and market share by concentration and by strategy."""
    return aggregate_by_groupings(
        competitive_intensity,
        {
            "strategy": F.col("recommended_strategy"),
            "concentration": label_above_threshold(
                "herfindahl_index", CONCENTRATION_CLASSES, "Fragmented"
            ),
        },
        F.count("*").alias("county_count"),
        F.avg("competitive_intensity_score").alias("avg_intensity"),
        F.avg("market_share_percentage").alias("avg_market_share"),
    )


def compute_saturation(stores: DataFrame, competitor_stores: DataFrame) -> DataFrame:
    """Compare own store count with competitor count and revenue in counties with an own store."""
    own_store_counts = per_county(stores, "county", F.count("*").alias("own_stores"))
    competitor_totals = per_county(
        competitor_stores,
        "county",
        F.count_distinct("competitor_id").alias("rival_chains"),
        sum_money("estimated_monthly_revenue_kes").alias("rival_revenue_kes"),
    )
    return (
        join_by_county(own_store_counts, "county_key", competitor_totals)
        .fillna({"rival_chains": 0})
        .withColumn(
            "competition_ratio", safe_divide("rival_chains", F.col("own_stores") + 0.1)
        )
    )


def reconcile_competitor_counts(
    counties: DataFrame, competitors: DataFrame, competitor_stores: DataFrame
) -> DataFrame:
    """Reconcile store counts in the GIS data with surveyed stores, per county and competitor.

    A county's listed counts are used only if they are a JSON object of integers with unique keys.
    """
    counts_json = F.col("competitor_counts_json")
    counts = F.when(
        counts_json.rlike(_JSON_COUNTS_PATTERN),
        F.from_json(counts_json, "map<string,bigint>"),
    )
    listed_counts = (
        counties.select("county_id", counts.alias("counts"))
        .filter(F.size(F.array_distinct(F.map_keys("counts"))) == F.size("counts"))
        .select(
            "county_id", F.explode("counts").alias("competitor_name", "listed_stores")
        )
    )
    surveyed_counts = (
        competitor_stores.join(
            competitors.dropna(subset="competitor_name"), "competitor_id"
        )
        .groupBy(county_key("county"), "competitor_name")
        .agg(F.count("*").alias("surveyed_stores"))
        .join(counties.select("county_id", county_key("county_name")), "county_key")
        .drop("county_key")
    )
    return (
        listed_counts.join(surveyed_counts, ["county_id", "competitor_name"], "full")
        .fillna({"surveyed_stores": 0})
        .withColumn("difference", F.try_subtract("surveyed_stores", "listed_stores"))
    )
