"""The gold layer as a whole: how each mart is built, from what, and how it is checked."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from catchment.gold import (
    competition,
    counties,
    customers,
    locations,
    market_gaps,
    stores,
)
from catchment.sources.scratch import materialize
from catchment.sources.tables import LazyTables, Tables

SILVER_INPUTS = (
    "pos",
    "crm",
    "stores",
    "gis_counties",
    "gis_locations",
    "economic",
    "competitors",
    "competitor_stores",
)


@dataclass(frozen=True)
class Mart:
    """A gold table. ``build`` takes the silver tables, the earlier marts and the as-of date."""

    build: Callable[[Tables, Tables, date], DataFrame]
    key: tuple[str, ...]
    control_column: str
    reads: str | None = None


def build_county_profile(silver: Tables, gold: Tables) -> DataFrame:
    """The market profile of every county, from the tables of both layers."""
    return counties.build_market_profile(
        silver["gis_counties"],
        silver["economic"],
        gold["customer_value"],
        silver["stores"],
        silver["competitor_stores"],
    )


def build_county_structure(silver: Tables) -> DataFrame:
    """The market structure of every county, from the silver tables."""
    presence = competition.compute_chain_presence(
        silver["competitors"], silver["competitor_stores"]
    )
    return competition.compute_market_structure(
        silver["gis_counties"], silver["stores"], presence
    )


def _build_customer_value(silver: Tables, gold: Tables, as_of: date) -> DataFrame:
    return customers.customer_value(silver["pos"], silver["crm"], as_of)


def _build_dim_county(silver: Tables, gold: Tables, as_of: date) -> DataFrame:
    return counties.dim_county(
        silver["gis_counties"], build_county_profile(silver, gold)
    )


def _build_store_performance(silver: Tables, gold: Tables, as_of: date) -> DataFrame:
    return stores.store_performance(
        silver["pos"],
        silver["stores"],
        silver["competitor_stores"],
        gold["customer_value"],
        as_of,
    )


def _build_store_monthly(silver: Tables, gold: Tables, as_of: date) -> DataFrame:
    return stores.store_monthly(silver["pos"], silver["stores"])


def _build_location_scoring(silver: Tables, gold: Tables, as_of: date) -> DataFrame:
    return locations.location_scoring(
        silver["gis_locations"], gold["dim_county"], silver["competitor_stores"]
    )


def _build_market_gap(silver: Tables, gold: Tables, as_of: date) -> DataFrame:
    return market_gaps.market_gap(gold["dim_county"], silver["pos"])


def _build_competitive_intensity(
    silver: Tables, gold: Tables, as_of: date
) -> DataFrame:
    return competition.competitive_intensity(build_county_structure(silver))


MARTS = {
    "customer_value": Mart(
        _build_customer_value, ("customer_id",), "customer_value_score"
    ),
    "dim_county": Mart(
        _build_dim_county, ("county_id",), "final_location_score", "customer_value"
    ),
    "store_performance": Mart(
        _build_store_performance, ("store_id",), "efficiency_score", "customer_value"
    ),
    "store_monthly": Mart(
        _build_store_monthly, ("store_id", "year", "month"), "monthly_revenue"
    ),
    "location_scoring": Mart(
        _build_location_scoring,
        ("location_id",),
        "overall_location_score",
        "dim_county",
    ),
    "market_gap": Mart(
        _build_market_gap, ("county_name",), "opportunity_score", "dim_county"
    ),
    "competitive_intensity": Mart(
        _build_competitive_intensity, ("county_name",), "competitive_intensity_score"
    ),
}

# The marts that follow the tills closely enough to be worth refreshing every day.
DAILY_MARTS = ("customer_value", "store_performance")


def derive_gold(silver: Tables, as_of: date, stored: Tables | None = None) -> Tables:
    """All marts: those that aren't ``stored`` are computed as they are read, and not published."""

    def build(name: str) -> DataFrame:
        if stored and name in stored:
            return stored[name]
        rows = MARTS[name].build(silver, gold, as_of)
        # Several marts read the county dimension, and must know that it is small.
        return materialize(rows) if name == "dim_county" else rows

    gold = LazyTables(MARTS, build)
    return gold
