"""Clean counties and candidate sites."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import or_zero
from catchment.functions.parsing import (
    COORDINATE_TYPE,
    SCORE_TYPE,
    clamp_between,
    truncate_outlier_digits,
    parse_date,
    parse_number,
)
from catchment.functions.text import county_key, is_blank
from catchment.operators.dedup import deduplicate
from catchment.operators.ordering import Ordering
from catchment.operators.screening import conform_to_schema, quarantine_where

COUNTY_SCORE_COLUMNS = (
    "road_infrastructure_score",
    "public_transport_score",
    "security_index",
)
DEFAULT_COUNTY_SCORE = 5

# Degrees added to an imputed coordinate so that it differs from the site it was copied from.
COORDINATE_OFFSETS = {"latitude": Decimal("0.000034"), "longitude": Decimal("0.000134")}

MAX_DAILY_TRAFFIC = 1000


def clean_counties(raw: DataFrame) -> DataFrame:
    """Cast counties to the silver schema, recomputing density and clamping scores to 1-10."""
    column_exprs = {
        name: clamp_between(
            parse_number(name, SCORE_TYPE, default=DEFAULT_COUNTY_SCORE), 1, 10
        )
        for name in COUNTY_SCORE_COLUMNS
    }
    population = parse_number("population_2023", "int")
    area = parse_number("area_sqkm", "decimal(18,2)")
    tourist_arrivals = parse_number("tourist_arrivals_annual", "decimal(18,2)") * 1000
    column_exprs["population_density_psqkm"] = or_zero(F.try_divide(population, area))
    column_exprs["tourist_arrivals_annual"] = or_zero(
        tourist_arrivals.try_cast("bigint")
    )
    return conform_to_schema(raw, "gis_counties", column_exprs, number_default=0)


def clean_sites(raw: DataFrame) -> DataFrame:
    """Return the latest survey record for each candidate site, validated.

    Raw IDs collide across counties, so each site gets a new ID with a longer county prefix. Sites
    without a county can't be assigned one and are quarantined. IDs are sequential along roads, so
    missing coordinates are forward-filled, with a small offset, from the previous site in the
    county that reported both coordinates.
    """
    keyed_df = raw.filter(~is_blank("county")).select(
        "*", _site_id(), county_key("county")
    )
    sites_df = deduplicate(
        keyed_df, ["site_id"], [parse_date("last_survey_date").desc_nulls_last()]
    )

    coordinates = {
        name: parse_number(name, COORDINATE_TYPE) for name in COORDINATE_OFFSETS
    }
    position = F.struct(*(value.alias(name) for name, value in coordinates.items()))
    has_coordinates = (
        coordinates["latitude"].isNotNull() & coordinates["longitude"].isNotNull()
    )
    site_ordering = Ordering.fitted_to(keyed_df, ["county_key"], ["site_id"])
    sites_df = site_ordering.with_neighbours(
        sites_df, earlier={"donor": F.when(has_coordinates, position)}
    )

    column_exprs = {
        name: F.coalesce(
            coordinates[name],
            or_zero((F.col(f"donor.{name}") + offset).try_cast(COORDINATE_TYPE)),
        )
        for name, offset in COORDINATE_OFFSETS.items()
    }
    traffic = parse_number("estimated_daily_traffic", "int", default=0)
    column_exprs["estimated_daily_traffic"] = truncate_outlier_digits(
        traffic, MAX_DAILY_TRAFFIC
    )
    column_exprs["location_id"] = F.col("site_id")

    missing_county_df = conform_to_schema(
        raw.filter(is_blank("county")), "gis_locations"
    )
    return conform_to_schema(
        sites_df, "gis_locations", column_exprs, number_default=0
    ).unionByName(quarantine_where(missing_county_df, {"missing_county": F.lit(True)}))


def _site_id() -> Column:
    county_prefix = F.upper(F.substring(F.trim("county"), 1, 4))
    serial_number = F.substring("location_id", 9, 10)
    return F.concat_ws("-", F.lit("LOC"), county_prefix, serial_number).alias("site_id")
