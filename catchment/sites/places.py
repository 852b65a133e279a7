"""Coordinates of own stores, competitor stores and towns, parsed from the raw map tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geo import is_within_country_bounds
from catchment.functions.measures import holds
from catchment.functions.parsing import COORDINATE_TYPE, parse_date, parse_number
from catchment.functions.text import folded, is_blank
from catchment.operators.dedup import deduplicate
from catchment.operators.spatial import UNITS_PER_DEGREE


def get_open_stores(
    stores: DataFrame, register_raw: DataFrame, as_of: date
) -> DataFrame:
    """Return own stores open on ``as_of``, with coordinates. Unregistered stores count as open."""
    is_closed = (parse_date("opening_date") > as_of) | (
        parse_date("closing_date") <= as_of
    )
    register = _parse_coordinates(register_raw).withColumn("is_shut", is_closed)
    register = register.select("store_id", "latitude", "longitude", "is_shut")
    return (
        stores.join(register, "store_id", "left")
        .filter(~holds(F.col("is_shut")))
        .drop("is_shut")
    )


def geocode_competitor_stores(
    competitor_stores: DataFrame, positions_raw: DataFrame
) -> DataFrame:
    """Add coordinates to competitor stores, dropping those without a recorded position."""
    positions = _parse_coordinates(positions_raw).select(
        "store_id", "latitude", "longitude"
    )
    return competitor_stores.join(positions, "store_id")


def clean_towns(towns_raw: DataFrame) -> DataFrame:
    """Deduplicate named towns and parse their coordinates and ``inhabitants`` (null if invalid)."""
    named_towns = towns_raw.filter(~is_blank("county") & ~is_blank("town"))
    unique_towns = deduplicate(
        named_towns, [folded("county"), folded("town")], [F.asc("town_id")]
    )
    population = parse_number("population_2023", "int")
    return _parse_coordinates(unique_towns).withColumn(
        "inhabitants", F.when(population >= 0, population)
    )


def project_to_grid(df: DataFrame, *columns: str) -> DataFrame:
    """Return grid coordinates ``y, x`` and the given columns for rows within the country bounds."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return df.filter(is_within_country_bounds(latitude, longitude)).select(
        (latitude * UNITS_PER_DEGREE).cast("bigint").alias("y"),
        (longitude * UNITS_PER_DEGREE).cast("bigint").alias("x"),
        *columns,
    )


def _parse_coordinates(raw_df: DataFrame) -> DataFrame:
    columns = "latitude", "longitude"
    return raw_df.withColumns(
        {name: parse_number(name, COORDINATE_TYPE) for name in columns}
    )
