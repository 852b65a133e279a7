"""Geospatial distance and bounding-box expressions. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchment.business import LATITUDE_RANGE, LONGITUDE_RANGE

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between two points in km; exactly 0 for identical points."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


def is_within_country_bounds(latitude: Column, longitude: Column) -> Column:
    """Check whether a point is in the country's bounding box; null if undetermined."""
    return latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE)
