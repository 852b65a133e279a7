"""Business constants shared across jobs."""

from datetime import date

# Default reporting date, used unless the caller overrides it. No job reads the system clock.
DEFAULT_AS_OF = date(2025, 12, 31)

FIRST_TRADING_DAY = date(2023, 1, 1)

# Placeholder customer ID that the POS system records for shoppers without a loyalty card.
ANONYMOUS = "ANONYMOUS"

# The country's bounding box, in degrees.
LATITUDE_RANGE = (-4.5, 4.0)
LONGITUDE_RANGE = (34.0, 41.0)
