"""String normalization and matching expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchment.functions.measures import first_match

# Boolean representations used by the source systems.
TRUE_VALUES = ("yes", "y", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")


def trim_or_default(column: Column | str, default: str = "") -> Column:
    """Trim surrounding spaces and replace null with ``default``."""
    return F.coalesce(F.trim(column), F.lit(default))


def folded(column: Column | str) -> Column:
    """Trim and lowercase a string for case-insensitive matching, preserving nulls."""
    return F.lower(F.trim(column))


def is_blank(column: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return trim_or_default(column) == ""


def county_key(column: Column | str) -> Column:
    """Normalize a county name into a grouping and join key; blank names map to an empty string."""
    return F.lower(trim_or_default(column)).alias("county_key")


def to_sentence_case(column: Column | str, default: str = "Unknown") -> Column:
    """Trim a string and convert it to sentence case; blank values become ``default``."""
    text = F.trim(column)
    capitalized = F.concat(
        F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2)))
    )
    return F.when(text != "", capitalized).otherwise(default)


def map_synonyms(
    text: Column, synonyms: Mapping[object, Sequence[str]], default: object
) -> Column:
    """Map ``text`` to the canonical value whose synonym list contains it."""
    return first_match(
        [(text.isin(*variants), value) for value, variants in synonyms.items()], default
    )


def has_duplicate_suffix(column: Column | str) -> Column:
    """Check whether an ID ends in DUP, the marker that source systems add to re-exported rows."""
    return F.upper(column).endswith("DUP")


def contains_duplicate_marker(column: Column | str) -> Column:
    """Check whether an ID contains the DUP marker at any position."""
    return F.upper(column).contains("DUP")
