"""Ratios, means, flags and score bands with consistent null and threshold handling."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"

# Enough precision to preserve real score differences while discarding floating-point error.
_SCORE_DECIMALS = 11


def as_double(value: Column | str) -> Column:
    """Cast a value to double for score arithmetic."""
    return _to_column(value).cast("double")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null on division by zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, dividing last to hit thresholds exactly."""
    return safe_divide(_to_column(part) * 100, total)


def per_capita_rate(
    count: Column | str, population: Column | str, per_residents: int = 100_000
) -> Column:
    """Return ``count`` per ``per_residents`` residents, or 0 unless the population is positive."""
    rate = safe_divide(_to_column(count) * per_residents, population)
    return F.when(_to_column(population) > 0, rate).otherwise(0.0)


def mean(value: Column | str) -> Column:
    """Aggregate the mean as exact sum divided by count, since ``avg`` rounds decimal results."""
    return safe_divide(F.sum(value), F.count(value))


def fraction_where(condition: Column) -> Column:
    """Aggregate the fraction of all rows that meet the condition."""
    return safe_divide(F.count_if(condition), F.count("*"))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary amount as an exact decimal."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def holds(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def as_flag(condition: Column) -> Column:
    """Convert a condition to a 1/0 flag, treating null as 0."""
    return F.when(condition, 1).otherwise(0)


def round_score(score: Column | str) -> Column:
    """Round off floating-point error before comparing a score to a threshold or breaking ties.

    For example, 0.1 + 0.2 must not compare or rank higher than 0.3.
    """
    return F.round(score, _SCORE_DECIMALS)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching rule."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def label_above_threshold(
    value: Column | str, bands: Mapping[float, object], default: object
) -> Column:
    """Return the first label with ``value > threshold``; list ``bands`` in descending order."""
    value = _to_column(value)
    return first_match(
        [(value > threshold, label) for threshold, label in bands.items()], default
    )


def label_at_or_above_threshold(
    value: Column | str, bands: Mapping[float, object], default: object
) -> Column:
    """Return the first label with ``value >= threshold``; list ``bands`` in descending order."""
    value = _to_column(value)
    return first_match(
        [(value >= threshold, label) for threshold, label in bands.items()], default
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
