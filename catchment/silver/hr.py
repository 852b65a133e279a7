"""Clean employee records and parse their free-text pay and hours fields."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.parsing import (
    TIME_OF_DAY_PATTERN,
    MAX_MONEY,
    MINUTES_PER_DAY,
    MONEY_TYPE,
    RATE_TYPE,
    SCORE_TYPE,
    minutes_since_midnight,
    parse_number,
)
from catchment.functions.text import (
    TRUE_VALUES,
    contains_duplicate_marker,
    folded,
    map_synonyms,
    to_sentence_case,
    trim_or_default,
)
from catchment.operators.dedup import deduplicate
from catchment.operators.screening import conform_to_schema
from catchment.sources.schemas import SILVER_COLUMNS

# Appraisal labels that map to each numeric rating.
RATING_LABELS = {
    Decimal("4.5"): ("excellent", "outstanding"),
    Decimal("4.0"): ("very good", "above average"),
    Decimal("3.0"): ("good", "average", "satisfactory"),
    Decimal("2.0"): ("fair", "below average", "needs improvement"),
    Decimal("1.0"): ("poor", "unsatisfactory"),
}

# Gender codes used in the HR source data.
GENDER_CODES = {"Male": ("m", "male", "1"), "Female": ("f", "female", "0")}

CURRENCY_STRIP_PATTERN = "(?i)ksh|kes|[, ]"
OVERTIME_SHARE_OF_SALARY = Decimal("0.1")
RATING_RANGE = (0, Decimal("9.9"))
DEFAULT_RATING = 3
DEFAULT_SHIFT_HOURS = 8


def clean_hr(raw: DataFrame) -> DataFrame:
    """Return one validated row per employee, dropping marked duplicates and rows without an ID."""
    unmarked_df = raw.filter(~contains_duplicate_marker("employee_id"))
    column_exprs = {
        name: trim_or_default(name)
        for name, data_type in SILVER_COLUMNS["hr"].items()
        if data_type == "string"
    }
    column_exprs |= _pay_rules() | {
        "gender": map_synonyms(
            folded("gender"), GENDER_CODES, to_sentence_case("gender")
        ),
        "county": to_sentence_case("county"),
        "town": to_sentence_case("town"),
        "data_source": trim_or_default("data_source", "HR_System"),
        "record_version": F.greatest(parse_number("record_version", "int"), F.lit(1)),
    }
    return conform_to_schema(
        deduplicate(unmarked_df, [F.trim("employee_id")]), "hr", column_exprs
    )


def parse_pay_terms(raw: DataFrame) -> DataFrame:
    """Parse salary, overtime pay, rating and shift length as numbers for every raw row."""
    return raw.select(
        "employee_id", *(expr.alias(name) for name, expr in _pay_rules().items())
    )


def shift_range_minutes(column: str) -> Column:
    """Return end minus start, in minutes, for a time range like ``07:00-15:00``.

    The result is negative if the range crosses midnight, and null if the value is not a range.
    """
    trimmed = F.trim(column)
    minutes = minutes_since_midnight(trimmed.substr(7, 5)) - minutes_since_midnight(
        trimmed.substr(1, 5)
    )
    return F.when(
        trimmed.rlike(rf"^{TIME_OF_DAY_PATTERN}-{TIME_OF_DAY_PATTERN}\z"), minutes
    )


def _pay_rules() -> dict[str, Column]:
    salary = _parse_amount("salary")
    flat_rate_overtime = (salary * OVERTIME_SHARE_OF_SALARY).cast(MONEY_TYPE)
    works_overtime = folded("overtime").isin(*TRUE_VALUES)
    numeric_rating = parse_number(
        "performance_rating",
        SCORE_TYPE,
        strip="(?s)/.*",
        clamp=RATING_RANGE,
        default=DEFAULT_RATING,
    )
    range_hours = F.pmod(shift_range_minutes("shift_hours"), MINUTES_PER_DAY) / 60
    numeric_hours = parse_number("shift_hours", RATE_TYPE, default=DEFAULT_SHIFT_HOURS)
    return {
        "salary": salary,
        "overtime": F.when(works_overtime, flat_rate_overtime).otherwise(
            _parse_amount("overtime")
        ),
        "performance_rating": map_synonyms(
            folded("performance_rating"), RATING_LABELS, numeric_rating
        ),
        "shift_hours": F.coalesce(range_hours.cast(RATE_TYPE), numeric_hours),
    }


def _parse_amount(column: str) -> Column:
    return parse_number(
        column,
        MONEY_TYPE,
        strip=CURRENCY_STRIP_PATTERN,
        clamp=(0, MAX_MONEY),
        default=0,
    )
