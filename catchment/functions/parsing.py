"""Parse raw strings into numbers, dates and times.

Spark's casts accept formats that the warehouse rejects ('1e3', '.5', '2024-1-5', time zones), so
each parser validates the format first. Unparseable input becomes null and never raises, regardless
of the session's ANSI mode or time zone.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(5,2)"
SCORE_TYPE = "decimal(3,1)"
COORDINATE_TYPE = "decimal(10,6)"

MAX_MONEY = Decimal("9999999999999999.99")
MAX_INT = 2_147_483_647

TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
MINUTES_PER_DAY = 24 * 60

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"
_US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"

Number = int | Decimal


def parse_number(
    column: str,
    data_type: str,
    *,
    strip: str | None = None,
    clamp: tuple[Number, Number] | None = None,
    default: Number | None = None,
) -> Column:
    """Parse a string column as ``int``, ``bigint`` or ``decimal(p,s)``, rounding half away from 0.

    Line breaks, surrounding spaces and matches of the ``strip`` regex are removed first. A number
    that overflows the type is unparseable, unless ``clamp`` gives a range to clamp it to.
    Unparseable input becomes ``default``.
    """
    text = f"regexp_replace(`{column}`, r'{strip}', '')" if strip else f"`{column}`"
    text = f"trim(replace(replace({text}, char(13)), char(10)))"
    is_decimal = data_type.startswith("decimal")
    value = text
    if clamp:
        low, high = clamp
        scale = data_type.rstrip(")").split(",")[1] if is_decimal else 0
        overflow_value = f"if(startswith({text}, '-'), {low}, {high})"
        wide_decimal = (
            f"coalesce(try_cast({text} AS decimal(38,{scale})), {overflow_value})"
        )
        value = f"greatest({low}, least({high}, {wide_decimal}))"
    pattern = _DECIMAL_PATTERN if is_decimal else _INTEGER_PATTERN
    number_expr = (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({value} AS {data_type}) END"
    )
    if default is not None:
        number_expr = f"coalesce({number_expr}, CAST({default} AS {data_type}))"
    return F.expr(number_expr)


def is_number(column: str) -> Column:
    """Check whether a string is a number of any magnitude; false for null."""
    return parse_number(column, MONEY_TYPE, clamp=(0, 1)).isNotNull()


def parse_timestamp(column: str) -> Column:
    """Parse ``yyyy-MM-dd``, with an optional time, or ``MM/dd/yyyy`` as ``timestamp_ntz``."""
    text = f"trim(`{column}`)"
    us_as_iso = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
    return F.expr(
        f"try_cast(CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN {text}"
        f" WHEN {text} RLIKE r'{_US_DATE_PATTERN}' THEN {us_as_iso} END AS timestamp_ntz)"
    )


def parse_date(column: str) -> Column:
    """Parse any format accepted by :func:`parse_timestamp` as a date."""
    return parse_timestamp(column).cast("date")


def parse_as_type(
    column: str, data_type: str, number_default: Number | None = None
) -> Column:
    """Parse a string column as any warehouse data type; ``string`` passes through unchanged."""
    if data_type == "string":
        return F.col(column)
    if data_type == "date":
        return parse_date(column)
    if data_type == "timestamp_ntz":
        return parse_timestamp(column)
    return parse_number(column, data_type, default=number_default)


def minutes_since_midnight(text: Column) -> Column:
    """Parse a strict ``HH:mm`` string (00:00 to 23:59) as minutes since midnight."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return F.when(text.rlike(rf"^{TIME_OF_DAY_PATTERN}\z"), minutes)


def truncate_outlier_digits(number: Column, limit: int) -> Column:
    """Correct unit errors by truncating integers above ``limit`` to their first three digits."""
    return F.when(
        number > limit, number.cast("string").substr(1, 3).cast("int")
    ).otherwise(number)


def clamp_between(number: Column, low: int, high: int) -> Column:
    """Clamp a non-null number to the range ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), number))
