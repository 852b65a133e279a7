"""Test the scalar parsing, normalisation and calculation helpers."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from catchment.functions import measures, parsing, text
from catchment.functions.geo import haversine_km
from catchment.functions.months import add_months, format_year_month
from catchment.sources.tables import create_small_dataframe


@pytest.fixture
def gives(spark):
    """Return a helper that asserts an expression's result for each value of string column ``v``."""

    def assert_results(expression, cases):
        input_df = create_small_dataframe(
            spark, [(value,) for value in cases], "v string"
        )
        assert dict(input_df.select("v", expression).collect()) == cases

    return assert_results


def test_parses_integers(gives):
    valid_cases = {"7": 7, " +07 ": 7, "7\r\n": 7, "1\n2": 12, "-2147483648": -(2**31)}
    invalid_inputs = [
        None,
        "",
        "x",
        "12.0",
        "1e3",
        "1 2",
        "\t7",
        "٣",
        "2147483648",
        "7 ",
    ]
    gives(parsing.parse_number("v", "int"), valid_cases | dict.fromkeys(invalid_inputs))


def test_decimals_round_half_away_from_zero_and_overflow_to_null(gives):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "999.994": "999.99",
        "0." + "4" * 60: "0.44",
    }
    invalid_inputs = [".5", "5.", "1,5", "NaN", "999.995", "9" * 60]
    cases = {raw: Decimal(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    gives(parsing.parse_number("v", parsing.RATE_TYPE), cases)


def test_clamps_numbers_of_any_magnitude(gives):
    cases = {
        "9" * 60: 100,
        "-" + "9" * 60: -5,
        "100.004": 100,
        "42.5": Decimal("42.5"),
        "x": 1,
    }
    gives(
        parsing.parse_number("v", parsing.RATE_TYPE, clamp=(-5, 100), default=1), cases
    )


def test_parses_dates_and_timestamps(gives):
    valid_cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-05-01 10:00:00.25": datetime(2024, 5, 1, 10, 0, 0, 250_000),
        "05/01/2024": datetime(2024, 5, 1),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "2023-02-29",
            "2023-13-45",
            "2024-5-1",
            "13/01/2024",
            "0000-01-01",
            "2024",
        ),
        *(
            "2024-05-01 10:00",
            "2024-05-01 24:00:00",
            "2024-05-01T10:00:00Z",
            "2024-05-01\n",
        ),
    ]
    gives(parsing.parse_timestamp("v"), valid_cases | dict.fromkeys(invalid_inputs))


def test_minutes_since_midnight(gives):
    cases = {
        "00:00": 0,
        "23:59": 1439,
        "24:00": None,
        "7:00": None,
        "07:00 ": None,
        None: None,
    }
    gives(parsing.minutes_since_midnight(F.col("v")), cases)


def test_truncates_outliers_to_first_three_digits(gives):
    cases = {"1000": 1000, "1001": 100, "067000": 670, "-5000": -5000}
    gives(
        parsing.truncate_outlier_digits(parsing.parse_number("v", "int"), 1000), cases
    )


def test_sentence_case(gives):
    cases = {
        " homa BAY ": "Homa bay",
        "éCOLE": "École",
        " ": "Unknown",
        None: "Unknown",
    }
    gives(text.to_sentence_case("v"), cases)


def test_county_key(gives):
    gives(
        text.county_key("v"),
        {" North CÔTE ": "north côte", "  ": "", None: "", "\tA": "\ta"},
    )


def test_format_year_month_ignores_session_time_zone(gives):
    cases = {"2025-12-31 23:59:59": "2025-12", "2026-01-01": "2026-01"}
    gives(format_year_month(parsing.parse_timestamp("v")), cases)


def test_add_months_clamps_to_month_end():
    assert add_months(date(2025, 12, 31), -3) == date(2025, 9, 30)
    assert add_months(date(2023, 11, 30), 3) == date(2024, 2, 29)


def test_measures_handle_boundaries_nulls_and_division_by_zero(spark):
    inexact_sum = F.lit(0.1) + 0.2
    result_df = spark.range(1).select(
        inexact_sum > 0.3,
        measures.round_score(inexact_sum) > 0.3,
        measures.safe_divide(F.lit(1), "id"),
        measures.as_flag(F.lit(None) > 1),
        measures.label_above_threshold(F.lit(5), {5: "over"}, "not"),
        measures.label_at_or_above_threshold(F.lit(5), {5: "from"}, "not"),
    )
    assert tuple(result_df.first()) == (True, False, None, 0, "not", "from")


def test_great_circle_distance(spark):
    def distance_km(*coordinates):
        return haversine_km(*map(F.lit, coordinates))

    distances_df = spark.range(1).select(
        distance_km(0, 0, 0, 90),
        distance_km(1.5, 36, 1.5, 36),
        distance_km(0, 0, None, 1),
    )
    assert tuple(distances_df.first()) == (pytest.approx(10007.543398), 0, None)
