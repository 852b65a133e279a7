"""Clean the monthly economic indicators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.measures import or_zero
from catchment.functions.parsing import RATE_TYPE, parse_date, parse_number
from catchment.functions.text import county_key, to_sentence_case
from catchment.operators.dedup import deduplicate
from catchment.operators.screening import conform_to_schema

# These rates change slowly enough to impute missing values from the county's history.
IMPUTED_RATE_COLUMNS = ("gdp_growth_rate", "inflation_rate", "unemployment_rate")


def clean_economic(raw: DataFrame) -> DataFrame:
    """Return the latest revision for each county and month, validated.

    Missing growth, inflation and unemployment rates are imputed with the mean of the county's
    reported values in earlier months. Other missing numbers default to 0; missing months are
    not added.
    """
    keyed_df = raw.select("*", county_key("county")).filter("county_key <> ''")
    latest_first = parse_date("data_collection_date").desc_nulls_last()
    deduped_df = deduplicate(keyed_df, ["county_key", "year_month"], [latest_first])
    imputed_columns = {
        name: _impute_with_running_mean(parse_number(name, RATE_TYPE))
        for name in IMPUTED_RATE_COLUMNS
    }
    return validate_economic(deduped_df, **imputed_columns)


def validate_economic(raw: DataFrame, **imputed_columns: Column) -> DataFrame:
    """Cast rows to the silver schema without quarantining any.

    Unparseable numbers default to 0 unless ``imputed_columns`` has an expression for the column.
    """
    registrations = F.greatest(
        parse_number("new_business_registrations", "int"), F.lit(0)
    )
    column_exprs = {
        "county": to_sentence_case("county"),
        "new_business_registrations": registrations,
    }
    return conform_to_schema(
        raw, "economic", column_exprs | imputed_columns, number_default=0
    )


def _impute_with_running_mean(rate: Column) -> Column:
    county_window = Window.partitionBy("county_key").orderBy("year_month")
    preceding_window = county_window.rowsBetween(Window.unboundedPreceding, -1)
    running_mean = F.try_divide(
        F.sum(rate).over(preceding_window), F.count(rate).over(preceding_window)
    )
    return F.coalesce(rate, or_zero(running_mean.cast(RATE_TYPE)))
