"""Monthly revenue forecasting per county.

A single county's series is too noisy to estimate trend and seasonality, so both are fitted on
chain-wide revenue. Each county then scales that curve by one level, an exponentially weighted mean
that favours recent months because stores open and close. The decay factor is tuned on the last
months of the training history.
"""

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.business import FIRST_TRADING_DAY
from catchment.functions.measures import or_zero, safe_divide
from catchment.functions.months import (
    add_months,
    month_index,
    month_index_column,
    format_year_month,
)
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_MONTHS = 6
BACK_TEST_MONTHS = 3

# Candidate weights of a month relative to the following month; 1 gives an unweighted mean.
DECAY_FACTORS = (1.0, 0.95, 0.9, 0.85, 0.8, 0.7, 0.6)
VALIDATION_MONTHS = 3


@dataclass(frozen=True)
class ChainCurve:
    """Expected chain-wide monthly revenue: a seasonal component times compound growth."""

    seasons: tuple[float, ...]
    monthly_growth: float

    @classmethod
    def fit(cls, monthly_totals: np.ndarray) -> "ChainCurve":
        """Estimate growth year over year, and seasonality as the detrended mean per calendar month.

        Growth is not capped. Zero growth is assumed unless both compared periods have sales.
        """
        current_total = monthly_totals[12:].sum()
        prior_total = monthly_totals[:-12].sum()
        annual_growth = (
            current_total / prior_total
            if prior_total > 0 and current_total > 0
            else 1.0
        )
        growth = float(annual_growth ** (1 / 12))
        detrended = monthly_totals / growth ** np.arange(len(monthly_totals))
        seasonal_values = (
            detrended[month::12] if month < len(detrended) else detrended
            for month in range(12)
        )
        return cls(tuple(float(values.mean()) for values in seasonal_values), growth)

    def at(self, month_offsets: np.ndarray) -> np.ndarray:
        """Return the expected revenue at the given month offsets from the start of the history."""
        return (
            np.take(self.seasons, month_offsets % 12)
            * self.monthly_growth**month_offsets
        )


def forecast_demand(monthly_sales: DataFrame, layer: Layer, as_of: date) -> Snapshot:
    """Fit the model and publish ``demand_model``, ``demand_forecast`` and ``demand_back_test``.

    The last three months up to ``as_of`` are held out, and the forecast covers them plus three
    more. The back-test compares the holdout error with that of a baseline, the mean of the
    preceding twelve months.
    """
    history_months = (
        month_index(as_of) - month_index(FIRST_TRADING_DAY) + 1 - BACK_TEST_MONTHS
    )
    if history_months <= VALIDATION_MONTHS:
        raise ValueError(f"There is too little history to forecast from on {as_of}.")
    series = materialize(_build_county_series(monthly_sales, history_months))
    with layer.change() as change:
        change.replace("demand_model", _fit_model(series, history_months))
        change.replace(
            "demand_forecast",
            _build_forecast(change["demand_model"], series, history_months),
        )
        change.replace(
            "demand_back_test", _evaluate_forecast(change["demand_forecast"])
        )
    log.info(
        "Back-test of the demand forecast: %s",
        change["demand_back_test"].first().asDict(),
    )
    return change


def _build_county_series(monthly_sales: DataFrame, history_months: int) -> DataFrame:
    """Build the ``past`` and ``held_back`` revenue arrays for counties with sales in the history."""
    month_offset = month_index_column(F.col("year"), F.col("month")) - month_index(
        FIRST_TRADING_DAY
    )
    revenue_by_month = F.map_from_entries(
        F.collect_list(F.struct(month_offset, "total_revenue_kes"))
    )

    def build_revenue_array(start: int, length: int) -> Column:
        offsets = F.sequence(F.lit(start), F.lit(start + length - 1))
        return F.transform(
            offsets, lambda offset: or_zero(F.try_element_at("revenue", offset))
        )

    return (
        monthly_sales.filter(
            month_offset.between(0, history_months + BACK_TEST_MONTHS - 1)
        )
        .groupBy("county_key")
        .agg(
            revenue_by_month.alias("revenue"), F.min(month_offset).alias("first_month")
        )
        .filter((F.col("county_key") != "") & (F.col("first_month") < history_months))
        .select(
            "county_key",
            build_revenue_array(0, history_months).cast("array<double>").alias("past"),
            build_revenue_array(history_months, BACK_TEST_MONTHS).alias("held_back"),
        )
    )


def _fit_model(series: DataFrame, history_months: int) -> DataFrame:
    monthly_revenue = series.select(F.posexplode("past").alias("month", "revenue"))
    chain_totals = dict(monthly_revenue.groupBy("month").sum("revenue").collect())
    # Round to cents to remove floating-point noise from the non-deterministic summation order.
    curve = ChainCurve.fit(
        np.round([chain_totals.get(month, 0.0) for month in range(history_months)], 2)
    )

    train_months = history_months - VALIDATION_MONTHS
    expected = float(curve.at(np.arange(train_months, history_months)).sum())
    actual = _weighted_sum(np.arange(history_months) >= train_months)
    error_exprs = (
        F.sum(F.abs(_estimate_level(curve, decay, train_months) * expected - actual))
        for decay in DECAY_FACTORS
    )
    errors = series.agg(*map(or_zero, error_exprs)).first()
    best_decay = DECAY_FACTORS[int(np.argmin(np.round(errors, 2)))]
    return series.select(
        "county_key",
        _estimate_level(curve, best_decay, history_months).alias("level"),
        F.lit(list(curve.seasons)).alias("seasons"),
        F.lit(curve.monthly_growth).alias("monthly_growth"),
        F.lit(best_decay).alias("decay"),
    )


def _estimate_level(curve: ChainCurve, decay: float, num_months: int) -> Column:
    """Estimate a county's recency-weighted share of the chain curve over the first ``num_months``."""
    weights = decay ** np.arange(num_months)[::-1]
    expected = float(weights @ curve.at(np.arange(num_months)))
    return or_zero(safe_divide(_weighted_sum(weights), F.lit(expected)))


def _weighted_sum(weights: np.ndarray) -> Column:
    """Return the weighted sum of a county's ``past`` revenues, given one weight per month."""
    terms = (
        f"{float(weight)!r}D * past[{month}]" for month, weight in enumerate(weights)
    )
    return F.expr(" + ".join(terms))


def _build_forecast(
    model: DataFrame, series: DataFrame, history_months: int
) -> DataFrame:
    month_offset = history_months + F.col("ahead")
    chain_forecast = F.get("seasons", month_offset % 12) * F.pow(
        "monthly_growth", month_offset
    )
    month_start = F.add_months(
        F.lit(add_months(FIRST_TRADING_DAY, history_months)), "ahead"
    )
    last_year_revenue = _weighted_sum(np.arange(history_months) >= history_months - 12)
    return (
        model.join(series, "county_key")
        .withColumn("ahead", F.explode(F.lit(list(range(HORIZON_MONTHS)))))
        .select(
            "county_key",
            format_year_month(month_start).alias("year_month"),
            (F.col("level") * chain_forecast).alias("forecast_kes"),
            F.get("held_back", "ahead").alias("actual_kes"),
            (last_year_revenue / 12).alias("baseline_kes"),
        )
    )


def _evaluate_forecast(forecast: DataFrame) -> DataFrame:
    forecast_error, baseline_error = (
        F.sum(F.abs(F.col(name) - F.col("actual_kes")))
        for name in ("forecast_kes", "baseline_kes")
    )
    return forecast.agg(
        F.count("actual_kes").alias("county_months"),
        forecast_error.alias("forecast_error_kes"),
        baseline_error.alias("baseline_error_kes"),
        safe_divide(forecast_error, baseline_error).alias("error_ratio"),
    )
