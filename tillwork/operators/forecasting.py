"""Exponential smoothing with trend and weekly seasonality, for all products at once.

A product's daily units are modelled as a chain-wide weekday factor times a linear trend. The trend
is fitted by exponentially weighted least squares (Brown's method). Its level and slope reduce to
two weighted sums, so a single aggregation fits every product, and days without sales need no
rows.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_DAY_KEY = ["barcode_number", "sale_day"]


class SmoothingParams(NamedTuple):
    """Hyperparameters for weight decay and trend shrinkage.

    half_life: the age in days at which an observation has half weight.
    trend_units: the recency-weighted units at which a product's slope is shrunk by half. Slow sellers
        get a flat forecast, since their slopes are mostly noise.
    """

    half_life: int
    trend_units: int


SMOOTHING_GRID = tuple(
    SmoothingParams(half_life, units)
    for half_life in (28, 14, 7)
    for units in (100_000, 5_000, 500)
)


class Forecaster:
    """Forecasts demand from (barcode_number, sale_day, units) rows dated before `end`."""

    def __init__(self, daily_sales: DataFrame, end: date):
        self._daily = daily_sales.where(f"sale_day < DATE '{end}'")
        self._end = end
        weekday_sum_exprs = (
            f"coalesce(sum(IF(weekday(sale_day) = {weekday}, units, 0)), 0)"
            for weekday in range(7)
        )
        first_day, *weekday_units = self._daily.selectExpr(
            "min(sale_day)", *weekday_sum_exprs
        ).first()
        self._first_day = first_day or end
        weekday_counts = np.bincount(self._past(end)[1], minlength=7)
        # Weekdays not yet observed fall back to the overall daily mean.
        daily_mean = sum(weekday_units) / max(weekday_counts.sum(), 1)
        self._factors = np.where(
            weekday_counts > 0,
            weekday_units / np.maximum(weekday_counts, 1),
            daily_mean,
        )

    def best_smoothing(self, days: int) -> SmoothingParams:
        """Backtest `SMOOTHING_GRID` on the last `days` days and return the parameters with the lowest squared error."""
        backtest = self._forecasts(self._end - timedelta(days), days, SMOOTHING_GRID)
        squared_error_exprs = (
            f"sum(pow(forecast_{i} - coalesce(units, 0), 2))"
            for i in range(len(SMOOTHING_GRID))
        )
        errors = (
            backtest.join(self._daily, PRODUCT_DAY_KEY, "left")
            .selectExpr(*squared_error_exprs)
            .first()
        )
        # Compare in single precision to ignore differences caused only by summation order.
        return SMOOTHING_GRID[np.argmin(np.float32([error or 0 for error in errors]))]

    def forecast(self, days: int, params: SmoothingParams) -> DataFrame:
        """Return forecast_units for every known product on each of the `days` days starting at `end`."""
        return self._forecasts(self._end, days, [params]).toDF(
            *PRODUCT_DAY_KEY, "forecast_units"
        )

    def _past(self, start: date) -> tuple[np.ndarray, np.ndarray]:
        """Return the days of history before `start` as negative offsets from it, and their weekdays."""
        offsets = np.arange((self._first_day - start).days, 0)
        return offsets, (start.weekday() + offsets) % 7

    def _forecasts(
        self, start: date, days: int, param_grid: Sequence[SmoothingParams]
    ) -> DataFrame:
        """Compute one forecast_<n> column per parameter set, using only data before `start`."""
        offsets, weekdays = self._past(start)
        offset_sql = f"datediff(sale_day, DATE '{start}')"
        factor_sql = f"array({', '.join(f'{factor}D' for factor in self._factors)})[weekday(sale_day)]"
        sum_terms, forecast_exprs = {}, []
        for i, (half_life, trend_units) in enumerate(param_grid):
            weights = self._factors[weekdays] * 2.0 ** (offsets / half_life)
            total_weight = weights.sum() or 1
            mean_offset = weights @ offsets / total_weight
            sum_of_squares = max(weights @ (offsets - mean_offset) ** 2, total_weight)
            sum_terms[f"units_{half_life}"] = (
                f"units * pow(2, {offset_sql} / {half_life})"
            )
            sum_terms[f"tilt_{half_life}"] = (
                f"units * pow(2, {offset_sql} / {half_life}) * ({offset_sql} - {mean_offset}D)"
            )
            slope_sql = f"tilt_{half_life} / {sum_of_squares}D * units_{half_life} / (units_{half_life} + {trend_units})"
            trend_sql = f"units_{half_life} / {total_weight}D + {slope_sql} * ({offset_sql} - {mean_offset}D)"
            forecast_exprs.append(
                f"greatest({trend_sql}, 0) * {factor_sql} AS forecast_{i}"
            )
        # Decimal sums don't depend on summation order, which keeps forecasts deterministic.
        agg_exprs = (
            f"DOUBLE(sum(CAST({term} AS decimal(28, 6)))) AS {name}"
            for name, term in sum_terms.items()
        )
        return (
            self._daily.where(f"sale_day < DATE '{start}'")
            .groupBy("barcode_number")
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(
                "*",
                f"explode(sequence(DATE '{start}', DATE '{start + timedelta(days - 1)}')) AS sale_day",
            )
            .selectExpr(*PRODUCT_DAY_KEY, *forecast_exprs)
        )
