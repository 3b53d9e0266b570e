"""Chain-wide demand forecasting."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.forecasting import PRODUCT_DAY_KEY, Forecaster
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables

log = logging.getLogger(__name__)

FORECAST_START = date(2025, 6, 17)


def demand_forecast(
    spark: SparkSession, source: Source, *, start: date = FORECAST_START, days: int = 14
) -> DataFrame:
    """Forecast each product's daily units for `days` days from `start`, using earlier sales only.

    The model combines each product's level and trend with chain-wide weekly seasonality. Smoothing
    parameters are selected by backtesting on the days before `start`. The output also includes the
    actual units and a seasonal naive baseline (the same weekday in the last observed week). The RMSE
    of both the forecast and the baseline is logged.
    """
    daily_sales = materialise(
        open_tables(spark, source)
        .sale_lines.groupBy("barcode_number", F.to_date("sale_date").alias("sale_day"))
        .agg(F.expr("sum(quantity) AS units"))
    )
    forecaster = Forecaster(daily_sales, start)
    smoothing = forecaster.best_smoothing(days)
    baseline = daily_sales.where(
        f"datediff(DATE '{start}', sale_day) BETWEEN 1 AND 7"
    ).selectExpr(
        "barcode_number", "weekday(sale_day) AS weekday", "units AS baseline_units"
    )
    forecasts = materialise(
        forecaster.forecast(days, smoothing)
        .selectExpr("*", "weekday(sale_day) AS weekday")
        .join(
            daily_sales.withColumnRenamed("units", "actual_units"),
            PRODUCT_DAY_KEY,
            "left",
        )
        .join(baseline, ["barcode_number", "weekday"], "left")
        .select(*PRODUCT_DAY_KEY, "actual_units", "baseline_units", "forecast_units")
        .fillna(0, ["actual_units", "baseline_units"])
    )
    log.info(
        "%s gives these root mean squared errors: %s",
        smoothing,
        compute_forecast_rmse(forecasts),
    )
    return forecasts


def compute_forecast_rmse(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the root mean squared error of the forecast and of the baseline."""
    rmse_exprs = (
        f"sqrt(avg(pow({name}_units - actual_units, 2))) AS {name}"
        for name in ("forecast", "baseline")
    )
    return forecasts.selectExpr(*rmse_exprs).first().asDict()
