"""Forecasting each station's next daily maximum temperature from the days before it."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationframe.operators.regression import fit_least_squares, rmse
from stationframe.plans.daily import daily_temperatures
from stationframe.sources.files import persist_table
from stationframe.sources.tables import fresh_dir, read_table

# Cases before this day teach the model; it is scored on those from this day on.
FIRST_TEST_DATE = dt.date(2024, 1, 1)
RECENT_DAYS = 7
FEATURES = ("previous_tmax", "previous_tmin", "recent_tmax", "usual_tmax", "cos_year", "sin_year")


def forecast_cases(daily: DataFrame) -> DataFrame:
    """Station-days that follow an observed day, with what was known before them.

    Adds the day before's extremes, the mean maximum of the last ``RECENT_DAYS`` days and
    of all earlier days, and the season. A window holds the days of one station, so its
    size is bounded by the calendar and not by the number of observations.
    """
    days = Window.partitionBy("station_id").orderBy(F.unix_date("date"))
    yesterday = days.rangeBetween(-1, -1)
    angle = F.dayofyear("date") * F.lit(2 * math.pi / 365.25)
    return daily.select(
        "station_id",
        "date",
        "TMAX",
        F.first("TMAX").over(yesterday).alias("previous_tmax"),
        F.first("TMIN").over(yesterday).alias("previous_tmin"),
        F.avg("TMAX").over(days.rangeBetween(-RECENT_DAYS, -1)).alias("recent_tmax"),
        F.avg("TMAX").over(days.rangeBetween(Window.unboundedPreceding, -1)).alias("usual_tmax"),
        F.cos(angle).alias("cos_year"),
        F.sin(angle).alias("sin_year"),
    ).where("previous_tmax is not null")


def _fitted(training: DataFrame) -> Column:
    try:
        return fit_least_squares(training, FEATURES, "TMAX").prediction()
    except ValueError:
        return F.col("previous_tmax")


def next_day_forecasts(daily: DataFrame, first_test_date: dt.date = FIRST_TEST_DATE) -> DataFrame:
    """Forecast and observed maximum of every case from ``first_test_date`` on.

    Least squares over the earlier cases of all stations. Where these are too few or too
    alike to determine the model, the forecast repeats the day before. ``previous_tmax`` is
    returned for comparison.
    """
    cases = forecast_cases(daily)
    prediction = _fitted(cases.where(F.col("date") < F.lit(first_test_date)))
    return cases.where(F.col("date") >= F.lit(first_test_date)).select(
        "station_id", "date", "TMAX", prediction.alias("prediction"), "previous_tmax"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error of the forecasts, beside that of repeating the day before."""
    return forecasts.agg(
        F.count("*").alias("cases"),
        rmse("TMAX").alias("model_rmse"),
        rmse("TMAX", "previous_tmax").alias("repeat_rmse"),
    )


def run_next_day_forecast(spark: SparkSession, observations: DataFrame, out_dir: str) -> DataFrame:
    """Write ``daily``, ``forecasts`` and their ``errors`` below ``out_dir``; return the forecasts."""
    daily = persist_table(spark, daily_temperatures(observations), f"{out_dir}/daily")
    forecasts = persist_table(spark, next_day_forecasts(daily), f"{out_dir}/forecasts")
    persist_table(spark, forecast_errors(forecasts), f"{out_dir}/errors")
    return forecasts


def next_day_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each station's daily maximum from 2024 on, from what was observed before."""
    observations = read_table(spark, data_dir, "observations")
    forecasts = run_next_day_forecast(spark, observations, fresh_dir(spark, "next-day-forecast"))
    return forecasts.drop("previous_tmax")
