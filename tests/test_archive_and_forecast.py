"""The archive update and the next-day forecast on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationframe.plans.archive import updated_archive
from stationframe.plans.daily import daily_temperatures
from stationframe.plans.forecast import forecast_errors, next_day_forecasts
from stationframe.sources.schemas import OBSERVATION_SCHEMA
from stationframe.sources.tables import read_table

LINE_SCHEMA = "line_id long, file_name string, line_no int, received_at timestamp, line string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_delivery_replaces_all_rows_of_its_cell(spark):
    def observed(*cell_and_value):
        return (*cell_and_value, None, None, "S", None)

    archive = spark.createDataFrame(
        [
            observed("A", "20240101", "TMAX", 10),
            observed("A", "20240101", "TMAX", 11),
            observed("A", "20240101", "tmax", 12),
            observed("A", "20240102", "TMAX", 13),
            observed("A", "20240102", "TMAX", 13),
            observed(None, "20240101", "TMAX", 14),
        ],
        OBSERVATION_SCHEMA,
    )
    # Made-up delivered lines, some of them damaged on purpose.
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    lines = spark.createDataFrame(
        [
            (1, "f", 1, late, "\ufeffA,20240101,TMAX,20,,,S,0700"),
            (2, "f", 2, late, ' A,20240101,TMAX,,"",X,S, \r'),
            (9, "e", 1, early, "A,20240101,TMAX,30,,,S,"),
            (3, "f", 3, late, "B,20240101,TMAX,40,,,S,"),
            (4, "f", 4, late, "A,20240102,TMAX,oops,,,S,"),
            (5, "f", 5, late, "A,20240102,TMAX,1"),
            (6, "f", 6, late, ",20240102,TMAX,1,,,S,"),
            (7, "f", 7, late, ""),
        ],
        LINE_SCHEMA,
    )
    new = updated_archive(archive, lines)
    want = [
        ("A", "20240101", "TMAX", None, None, "X", "S", None),
        observed("A", "20240101", "tmax", 12),
        observed("A", "20240102", "TMAX", 13),
        observed("A", "20240102", "TMAX", 13),
        observed("B", "20240101", "TMAX", 40),
        observed(None, "20240101", "TMAX", 14),
    ]
    assert rows_of(new) == sorted(want, key=repr)
    assert rows_of(updated_archive(new, lines)) == rows_of(new)
    assert rows_of(updated_archive(archive, lines.limit(0))) == rows_of(archive)


def test_forecast_beats_repeating_the_day_before(spark, sf001):
    daily = daily_temperatures(read_table(spark, sf001, "observations"))
    forecasts = next_day_forecasts(daily)
    errors = forecast_errors(forecasts).first()
    assert errors.cases >= 1000
    assert errors.model_rmse < 0.98 * errors.repeat_rmse
    assert forecasts.where("prediction is null or isnan(prediction)").isEmpty()


def test_forecast_uses_nothing_from_its_own_day_on(spark, sf0001):
    daily = daily_temperatures(read_table(spark, sf0001, "observations"))
    day = dt.date(2024, 7, 1)
    changed = daily.withColumn("TMAX", F.col("TMAX") + F.when(F.col("date") >= day, 50.0).otherwise(0.0))
    before, after = (
        {(r.station_id, r.date): r.prediction for r in next_day_forecasts(d).where(F.col("date") <= day).collect()}
        for d in (daily, changed)
    )
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-6 for k in before)


def test_forecast_without_earlier_year_repeats_the_day_before(spark):
    days = [("A", dt.date(2024, 3, d), float(d), 0.0) for d in (1, 2, 3, 5)]
    daily = spark.createDataFrame(days, "station_id string, date date, TMAX double, TMIN double")
    got = [(r.date.day, r.prediction) for r in next_day_forecasts(daily).orderBy("date").collect()]
    assert got == [(2, 1.0), (3, 2.0)]
    assert next_day_forecasts(daily.limit(0)).isEmpty()
