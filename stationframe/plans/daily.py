"""The station-day temperature table and the reshapes it is built from.

``daily_temperatures`` is the table behind the seasonal, dependency, sampling and
histogram analyses: one row per station and calendar day with the mean daily
maximum and minimum in degrees Celsius, plus the calendar fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.functions.dates import (
    COMPACT_DATE_PATTERN,
    day_of_year,
    month_of,
    parse_compact_date,
)
from stationframe.functions.quality import good_observation
from stationframe.operators.reshape import pivot_mean
from stationframe.sources.schemas import TEMPERATURE_ELEMENTS


def good_temperature_rows(obs: DataFrame) -> DataFrame:
    """Quality-passed rows whose element is exactly TMAX or TMIN."""
    return obs.where(good_observation(TEMPERATURE_ELEMENTS))


def raw_station_day_pivot(
    obs: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """One row per (station_id, date_int) of good rows, keys as text, NULL keys grouped.

    Nothing is parsed or dropped: malformed day text, NULL keys and days missing an
    element all stay, the missing element as NULL.
    """
    good = obs.where(good_observation(elements))
    return pivot_mean(good, ["station_id", "date_int"], elements)


def daily_from_raw_pivot(raw: DataFrame) -> DataFrame:
    """Complete station-days of a raw pivot, with the day parsed and calendar fields.

    The strict day parse is one-to-one on the text it accepts, so each raw row with
    a valid day is exactly one station-day.
    """
    both = F.col("TMAX").isNotNull() & F.col("TMIN").isNotNull()
    # The parse is tied to the aggregated values, so the optimizer keeps it after
    # the aggregation: one parse per complete station-day, spread over the reduce
    # tasks, instead of one per raw row in the scan tasks.
    dated = raw.where(F.col("station_id").isNotNull() & both).withColumn(
        "date", F.when(both, parse_compact_date("date_int"))
    )
    complete = dated.where(F.col("date").isNotNull())
    return complete.select(
        "station_id",
        "date",
        "TMAX",
        "TMIN",
        month_of("date").alias("Month"),
        day_of_year("date").alias("DayOfYear"),
    )


def daily_temperatures(obs: DataFrame) -> DataFrame:
    """The station-day table: complete days only, TMIN above TMAX kept.

    Rows that can never reach a complete day (no station, day text that is not
    eight digits, no value) are dropped before the shuffle, so only usable rows
    are partially aggregated per task and exchanged on (station_id, date_int).
    A station-day delivered many times over is pre-aggregated on each task, so a
    hot station never concentrates raw rows in one reducer.
    """
    usable = obs.where(
        good_observation(TEMPERATURE_ELEMENTS)
        & F.col("station_id").isNotNull()
        & F.col("date_int").rlike(COMPACT_DATE_PATTERN)
        & F.col("value").isNotNull()
    )
    raw = pivot_mean(usable, ["station_id", "date_int"], TEMPERATURE_ELEMENTS)
    return daily_from_raw_pivot(raw)


def pivot_elements(obs: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Good rows reshaped to one row per (station_id, calendar date).

    NULL stations and unparsable days form their own groups; both element columns
    always exist and no row is dropped for NULLs.
    """
    good = obs.where(good_observation(elements)).withColumn(
        "date", parse_compact_date("date_int")
    )
    return pivot_mean(good, ["station_id", "date"], elements)


def monthly_means(daily: DataFrame, by: str = "Month") -> DataFrame:
    """Unweighted mean daily maximum and minimum per month, all stations and years pooled."""
    return daily.groupBy(by).agg(
        F.avg("TMAX").alias("Avg_TMAX"), F.avg("TMIN").alias("Avg_TMIN")
    )


def tmin_above_tmax(daily: DataFrame) -> DataFrame:
    """Station-days whose mean minimum exceeds the mean maximum (strictly)."""
    return daily.where(F.col("TMIN") > F.col("TMAX")).select(
        "station_id", "date", "TMAX", "TMIN"
    )
