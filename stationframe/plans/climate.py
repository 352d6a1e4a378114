"""Long-term behaviour of each station: breaks, trends and rare extremes.

Every figure is worked out per station from its daily or monthly values. The calendar bounds
how many of these a station has, however many observations were delivered.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationframe.functions.dates import parse_compact_date
from stationframe.functions.quality import good_observation
from stationframe.plans.daily import daily_temperatures
from stationframe.plans.spells import daily_rain
from stationframe.sources.tables import read_table

# Differences up to this are rounding errors.
SAME = 1e-9

# ---------------------------------------------------------------- breaks

MIN_DAYS, MIN_SPAN, MIN_SIDE = 180, 365, 60
BREAK_STRENGTH = 15.0


def find_breaks(daily: DataFrame) -> DataFrame:
    """The day on which each station's maximum most likely jumps, and how clear the jump is.

    TMAX is fitted by a yearly wave and a step, for every day on which the step may lie. Level,
    cosine and sine are first made independent of each other; the step's share of the fit then
    follows from running sums over the station's later days. Stations need ``MIN_DAYS`` days
    over ``MIN_SPAN`` days, and ``MIN_SIDE`` days on both sides of the step.

    Returns ``station_id``, ``break_date``, ``shift`` (degrees), ``strength`` (the step's explained
    sum of squares over the residual variance) and ``is_break``.
    """
    station = Window.partitionBy("station_id")
    after = station.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    w = F.col("DayOfYear") * F.lit(2 * math.pi / 365.25)

    def centred(name: str) -> Column:
        return F.col(name) - F.avg(name).over(station)

    def slope(of: str, on: str) -> Column:
        squares = F.sum(F.col(on) * F.col(on)).over(station)
        return F.when(squares > SAME, F.sum(F.col(of) * F.col(on)).over(station) / squares).otherwise(0.0)

    days = (
        daily.select("station_id", "date", F.col("TMAX").alias("t"), F.cos(w).alias("c"), F.sin(w).alias("s"))
        .withColumns({
            "n": F.count(F.lit(1)).over(station),
            "span": F.datediff(F.max("date").over(station), F.min("date").over(station)),
            "varies": F.max("t").over(station) > F.min("t").over(station),
        })
        .where(f"n >= {MIN_DAYS} and span >= {MIN_SPAN} and varies")
        .withColumns({x: centred(x) for x in "tcs"})
        .withColumn("s", F.col("s") - slope("s", "c") * F.col("c"))
        .withColumn("t", F.col("t") - slope("t", "c") * F.col("c") - slope("t", "s") * F.col("s"))
    )
    sums = days.select(
        "station_id", "date", "n",
        F.count(F.lit(1)).over(after).alias("later"),
        *(F.sum(x).over(after).alias(f"later_{x}") for x in "tcs"),
        *(F.sum(F.col(x) * F.col(x)).over(station).alias(f"all_{x}") for x in "tcs"),
    ).where(f"later >= {MIN_SIDE} and n - later >= {MIN_SIDE}")

    def part(name: str) -> Column:
        return F.when(F.col(f"all_{name}") > SAME, F.pow(f"later_{name}", F.lit(2)) / F.col(f"all_{name}")).otherwise(0.0)

    # What is left of the step once level and wave are taken out of it.
    step = F.col("later") - F.col("later") * F.col("later") / F.col("n") - part("c") - part("s")
    steps = sums.withColumn("step", step).where(F.col("step") > SAME)
    found = steps.withColumn("gain", F.col("later_t") * F.col("later_t") / F.col("step"))
    earliest = F.struct(F.col("gain"), -F.unix_date("date"))
    best = found.groupBy("station_id").agg(F.max_by(F.struct("*"), earliest).alias("b")).select("b.*")
    rest = F.greatest(F.col("all_t") - F.col("gain"), F.lit(0.0))
    strength = F.when(rest > 0, (F.col("n") - 4) * F.col("gain") / rest).otherwise(F.lit(math.inf))
    return best.select(
        "station_id",
        F.col("date").alias("break_date"),
        (F.col("later_t") / F.col("step")).alias("shift"),
        strength.alias("strength"),
        (strength > BREAK_STRENGTH).alias("is_break"),
    )


def temperature_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely break in every long enough station series of daily maxima."""
    return find_breaks(daily_temperatures(read_table(spark, data_dir, "observations")))


# ---------------------------------------------------------------- trends


def _added(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def find_trends(daily: DataFrame) -> DataFrame:
    """Warming or cooling of each station in degrees a year, by the median of slopes.

    The monthly mean maxima of the same calendar month in different years are compared pair by
    pair, so neither the season nor single outliers sway the ``trend``. ``s`` counts rises less
    falls, and ``z`` sets it against its spread without a trend, ties considered. The values of a
    station's month make one array with one entry a year, and pairs never leave its row.
    """
    monthly = daily.groupBy("station_id", "Month", F.year("date").alias("year")).agg(F.avg("TMAX").alias("t"))
    months = monthly.groupBy("station_id", "Month").agg(F.array_sort(F.collect_list(F.struct("year", "t"))).alias("v"))

    def slopes(earlier: Column) -> Column:
        later = F.filter("v", lambda x: x["year"] > earlier["year"])
        return F.transform(
            later,
            lambda x: F.when(F.abs(x["t"] - earlier["t"]) <= SAME, 0.0).otherwise(
                (x["t"] - earlier["t"]) / (x["year"] - earlier["year"])
            ),
        )

    def tied(value: Column) -> Column:
        """A value's part of the correction for ties: all values of a group of ties add up to it."""
        ties = F.size(F.filter("v", lambda x: F.abs(x["t"] - value["t"]) <= SAME))
        return ((ties - 1) * (2 * ties + 5)).cast("double")

    m = F.size("v").cast("double")
    per_month = months.select(
        "station_id",
        F.flatten(F.transform("v", slopes)).alias("slopes"),
        ((m * (m - 1) * (2 * m + 5) - _added(F.transform("v", tied))) / 18).alias("variance"),
    )
    stations = (
        per_month.groupBy("station_id")
        .agg(F.array_sort(F.flatten(F.collect_list("slopes"))).alias("slopes"), F.sum("variance").alias("variance"))
        .withColumn("n", F.size("slopes"))
        .where("n > 0")
        .withColumn("s", _added(F.transform("slopes", F.signum)).cast("long"))
    )
    # The middle slope, or the two in the middle.
    middle = F.expr("(slopes[(n - 1) div 2] + slopes[n div 2]) / 2")
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return stations.select("station_id", F.col("n").cast("long").alias("n_slopes"), middle.alias("trend"), "s", z.alias("z"))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term trend of each station's monthly mean maximum, with its significance."""
    return find_trends(daily_temperatures(read_table(spark, data_dir, "observations")))


# ---------------------------------------------------------------- rare extremes

MIN_MONTHS = 12
RETURN_YEARS = (10, 50)


def _skewness(k: np.ndarray) -> np.ndarray:
    """L-skewness of the generalised extreme value distribution of shape ``k``."""
    small = np.abs(k) < 1e-7
    k = np.where(small, 1.0, k)
    found = 2 * np.expm1(-k * math.log(3)) / np.expm1(-k * math.log(2)) - 3
    return np.where(small, 2 * math.log(3) / math.log(2) - 3, found)


def extreme_levels(l1: np.ndarray, l2: np.ndarray, l3: np.ndarray, exceeded: list[float]) -> list[np.ndarray]:
    """Levels exceeded with the given probabilities under the distribution with these L-moments.

    The shape is found by halving the range in which the L-skewness, which falls with it, must
    lie.
    """
    wanted = l3 / l2
    low, high = np.full(len(l1), -1 + 1e-12), np.full(len(l1), 100.0)
    for _ in range(100):
        k = (low + high) / 2
        above = _skewness(k) > wanted
        low, high = np.where(above, k, low), np.where(above, high, k)
    k = (low + high) / 2
    flat = np.abs(k) < 1e-9
    shape = np.where(flat, 1.0, k)
    gamma = np.array([math.gamma(1 + x) for x in shape])
    scale = np.where(flat, l2 / math.log(2), l2 * shape / (gamma * -np.expm1(-shape * math.log(2))))
    place = l1 - np.where(flat, np.euler_gamma * scale, scale * (1 - gamma) / shape)
    levels = []
    for p in exceeded:
        rare = math.log(-math.log1p(-p))
        levels.append(place + scale * np.where(flat, -rare, -np.expm1(shape * rare) / shape))
    return levels


def find_return_levels(rain: DataFrame) -> DataFrame:
    """Rainfall that a station's wettest day of a month exceeds once in 10 and in 50 years.

    A generalised extreme value distribution is given the first three L-moments of the monthly
    maxima. Stations with fewer than ``MIN_MONTHS`` months are left out; those with fewer than
    three different maxima have NULL levels.
    """
    months = rain.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(F.max("rain").alias("x"))
    by_size = Window.partitionBy("station_id").orderBy("x")
    ranked = months.select(
        "station_id", "x",
        (F.row_number().over(by_size) - 1).cast("double").alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy("station_id")).cast("double").alias("n"),
        (F.col("x") - F.lag("x").over(by_size) > SAME).cast("int").alias("new"),
    ).where(f"n >= {MIN_MONTHS}")
    moments = ranked.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        (F.sum("new") + 1).alias("different"),
        F.avg("x").alias("b0"),
        F.avg(F.expr("x * i / (n - 1)")).alias("b1"),
        F.avg(F.expr("x * i * (i - 1) / ((n - 1) * (n - 2))")).alias("b2"),
    )

    @F.pandas_udf("level_10y double, level_50y double")
    def levels(b0: pd.Series, b1: pd.Series, b2: pd.Series) -> pd.DataFrame:
        b0, b1, b2 = (b.to_numpy(float) for b in (b0, b1, b2))
        found = extreme_levels(b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0, [1 / (12 * y) for y in RETURN_YEARS])
        return pd.DataFrame(dict(zip(("level_10y", "level_50y"), found, strict=True)))

    enough = moments.where("different >= 3").withColumn("level", levels("b0", "b1", "b2"))
    return enough.select("station_id", "n_months", "level.level_10y", "level.level_50y").unionByName(
        moments.where("different < 3").select("station_id", "n_months"), allowMissingColumns=True
    )


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall exceeded once in 10 and in 50 years at every station."""
    return find_return_levels(daily_rain(read_table(spark, data_dir, "observations")))


# ---------------------------------------------------------------- suspect readings and overview

SUSPECT_ROWS, SUSPECT_SPREADS, LEAST_SPREAD = 10, 6, 5.0


def find_suspects(obs: DataFrame) -> DataFrame:
    """Quality-passed temperatures far from what the station usually reports in that month.

    ``usual`` is the median of the station's values of that element and calendar month, and
    ``spread`` the median distance from it. Both come from the counts of the distinct values, so a
    station that delivers a third of all rows sends only its distinct values to the shuffle.
    """
    good = obs.where(good_observation() & F.col("value").isNotNull() & F.col("station_id").isNotNull()).select(
        "station_id", parse_compact_date("date_int").alias("date"), "element", "value"
    ).where("date is not null").withColumn("month", F.month("date"))
    group = ["station_id", "element", "month"]
    counts = good.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy(*group).agg(F.sum("n").alias("rows"), F.expr("percentile(value, 0.5, n)").alias("usual"))
    away = counts.join(usual.where(F.col("rows") >= SUSPECT_ROWS), group)
    spread = away.groupBy(*group, "usual").agg(
        F.greatest(F.expr("percentile(abs(value - usual), 0.5, n)"), F.lit(LEAST_SPREAD)).alias("spread")
    )
    far = F.abs(F.col("value") - F.col("usual")) > SUSPECT_SPREADS * F.col("spread")
    return good.join(spread, group).where(far).select("station_id", "date", "element", "value", "usual", "spread")


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures that passed the archive's checks but are unlikely at their station."""
    return find_suspects(read_table(spark, data_dir, "observations"))


def climate_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperatures per station network, per country and overall.

    Station-days are first added up per station and month; the three levels then come from one
    pass over these sums, so means weigh every day alike.
    """
    daily = daily_temperatures(read_table(spark, data_dir, "observations"))
    stations = daily.groupBy("station_id", F.to_date(F.trunc("date", "month")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("TMAX").alias("sum_max"), F.sum("TMIN").alias("sum_min"),
        F.max("TMAX").alias("high"), F.min("TMIN").alias("low"),
    )
    keyed = stations.withColumns({"country": F.substring("station_id", 1, 2), "network": F.substring("station_id", 3, 1)})
    levels = keyed.groupingSets([["month", "country", "network"], ["month", "country"], ["month"]], "month", "country", "network")
    return levels.agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("days").alias("n_days"),
        (F.sum("sum_max") / F.sum("days")).alias("Avg_TMAX"),
        (F.sum("sum_min") / F.sum("days")).alias("Avg_TMIN"),
        F.max("high").alias("max_TMAX"),
        F.min("low").alias("min_TMIN"),
    ).select(
        F.when(F.col("level") == 0, "network").when(F.col("level") == 1, "country").otherwise("all").alias("level"),
        "country", "network", "month", "n_stations", "n_days", "Avg_TMAX", "Avg_TMIN", "max_TMAX", "min_TMIN",
    )
