"""Data-quality jobs: quarantines with reasons, repeated deliveries, extreme events.

Quarantine jobs write the rejected rows with their reason below the shared folder
(``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.dates import COMPACT_DATE_PATTERN, month_of, parse_compact_date
from stationframe.functions.quality import good_observation, is_element, loosely_element
from stationframe.operators.reshape import spread_by
from stationframe.plans import readings as readings_plan
from stationframe.plans.temperature import load_observations
from stationframe.sources.files import persist_table
from stationframe.sources.lines import malformed_lines as malformed
from stationframe.sources.schemas import OBSERVATION_COLUMNS, TEMPERATURE_ELEMENTS
from stationframe.sources.tables import fresh_dir, read_table

# Reasons an in-scope temperature observation misses the station-day table, in
# the order they are tested.
REJECTION_REASONS = (
    "miscased_element",
    "flagged",
    "no_station",
    "bad_date",
    "no_value",
    "incomplete_day",
)


def rejected_temperature_rows(obs: DataFrame) -> DataFrame:
    """Temperature observations that do not reach the station-day table, with the reason.

    In scope are rows whose element, trimmed and upper-cased, is TMAX or TMIN. The
    first reason that applies is given; a row passing every row-level test is
    rejected as 'incomplete_day' when its station-day lacks TMAX or TMIN. The complete
    days are written in one scan, and all rows are labelled in a second. Rows that fail
    a row-level test take part in that join under keys of their own, which match nothing
    and spread over the tasks; adaptive execution splits a hot station-day.
    """
    scoped = obs.where(loosely_element(TEMPERATURE_ELEMENTS))
    date = parse_compact_date("date_int")
    row_reason = (
        F.when(~is_element(TEMPERATURE_ELEMENTS), F.lit("miscased_element"))
        .when(F.col("q_flag").isNotNull(), F.lit("flagged"))
        .when(F.col("station_id").isNull(), F.lit("no_station"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("no_value"))
    )
    tagged = scoped.withColumn("_row_reason", row_reason)
    usable = tagged.where(F.col("_row_reason").isNull())
    complete_days = (
        usable.groupBy("station_id", "date_int")
        .agg(
            F.count_if(F.col("element") == "TMAX").alias("_n_tmax"),
            F.count_if(F.col("element") == "TMIN").alias("_n_tmin"),
        )
        .where((F.col("_n_tmax") > 0) & (F.col("_n_tmin") > 0))
        .select(
            F.col("station_id").alias("_station"),
            F.col("date_int").alias("_day"),
            F.lit(True).alias("_complete"),
        )
    )
    spark = obs.sparkSession
    complete_days = persist_table(spark, complete_days, fresh_dir(spark, "complete-days"))
    passed = F.col("_row_reason").isNull()
    no_station = F.concat(F.lit("\0"), F.xxhash64(*OBSERVATION_COLUMNS).cast("string"))
    keyed = tagged.withColumns(
        {
            "_station": F.when(passed, F.col("station_id")).otherwise(no_station),
            "_day": F.when(passed, F.col("date_int")).otherwise(F.lit("")),
        }
    )
    return (
        keyed.join(complete_days, ["_station", "_day"], "left")
        .where(F.col("_complete").isNull())
        .select(
            *OBSERVATION_COLUMNS,
            F.coalesce("_row_reason", F.lit("incomplete_day")).alias("reason"),
        )
    )


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of temperature observations left out of the station-day table."""
    rows = rejected_temperature_rows(load_observations(spark, data_dir))
    return persist_table(spark, rows, f"{fresh_dir(spark, 'quarantine')}/observations")


def element_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element code and month: rows, and the shares flagged and without a value.

    All observations count, repeats included. Codes are compared as stored. ``month`` is the
    first day of the month, NULL where the day text names no real day. ``n_sentinel``
    counts values of -9999, which are not missing.
    """
    return (
        load_observations(spark, data_dir)
        .groupBy("element", F.trunc(parse_compact_date("date_int"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.col("q_flag").isNotNull().cast("double")).alias("flagged_share"),
            F.avg(F.col("value").isNull().cast("double")).alias("missing_share"),
            F.count_if(F.col("value") == MISSING_SENTINEL).alias("n_sentinel"),
        )
    )


def duplicate_element_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day-element cells delivered more than once among good temperature rows.

    NULL keys form their own groups. The pivot averages such cells silently; this
    lists them with the number of rows, distinct values and the value range.
    """
    good = load_observations(spark, data_dir).where(good_observation(TEMPERATURE_ELEMENTS))
    return (
        spread_by(good, ["station_id", "date_int", "element"])
        .groupBy("station_id", "date_int", "element")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_rows") >= 2)
    )


def readings_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of wide readings dropped by the cleaning, with the reason."""
    rows = readings_plan.rejected(read_table(spark, data_dir, "readings"))
    return persist_table(spark, rows, f"{fresh_dir(spark, 'quarantine')}/readings")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of delivered lines that are not clean 8-field records, with the reason."""
    rows = malformed(read_table(spark, data_dir, "obs_lines"))
    return persist_table(spark, rows, f"{fresh_dir(spark, 'quarantine')}/lines")


# ---------------------------------------------------------------- extreme weather

# Fixed thresholds for extreme events, in the unit each element is reported in
# after scaling: degrees Celsius, millimetres, metres per second.
EXTREME_THRESHOLDS = (
    # (event, element, comparison, threshold, divisor to the reported unit)
    ("extreme_heat", "TMAX", ">=", 40.0, 10.0),
    ("extreme_cold", "TMIN", "<=", -30.0, 10.0),
    ("heavy_precipitation", "PRCP", ">=", 50.0, 10.0),
    ("heavy_snowfall", "SNOW", ">=", 200.0, 1.0),
    ("damaging_wind_gust", "WSF2", ">=", 25.0, 10.0),
)
# Departure from the station's own monthly mean, in standard deviations, that
# marks a temperature anomaly.
ANOMALY_SIGMAS = 3.0
# Sentinel value of a missing amount.
MISSING_SENTINEL = -9999


def extreme_events(obs: DataFrame) -> DataFrame:
    """Extreme weather events of each station-day.

    Two kinds of event are reported, one row each:

    * threshold events, where the station-day mean of an element crosses a fixed
      threshold (heat, cold, heavy rain, heavy snow, damaging gusts);
    * anomalies, where the day's mean TMAX or TMIN departs from the station's own
      mean for that calendar month by more than three standard deviations.

    Only quality-passed rows with a station, a valid day and a value count, and the
    -9999 missing-value sentinel is ignored. Output: ``station_id, date, event,
    element, value, threshold, climate_days`` with value and threshold in the element's
    unit. ``climate_days`` counts the days behind the station's mean for that month, so
    a reader can judge how far to trust an anomaly; it is NULL for threshold events.
    The per-day means are written once, and the climatology, a partially aggregated
    (station, element, month) table, is joined to them once for both kinds of event.
    """
    elements = sorted({e for _, e, _, _, _ in EXTREME_THRESHOLDS})
    usable = obs.where(
        F.col("q_flag").isNull()
        & F.col("element").isin(*elements)
        & F.col("station_id").isNotNull()
        & F.col("date_int").rlike(COMPACT_DATE_PATTERN)
        & F.col("value").isNotNull()
        & (F.col("value") != F.lit(MISSING_SENTINEL))
    )
    days = (
        usable.groupBy("station_id", "date_int", "element")
        .agg(F.avg("value").alias("raw_mean"))
        .withColumn("date", parse_compact_date("date_int"))
        .where(F.col("date").isNotNull())
    )
    divisor = F.lit(1.0)
    for _, element, _, _, div in EXTREME_THRESHOLDS:
        divisor = F.when(F.col("element") == element, F.lit(div)).otherwise(divisor)
    spark = obs.sparkSession
    days = persist_table(
        spark,
        days.withColumn("value", F.col("raw_mean") / divisor)
        .withColumn("Month", month_of("date"))
        .drop("raw_mean", "date_int"),
        fresh_dir(spark, "station-day-means"),
    )
    event = threshold = None
    for name, element, op, limit, _ in EXTREME_THRESHOLDS:
        crossed = F.col("value") >= limit if op == ">=" else F.col("value") <= limit
        hit = (F.col("element") == element) & crossed
        event = F.when(hit, F.lit(name)) if event is None else event.when(hit, F.lit(name))
        threshold = (
            F.when(hit, F.lit(float(limit)))
            if threshold is None
            else threshold.when(hit, F.lit(float(limit)))
        )
    climate = persist_table(
        spark,
        days.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
        .groupBy("station_id", "element", "Month")
        .agg(
            F.count(F.lit(1)).alias("_days"),
            F.avg("value").alias("_mean"),
            F.stddev_samp("value").alias("_sd"),
        )
        .where(F.col("_sd") > 0),
        fresh_dir(spark, "station-month-climate"),
    )
    departure = (F.col("value") - F.col("_mean")) / F.col("_sd")
    side = F.when(departure > 0, F.lit(ANOMALY_SIGMAS)).otherwise(F.lit(-ANOMALY_SIGMAS))
    crossed_threshold = F.when(
        event.isNotNull(),
        F.struct(
            event.alias("event"),
            threshold.alias("threshold"),
            F.lit(None).cast("long").alias("climate_days"),
        ),
    )
    anomaly = F.when(
        F.abs(departure) > ANOMALY_SIGMAS,
        F.struct(
            F.when(departure > 0, F.lit("warm_anomaly")).otherwise(F.lit("cold_anomaly")).alias("event"),
            (F.col("_mean") + side * F.col("_sd")).alias("threshold"),
            F.col("_days").alias("climate_days"),
        ),
    )
    found = F.explode(F.array_compact(F.array(crossed_threshold, anomaly)))
    return (
        days.join(climate, ["station_id", "element", "Month"], "left")
        .select("station_id", "date", "element", "value", found.alias("_e"))
        .select(
            "station_id", "date", "_e.event", "element", "value", "_e.threshold", "_e.climate_days"
        )
    )


def extreme_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme weather events in the station observations (see ``extreme_events``)."""
    return extreme_events(load_observations(spark, data_dir))


# ---------------------------------------------------------------- coverage and arrival

# A delivered line is late when it arrives this many days or more after its day.
LATE_DAYS = 20
ARRIVAL_QUANTILES = (0.5, 0.9, 0.99)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last observed day, and how complete its temperature days are.

    Over good TMAX/TMIN rows with a valid day: ``days`` with any temperature,
    ``complete_days`` with both elements (the station's rows in the daily table),
    ``tmax_days`` and ``tmin_days``, and ``completeness`` = complete_days / days.
    Rows are pre-aggregated per station-day, then per station, so a station
    delivering a tenth of all rows adds only partial sums to the shuffles.
    """
    obs = load_observations(spark, data_dir)
    usable = obs.where(
        good_observation(TEMPERATURE_ELEMENTS)
        & F.col("station_id").isNotNull()
        & F.col("date_int").rlike(COMPACT_DATE_PATTERN)
        & F.col("value").isNotNull()
    )
    days = (
        usable.groupBy("station_id", "date_int")
        .agg(
            F.count_if(F.col("element") == "TMAX").alias("_tmax"),
            F.count_if(F.col("element") == "TMIN").alias("_tmin"),
        )
        .withColumn("date", parse_compact_date("date_int"))
        .where(F.col("date").isNotNull())
    )
    return (
        days.groupBy("station_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            F.count_if((F.col("_tmax") > 0) & (F.col("_tmin") > 0)).alias("complete_days"),
            F.count_if(F.col("_tmax") > 0).alias("tmax_days"),
            F.count_if(F.col("_tmin") > 0).alias("tmin_days"),
        )
        .withColumn("completeness", F.col("complete_days") / F.col("days"))
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late delivered lines arrive, per month of arrival.

    For every parsed line with a valid day: delay = days from the observed day to
    the arrival date. Per arrival month (``yyyy-MM``): ``n_lines``, ``n_late``
    (delay of 20 days or more), ``max_delay`` and approximate median, 90th and
    99th percentile delays (mergeable sketches, no group held in one task).
    """
    from stationframe.sources.lines import parse_obs_lines

    parsed = parse_obs_lines(read_table(spark, data_dir, "obs_lines")).withColumn(
        "date", parse_compact_date("date_int")
    )
    # Arrival times are UTC, whatever time zone the session displays.
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    dated = parsed.where(F.col("date").isNotNull()).select(
        F.date_format(arrived, "yyyy-MM").alias("arrival_month"),
        F.datediff(arrived, F.col("date")).alias("delay"),
    )
    qs = list(ARRIVAL_QUANTILES)
    return (
        dated.groupBy("arrival_month")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("delay") >= LATE_DAYS).alias("n_late"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx("delay", qs, 10_000).alias("_q"),
        )
        .select(
            "arrival_month",
            "n_lines",
            "n_late",
            "max_delay",
            *[F.col("_q")[i].alias(f"p{int(q * 100)}_delay") for i, q in enumerate(qs)],
        )
    )


def precipitation_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: total precipitation in mm and the days reported.

    Over quality-passed PRCP rows with a station, a valid day and a value, the
    -9999 missing-value sentinel excluded. A day delivered several times counts
    once, at the mean of its deliveries, so repeats do not inflate the total.
    Output: ``station_id, month (yyyy-MM), days, total_mm, max_day_mm``.
    """
    obs = load_observations(spark, data_dir)
    usable = obs.where(
        F.col("q_flag").isNull()
        & (F.col("element") == "PRCP")
        & F.col("station_id").isNotNull()
        & F.col("date_int").rlike(COMPACT_DATE_PATTERN)
        & F.col("value").isNotNull()
        & (F.col("value") != F.lit(MISSING_SENTINEL))
    )
    days = (
        usable.groupBy("station_id", "date_int")
        .agg((F.avg("value") / F.lit(10.0)).alias("mm"))
        .withColumn("date", parse_compact_date("date_int"))
        .where(F.col("date").isNotNull())
    )
    return days.groupBy("station_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("mm").alias("total_mm"),
        F.max("mm").alias("max_day_mm"),
    )


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its non-empty lines and those that repeat an earlier file's line.

    A line is re-sent when the same text (final carriage return ignored) arrived
    in a file received earlier. The first arrival of each text is a partially
    aggregated minimum, joined back on the text; adaptive execution splits a text
    repeated in many files (such as a stray header). Output: ``file_name,
    received_at, n_lines, n_resent``.
    """
    from stationframe.sources.lines import line_text

    lines = read_table(spark, data_dir, "obs_lines").select(
        "file_name", "received_at", line_text("line").alias("text")
    ).where(F.col("text") != F.lit(""))
    first = lines.groupBy("text").agg(F.min("received_at").alias("first_received"))
    return (
        lines.join(first, "text")
        .groupBy("file_name")
        .agg(
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("received_at") > F.col("first_received")).alias("n_resent"),
        )
    )
