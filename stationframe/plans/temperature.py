"""Jobs over the tall ``observations`` table: cleaning, reshaping, the station-day
table and everything computed from it (seasonal means, dependencies, samples,
histograms, sketches, quality reports).

Every public job takes ``(spark, data_dir)``, reads ``observations`` from
``data_dir`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stationframe.functions.dates import day_of_year as day_number
from stationframe.functions.dates import month_of, parse_compact_date
from stationframe.functions.quality import good_observation
from stationframe.functions.values import scale_tenths as tenths_to_units
from stationframe.operators import cleaning
from stationframe.operators.ranking import dense_positions, exact_quantiles, spearman_cells
from stationframe.operators.reshape import pivot_discovered
from stationframe.operators.sampling import bernoulli_sample, capped
from stationframe.operators.stats import (
    DEFAULT_QUANTILES,
    approx_distinct_count,
    equal_width_histogram,
    pearson_cells,
    strength_label,
)
from stationframe.plans import daily as daily_plan
from stationframe.sources.schemas import DEPENDENCY_COLUMNS, TEMPERATURE_ELEMENTS
from stationframe.sources.tables import table_path

# Reproducible sample parameters of the scatter plot and the sample preview.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
# Bound on the points of the scatter plot and the values of the sampled histogram.
SAMPLE_CAP = 5000
# Rows of the unordered preview.
PREVIEW_ROWS = 5000
HISTOGRAM_BINS = 30
DAILY_KEY = ("station_id", "date")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw observations; a missing table fails with a clear message."""
    path = table_path(data_dir, "observations")
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"observations input is missing: {path}") from exc


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-day temperature table built from the raw observations."""
    return daily_plan.daily_temperatures(load_observations(spark, data_dir))


# ---------------------------------------------------------------- row-level jobs


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that passed every quality check (q_flag NULL), all 8 columns."""
    return cleaning.filter_quality(load_observations(spark, data_dir))


def filter_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of exactly TMAX or TMIN; the quality flag is not tested here."""
    return cleaning.filter_elements(load_observations(spark, data_dir), TEMPERATURE_ELEMENTS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, day text, element and value of every observation."""
    return load_observations(spark, data_dir).select("station_id", "date_int", "element", "value")


def scale_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with ``temp_c = value / 10`` (all elements alike)."""
    return load_observations(spark, data_dir).select(
        "station_id", "date_int", "element", "value", tenths_to_units("value").alias("temp_c")
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations Parquet data with its stored schema."""
    return load_observations(spark, data_dir)


# ---------------------------------------------------------------- calendar


def _distinct_day_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_observations(spark, data_dir).select("date_int").distinct()


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct day text (NULL included) with its calendar date, or NULL."""
    return _distinct_day_texts(spark, data_dir).select(
        "date_int", parse_compact_date("date_int").alias("date")
    )


def _valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    # The strict parse is one-to-one, so distinct texts give distinct dates.
    return (
        _distinct_day_texts(spark, data_dir)
        .select(parse_compact_date("date_int").alias("date"))
        .where(F.col("date").isNotNull())
    )


def month_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid observation day with its month number."""
    return _valid_dates(spark, data_dir).select("date", month_of("date").alias("Month"))


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid observation day with its day-of-year number."""
    return _valid_dates(spark, data_dir).select("date", day_number("date").alias("DayOfYear"))


# ---------------------------------------------------------------- reshaping


def raw_station_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good temperature rows as one row per station and raw day text."""
    return daily_plan.raw_station_day_pivot(load_observations(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw station-day pivot with no NULL in any column, keys included."""
    return cleaning.drop_incomplete(raw_station_day_pivot(spark, data_dir))


def pivot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good temperature rows as one row per station and calendar date, nothing dropped."""
    return daily_plan.pivot_elements(load_observations(spark, data_dir))


def pivot_discovered_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-passed rows as one row per (station_id, date_int), one column per element.

    The element codes are discovered from the data and compared exactly, so miscased
    codes get columns of their own, numbered where names differ only in case. Cells are
    the mean stored value in the element's own unit.
    """
    good = cleaning.filter_quality(load_observations(spark, data_dir))
    return pivot_discovered(good, ["station_id", "date_int"], divisor=None)


def daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete station-day table: station, date, TMAX, TMIN, Month, DayOfYear."""
    return daily_table(spark, data_dir)


def seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cycle of each station's daily maximum, as a least-squares sine wave.

    Fits ``level + cos_coef * cos(w) + sin_coef * sin(w)`` with w = 2 pi DayOfYear / 365.25
    from one partially aggregated row of co-moments per station. A station without days in
    all twelve calendar months keeps its row with NULL figures.
    """
    w = F.col("DayOfYear") * (2 * math.pi / 365.25)
    waves = daily_table(spark, data_dir).select(
        "station_id", "Month", F.col("TMAX").alias("t"), F.cos(w).alias("c"), F.sin(w).alias("s")
    )
    moments = waves.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.expr("bit_count(bit_or(shiftleft(1, Month)))").alias("months"),
        *(F.avg(x).alias(f"mean_{x}") for x in "tcs"),
        *(F.covar_pop(x, y).alias(x + y) for x, y in ("cc", "ss", "cs", "ct", "st", "tt")),
        (F.min("t") < F.max("t")).alias("varies"),
    )
    whole_year = moments.where("months = 12")
    fitted = (
        whole_year.withColumn("det", F.expr("cc * ss - cs * cs"))
        .withColumn("cos_coef", F.expr("(ct * ss - st * cs) / det"))
        .withColumn("sin_coef", F.expr("(st * cc - ct * cs) / det"))
        .select(
            "station_id",
            "n_days",
            F.expr("mean_t - cos_coef * mean_c - sin_coef * mean_s").alias("level"),
            "cos_coef",
            "sin_coef",
            F.hypot("cos_coef", "sin_coef").alias("amplitude"),
            F.expr("CASE WHEN varies THEN (cos_coef * ct + sin_coef * st) / tt END").alias("r2"),
        )
    )
    rest = moments.where("months < 12").select("station_id", "n_days")
    return fitted.unionByName(rest, allowMissingColumns=True)


def tmin_above_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose mean minimum exceeds the mean maximum."""
    return daily_plan.tmin_above_tmax(daily_table(spark, data_dir))


# ---------------------------------------------------------------- seasonal means


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily maximum and minimum per calendar month, stations and years pooled."""
    return daily_plan.monthly_means(daily_table(spark, data_dir))


def seasonal_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean daily maximum and minimum, in month order."""
    return monthly_means(spark, data_dir).orderBy("Month")


# ---------------------------------------------------------------- dependencies


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of TMAX, TMIN, Month and DayOfYear over the station-day table."""
    return pearson_cells(daily_table(spark, data_dir), DEPENDENCY_COLUMNS)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix (average ranks for ties) over the station-day table."""
    return spearman_cells(daily_table(spark, data_dir), DEPENDENCY_COLUMNS)


def dependency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Pearson cell labelled 'high' (r > 0.8), 'moderate' (r > 0.5) or NULL."""
    return pearson_matrix(spark, data_dir).withColumn("strength", strength_label("r"))


def dependency_cells(daily: DataFrame, materialize: bool = True) -> DataFrame:
    """Pearson and Spearman cells of the dependency columns, with strength labels."""
    pearson = pearson_cells(daily, DEPENDENCY_COLUMNS).select(
        F.lit("pearson").alias("method"), "col_a", "col_b", "r"
    )
    spearman = spearman_cells(daily, DEPENDENCY_COLUMNS, materialize).select(
        F.lit("spearman").alias("method"), "col_a", "col_b", "r"
    )
    return pearson.unionByName(spearman).withColumn("strength", strength_label("r"))


def dependency_report_rows(pearson: DataFrame) -> DataFrame:
    """The two report lines: TMAX-TMIN with its conclusion, and TMAX-Month without one."""
    items = pearson.where(
        ((F.col("col_a") == "TMAX") & (F.col("col_b") == "TMIN"))
        | ((F.col("col_a") == "TMAX") & (F.col("col_b") == "Month"))
    )
    conclusion = (
        F.when(F.col("col_b") != "TMIN", F.lit(None).cast("string"))
        .when(F.col("r") > 0.8, F.lit("High Dependency"))
        .when(F.col("r") > 0.5, F.lit("Moderate Dependency"))
    )
    return items.select(
        F.when(F.col("col_b") == "TMIN", F.lit(1)).otherwise(F.lit(2)).alias("item"),
        "col_a",
        "col_b",
        "r",
        conclusion.alias("conclusion"),
    )


def dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMAX-TMIN correlation with its conclusion, and the TMAX-Month correlation."""
    return dependency_report_rows(pearson_matrix(spark, data_dir))


# ---------------------------------------------------------------- distributions


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum temperature over the whole station-day table in 30 equal bins."""
    return equal_width_histogram(spark, daily_table(spark, data_dir), "TMAX", HISTOGRAM_BINS)


def tmax_histogram_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of an unseeded 10% sample of daily maxima, capped at 5,000 values.

    This is the quick-look plot of the analysis; its rows vary from run to run.
    The whole-table ``histogram`` is the exact distribution.
    """
    sample = bernoulli_sample(daily_table(spark, data_dir).select("TMAX"), SAMPLE_FRACTION)
    chosen = sample.orderBy(F.rand()).limit(SAMPLE_CAP)
    return equal_width_histogram(spark, chosen, "TMAX", HISTOGRAM_BINS)


def approx_tmax_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the daily maximum at q = 1, 5, 25, 50, 75, 95 and 99%.

    Computed exactly from distributed running counts of the distinct values, which
    is within any stated rank error and the same for any input order; a mergeable
    sketch (``operators.stats.approx_quantiles``) would depend on the merge order.
    """
    return exact_quantiles(daily_table(spark, data_dir), "TMAX", DEFAULT_QUANTILES).select(
        "q", F.col("value").alias("tmax")
    )


def approx_station_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct station-days among good temperature rows."""
    good = daily_plan.good_temperature_rows(load_observations(spark, data_dir))
    return approx_distinct_count(good, ["station_id", "date_int"])


# ---------------------------------------------------------------- ordering and samples


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-day with its 1-based position in one global ascending Month order.

    ``pos`` carries the order; the returned rows themselves are not sorted again.
    """
    daily = daily_table(spark, data_dir)
    return dense_positions(daily, "Month", DAILY_KEY)


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 5,000 station-days, unordered: a bounded preview."""
    return daily_table(spark, data_dir).limit(PREVIEW_ROWS)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 10% Bernoulli sample of the station-day table, seed 42."""
    return bernoulli_sample(daily_table(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED, DAILY_KEY)


def scatter_sample(daily: DataFrame, cap: int = SAMPLE_CAP) -> DataFrame:
    """10% seeded sample of station-days, then at most ``cap`` of them by an independent hash."""
    sampled = bernoulli_sample(daily, SAMPLE_FRACTION, SAMPLE_SEED, DAILY_KEY)
    return capped(sampled, cap, SAMPLE_SEED, DAILY_KEY).select(
        "station_id", "date", "TMIN", "TMAX"
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded sample of (TMIN, TMAX) pairs for a scatter plot."""
    return scatter_sample(daily_table(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature array [TMAX, TMIN, Month, DayOfYear] per station-day."""
    from stationframe.operators.features import assemble_array

    daily = daily_table(spark, data_dir)
    return assemble_array(daily, DEPENDENCY_COLUMNS).select("station_id", "date", "features")


# ---------------------------------------------------------------- counts


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: loaded, good, raw station-day pivot, complete daily table.

    One scan and one shuffle: every row is grouped by (station_id, date_int) with
    its total and good counts and the good TMAX/TMIN value counts; the four stage
    counts are sums over those groups. A valid day text names exactly one day, so
    a group with a station, a valid day and both elements is one daily row.
    """
    obs = load_observations(spark, data_dir)
    good = good_observation(TEMPERATURE_ELEMENTS)
    grouped = obs.groupBy("station_id", "date_int").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(good).alias("n_good"),
        F.count(F.when(good & (F.col("element") == "TMAX"), F.col("value"))).alias("n_tmax"),
        F.count(F.when(good & (F.col("element") == "TMIN"), F.col("value"))).alias("n_tmin"),
    )
    in_daily = (
        F.col("station_id").isNotNull()
        & parse_compact_date("date_int").isNotNull()
        & (F.col("n_tmax") > 0)
        & (F.col("n_tmin") > 0)
    )
    totals = grouped.agg(
        F.sum("n_all").alias("loaded"),
        F.sum("n_good").alias("good"),
        F.count_if(F.col("n_good") > 0).alias("raw_pivot"),
        F.count_if(in_daily).alias("daily"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(stage).alias("stage"),
                        F.coalesce(F.col(stage), F.lit(0)).cast("bigint").alias("n"),
                    )
                    for stage in ("loaded", "good", "raw_pivot", "daily")
                ]
            )
        )
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table on load, repeats and NULL rows included."""
    from stationframe.sources.tables import read_table

    counts = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("n")
        )
        for name in ("observations", "obs_lines", "readings")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
