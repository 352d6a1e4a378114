"""End-to-end analyses that produce several outputs from one intermediate table.

Each analysis writes its intermediate table once below an output folder and reads
it back, so every later output reuses it instead of recomputing it from the raw
input, and a lost executor never forces a rerun from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stationframe.functions.values import binary_label
from stationframe.operators.stats import describe_columns, equal_width_histogram
from stationframe.plans import daily as daily_plan
from stationframe.plans import readings as readings_plan
from stationframe.plans import temperature as temperature_plan
from stationframe.sources.files import persist_table, replace_table, write_table
from stationframe.sources.tables import fresh_dir, table_location, table_path


def _read_input(spark: SparkSession, path: str, what: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"{what} input is missing: {path}") from exc


@dataclass(frozen=True)
class TemperatureAnalysis:
    """Outputs of the temperature dependency analysis, each a written table."""

    daily: DataFrame
    dependencies: DataFrame
    monthly_means: DataFrame
    scatter: DataFrame
    histogram: DataFrame
    report: DataFrame


def run_temperature_analysis(
    spark: SparkSession, observations_path: str, out_dir: str
) -> TemperatureAnalysis:
    """Station-day table, dependency matrices and their plots' data, from raw observations.

    Writes below ``out_dir``: ``daily`` (kept for reuse by every later output),
    ``dependencies`` (Pearson and Spearman cells with strength labels),
    ``monthly_means`` (in month order), ``scatter`` (bounded TMIN-TMAX sample),
    ``histogram`` (whole-table TMAX, 30 bins) and ``report`` (the two report lines).
    Fails clearly when the observations are missing.
    """
    obs = _read_input(spark, observations_path, "observations")
    daily = persist_table(spark, daily_plan.daily_temperatures(obs), f"{out_dir}/daily")
    dependencies = persist_table(
        spark, temperature_plan.dependency_cells(daily, materialize=False), f"{out_dir}/dependencies"
    )
    monthly = persist_table(
        spark, daily_plan.monthly_means(daily).orderBy("Month"), f"{out_dir}/monthly_means"
    )
    scatter = persist_table(spark, temperature_plan.scatter_sample(daily), f"{out_dir}/scatter")
    hist = persist_table(
        spark,
        equal_width_histogram(spark, daily, "TMAX", temperature_plan.HISTOGRAM_BINS),
        f"{out_dir}/histogram",
    )
    pearson = dependencies.where(F.col("method") == "pearson")
    report = persist_table(
        spark, temperature_plan.dependency_report_rows(pearson), f"{out_dir}/report"
    )
    return TemperatureAnalysis(daily, dependencies, monthly, scatter, hist, report)


def temperature_dependency_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman dependencies among TMAX, TMIN, Month and DayOfYear (32 rows)."""
    result = run_temperature_analysis(
        spark, table_path(data_dir, "observations"), fresh_dir(spark, "temperature-analysis")
    )
    return result.dependencies


def write_daily_table(spark: SparkSession, observations_path: str, target: str) -> DataFrame:
    """Build the station-day table and persist it at ``target``, replacing any earlier copy."""
    obs = _read_input(spark, observations_path, "observations")
    return replace_table(spark, daily_plan.daily_temperatures(obs), target)


def daily_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-day table, persisted for repeated analysis; a rerun replaces it."""
    path = table_path(data_dir, "observations")
    return write_daily_table(spark, path, table_location(spark, "daily_temperatures", path))


@dataclass(frozen=True)
class RainfallAnalysis:
    """Outputs of the rainfall regression analysis, each a written table."""

    row_counts: DataFrame
    clean: DataFrame
    measures: DataFrame
    scored: DataFrame
    test_predictions: DataFrame
    prediction_summary: DataFrame
    labels: DataFrame
    terms: DataFrame


def run_rainfall_analysis(spark: SparkSession, readings_path: str, out_dir: str) -> RainfallAnalysis:
    """Clean, summarise, split 80/20, fit, score and evaluate the same-day rainfall model.

    Writes below ``out_dir``: ``row_counts`` (loaded and clean), ``clean`` (kept for
    reuse), ``measures`` (summary statistics of the cleaned measures), ``scored``
    (every clean row with split and prediction), ``test_predictions`` (test rows'
    actual beside predicted rainfall), ``prediction_summary`` (statistics of actual
    and predicted on the test rows), ``labels`` (the 0/1 next-day rain label) and
    ``terms`` (intercept, slopes and the held-out RMSE).
    """
    readings = _read_input(spark, readings_path, "readings")
    clean = persist_table(spark, readings_plan.clean(readings), f"{out_dir}/clean")
    counts = readings.select(F.lit("loaded").alias("stage"), F.count(F.lit(1)).alias("n")).unionByName(
        clean.select(F.lit("clean").alias("stage"), F.count(F.lit(1)).alias("n"))
    )
    row_counts = persist_table(spark, counts, f"{out_dir}/row_counts")
    measures = persist_table(
        spark, describe_columns(clean, readings_plan.MEASURES), f"{out_dir}/measures"
    )
    scored, model = readings_plan.score_split(clean)
    scored = persist_table(spark, scored, f"{out_dir}/scored")
    test = scored.where(F.col("split") == "test").select("row_id", "Rainfall", "prediction")
    test_predictions = persist_table(spark, test, f"{out_dir}/test_predictions")
    summary = persist_table(
        spark, describe_columns(test, ("Rainfall", "prediction")), f"{out_dir}/prediction_summary"
    )
    labels = persist_table(
        spark,
        clean.select(
            "row_id", "RainTomorrow", binary_label("RainTomorrow").alias("RainTomorrowBinary")
        ),
        f"{out_dir}/labels",
    )
    terms = readings_plan.split_fit_terms(spark, scored, model)
    write_table(terms, f"{out_dir}/terms")
    return RainfallAnalysis(
        row_counts, clean, measures, scored, test_predictions, summary, labels, terms
    )


def rainfall_regression_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, slopes and held-out RMSE of the 80/20 same-day rainfall model."""
    result = run_rainfall_analysis(
        spark, table_path(data_dir, "readings"), fresh_dir(spark, "rainfall-analysis")
    )
    return result.terms


def rainfall_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with its split, rainfall and the train-fit prediction.

    Also writes the model's estimates, its test RMSE and the statistics of actual
    and predicted rainfall on the test rows below a fresh output folder.
    """
    out_dir = fresh_dir(spark, "rainfall-model")
    clean = readings_plan.clean_table(spark, data_dir)
    scored, model = readings_plan.score_split(clean)
    scored = persist_table(spark, scored, f"{out_dir}/scored")
    write_table(readings_plan.split_fit_terms(spark, scored, model), f"{out_dir}/terms")
    test = scored.where(F.col("split") == "test")
    write_table(describe_columns(test, ("Rainfall", "prediction")), f"{out_dir}/prediction_summary")
    return scored
