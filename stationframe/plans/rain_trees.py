"""Rainfall of a day estimated from its weather by boosted trees."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.operators.regression import fit_least_squares, rmse
from stationframe.plans.readings import clean
from stationframe.sources.files import persist_table
from stationframe.sources.tables import fresh_dir, read_table

# Days before this one teach the model; it is scored on those from this day on.
FIRST_TEST_DATE = dt.date(2024, 1, 1)
# Settings are compared on the last part of the training days, never on test days.
FIRST_CHOICE_DATE = dt.date(2023, 10, 1)
MEANS = ("AvgTemp", "AvgHumidity", "AvgWindSpeed")
FEATURES = (*MEANS, "cos_year", "sin_year")
# Depth of the trees, and how many are added up.
SETTINGS = ((3, 20), (4, 20), (5, 20))
STEP, SEED = 0.15, 42
# Trees split every feature at the borders of this many equally filled ranges.
RANGES, RANGE_ERROR = 32, 0.001
RANGE_COLUMNS = tuple(f"{name}_range" for name in FEATURES)


def with_features(readings: DataFrame) -> DataFrame:
    """Clean readings with the season beside their means."""
    angle = F.dayofyear("obs_date") * F.lit(2 * math.pi / 365.25)
    seasonal = readings.withColumns({"cos_year": F.cos(angle), "sin_year": F.sin(angle)})
    return seasonal.select("row_id", "obs_date", "Rainfall", *FEATURES)


def feature_ranges(training: DataFrame) -> Bucketizer:
    """The ranges of each feature, from the quantiles of all training rows."""
    ranges = QuantileDiscretizer(
        inputCols=list(FEATURES), outputCols=list(RANGE_COLUMNS), numBuckets=RANGES, relativeError=RANGE_ERROR
    )
    return ranges.fit(training)


def with_vector(ranged: DataFrame) -> DataFrame:
    """All ranges in one vector, as numbers: trees would take them for unordered categories."""
    for name in RANGE_COLUMNS:
        ranged = ranged.withMetadata(name, {})
    return VectorAssembler(inputCols=list(RANGE_COLUMNS), outputCol="features").transform(ranged)


def training_cells(ranged: DataFrame) -> DataFrame:
    """Training rows that trees cannot tell apart as one: their mean ``Rainfall`` and number, ``n``.

    Trees that minimise squared errors learn the same from these means, weighted by ``n``, as
    from the rows. There are no more cells than combinations of ranges, however many rows.
    ``later`` marks the training days that settings are compared on.
    """
    later = (F.col("obs_date") >= F.lit(FIRST_CHOICE_DATE)).alias("later")
    means = F.avg("Rainfall").alias("Rainfall"), F.count(F.lit(1)).cast("double").alias("n")
    return ranged.groupBy(later, *RANGE_COLUMNS).agg(*means)


def fit_trees(cells: DataFrame, depth: int, trees: int) -> GBTRegressionModel:
    booster = GBTRegressor(
        labelCol="Rainfall", weightCol="n", maxDepth=depth, maxIter=trees, stepSize=STEP, seed=SEED, maxBins=RANGES
    )
    return booster.fit(cells)


def choose_settings(cells: DataFrame) -> tuple[int, int]:
    """The settings with the least error on the later training days, fitted on the earlier ones."""
    earlier, held = cells.where("not later"), cells.where("later")
    if earlier.isEmpty() or held.isEmpty():
        return SETTINGS[0]
    # The spread of rows around the mean of their cell adds the same to the error of all settings.
    error = F.sum(F.col("n") * (F.col("Rainfall") - F.col("prediction")) ** 2)
    errors = {s: fit_trees(earlier, *s).transform(held).agg(error).first()[0] for s in SETTINGS}
    return min(SETTINGS, key=errors.get)


def run_rain_trees(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Write ``cases``, ``cells``, ``predictions`` and their ``errors`` below ``out_dir``; return the predictions.

    Estimates are in mm and never below 0. ``errors`` sets the test error beside that of the
    straight-line model on the same rows. Without training rows every estimate is 0.
    """
    cases = persist_table(spark, with_features(clean(readings)), f"{out_dir}/cases")
    is_test = F.col("obs_date") >= F.lit(FIRST_TEST_DATE)
    training, test = cases.where(~is_test), cases.where(is_test)
    if training.isEmpty():
        scored = test.withColumn("prediction", F.lit(0.0))
    else:
        ranges = feature_ranges(training)
        cells = with_vector(persist_table(spark, training_cells(ranges.transform(training)), f"{out_dir}/cells"))
        scored = fit_trees(cells, *choose_settings(cells)).transform(with_vector(ranges.transform(test)))
    try:
        linear = fit_least_squares(training, MEANS, "Rainfall").prediction()
    except ValueError:
        # Too few rows, or too alike, to determine a line.
        linear = F.lit(None).cast("double")
    found = scored.select("row_id", "Rainfall", F.greatest("prediction", F.lit(0.0)).alias("prediction"), linear.alias("linear"))
    predictions = persist_table(spark, found, f"{out_dir}/predictions")
    errors = predictions.agg(
        F.count(F.lit(1)).alias("cases"), rmse("Rainfall").alias("model_rmse"), rmse("Rainfall", "linear").alias("linear_rmse")
    )
    persist_table(spark, errors, f"{out_dir}/errors")
    return predictions.drop("linear")


def rainfall_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall from 2024 on, estimated by trees that learned from the days before."""
    return run_rain_trees(spark, read_table(spark, data_dir, "readings"), fresh_dir(spark, "rain-trees"))
