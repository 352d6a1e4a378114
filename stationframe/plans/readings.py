"""Jobs over the wide daily ``readings`` table: derived means, cleaning, summaries,
the same-day rainfall regression and the next-day rain classifier.

Every public job takes ``(spark, data_dir)``, reads ``readings`` from ``data_dir``
and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.dates import month_of
from stationframe.functions.values import binary_label as yes_label
from stationframe.functions.values import pair_mean
from stationframe.operators import cleaning
from stationframe.operators.regression import LinearModel, fit_least_squares, rmse
from stationframe.operators.sampling import split_label
from stationframe.operators.stats import describe_columns as describe
from stationframe.sources.tables import read_table

# Morning and afternoon readings averaged into each derived mean.
PAIRS = {
    "AvgTemp": ("MinTemp", "MaxTemp"),
    "AvgHumidity": ("Humidity9am", "Humidity3pm"),
    "AvgWindSpeed": ("WindSpeed9am", "WindSpeed3pm"),
}
MEASURES = ("AvgTemp", "AvgHumidity", "AvgWindSpeed", "Rainfall")
FEATURES = ("AvgTemp", "AvgHumidity", "AvgWindSpeed")
LABEL = "Rainfall"
# A relative humidity outside this range is impossible.
HUMIDITY_RANGE = (0.0, 100.0)
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42
ROW_KEY = ("row_id",)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def with_pair_means(readings: DataFrame) -> DataFrame:
    """Add AvgTemp, AvgHumidity and AvgWindSpeed (NULL or NaN propagate)."""
    return readings.withColumns({name: pair_mean(a, b) for name, (a, b) in PAIRS.items()})


def clean(readings: DataFrame) -> DataFrame:
    """Readings with the three means, no NULL or NaN in them or Rainfall, and a
    possible mean humidity (0 to 100 inclusive). Repeated readings stay."""
    derived = with_pair_means(readings)
    complete = cleaning.drop_missing_subset(derived, MEASURES)
    return cleaning.filter_valid_range(complete, "AvgHumidity", *HUMIDITY_RANGE)


def rejected(readings: DataFrame) -> DataFrame:
    """Readings the cleaning drops, with the reason ('missing' or 'humidity_range').

    Together with ``clean`` they partition the readings.
    """
    derived = with_pair_means(readings)
    missing = None
    for c in MEASURES:
        bad = F.col(c).isNull() | F.isnan(F.col(c))
        missing = bad if missing is None else missing | bad
    lo, hi = HUMIDITY_RANGE
    reason = F.when(missing, F.lit("missing")).when(
        ~F.col("AvgHumidity").between(F.lit(lo), F.lit(hi)), F.lit("humidity_range")
    )
    return derived.select("row_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(load_readings(spark, data_dir))


# ---------------------------------------------------------------- derived columns


def pair_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's three derived means; out-of-range values are kept."""
    return with_pair_means(load_readings(spark, data_dir)).select("row_id", *PAIRS)


def drop_missing_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with none of the three means or Rainfall NULL or NaN (range unchecked)."""
    derived = with_pair_means(load_readings(spark, data_dir))
    return cleaning.drop_missing_subset(derived, MEASURES).select("row_id", *MEASURES)


def filter_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose mean humidity is a possible percentage (0 to 100 inclusive)."""
    derived = with_pair_means(load_readings(spark, data_dir))
    return cleaning.filter_valid_range(derived, "AvgHumidity", *HUMIDITY_RANGE).select(
        "row_id", "AvgHumidity"
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings with their means, rainfall and next-day answer."""
    return clean_table(spark, data_dir).select(
        "row_id", "location", "obs_date", *MEASURES, "RainTomorrow"
    )


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings' next-day answer as a 0/1 label (1 only for exactly 'Yes')."""
    return clean_table(spark, data_dir).select(
        "row_id", "RainTomorrow", yes_label("RainTomorrow").alias("RainTomorrowBinary")
    )


def rain_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings per next-day rain label."""
    return (
        clean_table(spark, data_dir)
        .groupBy(yes_label("RainTomorrow").alias("RainTomorrowBinary"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def readings_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings on load and after cleaning, in one pass."""
    readings = with_pair_means(load_readings(spark, data_dir))
    lo, hi = HUMIDITY_RANGE
    ok = None
    for c in MEASURES:
        good = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        ok = good if ok is None else ok & good
    ok = ok & F.col("AvgHumidity").between(F.lit(lo), F.lit(hi))
    totals = readings.agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(F.coalesce(ok, F.lit(False))).alias("clean")
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("loaded").alias("stage"), F.col("loaded").cast("bigint").alias("n")),
                F.struct(F.lit("clean").alias("stage"), F.col("clean").cast("bigint").alias("n")),
            )
        )
    )


def readings_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings per calendar month: count and mean of the daily mean temperature."""
    return (
        clean_table(spark, data_dir)
        .groupBy(month_of("obs_date").alias("Month"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("AvgTemp").alias("AvgTemp"))
        .where(F.col("Month").isNotNull())
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the cleaned measures."""
    return describe(clean_table(spark, data_dir), MEASURES)


# ---------------------------------------------------------------- rainfall regression


def fit_rainfall(clean_rows: DataFrame) -> LinearModel:
    """Least squares of same-day Rainfall on the three means."""
    return fit_least_squares(clean_rows, FEATURES, LABEL)


def model_terms(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(model.terms(), "term string, estimate double")


def with_split(clean_rows: DataFrame) -> DataFrame:
    """Add ``split``: 'train' for about 80% of row_ids and 'test' for the rest, seed 42.

    The draw is a hash of the seed and row_id, so it is the same however the input
    is split and never looks at a reading's values.
    """
    return clean_rows.withColumn("split", split_label(SPLIT_WEIGHTS, SPLIT_SEED, ROW_KEY))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading's split label, 'train' or 'test'."""
    return with_split(clean_table(spark, data_dir)).select("row_id", "split")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and slopes of Rainfall on the three means over all clean readings."""
    return model_terms(spark, fit_rainfall(clean_table(spark, data_dir)))


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading scored with the model fitted on all of them, unclipped."""
    rows = clean_table(spark, data_dir)
    model = fit_rainfall(rows)
    return rows.select("row_id", LABEL, model.prediction().alias("prediction"))


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean row count and root mean squared error of the all-rows fit."""
    scored = linear_predict(spark, data_dir)
    return scored.agg(
        F.count(F.lit(1)).alias("n"), rmse(LABEL).alias("rmse")
    )


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of actual and predicted rainfall over all clean readings."""
    return describe(linear_predict(spark, data_dir), (LABEL, "prediction"))


def score_split(clean_rows: DataFrame) -> tuple[DataFrame, LinearModel]:
    """Split, fit on the training rows and score every row."""
    split = with_split(clean_rows)
    model = fit_rainfall(split.where(F.col("split") == "train"))
    scored = split.select("row_id", "split", LABEL, model.prediction().alias("prediction"))
    return scored, model


def rainfall_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with its split, rainfall and the train-fit prediction."""
    scored, _ = score_split(clean_table(spark, data_dir))
    return scored


def split_fit_terms(spark: SparkSession, scored: DataFrame, model: LinearModel) -> DataFrame:
    """Estimates of the train fit and its held-out root mean squared error."""
    test_rmse = scored.where(F.col("split") == "test").agg(rmse(LABEL)).first()[0]
    rows = [*model.terms(), ("test_rmse", test_rmse)]
    return spark.createDataFrame(rows, "term string, value double")


# ---------------------------------------------------------------- next-day rain classifier

CLASSIFIER_FEATURES = ("AvgTemp", "AvgHumidity", "AvgWindSpeed", "Rainfall")


def rain_tomorrow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probability of rain tomorrow for each test reading.

    Clean readings are labelled (1 for exactly 'Yes'), split 80/20 by a hash of
    seed 42 and row_id, and a logistic regression on the three means and the day's
    rainfall is trained on the training rows. Output: ``row_id, label, probability``.
    """
    from stationframe.operators.classification import fit_logistic, positive_probability

    rows = with_split(clean_table(spark, data_dir)).withColumn(
        "label", yes_label("RainTomorrow")
    )
    model = fit_logistic(rows.where(F.col("split") == "train"), CLASSIFIER_FEATURES, "label")
    test = rows.where(F.col("split") == "test")
    return positive_probability(model, test, CLASSIFIER_FEATURES).select(
        "row_id", "label", "probability"
    )
