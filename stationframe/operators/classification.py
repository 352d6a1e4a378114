"""Probabilistic binary classification with MLlib logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.operators.features import assemble_vector


def fit_logistic(
    train: DataFrame, features: Sequence[str], label: str, max_iter: int = 100
) -> LogisticRegressionModel:
    """Unregularised logistic regression with intercept (distributed L-BFGS)."""
    data = assemble_vector(train, features, "_features")
    estimator = LogisticRegression(
        featuresCol="_features", labelCol=label, maxIter=max_iter, regParam=0.0
    )
    return estimator.fit(data.select("_features", F.col(label).cast("double").alias(label)))


def positive_probability(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[str], out: str = "probability"
) -> DataFrame:
    """``df`` with ``out``, the model's probability of label 1 for each row."""
    scored = model.transform(assemble_vector(df, features, "_features"))
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1)).drop(
        "_features", "rawPrediction", "prediction"
    )
