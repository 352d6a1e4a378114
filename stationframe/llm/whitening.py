"""Whitening of embeddings: uncorrelated components of variance one.

Equal vectors are grouped first, so the covariance and the projection are worked out once for
each distinct vector, however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize

# Entries are counted in steps of 1 / SCALE, from OFFSET on.
SCALE, OFFSET = 64, 1_000_000
# A vector held by more than this share of the rows is joined back apart from the others.
HOT_SHARE = 0.001
# Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Fit(NamedTuple):
    """Weight and sums of the fitted vectors, and their components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def stepped(vector: Column) -> Column:
    """The entries of a vector as whole numbers of steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(OFFSET))


def is_whole(vector: Column) -> Column:
    """True if a vector has entries and none of them is NULL, NaN or infinite."""
    infinite = F.lit(float("inf"))
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == infinite))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(x, weight)`` over blocks of the vectors, a matrix of ``kind`` numbers.

    Every task adds up its own blocks, and Spark adds up the tasks entry by entry.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "total"])

    cells = vectors.mapInArrow(totals, f"i long, j long, total {kind}")
    rows = cells.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    size = rows[["i", "j"]].max() + 1
    matrix = np.zeros((size["i"], size["j"]), np.int64 if kind == "long" else float)
    matrix[rows["i"], rows["j"]] = rows["total"]
    return matrix


def fit_components(vectors: DataFrame) -> Fit:
    """Components of the covariance of ``x`` under ``weight``, centred before it is multiplied."""
    n = int(vectors.agg(F.sum("weight")).first()[0])
    sums = summed(vectors, lambda x, w: (w[None, :] @ x), "long")[0]

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred * weight[:, None]).T @ centred

    covariance = summed(vectors, products, "double") / n
    variances, components = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")
    return Fit(n, sums, components[:, order], variances[order], float(np.trace(covariance)))


def whitened_embeddings(
    embeddings: DataFrame,
    max_components: int = 16,
    weigh_copies: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Whiten the embeddings, one row for each vector and component.

    Entries are first rounded down to steps of 1/64. The covariance is that of the distinct
    stepped vectors, each with weight one, or with its number of rows if ``weigh_copies``.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (weight of the fitted
    vectors), ``deviation`` (the exact sum over dimensions of (n * x - sum of x)^2),
    ``whitened`` (the centred vector projected on the component, over its standard deviation),
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity at most).

    Rows whose vector is NULL, empty or holds NULL or non-finite entries are left out, and so
    are those of another length than most (the longer, if two are as common). Directions without
    variance can't be scaled and have no component; equal vectors throughout give no rows.
    Repeated rows and NULL ids are kept. Other columns are ignored, whatever their names.
    """
    spark = embeddings.sparkSession
    whole = embeddings.where(is_whole(F.col(vector_col)))
    rows = whole.select(F.col(id_col).cast("long").alias("vec_id"), stepped(F.col(vector_col)).alias("x"))
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    vectors = distinct.where(F.size("x") == usual["length"])
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    fitted = vectors.select("x", weight.alias("weight"))
    fit = fit_components(fitted)
    kept = int((fit.variances[:max_components] > LEAST_VARIANCE * fit.variances[0]).sum())
    if fit.variances[0] <= 0 or not kept:
        return spark.createDataFrame([], RESULT)
    scaled = fit.components[:, :kept] / np.sqrt(fit.variances[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = fit.n * _matrix(batch.column("x")) - fit.sums
                found = (apart / fit.n) @ scaled
                ends = np.arange(0, found.size + 1, kept, dtype=np.int32)
                columns = [
                    batch.column("x"),
                    batch.column("copies"),
                    batch.column("weight"),
                    pa.array((apart * apart).sum(axis=1)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["x", "copies", "weight", "deviation", "whitened"])

    schema = "x array<long>, copies long, weight long, deviation long, whitened array<double>"
    projected = materialize(
        vectors.withColumn("weight", weight).mapInArrow(project, schema), "whitened-vectors"
    )
    covariance = summed(projected.select("whitened", "weight"), lambda w, n: (w * n[:, None]).T @ w, "double") / fit.n
    error = float(np.abs(covariance - np.eye(kept)).max())
    explained = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances[:kept]))
    return (
        _joined_back(rows, projected, usual["n"])
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def _joined_back(rows: DataFrame, projected: DataFrame, n_rows: int) -> DataFrame:
    """Every row with the projection of its vector.

    Vectors that many rows hold would gather these in one task. There are fewer than
    1 / ``HOT_SHARE`` of them, so they are sent to the rows instead.
    """
    is_hot = F.col("copies") > HOT_SHARE * n_rows
    found = projected.select("x", "copies", "deviation", "whitened")
    hot = found.where(is_hot & (F.col("copies") > 1)).drop("copies")
    if hot.isEmpty():
        return rows.join(found, "x")
    others = rows.join(F.broadcast(hot.select("x")), "x", "left_anti").join(found, "x")
    return rows.join(F.broadcast(hot), "x").select("vec_id", "deviation", "whitened").unionByName(
        others.select("vec_id", "deviation", "whitened")
    )
