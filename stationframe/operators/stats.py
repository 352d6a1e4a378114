"""Aggregate statistics: summaries, correlation matrices, histograms, sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rank-error parameter of the approximate percentile sketch: error about 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Percentiles reported for the daily maximum by default.
DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as numbers.

    One aggregation pass computes every statistic of every column; the result is
    one row per column (``column_name, n, mean, stddev, min, max``). The standard
    deviation divides by n - 1 and is NULL below two values.
    """
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").cast("bigint").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return df.agg(*stats).select(F.inline(F.array(*cells)))


def _clamp_unit(c: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))


def pearson_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation matrix as one row per ordered pair (col_a, col_b, r).

    Rows with a NULL in any chosen column are dropped first. One aggregation pass
    computes the sample covariances and standard deviations (Spark merges these
    moments stably across partitions). The diagonal is 1; an off-diagonal cell is
    NULL when either column is constant, instead of failing on a zero divisor.
    """
    cols = list(cols)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    moments = [F.stddev_samp(c).alias(f"sd__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            moments.append(F.covar_samp(a, b).alias(f"cov__{a}__{b}"))
    cells = []
    for a in cols:
        for b in cols:
            if a == b:
                r = F.lit(1.0)
            else:
                first, second = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                r = _clamp_unit(
                    F.try_divide(
                        F.col(f"cov__{first}__{second}"),
                        F.col(f"sd__{a}") * F.col(f"sd__{b}"),
                    )
                )
                r = F.when(
                    (F.col(f"sd__{a}") > 0) & (F.col(f"sd__{b}") > 0), r
                )
            cells.append(
                F.struct(
                    F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")
                )
            )
    return data.agg(*moments).select(F.inline(F.array(*cells)))


def strength_label(r: str | Column = "r", high: float = 0.8, moderate: float = 0.5) -> Column:
    """'high' if r > high, else 'moderate' if r > moderate, else NULL; signed."""
    rc = F.col(r) if isinstance(r, str) else r
    return F.when(rc > F.lit(high), F.lit("high")).when(rc > F.lit(moderate), F.lit("moderate"))


def equal_width_histogram(
    spark: SparkSession, df: DataFrame, col: str, bins: int = 30
) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins over [min, max].

    Bins are numbered from 0; each is closed below and open above except the last,
    which also holds the maximum; empty bins keep n = 0; when min = max every value
    falls in bin 0. Rows are first collapsed to distinct values with counts (a
    partially aggregated shuffle, so a value held by many rows is one row) and
    checkpointed; the bounds are one aggregate row of those counts and the bins are
    summed from them, so the input is aggregated once and only two numbers reach
    the driver. Empty input gives 30 empty bins over [0, 0].
    """
    x = F.col(col).cast("double")
    by_value = (
        df.select(x.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # The value counts are read twice (bounds, bins): keep them once in the shared
    # checkpoint folder, and bring only their one-row min and max to the driver.
    by_value = by_value.checkpoint(eager=True)
    lo_value, hi_value = by_value.agg(F.min("x"), F.max("x")).first()
    if lo_value is None:
        lo_value = hi_value = 0.0
    lo, hi = F.lit(float(lo_value)), F.lit(float(hi_value))
    if hi_value == lo_value:
        bin_of = F.lit(0)
    else:
        bin_of = F.least(F.width_bucket(F.col("x"), lo, hi, F.lit(bins)) - 1, F.lit(bins - 1))
    counts = (
        by_value.select(bin_of.cast("int").alias("bin"), "_n")
        .groupBy("bin")
        .agg(F.sum("_n").alias("n"))
    )
    width = (hi - lo) / F.lit(float(bins))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate percentiles of ``col``, one row per q (``q``, value named ``col``).

    One mergeable sketch per task, combined in a single aggregate; the rank error
    is about 1/accuracy of the row count, and results do not depend on row order.
    """
    qs = [float(q) for q in quantiles]
    return df.agg(
        F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("_v")
    ).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias(col)
            )
        )
    )


def approx_distinct_count(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL ``cols`` combinations (``n_est``)."""
    keyed = df.where(reduce(and_, [F.col(c).isNotNull() for c in cols]))
    return keyed.agg(
        F.approx_count_distinct(F.struct(*cols), rsd).cast("bigint").alias("n_est")
    )
