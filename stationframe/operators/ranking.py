"""Distributed ranking: running counts, average ranks, exact quantiles, positions.

None uses a window over the whole table. Running counts are prefix sums over the
distinct values of a column, taken per value bucket and offset by the bucket totals.
Ranks and quantiles are read from those counts. Positions are row numbers within
sorted ranges, offset by the sizes of the ranges before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.operators.stats import pearson_cells
from stationframe.sources.files import persist_table
from stationframe.sources.tables import fresh_dir

# Number of value ranges the distinct values are split into for the prefix sums.
RANK_BUCKETS = 256
# Rank-error parameter of the sketch that places the bucket boundaries.
BOUNDARY_ACCURACY = 10_000


def value_positions(
    df: DataFrame, cols: Sequence[str], buckets: int = RANK_BUCKETS
) -> DataFrame:
    """Distinct non-NULL values of each of ``cols`` with their count and running count.

    Output: ``column_name, value (double), n, cum``, where ``cum`` counts the rows
    with a value up to and including this one. All columns are handled in one pass:
    rows are unpivoted to (column, value) and collapsed to value counts with a
    partially aggregated shuffle, so a value held by a third of the rows is one row
    here, and the counts are checkpointed. Each column's values are cut into ``buckets``
    ranges at approximate quantiles of its distinct values; each range takes a running sum
    in its own task, and the range totals, at most ``buckets`` rows per column, give
    each range its offset.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                for c in cols
            ]
        )
    )
    counts = (
        df.select(pairs.alias("_e"))
        .select("_e.column_name", "_e.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy("column_name").agg(
        F.percentile_approx("value", cuts, BOUNDARY_ACCURACY).alias("_bounds")
    )
    bucketed = counts.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        "value",
        "_n",
        F.size(F.filter("_bounds", lambda b: b < F.col("value"))).alias("_b"),
    )
    within = (
        Window.partitionBy("column_name", "_b")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = bucketed.withColumn("_cum", F.sum("_n").over(within))
    totals = bucketed.groupBy("column_name", "_b").agg(F.sum("_n").alias("_bn"))
    before = (
        Window.partitionBy("column_name")
        .orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "column_name", "_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off")
    )
    return local.join(F.broadcast(offsets), ["column_name", "_b"]).select(
        "column_name",
        "value",
        F.col("_n").alias("n"),
        (F.col("_off") + F.col("_cum")).alias("cum"),
    )


def value_ranks(df: DataFrame, cols: Sequence[str], buckets: int = RANK_BUCKETS) -> DataFrame:
    """Average 1-based ranks of the distinct non-NULL values of each of ``cols``.

    Output: ``column_name, value (double), rank``. Tied values share the mean of the
    ranks they span: a value with n copies and running count c ranks c - (n - 1) / 2.
    """
    positions = value_positions(df, cols, buckets)
    return positions.select(
        "column_name",
        "value",
        (F.col("cum") - (F.col("n") - F.lit(1)) / F.lit(2.0)).cast("double").alias("rank"),
    )


def exact_quantiles(df: DataFrame, col: str, quantiles: Sequence[float]) -> DataFrame:
    """Exact lower quantiles of ``col``: for each q, the value x(k) with k = ceil(q * N).

    Output: ``q, value`` (value NULL when there are no rows). Built from the
    distributed running counts of ``value_positions``, so the answer is the same
    for any input order or partitioning; only N, one number, reaches the driver.
    """
    positions = value_positions(df, [col])
    total = positions.agg(F.max("cum")).first()[0] or 0
    targets = [(float(q), max(1, math.ceil(float(q) * total))) for q in quantiles]
    pairs = F.array(
        *[F.struct(F.lit(q).alias("q"), F.lit(k).alias("k")) for q, k in targets]
    )
    picked = (
        positions.select("value", "cum", F.explode(pairs).alias("_t"))
        .where(F.col("cum") >= F.col("_t.k"))
        .groupBy(F.col("_t.q").alias("q"))
        .agg(F.min("value").alias("value"))
    )
    spine = df.sparkSession.createDataFrame([(q,) for q, _ in targets], "q double")
    return spine.join(F.broadcast(picked), "q", "left").select("q", "value")


def with_average_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each of ``cols`` by its average rank among all rows (NULL stays NULL).

    The rank table (one row per distinct value and column) is written once, so Spark
    picks each join back to the rows from its real size; where a join shuffles on the
    value, adaptive execution splits a value holding many rows.
    """
    spark = df.sparkSession
    ranks = persist_table(spark, value_ranks(df, cols), fresh_dir(spark, "ranks"))
    out = df
    for c in cols:
        ranked = ranks.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"__value_{c}"), F.col("rank").alias(f"__rank_{c}")
        )
        out = out.join(ranked, F.col(c).cast("double") == F.col(f"__value_{c}"), "left")
    return out.select(
        *[F.col(f"__rank_{c}").alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def spearman_cells(df: DataFrame, cols: Sequence[str], materialize: bool = True) -> DataFrame:
    """Spearman rank correlation matrix, one row per ordered pair (col_a, col_b, r).

    Rows with a NULL in any chosen column are dropped, each column is replaced by
    its average rank, and the Pearson matrix of the ranks is returned. The input is
    read several times (value counts, then the joins back), so by default it is
    checkpointed once to the shared checkpoint folder instead of being recomputed.
    """
    cols = list(cols)
    complete = df.select(*cols).dropna(subset=cols)
    if materialize:
        complete = complete.checkpoint(eager=True)
    return pearson_cells(with_average_ranks(complete, cols), cols)


# Bits that ``monotonically_increasing_id`` leaves for the row number within a task.
ROW_BITS = 33


def dense_positions(
    df: DataFrame, order_col: str, key_cols: Sequence[str], out: str = "pos"
) -> DataFrame:
    """Add ``out``: 1-based positions in one global ascending order of ``order_col``.

    Positions are a permutation of 1..N, and ``order_col`` never decreases as they grow;
    NULLs come first. Rows are range-partitioned on ``order_col`` and ``key_cols``, so a
    value that most rows share is spread over many tasks, and sorted and written once with
    their task and their row number in it. The sizes of the tasks, one row each, give the
    offsets.
    """
    spark = df.sparkSession
    order = [order_col, *key_cols]
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    )
    ranges = persist_table(spark, numbered, fresh_dir(spark, "positions"))
    sizes = ranges.groupBy("_task").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_task")) - F.col("_size")
    return ranges.join(sizes.select("_task", before.alias("_before")), "_task").select(
        (F.col("_before") + F.col("_row") + 1).cast("bigint").alias(out),
        *[F.col(c) for c in df.columns],
    )
