"""Stored summaries of observed values, into which new deliveries are merged.

A batch of observations is reduced to how often each value occurs per element and month, and to a
HyperLogLog sketch of its stations. Both merge with those of other batches without a look at
the observations themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationframe.functions.dates import parse_compact_date
from stationframe.plans.archive import delivered_rows
from stationframe.sources.files import write_table
from stationframe.sources.tables import read_table, table_location, table_path

GROUP = ["element", "month"]
PERCENTS = (10, 50, 90)
# 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def add_batch(store: str, name: str, rows: DataFrame) -> None:
    """Add a batch of observations to the summaries at ``store``.

    A batch is known by its name: adding it again replaces it, so a rerun counts nothing twice.
    Quality-passed rows with station, element, value and a real day count.
    """
    month = F.to_date(F.trunc(parse_compact_date("date_int"), "month"))
    counting = rows.where("q_flag is null and station_id is not null and element is not null and value is not null")
    counting = counting.select("element", month.alias("month"), "value", "station_id").where("month is not null")
    write_table(counting.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("n")), f"{store}/values/batch={name}")
    stations = counting.groupBy(*GROUP).agg(F.hll_sketch_agg("station_id", SKETCH_BITS).alias("stations"))
    write_table(stations, f"{store}/stations/batch={name}")


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """Merged summaries of all batches, one row per element and month.

    ``n_values`` and the percentiles ``p10``, ``p50`` and ``p90`` are exact, however the input was
    split into batches; ``n_stations`` is an estimate. The running count goes over the distinct
    values of one element and month, which the range of the instrument bounds.
    """
    counts = spark.read.parquet(f"{store}/values").groupBy(*GROUP, "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*GROUP)
    running = counts.withColumn("up_to", F.sum("n").over(group.orderBy("value"))).withColumn("all", F.sum("n").over(group))
    values = running.groupBy(*GROUP).agg(
        F.sum("n").alias("n_values"),
        *(F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("value"))).alias(f"p{p}") for p in PERCENTS),
    )
    stations = spark.read.parquet(f"{store}/stations").groupBy(*GROUP).agg(
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("n_stations")
    )
    return values.join(stations, GROUP)


def observation_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles and station counts per element and month, of the archive and all delivered lines."""
    store = table_location(spark, "observation_summaries", table_path(data_dir, "observations"))
    add_batch(store, "archive", read_table(spark, data_dir, "observations"))
    add_batch(store, "delivered", delivered_rows(read_table(spark, data_dir, "obs_lines")))
    return read_summaries(spark, store)
