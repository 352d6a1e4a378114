"""Large tables: what one task holds or repeats stays bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationframe.operators import reshape
from stationframe.plans import quality, refresh
from stationframe.plans.archive import delivered_rows

OBSERVATIONS = "station_id string, date_int string, element string, value int, q_flag string"


def observations(spark):
    """Two readings of TMAX for each of 200 stations."""
    rows = [(f"S{i % 200}", "20240101", "TMAX", i, None) for i in range(400)]
    return spark.createDataFrame(rows, OBSERVATIONS)


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_discovered_pivot_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 50)
    wide = reshape.pivot_discovered(observations(spark), ["station_id", "date_int"])
    assert wide.count() == 200
    assert tasks(wide) > 4


def test_duplicate_readings_are_spread_over_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 50)
    observations(spark).write.parquet(f"{tmp_path}/observations.parquet")
    found = quality.duplicate_element_readings(spark, str(tmp_path))
    assert {r.n_rows for r in found.collect()} == {2}
    assert tasks(found) > 4


def test_a_large_month_is_stored_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    days = spark.range(0, 40_000, 1, 8).select(
        F.md5(F.col("id").cast("string")).alias("station_id"), F.lit("2024-01-01").cast("date").alias("date")
    )
    spark.conf.set(size, "100k")
    try:
        refresh.store_daily(days, f"{tmp_path}/daily")
    finally:
        spark.conf.set(size, before)
    assert refresh.read_daily(spark, f"{tmp_path}/daily").count() == 40_000
    assert len(list(tmp_path.glob("daily/stored_month=202401/*.parquet"))) > 1


def test_fields_of_a_line_are_split_once(spark):
    schema = "line string, line_id long, received_at timestamp"
    rows = delivered_rows(spark.createDataFrame([("S1,20240101,TMAX,5,,,H,", 1, None)], schema))
    used = rows.where("q_flag is null and value > 0 and date_int > '2024'")
    assert used.count() == 1
    plan = used._jdf.queryExecution().optimizedPlan().toString()
    # Once for the fields; the others check whether the line is malformed.
    assert plan.count("split(") <= 6
