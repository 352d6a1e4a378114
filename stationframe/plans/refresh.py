"""Keeping the stored station-day table up to date without rebuilding it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.functions.dates import parse_compact_date
from stationframe.plans.archive import latest_deliveries, replaced
from stationframe.plans.daily import daily_temperatures
from stationframe.sources.files import persist_table, remove_folder, write_table
from stationframe.sources.schemas import TEMPERATURE_ELEMENTS
from stationframe.sources.tables import fresh_dir, read_table, table_location, table_path

# The stored table has a folder for each month. A row without a station marks that a month was
# written, so a month that loses its last day can be replaced too.
STORED_BY = "stored_month"
DAY = ["station_id", "date"]


def _month(date: str | Column) -> Column:
    return F.date_format(date, "yyyyMM")


def store_daily(daily: DataFrame, target: str) -> None:
    """Store a whole station-day table at ``target``, in place of any earlier one."""
    # Rebalancing keeps a month together, but splits a large one among several tasks.
    by_month = daily.withColumn(STORED_BY, _month("date")).hint("rebalance", F.col(STORED_BY))
    write_table(by_month, target, partition_by=[STORED_BY])


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """The stored station-day table."""
    return spark.read.parquet(target).where("station_id is not null").drop(STORED_BY)


def refresh_daily(spark: SparkSession, target: str, archive: DataFrame, lines: DataFrame) -> None:
    """Apply delivered lines to the station-day table stored at ``target``.

    ``archive`` holds the observations before these lines. Only station-days with a newly
    delivered temperature are worked out again, from the archive's rows of these days, and only
    the months they fall in are written. A day whose latest delivery is flagged or has no value
    goes. Lines delivered in several batches, in order, give the same table as all at once if
    ``archive`` has the earlier batches, and the same lines again change nothing.
    """
    made = [fresh_dir(spark, name) for name in ("changed-cells", "changed-months")]
    temperatures = latest_deliveries(lines).where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
    dated = temperatures.withColumn("date", parse_compact_date("date_int")).where("date is not null")
    delivered = persist_table(spark, dated, made[0])
    # The calendar bounds the months.
    months = [r[0] for r in delivered.select(_month("date")).distinct().collect()]
    if months:
        changed = delivered.select("station_id", "date", "date_int").distinct()
        rows = archive.join(changed, ["station_id", "date_int"], "left_semi")
        days = daily_temperatures(replaced(rows, delivered.drop("date")))
        stored = spark.read.schema(f"{days_schema(days)}, {STORED_BY} string").parquet(target)
        others = stored.where(F.col(STORED_BY).isin(*months) & F.col("station_id").isNotNull())
        others = others.join(changed.select(*DAY), DAY, "left_anti").select(*days.columns, STORED_BY)
        marks = spark.createDataFrame([(m,) for m in months], f"{STORED_BY} string")
        new = days.withColumn(STORED_BY, _month("date")).unionByName(others).unionByName(marks, allowMissingColumns=True)
        # The new months are complete before any stored one is touched.
        written = persist_table(spark, new, made[1]).hint("rebalance", F.col(STORED_BY))
        writer = written.write.mode("overwrite").partitionBy(STORED_BY).option("partitionOverwriteMode", "dynamic")
        writer.parquet(target)
    for path in made[: 2 if months else 1]:
        remove_folder(spark, path)


def days_schema(days: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in days.schema)


def daily_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-day table of the observations, stored and then refreshed with all delivered lines."""
    observations = read_table(spark, data_dir, "observations")
    target = table_location(spark, "refreshed_daily", table_path(data_dir, "observations"))
    store_daily(daily_temperatures(observations), target)
    refresh_daily(spark, target, observations, read_table(spark, data_dir, "obs_lines"))
    return read_daily(spark, target)
