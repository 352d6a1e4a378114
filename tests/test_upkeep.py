"""Tables that are kept up to date: versions, refreshes, summaries, silences and single copies."""

from __future__ import annotations

import datetime as dt
import glob
import os
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationframe.plans import archive, rain_trees, refresh, sql, summaries
from stationframe.plans.daily import daily_temperatures
from stationframe.streaming import silences
from stationframe.streaming.feed import read_line_stream

from .helpers import duckdb_frame, mismatch

LINES = "line_id long, file_name string, line_no int, received_at timestamp, line string"


@pytest.fixture(scope="module")
def observations(spark, sf001):
    return spark.read.parquet(f"{sf001}/observations.parquet")


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/obs_lines.parquet")


def split_in_time(lines):
    """Two batches of lines, in order of arrival."""
    middle = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    return lines.where(F.col("received_at") <= F.lit(middle)), lines.where(F.col("received_at") > F.lit(middle)), middle


def test_history_gives_the_archive_of_any_date(spark, observations, lines, sf001):
    versions = archive.archive_versions(observations, lines).cache()
    first, _, middle = split_in_time(lines)
    known = archive.archive_as_known
    assert mismatch(known(versions, dt.datetime(1990, 1, 1)).toPandas(), observations.toPandas()) is None
    assert mismatch(known(versions, middle).toPandas(), archive.updated_archive(observations, first).toPandas()) is None
    assert mismatch(known(versions, dt.datetime(2100, 1, 1)).toPandas(), duckdb_frame(sf001, sql.ARCHIVE_UPDATE)) is None


def test_a_version_lasts_until_the_next_arrival(spark, observations):
    at = [dt.datetime(2024, 5, day) for day in (1, 2, 9)]
    text = "S,20240401,TMAX,{},,,X,"
    rows = [(1, "a", 1, at[1], text.format(1)), (2, "a", 2, at[1], text.format(2)), (3, "b", 1, at[2], text.format(2))]
    found = archive.archive_versions(observations.where("false"), spark.createDataFrame(rows, LINES)).collect()
    assert sorted((r.value, r.valid_from, r.valid_to or at[0]) for r in found) == [(2, at[1], at[2]), (2, at[2], at[0])]


def test_refresh_in_batches(spark, observations, lines, scratch):
    target = f"{scratch}/daily"
    refresh.store_daily(daily_temperatures(observations), target)
    first, second, _ = split_in_time(lines)
    refresh.refresh_daily(spark, target, observations, first)
    between = archive.updated_archive(observations, first)
    refresh.refresh_daily(spark, target, between, second)
    want = daily_temperatures(archive.updated_archive(observations, lines)).toPandas()
    assert mismatch(refresh.read_daily(spark, target).toPandas(), want) is None
    refresh.refresh_daily(spark, target, between, second)
    assert mismatch(refresh.read_daily(spark, target).toPandas(), want) is None


def test_refresh_leaves_other_months_alone(spark, observations, scratch):
    def row(day, element, value):
        return ("S", day, element, value, None, None, None, None)

    days = ["20240105", "20240310", "20240311"]
    obs = spark.createDataFrame([row(d, e, 100) for d in days for e in ("TMAX", "TMIN")], observations.schema)
    target = f"{scratch}/daily"
    refresh.store_daily(daily_temperatures(obs), target)
    january = glob.glob(f"{target}/stored_month=202401/*.parquet")
    flagged = [(1, "a", 1, dt.datetime(2024, 5, 1), f"S,{d},TMAX,100,,X,,") for d in days[1:]]
    refresh.refresh_daily(spark, target, obs, spark.createDataFrame(flagged, LINES))
    assert [r.date for r in refresh.read_daily(spark, target).collect()] == [dt.date(2024, 1, 5)]
    assert glob.glob(f"{target}/stored_month=202401/*.parquet") == january
    refresh.refresh_daily(spark, target, obs, spark.createDataFrame([], LINES))
    assert refresh.read_daily(spark, target).count() == 1


def test_summaries_merge(spark, observations, lines, scratch):
    rows = observations.unionByName(archive.delivered_rows(lines).select(observations.columns))
    usable = rows.where("q_flag is null and station_id is not null and element is not null and value is not null").toPandas()
    usable["month"] = pd.to_datetime(usable["date_int"], format="%Y%m%d", errors="coerce").dt.to_period("M")
    usable = usable[usable["date_int"].str.fullmatch("[0-9]{8}") & usable["month"].notna()]
    for name, part in (("archive", observations), ("delivered", archive.delivered_rows(lines)), ("delivered", archive.delivered_rows(lines))):
        summaries.add_batch(scratch, name, part)
    got = {(r.element, pd.Period(r.month, "M")): r for r in summaries.read_summaries(spark, scratch).collect()}
    groups = dict(list(usable.groupby(["element", "month"])))
    assert set(got) == set(groups)
    for key, own in groups.items():
        values, r = sorted(own["value"]), got[key]
        assert r.n_values == len(values)
        assert [r.p10, r.p50, r.p90] == [values[-(-p * len(values) // 100) - 1] for p in (10, 50, 90)]
        stations = own["station_id"].nunique()
        assert abs(r.n_stations - stations) <= max(1, 0.05 * stations)


def test_silences_survive_a_restart(spark, scratch):
    def line(i, station, day, hour=0, text=",20240101,TMAX,1,,,X,"):
        return (i, "f", i, dt.datetime(2024, 3, 1, hour) + dt.timedelta(day), station + text)

    batches = [
        [line(1, "A", 0), line(2, "B", 0), line(3, " A ", 1), line(4, "﻿C", 1)],
        [line(5, "A", 8), line(6, "B", 6, 23), line(7, "", 8), line(8, "C", 8, 0, ",too,few")],
        [line(9, "A", 9), line(10, "B", 14, 0, "")],
    ]
    want = [
        set(),
        {("A", 1, 8), ("C", 1, None)},
        {("A", 1, 8), ("C", 1, None), ("B", 6, None)},
    ]
    for rows, expected in zip(batches, want, strict=True):
        spark.createDataFrame(rows, LINES).write.mode("append").parquet(f"{scratch}/landing")
        stream = read_line_stream(spark, f"{scratch}/landing")
        silences.start_station_silences(stream, f"{scratch}/sink", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        start = dt.datetime(2024, 3, 1)
        found = [
            (r.station_id, (r.silent_since - start).days, r.resumed_at and (r.resumed_at - start).days)
            for r in silences.read_silences(spark, f"{scratch}/sink").collect()
        ]
        assert len(found) == len(set(found)) and set(found) == expected
    # A batch that ran before is written again with the same result.
    silences.silence_writer(f"{scratch}/sink")(spark.createDataFrame(batches[1], LINES), 1)
    assert silences.read_silences(spark, f"{scratch}/sink").count() == 3


def test_later_rain_changes_no_estimate(spark, sf001, scratch):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    later = F.col("obs_date") >= "2024-01-01"
    changed = readings.withColumn("Rainfall", F.when(later, F.col("Rainfall") * 3 + 1).otherwise(F.col("Rainfall")))
    runs = [rain_trees.run_rain_trees(spark, r, f"{scratch}/{i}") for i, r in enumerate((readings, changed))]
    a, b = ({r.row_id: r.prediction for r in run.collect()} for run in runs)
    assert a == b and len(a) > 5000 and min(a.values()) >= 0
    errors = spark.read.parquet(f"{scratch}/0/errors").first()
    assert errors.model_rmse <= 0.95 * errors.linear_rmse


SESSION = """
import sys
from pyspark.sql import SparkSession
from stationframe.plans import analysis, archive
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
analysis.daily_table_write(spark, sys.argv[2])
archive.archive_update(spark, sys.argv[2])
"""


def test_two_sessions_leave_one_copy(scratch, sf0001):
    for _ in range(2):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        env = os.environ | {"PYTHONPATH": root}
        subprocess.run([sys.executable, "-c", SESSION, scratch, sf0001], check=True, env=env, timeout=300)
    tables = {os.path.relpath(p, scratch).split(os.sep)[2].rsplit("-", 1)[0] for p in glob.glob(f"{scratch}/stationframe/tables/*")}
    assert tables == {"daily_temperatures", "observation_archive"}
    assert len(glob.glob(f"{scratch}/stationframe/tables/*")) == 2
    written = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert written and all("/stationframe/tables/" in p and "/copy=current/" in p for p in written)


def test_trees_learn_from_bounded_cells(spark):
    """Ten times the training rows make no more cells, and cells hold the mean and number of all rows."""
    rows = spark.range(4000).selectExpr(
        "id row_id", "date_add(date'2023-08-01', cast(id % 100 as int)) obs_date", "cast(id % 7 as double) Rainfall",
        "cast(id % 40 as double) AvgTemp", "50D AvgHumidity", "10D + id % 2 AvgWindSpeed",
    )
    many = rows.crossJoin(spark.range(10)).drop("id")
    cells = []
    for training in (rows, many):
        cases = rain_trees.with_features(training)
        found = rain_trees.training_cells(rain_trees.feature_ranges(cases).transform(cases)).toPandas()
        assert found["n"].sum() == training.count()
        assert (found["n"] * found["Rainfall"]).sum() == pytest.approx(training.selectExpr("sum(Rainfall)").first()[0])
        cells.append(len(found))
    assert cells[1] <= cells[0] * 1.1 < 4000


def test_trees_learn_from_single_rows(spark, scratch):
    """One training row is enough, and an endless temperature does no harm."""
    day = "date'{}' obs_date, {}D Rainfall, {} MinTemp, {} MaxTemp, 50D Humidity9am, 50D Humidity3pm, 3D WindSpeed9am, 3D WindSpeed3pm"
    endless = "double('Infinity')"

    def row(i, date, rain, t):
        return spark.sql(f"select {i}L row_id, " + day.format(date, rain, t, t))

    one = row(1, "2023-01-01", 2, "1D").union(row(2, "2024-01-01", 1, "1D"))
    got = rain_trees.run_rain_trees(spark, one, f"{scratch}/one").collect()
    assert [(r.row_id, r.prediction) for r in got] == [(2, pytest.approx(2.0))]
    more = one.union(row(3, "2023-11-01", 4, endless)).union(row(4, "2024-01-02", 4, endless))
    got = rain_trees.run_rain_trees(spark, more, f"{scratch}/more").collect()
    assert len(got) == 2 and all(0 <= r.prediction <= 8 for r in got)
