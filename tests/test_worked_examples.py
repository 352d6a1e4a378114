"""Results worked out by hand on a few built rows, and how written tables behave on reruns."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationframe.operators.ranking import dense_positions
from stationframe.operators.reshape import column_names, pivot_discovered
from stationframe.operators.stats import equal_width_histogram, strength_label
from stationframe.plans import analysis, quality, temperature
from stationframe.sources.schemas import OBSERVATION_SCHEMA


def observation(station, day, element, value, q_flag=None):
    return station, day, element, value, None, q_flag, "S", None


def write_observations(spark, folder, rows):
    path = f"{folder}/observations.parquet"
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.mode("overwrite").parquet(path)
    return folder


def station_days(station, n, tmax=100):
    return [
        observation(station, f"202301{d:02d}", element, value)
        for d in range(1, n + 1)
        for element, value in (("TMAX", tmax + d), ("TMIN", 10))
    ]


def test_codes_that_differ_in_case_are_written_as_columns(spark, scratch):
    rows = [("A", "TMIN", 1), ("A", "tmin", 2), ("A", "TMIN ", 3), ("A", "tmin", 4), ("B", "TMIN", 5)]
    wide = pivot_discovered(spark.createDataFrame(rows, "station_id string, element string, value int"), ["station_id"])
    wide.write.parquet(f"{scratch}/wide")
    back = spark.read.parquet(f"{scratch}/wide").orderBy("station_id")
    assert back.columns == ["station_id", "TMIN", "TMIN ", "tmin_2"]
    assert [tuple(r) for r in back.collect()] == [("A", 1.0, 3.0, 3.0), ("B", 5.0, None, None)]


def test_column_names_avoid_keys_and_each_other():
    assert column_names(["A", "a", "a_2", "Key"], ["key"]) == ["A", "a_3", "a_2", "Key_2"]


def test_positions_keep_null_order_values(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3), (None, 4), (2, 5)], "g int, k int")
    got = [(r.g, r.pos) for r in dense_positions(df, "g", ["k"]).orderBy("pos").collect()]
    assert got == [(None, 1), (None, 2), (1, 3), (2, 4), (2, 5)]


def test_daily_tables_of_two_inputs_and_reruns(spark, scratch):
    first = write_observations(spark, f"{scratch}/a", station_days("A", 3))
    second = write_observations(spark, f"{scratch}/b", station_days("B", 5))
    kept = analysis.daily_table_write(spark, first)
    assert analysis.daily_table_write(spark, second).count() == 5
    assert kept.count() == 3
    assert analysis.daily_table_write(spark, first).count() == 3

    target = f"{scratch}/table"
    source = f"{first}/observations.parquet"
    assert analysis.write_daily_table(spark, source, target).count() == 3
    broken = spark.read.parquet(source).withColumn("value", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(analysis, "_read_input", lambda *_: broken)
        with pytest.raises(Exception, match="broken"):
            analysis.write_daily_table(spark, source, target)
    assert spark.read.parquet(target).count() == 3
    write_observations(spark, f"{scratch}/a", station_days("A", 0) + [observation("A", "20230101", "TMAX", 1)])
    assert analysis.write_daily_table(spark, source, target).count() == 0


def test_arrival_delays_do_not_depend_on_the_session_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(tuple, quality.arrival_delays(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1]


def test_element_quality_summary_counts(spark, scratch):
    rows = [
        observation("A", "20230105", "PRCP", -9999),
        observation("A", "20230120", "PRCP", None, " "),
        observation("A", "20230120", "prcp", 4),
        observation("A", "20230229", None, 4, "X"),
    ]
    got = quality.element_quality_summary(spark, write_observations(spark, scratch, rows)).collect()
    assert {tuple(r) for r in got} == {
        ("PRCP", dt.date(2023, 1, 1), 2, 0.5, 0.5, 1),
        ("prcp", dt.date(2023, 1, 1), 1, 0.0, 0.0, 0),
        (None, None, 1, 1.0, 0.0, 0),
    }


def test_seasonal_cycle_recovers_a_known_wave(spark, scratch):
    rows = []
    for i in range(365):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        wave = 120 - 80 * math.cos(2 * math.pi * (i + 1) / 365.25)
        for station, value in (("WAVE", round(wave * 100)), ("FLAT", 50)):
            rows += [observation(station, f"{day:%Y%m%d}", e, value) for e in ("TMAX", "TMIN")]
    rows += station_days("SHORT", 4)
    got = {r.station_id: r for r in temperature.seasonal_cycle(spark, write_observations(spark, scratch, rows)).collect()}
    wave = got["WAVE"]
    assert (wave.n_days, round(wave.level), round(wave.cos_coef), round(wave.amplitude)) == (365, 1200, -800, 800)
    assert wave.r2 == pytest.approx(1, abs=1e-6)
    assert got["FLAT"].r2 is None and got["FLAT"].level == pytest.approx(5)
    assert tuple(got["SHORT"]) == ("SHORT", 4, None, None, None, None, None)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 1, 4, 9, 10)], "v double")
    got = [(r.bin_lo, r.bin_hi, r.n) for r in equal_width_histogram(spark, df, "v", 5).orderBy("bin").collect()]
    assert got == [(0, 2, 3), (2, 4, 0), (4, 6, 1), (6, 8, 0), (8, 10, 2)]


def test_strength_labels_at_their_limits(spark):
    df = spark.createDataFrame([(0.81,), (0.8,), (0.5,), (-0.9,)], "r double")
    got = [r[0] for r in df.select(strength_label(F.col("r"))).collect()]
    assert got == ["high", "moderate", None, None]
