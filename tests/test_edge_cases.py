"""Small hand-built inputs covering NULLs, repeats, flags, bad dates, leap days and ties."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os

import pytest
from pyspark.sql import functions as F

from stationframe.operators.ranking import spearman_cells
from stationframe.operators.stats import pearson_cells
from stationframe.plans import daily as daily_plan
from stationframe.plans import readings as readings_plan
from stationframe.sources.files import read_observations_csv
from stationframe.sources.lines import malformed_lines, parse_obs_lines

# Made-up delivered lines: duplicates, a flagged row, an empty and a blank flag,
# an unparsable value, an impossible date and a miscased element.
EDGE_CSV = [
    "A,20240229,TMAX,100,,,S,0700",
    "A,20240229,TMAX,120,H,,S,",
    "A,20240229,TMIN,-15,,,S,",
    "A,20240229,PRCP,30,,,S,",
    "A,20241231,TMAX,50,,,S,",
    "A,20241231,TMIN,999,,X,S,",
    'B,20241231,TMAX,10,,"",S,',
    "B,20241231,TMIN,20,,,S,",
    "B,20240101,TMAX,oops,,,S,",
    "B,20240101,TMIN,0,,,S,",
    "C,20230229,TMAX,80,,,S,",
    "C,20230229,TMIN,40,,,S,",
    "C,20240601,TMAX,300,, ,S,",
    "C,20240601,tmin,100,,,S,",
]


@pytest.fixture()
def edge_obs(spark, scratch):
    path = os.path.join(scratch, "edge.csv.gz")
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(EDGE_CSV) + "\n")
    return read_observations_csv(spark, scratch)


def test_edge_csv_reads_every_row(edge_obs):
    rows = edge_obs.collect()
    assert len(rows) == 14
    by_value = {(r.station_id, r.date_int, r.element): r for r in rows if r.value is None}
    assert ("B", "20240101", "TMAX") in by_value
    flags = {r.q_flag for r in rows}
    assert " " in flags and "X" in flags
    assert daily_plan.good_temperature_rows(edge_obs).count() == 10


def test_edge_raw_pivot_and_daily(edge_obs):
    raw = {
        (r.station_id, r.date_int): (r.TMAX, r.TMIN)
        for r in daily_plan.raw_station_day_pivot(edge_obs).collect()
    }
    assert raw == {
        ("A", "20240229"): (11.0, -1.5),
        ("A", "20241231"): (5.0, None),
        ("B", "20240101"): (None, 0.0),
        ("B", "20241231"): (1.0, 2.0),
        ("C", "20230229"): (8.0, 4.0),
    }
    daily = {
        (r.station_id, r.date): (r.TMAX, r.TMIN, r.Month, r.DayOfYear)
        for r in daily_plan.daily_temperatures(edge_obs).collect()
    }
    assert daily == {
        ("A", dt.date(2024, 2, 29)): (11.0, -1.5, 2, 60),
        ("B", dt.date(2024, 12, 31)): (1.0, 2.0, 12, 366),
    }


def test_daily_ignores_row_order_and_partitioning(edge_obs):
    a = sorted(map(tuple, daily_plan.daily_temperatures(edge_obs).collect()))
    shuffled = edge_obs.orderBy(F.rand(7)).repartition(5)
    b = sorted(map(tuple, daily_plan.daily_temperatures(shuffled).collect()))
    assert a == b


# Made-up wide readings: out-of-range humidity, NULLs, NaN, odd label spellings.
WIDE = [
    (1, 10.0, 20.0, 40, 60, 5, 10, 0.0, "Yes"),
    (2, 10.0, 20.0, 120, 60, 5, 10, 1.0, "No"),
    (3, 10.0, 20.0, 110, 100, 5, 10, 1.0, "No"),
    (4, -5.0, 0.0, 100, 100, 0, 0, 2.0, None),
    (5, 0.0, 1.0, 0, 0, 1, 2, 0.0, "yes"),
    (6, 10.0, 20.0, 50, 50, None, 10, 0.0, "No"),
    (7, 10.0, 20.0, 50, 50, 5, 10, None, "No"),
    (8, float("nan"), 20.0, 50, 50, 5, 10, 0.0, "No"),
    (9, 10.0, 20.0, -10, 0, 5, 10, 0.0, "No"),
]
WIDE_SCHEMA = (
    "row_id long, MinTemp double, MaxTemp double, Humidity9am int, Humidity3pm int, "
    "WindSpeed9am int, WindSpeed3pm int, Rainfall double, RainTomorrow string"
)


def test_wide_cleaning_and_reasons(spark):
    wide = spark.createDataFrame(WIDE, WIDE_SCHEMA)
    clean = {
        r.row_id: (r.AvgTemp, r.AvgHumidity, r.AvgWindSpeed)
        for r in readings_plan.clean(wide).collect()
    }
    assert clean == {
        1: (15.0, 50.0, 7.5),
        2: (15.0, 90.0, 7.5),
        4: (-2.5, 100.0, 0.0),
        5: (0.5, 0.0, 1.5),
    }
    reasons = {r.row_id: r.reason for r in readings_plan.rejected(wide).collect()}
    assert reasons == {
        3: "humidity_range",
        6: "missing",
        7: "missing",
        8: "missing",
        9: "humidity_range",
    }
    labels = {
        r.row_id: r.RainTomorrowBinary
        for r in readings_plan.clean(wide)
        .select("row_id", readings_plan.yes_label("RainTomorrow").alias("RainTomorrowBinary"))
        .collect()
    }
    assert labels == {1: 1, 2: 0, 4: 0, 5: 0}


def test_rank_ties_and_correlations(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (4.0, 10.0)], "x double, y double")
    pearson = {(r.col_a, r.col_b): r.r for r in pearson_cells(df, ["x", "y"]).collect()}
    spearman = {(r.col_a, r.col_b): r.r for r in spearman_cells(df, ["x", "y"]).collect()}
    assert pearson[("x", "y")] == pytest.approx(0.973329, abs=1e-6)
    assert spearman[("x", "y")] == pytest.approx(0.948683, abs=1e-6)
    assert spearman[("y", "x")] == spearman[("x", "y")]
    assert pearson[("x", "x")] == 1.0


def test_constant_column_gives_null_off_diagonal(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    cells = {(r.col_a, r.col_b): r.r for r in pearson_cells(df, ["x", "c"]).collect()}
    assert cells[("x", "c")] is None and cells[("c", "x")] is None
    assert cells[("c", "c")] == 1.0
    ranks = {(r.col_a, r.col_b): r.r for r in spearman_cells(df, ["x", "c"]).collect()}
    assert ranks[("x", "c")] is None


def test_spearman_matches_pandas_on_many_ties(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.integers(0, 40, 3000).astype(float),
                        "b": rng.normal(size=3000).round(1)})
    pdf["c"] = pdf["a"] * 0.5 + rng.integers(0, 5, 3000)
    got = {(r.col_a, r.col_b): r.r for r in spearman_cells(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()}
    want = pdf.corr(method="spearman")
    for a in "abc":
        for b in "abc":
            assert got[(a, b)] == pytest.approx(want.loc[a, b], abs=1e-9)


# Made-up delivered lines in every malformed shape the feed shows.
LINES = [
    (1, "f1.csv.gz", 1, "\ufeffXA1,20240101,TMAX,10,,,S,0700\r"),
    (2, "f1.csv.gz", 2, ""),
    (3, "f1.csv.gz", 3, "XA1,20240101,TMIN,-5,,"),
    (4, "f1.csv.gz", 4, "XA1,20240101,TMIN,-5,,,S,,X"),
    (5, "f1.csv.gz", 5, "station_id,date_int,element,value,m_flag,q_flag,s_flag,obs_time"),
    (6, "f1.csv.gz", 6, "XA1,20240101,TMAX, 12,,,S,"),
    (7, "f1.csv.gz", 7, "XA1,20240101,TMAX,99999999999,,,S,"),
    (8, "f1.csv.gz", 8, 'XA1,20240101,TMAX,12,,"",S, '),
    (9, "f1.csv.gz", 9, "\r"),
    (10, "f1.csv.gz", 10, "XA1,2024-03-05,TMAX,-,,,S,"),
]


def test_line_parsing_and_reasons(spark):
    lines = spark.createDataFrame(
        [(i, f, n, dt.datetime(2024, 1, 2), t) for i, f, n, t in LINES],
        "line_id long, file_name string, line_no int, received_at timestamp, line string",
    )
    parsed = {r.line_id: r for r in parse_obs_lines(lines).collect()}
    assert set(parsed) == {1, 3, 4, 5, 6, 7, 8, 10}
    assert parsed[1].station_id == "XA1" and parsed[1].obs_time == "0700" and parsed[1].value == 10
    assert parsed[3].s_flag is None and parsed[3].obs_time is None and parsed[3].value == -5
    assert parsed[4].obs_time is None and parsed[4].s_flag == "S"
    assert parsed[5].value is None
    assert parsed[6].value is None and parsed[7].value is None
    assert parsed[8].q_flag is None and parsed[8].obs_time == " "
    reasons = {r.line_id: r.reason for r in malformed_lines(lines).collect()}
    assert reasons == {
        2: "empty",
        3: "field_count",
        4: "field_count",
        5: "bad_value",
        6: "bad_value",
        7: "bad_value",
        9: "empty",
        10: "bad_value",
    }


def test_least_squares_matches_mllib(spark, sf001):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    clean = readings_plan.clean_table(spark, sf001)
    model = readings_plan.fit_rainfall(clean)
    data = VectorAssembler(inputCols=list(readings_plan.FEATURES), outputCol="f").transform(clean)
    ml = LinearRegression(featuresCol="f", labelCol="Rainfall", solver="normal").fit(data)
    assert model.intercept == pytest.approx(ml.intercept, rel=1e-6, abs=1e-9)
    for ours, theirs in zip(model.coefficients, ml.coefficients):
        assert ours == pytest.approx(theirs, rel=1e-6, abs=1e-9)
    assert not math.isnan(model.intercept)


def test_fit_rejects_empty_and_collinear(spark):
    from stationframe.operators.regression import fit_least_squares

    empty = spark.createDataFrame([], "a double, b double, y double")
    with pytest.raises(ValueError):
        fit_least_squares(empty, ["a", "b"], "y")
    collinear = spark.createDataFrame(
        [(float(i), 2.0 * i, float(i % 3)) for i in range(20)], "a double, b double, y double"
    )
    with pytest.raises(ValueError):
        fit_least_squares(collinear, ["a", "b"], "y")


def test_discovered_pivot_has_one_column_per_code(spark, edge_obs):
    from stationframe.operators.reshape import discover_elements, pivot_discovered

    good = edge_obs.where(F.col("q_flag").isNull())
    assert discover_elements(good) == ["PRCP", "TMAX", "TMIN", "tmin"]
    wide = pivot_discovered(good, ["station_id", "date_int"])
    assert wide.columns == ["station_id", "date_int", "PRCP", "TMAX", "TMIN", "tmin_2"]
    row = wide.where((F.col("station_id") == "A") & (F.col("date_int") == "20240229")).first()
    assert (row["PRCP"], row["TMAX"], row["TMIN"]) == (30.0, 110.0, -15.0)
    spark.conf.set("spark.sql.pivotMaxValues", "3")
    try:
        with pytest.raises(ValueError):
            discover_elements(good)
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")


def test_feature_array_rejects_null_and_nan(spark):
    from stationframe.operators.features import assemble_array

    ok = spark.createDataFrame([(1.0, 2)], "a double, b int")
    assert assemble_array(ok, ["a", "b"]).first().features == [1.0, 2.0]
    for bad in ([(None, 2)], [(float("nan"), 2)]):
        with pytest.raises(Exception):
            assemble_array(spark.createDataFrame(bad, "a double, b int"), ["a", "b"]).collect()


def test_stage_counts_and_quarantine_on_edge_rows(spark, edge_obs, scratch):
    from stationframe.plans import temperature
    from stationframe.plans.quality import rejected_temperature_rows

    edge_obs.write.parquet(os.path.join(scratch, "observations.parquet"))
    counts = {r.stage: r.n for r in temperature.stage_row_counts(spark, scratch).collect()}
    assert counts == {"loaded": 14, "good": 10, "raw_pivot": 5, "daily": 2}
    reasons = sorted(
        (r.station_id, r.date_int, r.element, r.reason)
        for r in rejected_temperature_rows(edge_obs).collect()
    )
    assert reasons == [
        ("A", "20241231", "TMAX", "incomplete_day"),
        ("A", "20241231", "TMIN", "flagged"),
        ("B", "20240101", "TMAX", "no_value"),
        ("B", "20240101", "TMIN", "incomplete_day"),
        ("C", "20230229", "TMAX", "bad_date"),
        ("C", "20230229", "TMIN", "bad_date"),
        ("C", "20240601", "TMAX", "flagged"),
        ("C", "20240601", "tmin", "miscased_element"),
    ]
    hot = temperature.tmin_above_tmax(spark, scratch).collect()
    assert [(r.station_id, r.TMAX, r.TMIN) for r in hot] == [("B", 1.0, 2.0)]


def test_ranks_do_not_depend_on_the_buckets(spark):
    import numpy as np
    import pandas as pd

    from stationframe.operators.ranking import value_ranks

    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"a": rng.integers(0, 500, 4000).astype(float),
                        "b": rng.normal(size=4000).round(2)})
    df = spark.createDataFrame(pdf)
    single = sorted(map(tuple, value_ranks(df, ["a", "b"]).collect()))
    bucketed = sorted(map(tuple, value_ranks(df, ["a", "b"], buckets=16).collect()))
    assert single == bucketed
    want = pdf["a"].rank(method="average")
    got = dict((v, r) for c, v, r in single if c == "a")
    assert all(got[v] == pytest.approx(r) for v, r in zip(pdf["a"], want))


def test_extreme_events_on_built_rows(spark):
    from stationframe.plans.quality import extreme_events

    # Made-up June for one station: 24 mild days around 20 C and one at 40 C, a
    # heavy-rain day, and a -9999 sentinel that must be ignored.
    rows = [("S", f"202406{d:02d}", "TMAX", 190 if d % 2 else 210, None, None, "S", None)
            for d in range(1, 25)]
    rows += [
        ("S", "20240625", "TMAX", 400, None, None, "S", None),
        ("S", "20240610", "PRCP", 612, None, None, "S", None),
        ("S", "20240611", "PRCP", -9999, None, None, "S", None),
        ("S", "20240612", "TMAX", 455, None, "X", "S", None),
    ]
    obs = spark.createDataFrame(
        rows,
        "station_id string, date_int string, element string, value int, m_flag string, "
        "q_flag string, s_flag string, obs_time string",
    )
    events = {(r.date, r.event): r for r in extreme_events(obs).collect()}
    assert set(events) == {
        (dt.date(2024, 6, 25), "extreme_heat"),
        (dt.date(2024, 6, 25), "warm_anomaly"),
        (dt.date(2024, 6, 10), "heavy_precipitation"),
    }
    assert events[(dt.date(2024, 6, 25), "extreme_heat")].value == 40.0
    assert events[(dt.date(2024, 6, 10), "heavy_precipitation")].value == pytest.approx(61.2)
    assert events[(dt.date(2024, 6, 25), "warm_anomaly")].threshold < 40.0
