"""Spells, breaks, trends, return levels and similar stations against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from stationframe.plans import climate, similarity
from stationframe.plans.daily import daily_temperatures

DAILY = "station_id string, date date, TMAX double, TMIN double, Month int, DayOfYear int"
START = dt.date(2020, 1, 1)


def daily_rows(station, tmax, first=START):
    days = [first + dt.timedelta(i) for i in range(len(tmax))]
    return [(station, d, float(t), float(t) - 8, d.month, d.timetuple().tm_yday) for d, t in zip(days, tmax) if t is not None]


@pytest.fixture(scope="module")
def daily(spark, sf001):
    return daily_temperatures(spark.read.parquet(f"{sf001}/observations.parquet")).toPandas().sort_values(["station_id", "date"])


def plain_runs(days, least):
    """Runs of (date, value) pairs on consecutive dates, by a loop."""
    runs = []
    for date, value in days:
        if runs and (date - runs[-1][-1][0]).days == 1:
            runs[-1].append((date, value))
        else:
            runs.append([(date, value)])
    return [r for r in runs if len(r) >= least]


def plain_break(own):
    """Best step of a station by a least-squares fit for every candidate day."""
    own = own.sort_values("date")
    w = 2 * np.pi * own["DayOfYear"].to_numpy() / 365.25
    x, y = np.column_stack([np.ones(len(own)), np.cos(w), np.sin(w)]), own["TMAX"].to_numpy()
    base = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()
    best = None
    for b in range(60, len(own) - 59):
        full = np.column_stack([x, np.arange(len(own)) >= b])
        beta = np.linalg.lstsq(full, y, rcond=None)[0]
        rest = ((y - full @ beta) ** 2).sum()
        if best is None or rest < best[0] - 1e-9:
            best = rest, own["date"].iloc[b], beta[3]
    return best[1], best[2], (len(own) - 4) * (base - best[0]) / best[0]


def test_breaks_match_a_fit_of_every_day(spark, sf001, daily):
    got = {r.station_id: r for r in climate.temperature_breaks(spark, sf001).collect()}
    sizes = daily.groupby("station_id")["date"].agg(["count", lambda d: (d.max() - d.min()).days])
    assert set(got) == set(sizes[(sizes["count"] >= 180) & (sizes.iloc[:, 1] >= 365)].index)
    for station in sorted(got)[:12]:
        day, shift, strength = plain_break(daily[daily["station_id"] == station])
        r = got[station]
        assert r.break_date == day and math.isclose(r.shift, shift, rel_tol=1e-6) and math.isclose(r.strength, strength, rel_tol=1e-6)


def test_planted_breaks_are_found(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(6):
        wave = 12 - 9 * np.cos(2 * np.pi * np.arange(900) / 365.25) + rng.normal(0, 2, 900)
        rows += daily_rows(f"steady{i}", wave) + daily_rows(f"moved{i}", wave + 2.5 * (np.arange(900) >= 300 + 50 * i))
    rows += daily_rows("constant", [5.0] * 900) + daily_rows("short", range(100))
    found = {r.station_id: r for r in climate.find_breaks(spark.createDataFrame(rows, DAILY)).collect()}
    assert len(found) == 12
    for i in range(6):
        assert not found[f"steady{i}"].is_break
        moved = found[f"moved{i}"]
        assert moved.is_break and abs((moved.break_date - START).days - 300 - 50 * i) <= 30 and abs(moved.shift - 2.5) < 1


def plain_trend(own):
    slopes, variance = [], 0.0
    for _, month in own.groupby("Month"):
        values = month.groupby("year")["TMAX"].mean()
        m = len(values)
        for (y1, a), (y2, b) in itertools.combinations(values.items(), 2):
            slopes.append(0.0 if abs(a - b) <= 1e-9 else (b - a) / (y2 - y1))
        ties = values.round(7).value_counts()
        variance += (m * (m - 1) * (2 * m + 5) - (ties * (ties - 1) * (2 * ties + 5)).sum()) / 18
    s = int(np.sign(slopes).sum())
    return len(slopes), float(np.median(slopes)), s, (s - np.sign(s)) / math.sqrt(variance) if s else 0.0


def test_trends_match_a_plain_computation(spark):
    rng = np.random.default_rng(6)
    series = {"warming": rng.normal(0, 1, 2500) + np.arange(2500) / 365, "ties": np.repeat([3.0, 3.0, 4.0, 3.0, 5.0], 366)}
    rows = [r for name, values in series.items() for r in daily_rows(name, values)]
    got = {r.station_id: r for r in climate.find_trends(spark.createDataFrame(rows + daily_rows("one year", range(200)), DAILY)).collect()}
    table = pd.DataFrame(rows, columns=["station_id", "date", "TMAX", "TMIN", "Month", "DayOfYear"])
    table["year"] = [d.year for d in table["date"]]
    assert set(got) == set(series)
    for name, own in table.groupby("station_id"):
        r = got[name]
        assert np.allclose((r.n_slopes, r.trend, r.s, r.z), plain_trend(own), atol=1e-9), name
    assert abs(got["warming"].trend - 1) < 0.2 and got["warming"].z > 3


@pytest.mark.parametrize("shape", [-0.2, 0.0, 0.15])
def test_return_levels_recover_known_parameters(spark, shape):
    rng = np.random.default_rng(7)
    u = -np.log(rng.random(6000))
    draws = 20 + 6 * ((1 - u**shape) / shape if shape else -np.log(u))
    rain = [("S", dt.date(1000 + i // 12, i % 12 + 1, 5), float(x)) for i, x in enumerate(draws)]
    rain += [("few", dt.date(2000, m, 1), float(m % 2)) for m in range(1, 13)] + [("short", dt.date(2000, 1, 1), 1.0)]
    got = {r.station_id: r for r in climate.find_return_levels(spark.createDataFrame(rain, "station_id string, date date, rain double")).collect()}
    for level, p in ((got["S"].level_10y, 1 / 120), (got["S"].level_50y, 1 / 600)):
        y = -math.log(1 - p)
        true = 20 + 6 * ((1 - y**shape) / shape if shape else -math.log(y))
        assert abs(level - true) < 0.12 * true
    assert set(got) == {"S", "few"} and got["few"].level_10y is None and got["few"].n_months == 12


def test_similar_stations_are_found(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 100)
    rng = np.random.default_rng(8)
    n, month = 2000, np.arange(12)
    level, swing = rng.normal(12, 8, (n, 1)), rng.uniform(0, 15, (n, 1))
    high = level - swing * np.cos(2 * np.pi * month / 12) + rng.normal(0, 0.3, (n, 12))
    high[:300] = high[0]
    x = np.hstack([high, high - rng.uniform(5, 12, (n, 1))])
    x[:300] = x[0]
    profiles = spark.createDataFrame([(f"s{i}", v.tolist()) for i, v in enumerate(x)], "station_id string, profile array<double>")
    got = similarity.nearest_profiles(profiles, n).toPandas()
    assert len(got) == 5 * n and (got.groupby("station_id")["similar_id"].nunique() == 5).all()
    a, b = (x[got[c].str[1:].astype(int)] for c in ("station_id", "similar_id"))
    assert np.allclose(got["distance"], np.sqrt(((a - b) ** 2).mean(axis=1)))
    fifth = [np.sort(np.sqrt(((x - v) ** 2).mean(axis=1)))[5] for v in x]
    hits = got["distance"] <= np.array(fifth)[got["station_id"].str[1:].astype(int)] + 1e-9
    assert hits.mean() >= 0.9


def test_few_stations_and_none(spark):
    rows = [(s, [float(i)] * 24) for i, s in enumerate("abc")]
    profiles = spark.createDataFrame(rows, "station_id string, profile array<double>")
    got = similarity.nearest_profiles(profiles, 3).where("station_id = 'a'").orderBy("rank").collect()
    assert [(r.rank, r.similar_id, r.distance) for r in got] == [(1, "b", 1.0), (2, "c", 2.0)]
