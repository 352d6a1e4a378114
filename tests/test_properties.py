"""Properties that must hold on the real tables: reproducibility, partitions, bounds."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from stationframe.operators.ranking import dense_positions
from stationframe.operators.sampling import bernoulli_sample, capped
from stationframe.plans import readings, temperature
from stationframe.plans.daily import daily_temperatures

from .helpers import duckdb_frame


def _within_binomial(c: int, f: float, n: int) -> bool:
    return abs(c - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


@pytest.fixture(scope="module")
def daily(spark, sf001):
    return temperature.daily_table(spark, sf001).checkpoint()


def test_sample_is_reproducible_and_sized(spark, sf001, daily):
    n = daily.count()
    a = temperature.sample_rows(spark, sf001)
    shuffled = spark.read.parquet(f"{sf001}/observations.parquet").repartition(13).orderBy(F.rand(1))
    b = bernoulli_sample(daily_temperatures(shuffled), 0.1, 42, ["station_id", "date"])
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b
    assert _within_binomial(len(rows_a), 0.1, n)


def test_scatter_cap_is_a_subset_of_the_sample(spark, daily):
    sample = bernoulli_sample(daily, 0.1, 42, ["station_id", "date"])
    capped_rows = capped(sample, 100, 42, ["station_id", "date"]).collect()
    keys = {(r.station_id, r.date) for r in sample.collect()}
    assert len(capped_rows) == 100
    assert {(r.station_id, r.date) for r in capped_rows} <= keys
    again = capped(sample.repartition(3), 100, 42, ["station_id", "date"]).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, capped_rows))


def test_split_is_disjoint_exhaustive_and_sized(spark, sf001):
    split = readings.train_test_split(spark, sf001)
    clean = readings.clean_readings(spark, sf001)
    assert split.count() == clean.count() == split.select("row_id").distinct().count()
    n = split.count()
    test_rows = split.where(F.col("split") == "test").count()
    assert _within_binomial(test_rows, 0.2, n)


def test_sort_positions_are_a_permutation(spark, sf001):
    rows = temperature.sort_rows(spark, sf001).select("pos", "Month").collect()
    positions = [r.pos for r in rows]
    assert sorted(positions) == list(range(1, len(rows) + 1))
    by_pos = sorted(rows, key=lambda r: r.pos)
    assert all(a.Month <= b.Month for a, b in zip(by_pos, by_pos[1:]))


def test_dense_positions_with_one_hot_value(spark):
    df = spark.range(5000).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).alias("g"),
    )
    rows = dense_positions(df, "g", ["k"]).collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    ones = [r.pos for r in rows if r.g == 1]
    assert max(ones) == 4500


def test_histogram_counts_every_row(spark, sf001, daily):
    hist = temperature.histogram(spark, sf001).collect()
    assert len(hist) == 30
    assert sum(r.n for r in hist) == daily.count()
    assert hist[0].bin_lo == pytest.approx(daily.agg(F.min("TMAX")).first()[0])


def test_histogram_of_a_constant_is_bin_zero(spark):
    from stationframe.operators.stats import equal_width_histogram

    df = spark.createDataFrame([(3.5,)] * 7, "x double")
    hist = {r.bin: r.n for r in equal_width_histogram(spark, df, "x", 30).collect()}
    assert hist[0] == 7 and sum(hist.values()) == 7


def test_quantiles_within_rank_error(spark, sf001, daily):
    xs = sorted(r.TMAX for r in daily.select("TMAX").collect())
    n = len(xs)
    for r in temperature.approx_tmax_quantiles(spark, sf001).collect():
        target = math.ceil(r.q * n)
        ks = [i + 1 for i, x in enumerate(xs) if x == r.tmax]
        assert ks and min(abs(k - target) for k in ks) <= 0.01 * n + 1


def test_approx_station_day_count_within_five_percent(spark, sf001):
    exact = duckdb_frame(
        sf001,
        "SELECT count(*) AS n FROM (SELECT DISTINCT station_id, date_int FROM observations "
        "WHERE q_flag IS NULL AND element IN ('TMAX','TMIN') AND station_id IS NOT NULL "
        "AND date_int IS NOT NULL)",
    )["n"][0]
    est = temperature.approx_station_day_count(spark, sf001).first().n_est
    assert abs(est - exact) <= 0.05 * exact


def test_limit_rows_returns_distinct_daily_rows(spark, sf001, daily):
    rows = temperature.limit_rows(spark, sf001).collect()
    assert len(rows) == min(5000, daily.count())
    assert len({(r.station_id, r.date) for r in rows}) == len(rows)


def test_classifier_is_accurate_and_calibrated(spark, sf001):
    import numpy as np

    pdf = readings.rain_tomorrow_classifier(spark, sf001).toPandas()
    assert pdf["probability"].between(0, 1).all()
    labels, probs = pdf["label"].to_numpy(), pdf["probability"].to_numpy()
    pos, neg = probs[labels == 1], probs[labels == 0]
    # Area under the ROC curve as the share of correctly ordered (positive, negative) pairs.
    order = np.argsort(np.concatenate([pos, neg]), kind="mergesort")
    ranks = np.empty(len(order))
    ranks[order] = np.arange(1, len(order) + 1)
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.75
    assert abs(probs.mean() - labels.mean()) <= 0.05


def test_extreme_events_are_well_formed(spark, sf001):
    events = temperature.load_observations(spark, sf001)
    from stationframe.plans.quality import extreme_events

    rows = extreme_events(events).collect()
    assert rows
    for r in rows:
        if r.event in ("extreme_heat", "heavy_precipitation", "heavy_snowfall", "damaging_wind_gust", "warm_anomaly"):
            assert r.value >= r.threshold
        else:
            assert r.value <= r.threshold


def test_tmax_histogram_sample_is_bounded(spark, sf001, daily):
    hist = temperature.tmax_histogram_sampled(spark, sf001).collect()
    total = sum(r.n for r in hist)
    assert len(hist) == 30 and 0 < total <= 5000


def test_arrival_delays_cover_every_dated_line(spark, sf001):
    from stationframe.plans.quality import arrival_delays
    from stationframe.plans.sql import PARSE_OBS_LINES

    rows = arrival_delays(spark, sf001).collect()
    want = duckdb_frame(
        sf001,
        f"SELECT count(*) AS n FROM ({PARSE_OBS_LINES}) "
        "WHERE regexp_full_match(date_int, '[0-9]{8}') AND try_strptime(date_int, '%Y%m%d') IS NOT NULL",
    )["n"][0]
    assert sum(r.n_lines for r in rows) == want
    for r in rows:
        assert r.p50_delay <= r.p90_delay <= r.p99_delay <= r.max_delay
        assert 0 <= r.n_late <= r.n_lines


def test_quantiles_are_exact_and_order_free(spark, sf001, daily):
    import numpy as np

    from stationframe.operators.ranking import exact_quantiles

    xs = np.sort(np.array([r.TMAX for r in daily.select("TMAX").collect()]))
    got = {r.q: r.tmax for r in temperature.approx_tmax_quantiles(spark, sf001).collect()}
    for q, v in got.items():
        assert v == xs[max(1, math.ceil(q * len(xs))) - 1]
    shuffled = daily.orderBy(F.rand(5)).repartition(7)
    again = {r.q: r.value for r in exact_quantiles(shuffled, "TMAX", list(got)).collect()}
    assert again == got
