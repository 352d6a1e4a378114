"""Streaming jobs: late and re-sent lines, restarts without loss or double counting."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationframe.sources.files import complete_copies
from stationframe.sources.lines import parse_obs_lines
from stationframe.plans.daily import daily_temperatures, monthly_means
from stationframe.streaming import feed

T0 = dt.datetime(2024, 1, 2, 4, 0)

# Made-up delivered lines in three arrival waves; the third holds a line months late
# for a day already emitted, and a verbatim re-send.
WAVES = [
    [
        (1, "d1.csv.gz", 1, T0, "XA1,20240101,TMAX,100,,,S,"),
        (2, "d1.csv.gz", 2, T0, "XA1,20240101,TMIN,-20,,,S,"),
        (3, "d1.csv.gz", 3, T0, "XB1,20240101,TMAX,50,,,S,"),
        (4, "d1.csv.gz", 4, T0, ""),
    ],
    [
        (5, "d2.csv.gz", 1, T0 + dt.timedelta(days=1), "XB1,20240101,TMIN,10,,,S,"),
        (6, "d2.csv.gz", 2, T0 + dt.timedelta(days=1), "XA1,20240102,TMAX,80,,,S,"),
        (7, "d2.csv.gz", 3, T0 + dt.timedelta(days=1), "XA1,20240102,TMIN,oops,,,S,"),
    ],
    [
        (8, "late.csv.gz", 1, T0 + dt.timedelta(days=200), "XA1,20240101,TMAX,140,,,S,"),
        (9, "resend.csv.gz", 1, T0 + dt.timedelta(days=201), "XB1,20240101,TMIN,10,,,S,"),
        (10, "resend.csv.gz", 2, T0 + dt.timedelta(days=201), "XA1,20240102,TMIN,-5,,,S,"),
    ],
]
SCHEMA = "line_id long, file_name string, line_no int, received_at timestamp, line string"


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)


def _run_waves(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    for rows in WAVES:
        _land(spark, landing, rows)
        query = start(feed.read_line_stream(spark, landing))
        query.awaitTermination()
        query.stop()
    # A restart with nothing new must change nothing.
    query = start(feed.read_line_stream(spark, landing))
    query.awaitTermination()
    query.stop()


def _batch_lines(spark):
    return spark.createDataFrame([r for rows in WAVES for r in rows], SCHEMA)


@pytest.mark.parametrize("snapshot_every, snapshots", [(100, []), (2, ["1"]), (1, ["0", "1", "2"])])
def test_daily_state_counts_late_and_resent_lines_once(spark, scratch, snapshot_every, snapshots):
    sink, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _run_waves(
        spark,
        scratch,
        lambda s: feed.start_daily_temperatures(
            s, sink, ckpt, available_now=True, snapshot_every=snapshot_every
        ),
    )
    assert sorted(complete_copies(spark, feed.snapshots_path(sink))) == snapshots
    got = {(r.station_id, r.date): (r.TMAX, r.TMIN) for r in feed.read_daily(spark, sink).collect()}
    assert got == {
        ("XA1", dt.date(2024, 1, 1)): (12.0, -2.0),
        ("XB1", dt.date(2024, 1, 1)): (5.0, 1.0),
        ("XA1", dt.date(2024, 1, 2)): (8.0, -0.5),
    }
    batch = daily_temperatures(parse_obs_lines(_batch_lines(spark)).drop("line_id", "file_name", "received_at"))
    assert sorted(map(tuple, feed.read_daily(spark, sink).collect())) == sorted(map(tuple, batch.collect()))
    monthly = feed.read_monthly_means(spark, sink).collect()
    want = monthly_means(batch).collect()
    assert sorted(map(tuple, monthly)) == sorted(map(tuple, want))


def test_parsed_table_appends_each_line_once(spark, scratch):
    table, ckpt = os.path.join(scratch, "parsed"), os.path.join(scratch, "ckpt")
    _run_waves(
        spark, scratch, lambda s: feed.start_parsed_observations(s, table, ckpt, available_now=True)
    )
    ids = [r.line_id for r in spark.read.parquet(table).select("line_id").collect()]
    assert sorted(ids) == [1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_rejection_counts_per_file(spark, scratch):
    sink, ckpt = os.path.join(scratch, "files"), os.path.join(scratch, "ckpt")
    _run_waves(
        spark, scratch, lambda s: feed.start_rejection_counts(s, sink, ckpt, available_now=True)
    )
    got = {r.file_name: (r.n_lines, r.n_malformed) for r in feed.read_rejection_counts(spark, sink).collect()}
    assert got == {
        "d1.csv.gz": (4, 1),
        "d2.csv.gz": (3, 1),
        "late.csv.gz": (1, 0),
        "resend.csv.gz": (2, 0),
    }
    first = feed.read_rejection_counts(spark, sink).where(F.col("file_name") == "d2.csv.gz").first()
    assert first.first_received == T0 + dt.timedelta(days=1)


def test_readers_take_old_batches_from_the_snapshot(spark, scratch):
    """Readers skip the batches before a snapshot, and a replayed batch changes nothing."""
    sink = os.path.join(scratch, "sink")
    write = feed.versioned_writer(sink, ["k"], snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v int"), i)
    write(spark.createDataFrame(batches[1], "k string, v int"), 1)
    # Made-up damage: if the first batch were read again, its wrong value would show.
    spark.createDataFrame([("d", 9)], "k string, v int").write.mode("overwrite").parquet(f"{sink}/batch_id=0")
    got = feed.latest_versions(spark, sink, ["k"]).collect()
    assert sorted(map(tuple, got)) == [("a", 2), ("b", 1), ("c", 3)]
