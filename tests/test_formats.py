"""Format conversions: lossless round trips, skip-if-complete, redo-if-incomplete."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from stationframe.plans import formats
from stationframe.sources import files

from .test_edge_cases import EDGE_CSV


@pytest.fixture()
def csv_dir(scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(os.path.join(folder, "2024"))
    half = len(EDGE_CSV) // 2
    for name, lines in (("a.csv.gz", EDGE_CSV[:half]), ("2024/b.csv.gz", EDGE_CSV[half:])):
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def test_conversion_is_lossless_and_rerunnable(spark, csv_dir, scratch):
    parquet, orc = os.path.join(scratch, "p"), os.path.join(scratch, "o")
    assert formats.convert_feed(spark, csv_dir, parquet, orc) == {"parquet": "written", "orc": "written"}
    assert formats.convert_feed(spark, csv_dir, parquet, orc) == {"parquet": "skipped", "orc": "skipped"}
    rows = {
        fmt: sorted(map(tuple, files.read_copy(spark, fmt, path).collect()), key=repr)
        for fmt, path in (("csv", csv_dir), ("parquet", parquet), ("orc", orc))
    }
    assert len(rows["csv"]) == len(EDGE_CSV)
    assert rows["csv"] == rows["parquet"] == rows["orc"]
    counts = {r.format: r.n_rows for r in formats.format_conversion(spark, csv_dir, parquet, orc).collect()}
    assert counts == {"csv": 14, "parquet": 14, "orc": 14}


def test_parity_and_roundtrip_agree(spark, csv_dir, scratch):
    parquet, orc = os.path.join(scratch, "p"), os.path.join(scratch, "o")
    parity = formats.format_comparison(spark, csv_dir, parquet, orc).collect()
    assert {(r.n_rows, r.tmax_sum, r.tmin_sum) for r in parity} == {(5, 25.0, 4.5)}
    check = formats.format_roundtrip_check(spark, {"csv": csv_dir, "parquet": parquet, "orc": orc})
    assert check.count() == 3


def test_roundtrip_reports_mismatch(spark, csv_dir, scratch):
    parquet = os.path.join(scratch, "p")
    files.csv_to_parquet(spark, csv_dir, parquet)
    shorter = os.path.join(scratch, "short")
    files.read_parquet(spark, parquet).limit(3).write.parquet(shorter)
    with pytest.raises(formats.RoundTripMismatch):
        formats.format_roundtrip_check(spark, {"csv": csv_dir, "parquet": shorter})


def test_write_if_absent_three_runs(spark, sf0001, scratch):
    src = spark.read.parquet(f"{sf0001}/observations.parquet")
    n = src.count()
    target = os.path.join(scratch, "copy")
    assert files.write_if_absent(spark, src, target, "parquet") == "written"
    assert files.write_if_absent(spark, src, target, "parquet") == "skipped"
    assert spark.read.parquet(target).count() == n
    # Leave the target as an interrupted write would: data files but no marker.
    os.remove(os.path.join(target, files.SUCCESS_MARKER))
    assert not files.is_complete_copy(spark, target)
    assert files.write_if_absent(spark, src, target, "parquet") == "written"
    assert spark.read.parquet(target).count() == n


def test_missing_source_fails_and_writes_nothing(spark, scratch):
    target = os.path.join(scratch, "never")
    with pytest.raises(AnalysisException):
        files.csv_to_parquet(spark, os.path.join(scratch, "absent"), target)
    assert not os.path.exists(target)


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        files.read_copy(spark, "avro", scratch)


def test_partitioned_copy_keeps_every_row(spark, csv_dir, scratch):
    target = os.path.join(scratch, "by_element")
    assert files.csv_to_parquet(spark, csv_dir, target, partition_by=["element"]) == "written"
    back = files.read_parquet(spark, target)
    assert back.count() == len(EDGE_CSV)
    listing = os.listdir(target)
    assert "_SUCCESS" in listing and "element=PRCP" in listing and "element=TMAX" in listing
