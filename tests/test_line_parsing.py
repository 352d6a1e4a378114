"""The line parser agrees with Spark's CSV reader on random delivered lines."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from hypothesis import example, given, settings
from hypothesis import strategies as st

from stationframe.sources.files import read_observations_csv
from stationframe.sources.lines import parse_obs_lines

# Made-up field texts in the shapes the feed delivers: codes, numbers, blanks,
# quoted empties, signs, decimals and out-of-range integers.
field = st.one_of(
    st.sampled_from(["", '""', " ", "TMAX", "tmin", "XA100000001", "20240229", "-", "oops",
                     "12.5", "1e3", "NaN", "2147483647", "2147483648", "-2147483648", "0700"]),
    st.integers(-10**12, 10**12).map(str),
    st.text(alphabet="abcXYZ019 |;é", min_size=1, max_size=6),
)
line = st.builds(
    lambda fields, bom, cr: ("﻿" if bom else "") + ",".join(fields) + ("\r" if cr else ""),
    st.lists(field, min_size=1, max_size=10),
    st.booleans(),
    st.booleans(),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(line, min_size=1, max_size=30))
@example([" ", "A,20240101,TMAX,1,,,S,"])
def test_parse_matches_csv_reader(spark, lines):
    lines = [t for t in lines if t.replace("\r", "").replace("﻿", "") != ""]
    if not lines:
        return
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with gzip.open(os.path.join(folder, "f.csv.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write("".join(t + "\n" for t in lines))
    by_reader = sorted(map(tuple, read_observations_csv(spark, folder).collect()), key=repr)
    rows = [(i, "f.csv.gz", i + 1, dt.datetime(2024, 1, 1), t) for i, t in enumerate(lines)]
    frame = spark.createDataFrame(
        rows, "line_id long, file_name string, line_no int, received_at timestamp, line string"
    )
    by_parser = sorted(
        map(tuple, parse_obs_lines(frame).drop("line_id", "file_name", "received_at").collect()),
        key=repr,
    )
    assert by_parser == by_reader
