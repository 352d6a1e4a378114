"""The strict day parse agrees with Python's calendar on arbitrary short texts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stationframe.functions.dates import day_of_year, month_of, parse_compact_date


def _python_parse(text):
    if text is None or len(text) != 8 or not text.isascii() or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789", min_size=8, max_size=8),
    st.builds(
        lambda y, m, d: f"{y:04d}{m:02d}{d:02d}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
    ),
    st.text(alphabet="0123456789- ", min_size=0, max_size=10),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "date_int string")
    got = [r.d for r in df.select(parse_compact_date("date_int").alias("d")).collect()]
    assert got == [_python_parse(v) for v in values]


def test_calendar_fields(spark):
    df = spark.createDataFrame(
        [("20241231",), ("20231231",), ("20240229",), ("20240101",)], "date_int string"
    ).select(parse_compact_date("date_int").alias("d"))
    rows = df.select(month_of("d").alias("m"), day_of_year("d").alias("doy")).collect()
    assert [(r.m, r.doy) for r in rows] == [(12, 366), (12, 365), (2, 60), (1, 1)]
