"""Batch jobs over the raw delivered feed lines (``obs_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationframe.sources.lines import parse_obs_lines as parse_lines
from stationframe.sources.tables import read_table


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_lines")


def parse_obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty delivered line as a typed observation row with its delivery identity."""
    return parse_lines(load_lines(spark, data_dir))
