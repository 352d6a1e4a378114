"""Row filters: quality, element membership, completeness and valid ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.functions.quality import is_element, passed_quality
from stationframe.sources.schemas import TEMPERATURE_ELEMENTS


def filter_quality(df: DataFrame, flag: str = "q_flag") -> DataFrame:
    """Keep rows whose quality flag is NULL; every column and repeat is kept."""
    return df.where(passed_quality(flag))


def filter_elements(
    df: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS, col: str = "element"
) -> DataFrame:
    """Keep rows whose element is exactly one of ``elements`` (case and spaces matter)."""
    return df.where(is_element(elements, col))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating column, in any column, keys included."""
    return df.dropna(how="any")


def drop_missing_subset(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def filter_valid_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``, bounds inclusive; NULL fails."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))
