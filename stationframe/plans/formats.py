"""Jobs over the CSV, Parquet and ORC copies of the observation feed.

Conversion makes the columnar copies (CSV to Parquet, then Parquet to ORC) and
skips a copy that is already complete. Parity runs the same quality filter and
raw station-day pivot on each copy; the round-trip check compares row-level
counts and checksums. Both return every figure computed, not just counted, so
the copies are compared on their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.plans.daily import raw_station_day_pivot
from stationframe.sources.files import (
    FORMATS,
    csv_to_parquet,
    parquet_to_orc,
    read_copy,
    read_orc,
)
from stationframe.sources.tables import fresh_dir, table_path


def convert_feed(spark: SparkSession, csv_path: str, parquet_path: str, orc_path: str) -> dict:
    """Make the Parquet copy from the CSV files and the ORC copy from Parquet.

    A copy whose target is complete is skipped, and a target left incomplete by a
    failed write is redone. A missing CSV source fails before anything is written.
    Returns the action per copy ('written' or 'skipped').
    """
    return {
        "parquet": csv_to_parquet(spark, csv_path, parquet_path),
        "orc": parquet_to_orc(spark, parquet_path, orc_path),
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def copy_row_counts(spark: SparkSession, copies: dict[str, str]) -> DataFrame:
    """Rows read back from each copy: ``format, n_rows``."""
    return _union(
        [
            read_copy(spark, fmt, path).select(
                F.lit(fmt).alias("format"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
            )
            for fmt, path in copies.items()
        ]
    )


def pivot_checksums(obs: DataFrame) -> DataFrame:
    """Rows of the raw station-day pivot and sums of its non-NULL TMAX and TMIN."""
    return raw_station_day_pivot(obs).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("TMAX").alias("tmax_sum"),
        F.sum("TMIN").alias("tmin_sum"),
    )


def format_parity(spark: SparkSession, copies: dict[str, str]) -> DataFrame:
    """Per copy: raw pivot rows and TMAX/TMIN checksums (``format, n_rows, tmax_sum, tmin_sum``)."""
    return _union(
        [
            pivot_checksums(read_copy(spark, fmt, path)).select(
                F.lit(fmt).alias("format"), "n_rows", "tmax_sum", "tmin_sum"
            )
            for fmt, path in copies.items()
        ]
    )


def format_comparison(
    spark: SparkSession, csv_path: str, parquet_path: str, orc_path: str
) -> DataFrame:
    """Create any missing columnar copy, then compare the three copies by pivot checksums."""
    convert_feed(spark, csv_path, parquet_path, orc_path)
    return format_parity(spark, {"csv": csv_path, "parquet": parquet_path, "orc": orc_path})


def format_conversion(
    spark: SparkSession, csv_path: str, parquet_path: str, orc_path: str
) -> DataFrame:
    """Convert the CSV feed to Parquet and ORC (skipping complete copies) and count each."""
    convert_feed(spark, csv_path, parquet_path, orc_path)
    return copy_row_counts(spark, {"csv": csv_path, "parquet": parquet_path, "orc": orc_path})


ROUNDTRIP_COLUMNS = ("n_rows", "n_value", "value_sum", "n_q_flag", "n_obs_time")


def roundtrip_checksums(obs: DataFrame) -> DataFrame:
    """Row count, non-NULL counts and the value sum of one copy, in one pass."""
    return obs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("value").cast("bigint").alias("n_value"),
        F.sum(F.col("value").cast("bigint")).alias("value_sum"),
        F.count("q_flag").cast("bigint").alias("n_q_flag"),
        F.count("obs_time").cast("bigint").alias("n_obs_time"),
    )


class RoundTripMismatch(AssertionError):
    """The copies of the feed do not hold the same rows."""


def format_roundtrip_check(spark: SparkSession, copies: dict[str, str]) -> DataFrame:
    """Compare the copies by counts and checksums; raise ``RoundTripMismatch`` if they differ.

    Only the one summary row per copy reaches the driver. Returns those rows.
    """
    summary = _union(
        [
            roundtrip_checksums(read_copy(spark, fmt, path)).select(
                F.lit(fmt).alias("format"), *ROUNDTRIP_COLUMNS
            )
            for fmt, path in copies.items()
        ]
    )
    rows = summary.collect()
    figures = {tuple(r[c] for c in ROUNDTRIP_COLUMNS) for r in rows}
    if len(figures) > 1:
        detail = "; ".join(f"{r['format']}: {tuple(r[c] for c in ROUNDTRIP_COLUMNS)}" for r in rows)
        raise RoundTripMismatch(f"copies of the feed differ ({', '.join(ROUNDTRIP_COLUMNS)}): {detail}")
    return spark.createDataFrame(rows, summary.schema)


def parquet_to_orc_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the observations Parquet data as a fresh ORC folder and read it back."""
    target = f"{fresh_dir(spark, 'orc-copy')}/observations.orc"
    parquet_to_orc(spark, table_path(data_dir, "observations"), target)
    return read_orc(spark, target)


__all__ = [
    "FORMATS",
    "convert_feed",
    "copy_row_counts",
    "format_comparison",
    "format_conversion",
    "format_parity",
    "format_roundtrip_check",
    "parquet_to_orc_copy",
    "pivot_checksums",
    "roundtrip_checksums",
]
