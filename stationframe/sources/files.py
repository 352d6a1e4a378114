"""CSV, Parquet and ORC sources and sinks for the observation feed.

Conversions write with Spark's committers, so a finished copy is marked by the
``_SUCCESS`` file; a folder without it was left by an interrupted write and is
never trusted as a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationframe.sources.schemas import OBSERVATION_SCHEMA

SUCCESS_MARKER = "_SUCCESS"
FORMATS = ("csv", "parquet", "orc")


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless (gzip) CSV observation files by position with the fixed schema.

    ``path`` may be a file or a folder, read recursively as plain files. Parsing is
    permissive: an empty or ``""`` field is NULL, text is kept as written (spaces
    included), a value that is not a 32-bit integer becomes NULL while the rest of
    its row stays, missing trailing fields are NULL and extra fields are ignored.
    Empty lines are skipped; lines of spaces are rows, which is why lines are read as text
    and parsed one by one. Gzip files are not splittable, so deliver many files
    rather than one large one to read in parallel.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where("value <> ''")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA)
    return lines.select(F.from_csv("value", schema, {"mode": "PERMISSIVE"}).alias("row")).select("row.*")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC file or folder with its stored schema."""
    return spark.read.orc(path)


def read_copy(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Read one copy of the observation feed in ``fmt`` ('csv', 'parquet' or 'orc')."""
    if fmt == "csv":
        return read_observations_csv(spark, path)
    if fmt == "parquet":
        return read_parquet(spark, path)
    if fmt == "orc":
        return read_orc(spark, path)
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete_copy(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)))


def complete_copies(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished writes directly below ``folder``; none if it does not exist."""
    fs, hpath = _fs_path(spark, folder)
    names = [x.getPath().getName() for x in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in names if is_complete_copy(spark, f"{folder}/{name}")]


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None
) -> None:
    """Write ``df`` to ``path``, replacing any earlier copy there (never appending).

    ``partition_by`` lays the copy out in folders by those columns, so later reads
    that filter on them skip whole folders; by default the copy is unpartitioned.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_if_absent(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    fmt: str,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` to ``path`` unless a complete copy is already there.

    Returns 'skipped' when the target holds a finished copy and 'written' otherwise.
    A target left incomplete by an interrupted write is replaced, so a failed
    conversion can simply be rerun; a second copy is never appended.
    """
    if is_complete_copy(spark, path):
        return "skipped"
    write_table(df, path, fmt, partition_by)
    return "written"


def csv_to_parquet(
    spark: SparkSession, src: str, dst: str, partition_by: Sequence[str] | None = None
) -> str:
    """Convert CSV observation files to a Parquet folder with every row and all 8 columns.

    No cleaning, deduplication or content partitioning. A missing source raises
    before anything is written. Returns the action taken, as ``write_if_absent``.
    """
    return write_if_absent(spark, read_observations_csv(spark, src), dst, "parquet", partition_by)


def parquet_to_orc(
    spark: SparkSession, src: str, dst: str, partition_by: Sequence[str] | None = None
) -> str:
    """Rewrite a Parquet copy as an ORC folder with identical rows and columns."""
    return write_if_absent(spark, read_parquet(spark, src), dst, "orc", partition_by)


def persist_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Used to keep an intermediate table for several later outputs: the lineage is
    cut at a shared folder, so lost executors never force a recomputation from raw.
    """
    write_table(df, path, "parquet")
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove an intermediate folder. Only for folders that the caller made in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def replace_table(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the one Parquet table at ``target`` and return the table read back.

    The table is one partition that Spark replaces when the new one is complete, so a failed
    run leaves the earlier table as it was, and a rerun leaves one copy. ``df`` is written once
    and must not read from ``target``.
    """
    rows = Observation()
    counted = df.observe(rows, F.count(F.lit(1)).alias("n"))
    writer = counted.withColumn("copy", F.lit("current")).write.mode("overwrite").partitionBy("copy")
    writer.option("partitionOverwriteMode", "dynamic").parquet(target)
    if not rows.get["n"]:
        # No row, no partition to replace: write the empty table itself.
        write_table(spark.createDataFrame([], df.schema), target)
    return spark.read.schema(df.schema).parquet(target).select(df.columns)
