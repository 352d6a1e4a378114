"""Keeping the observation archive up to date with delivered feed lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationframe.sources.files import persist_table, remove_folder, replace_table
from stationframe.sources.lines import LEADING_BOM, line_text, malformed_reason, typed_fields
from stationframe.sources.schemas import OBSERVATION_COLUMNS
from stationframe.sources.tables import fresh_dir, read_table, table_location, table_path

# What makes two observations the same one, compared as exact text.
CELL = ["station_id", "date_int", "element"]
REST = [c for c in OBSERVATION_COLUMNS if c not in CELL]
# Java-regex form of the spaces and carriage returns around a line.
SURROUNDING_SPACE = "^[ \\r]+|[ \\r]+\\z"


def delivered_rows(lines: DataFrame) -> DataFrame:
    """The observation of every delivered line with its ``received_at`` and ``line_id``.

    Malformed lines and lines without one of the three keys are left out.
    """
    clean = F.regexp_replace(F.regexp_replace("line", LEADING_BOM, ""), SURROUNDING_SPACE, "")
    # As the only element of an exploded array, the fields are split off once for each line, and not
    # again for every column and filter that uses them.
    split = F.explode(F.array(F.split(line_text(clean), ",", -1))).alias("fields")
    fields = lines.where(malformed_reason("line").isNull()).select("received_at", "line_id", split)
    return fields.select("received_at", "line_id", *typed_fields("fields")).dropna(subset=CELL)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The last delivered observation of every station, day and element.

    The latest arrival counts, and the highest ``line_id`` among lines that arrived together. A
    cell delivered many times over sends one row per task to the shuffle.
    """
    return (
        delivered_rows(lines)
        .groupBy(*CELL)
        .agg(F.max(F.struct("received_at", "line_id", *REST)).alias("latest"))
        .select(*CELL, *(f"latest.{c}" for c in REST))
        .select(*OBSERVATION_COLUMNS)
    )


def replaced(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """The archive with the rows of every delivered cell replaced by the one delivered row."""
    kept = archive.select(*OBSERVATION_COLUMNS).join(delivered.select(*CELL), CELL, "left_anti")
    return kept.select(*OBSERVATION_COLUMNS).unionByName(delivered)


def updated_archive(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """The archive with every delivered cell replaced by its latest delivery.

    All archive rows of a delivered cell give way to the one new row, even if that has no
    value or is flagged. Other rows stay as they are, with repeats and NULLs, and applying
    the same lines again changes nothing.
    """
    return replaced(archive, latest_deliveries(lines))


def archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations with all delivered lines applied, kept as one table that a rerun replaces."""
    own = fresh_dir(spark, "latest-deliveries")
    # The deliveries are needed twice, so the lines are parsed once and written.
    delivered = persist_table(spark, latest_deliveries(read_table(spark, data_dir, "obs_lines")), own)
    target = table_location(spark, "observation_archive", table_path(data_dir, "observations"))
    archive = replace_table(spark, replaced(read_table(spark, data_dir, "observations"), delivered), target)
    remove_folder(spark, own)
    return archive


def archive_versions(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Every row the archive ever held, with the time from ``valid_from`` to ``valid_to``.

    A line is valid from its arrival to the next arrival for the same station, day and element;
    of lines that arrive together the one with the highest ``line_id`` counts. Rows of the
    original archive have no ``valid_from`` and end with the first arrival for their cell. The
    present versions have no ``valid_to``. A window holds one row for each arrival of a cell.
    """
    arrivals = (
        delivered_rows(lines)
        .groupBy(*CELL, F.col("received_at").alias("valid_from"))
        .agg(F.max(F.struct("line_id", *REST)).alias("latest"))
    )
    next_arrival = F.lead("valid_from").over(Window.partitionBy(*CELL).orderBy("valid_from"))
    delivered = arrivals.select(*CELL, *(f"latest.{c}" for c in REST), "valid_from", next_arrival.alias("valid_to"))
    first = arrivals.groupBy(*CELL).agg(F.min("valid_from").alias("valid_to"))
    original = archive.join(first, CELL, "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    columns = [*OBSERVATION_COLUMNS, "valid_from", "valid_to"]
    return original.select(*columns).unionByName(delivered.select(*columns))


def archive_as_known(versions: DataFrame, when: dt.datetime | Column) -> DataFrame:
    """The archive as it was known at a time: lines that arrive at that very time are in it."""
    at = when if isinstance(when, Column) else F.lit(when)
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return versions.where(began & lasts).select(*OBSERVATION_COLUMNS)


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the observation archive, kept as one table that a rerun replaces."""
    versions = archive_versions(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "obs_lines")
    )
    source = table_path(data_dir, "observations")
    return replace_table(spark, versions, table_location(spark, "archive_history", source))
