"""Stations that stop reporting, found in the live feed.

Each micro-batch compares its arrivals with the last one known of each station. Silences that end
are written once, under the batch that ended them. The last arrivals are kept as a table of
versions, from which silences that still last are read at any time. A batch replayed after a
restart reads only what earlier batches wrote and replaces its own output.

Lines are expected in order of arrival. One that comes later than a newer line of its station
doesn't split the silence between them, and never moves the station's last arrival back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationframe.sources.files import complete_copies
from stationframe.sources.lines import LEADING_BOM, malformed_reason
from stationframe.streaming.feed import VERSION_COLUMN, latest_versions, trigger, versioned_writer

SILENT_HOURS = 168
STATION = ["station_id"]


def _silent(since: str, until: Column) -> Column:
    """True if at least ``SILENT_HOURS`` lie between two times."""
    return F.unix_micros(until) - F.unix_micros(since) >= SILENT_HOURS * 3_600_000_000


def reporting_station(line: str = "line") -> Column:
    """Station of a well-formed line, without a byte-order mark and surrounding spaces; else NULL."""
    first = F.trim(F.regexp_replace(F.get(F.split(line, ",", 2), F.lit(0)), LEADING_BOM, ""))
    return F.when(malformed_reason(line).isNull() & (first != ""), first)


def silence_writer(sink_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes ended silences and the last arrivals.

    All lines of a station that arrive together count as one arrival before they are shuffled.
    The last arrival of all lines, malformed ones included, is kept under the NULL station.
    """
    arrivals_path, silences_path = f"{sink_path}/arrivals", f"{sink_path}/silences"
    write_arrivals = versioned_writer(arrivals_path, STATION)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.select(reporting_station().alias("station_id"), "received_at").distinct()
        earlier = [n for n in complete_copies(spark, arrivals_path) if int(n.split("=")[1]) < batch_id]
        if earlier:
            known = latest_versions(spark, arrivals_path, STATION, before=batch_id, through=batch_id - 1)
        else:
            known = spark.createDataFrame([], "station_id string, last_arrival timestamp")
        known = known.select("station_id", F.col("last_arrival").alias("received_at"))
        # An arrival counts from the last known one of its station on.
        both = arrivals.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
        station = Window.partitionBy("station_id")
        start = F.max(F.when(~F.col("is_new"), F.col("received_at"))).over(station)
        before = F.lag("received_at").over(station.orderBy("received_at", "is_new"))
        ended = (
            both.where("station_id is not null")
            .withColumn("start", start)
            .where("start is null or received_at >= start")
            .withColumn("silent_since", before)
            .where(_silent("silent_since", F.col("received_at")))
            .select("station_id", "silent_since", F.col("received_at").alias("resumed_at"))
        )
        ended.write.mode("overwrite").parquet(f"{silences_path}/{VERSION_COLUMN}={batch_id}")
        # Every line moves the time of the last line; only stations that reported are written again.
        everyone = arrivals.select(F.lit(None).cast("string").alias("station_id"), "received_at")
        own = both.where("station_id is not null").groupBy("station_id").agg(
            F.max("received_at").alias("last_arrival"), F.max("is_new").alias("reported")
        )
        clock = everyone.unionByName(known.where("station_id is null")).groupBy("station_id")
        write_arrivals(
            own.where("reported").drop("reported").unionByName(clock.agg(F.max("received_at").alias("last_arrival"))),
            batch_id,
        )

    return write


def start_station_silences(
    lines: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Keep the silences of all stations up to date from arriving lines (see ``read_silences``)."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(silence_writer(sink_path))
    return trigger(writer, available_now, interval).start()


def read_silences(spark: SparkSession, sink_path: str) -> DataFrame:
    """All silences of 7 days or more: ``station_id``, ``silent_since`` and ``resumed_at``.

    ``resumed_at`` is NULL while a silence lasts, which it does if the station's last arrival is
    7 days or more before the last line of any station.
    """
    ended = spark.read.parquet(f"{sink_path}/silences").select("station_id", "silent_since", "resumed_at")
    last = latest_versions(spark, f"{sink_path}/arrivals", STATION)
    clock = last.where("station_id is null").first()
    now = F.lit(clock["last_arrival"] if clock else None).cast("timestamp")
    lasting = last.where(F.col("station_id").isNotNull() & _silent("last_arrival", now))
    return ended.unionByName(
        lasting.select("station_id", F.col("last_arrival").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
    )
