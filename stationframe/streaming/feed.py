"""Structured Streaming jobs over the delivered feed lines.

Lines land as files (one row per delivered line, in the ``LINE_SCHEMA`` layout)
in a landing folder; each job reads them with ``readStream`` and keeps a table up
to date:

* the parsed observation table, appended as lines arrive (exactly once through
  the file sink and its checkpoint);
* the station-day state, a streaming aggregation of sums and counts per
  (station_id, date_int) with no watermark, so no line is ever too late: a line
  months late updates its station-day again;
* per-file line and malformed-line counts for quality monitoring.

Aggregations run in update mode. Each micro-batch's changed keys are written to
``<sink>/batch_id=<n>`` with overwrite, so a replayed batch after a restart
replaces its own output and never double-counts; the current table is the latest
version of each key. At intervals the versions so far are merged into a snapshot, and
readers take the last one and the batches after it. State lives in the checkpoint folder, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationframe.functions.dates import COMPACT_DATE_PATTERN
from stationframe.functions.quality import good_observation
from stationframe.plans.daily import daily_from_raw_pivot, monthly_means
from stationframe.sources.files import complete_copies, write_if_absent
from stationframe.sources.lines import malformed_reason, parse_obs_lines
from stationframe.sources.schemas import LINE_SCHEMA, TEMPERATURE_ELEMENTS

VERSION_COLUMN = "batch_id"
# Batches between two snapshots of an update sink.
SNAPSHOT_EVERY = 100


def read_line_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame of the delivered lines landing as Parquet files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_path)


def trigger(writer, available_now: bool, interval: str | None):
    """Let a stream take what has landed and stop, or run at an interval, or without a pause."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


# ---------------------------------------------------------------- parsed observations


def start_parsed_observations(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every non-empty arriving line, parsed, to the Parquet table at ``table_path``."""
    writer = (
        parse_obs_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return trigger(writer, available_now, interval).start(table_path)


# ---------------------------------------------------------------- versioned update sink


def snapshots_path(sink_path: str) -> str:
    """Folder of a sink's snapshots; Spark skips names with a leading underscore when it lists batches."""
    return f"{sink_path}/_snapshots"


def versioned_writer(
    sink_path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a batch's updated rows under its batch id.

    Every ``snapshot_every`` batches, the current table is written as a snapshot too. A
    batch replayed after a restart finds its snapshot complete, or writes it again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/{VERSION_COLUMN}={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            current = latest_versions(spark, sink_path, keys, before=batch_id)
            target = f"{snapshots_path(sink_path)}/{batch_id}"
            write_if_absent(spark, current.withColumn(VERSION_COLUMN, F.lit(batch_id)), target, "parquet")

    return write


def latest_versions(
    spark: SparkSession, sink_path: str, keys: list[str], before: int | None = None, through: int | None = None
) -> DataFrame:
    """Current table of a versioned sink: the row of each key from its latest batch.

    Reads the last complete snapshot, of those taken ``before`` a batch if one is given,
    and the batches after it, or only those ``through`` a batch.
    """
    versions = spark.read.parquet(sink_path)
    if through is not None:
        versions = versions.where(F.col(VERSION_COLUMN) <= through)
    taken = [int(name) for name in complete_copies(spark, snapshots_path(sink_path))]
    last = max((n for n in taken if before is None or n < before), default=None)
    if last is not None:
        snapshot = spark.read.parquet(f"{snapshots_path(sink_path)}/{last}")
        versions = versions.where(F.col(VERSION_COLUMN) > last).unionByName(snapshot)
    values = [c for c in versions.columns if c not in keys and c != VERSION_COLUMN]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(VERSION_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _start_update_stream(
    aggregated: DataFrame,
    keys: list[str],
    sink_path: str,
    checkpoint_path: str,
    available_now: bool,
    interval: str | None,
    snapshot_every: int,
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(versioned_writer(sink_path, keys, snapshot_every))
    )
    return trigger(writer, available_now, interval).start()


# ---------------------------------------------------------------- station-day state

DAY_KEYS = ["station_id", "date_int"]


def station_day_sums(lines: DataFrame) -> DataFrame:
    """Streaming aggregation of good TMAX/TMIN value sums and counts per station-day."""
    obs = parse_obs_lines(lines).where(
        good_observation(TEMPERATURE_ELEMENTS)
        & F.col("station_id").isNotNull()
        & F.col("date_int").rlike(COMPACT_DATE_PATTERN)
        & F.col("value").isNotNull()
    )
    sums = []
    for element in TEMPERATURE_ELEMENTS:
        v = F.when(F.col("element") == element, F.col("value").cast("bigint"))
        sums += [F.sum(v).alias(f"{element}_sum"), F.count(v).alias(f"{element}_n")]
    return obs.groupBy(*DAY_KEYS).agg(*sums)


def start_daily_temperatures(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the station-day state up to date from arriving lines (see ``read_daily``)."""
    return _start_update_stream(
        station_day_sums(lines), DAY_KEYS, sink_path, checkpoint_path, available_now, interval, snapshot_every
    )


def read_daily(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current station-day temperature table from the state sink."""
    state = latest_versions(spark, sink_path, DAY_KEYS)
    raw = state.select(
        *DAY_KEYS,
        *[
            (F.col(f"{e}_sum") / F.col(f"{e}_n") / F.lit(10.0)).alias(e)
            for e in TEMPERATURE_ELEMENTS
        ],
    )
    return daily_from_raw_pivot(raw)


def read_monthly_means(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current monthly mean daily maximum and minimum from the station-day state."""
    return monthly_means(read_daily(spark, sink_path))


# ---------------------------------------------------------------- per-file quality counts

FILE_KEYS = ["file_name"]


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Streaming per-file counts of lines and malformed lines, and the arrival time."""
    return lines.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(malformed_reason("line").isNotNull()).alias("n_malformed"),
        F.min("received_at").alias("first_received"),
    )


def start_rejection_counts(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep per-file line and malformed-line counts up to date as files arrive."""
    return _start_update_stream(
        file_line_counts(lines), FILE_KEYS, sink_path, checkpoint_path, available_now, interval, snapshot_every
    )


def read_rejection_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current per-file counts: ``file_name, n_lines, n_malformed, first_received``."""
    return latest_versions(spark, sink_path, FILE_KEYS).select(
        "file_name",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_malformed").cast("bigint").alias("n_malformed"),
        "first_received",
    )
