"""Locating and loading the raw tables, and the shared folder jobs write into."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir`` (local or remote URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with the schema stored in its Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables, copies or streaming checkpoints write below it, so that
    the output survives the loss of any executor. Raises if the session names none.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/stationframe/{label}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder itself, which stays the same from one session to the next.

    Spark gives every session a folder of its own below ``spark.checkpoint.dir``; tables that a
    later session replaces or extends are kept beside these. Where the setting is missing, they
    last as long as the session's folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark)


def table_location(spark: SparkSession, name: str, source_path: str) -> str:
    """Where the lasting table ``name`` made from ``source_path`` is kept below the shared folder."""
    source = hashlib.sha256(source_path.encode()).hexdigest()[:16]
    return f"{lasting_dir(spark)}/stationframe/tables/{name}-{source}"
