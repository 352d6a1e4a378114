"""Stations with a similar yearly climate, found without comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationframe.plans.daily import daily_temperatures
from stationframe.sources.files import persist_table
from stationframe.sources.tables import fresh_dir, read_table

NEIGHBOURS = 5
# Landmark stations, at most, and how many of the nearest ones a station looks around.
MAX_LANDMARKS, LOOKUPS = 1000, 12
# Stations of one cell that are compared at a time.
BLOCK = 2000


def climate_profiles(daily: DataFrame) -> DataFrame:
    """``station_id`` and ``profile``: mean maximum and minimum of each calendar month, years pooled.

    Stations that miss a month have no profile.
    """
    months = daily.groupBy("station_id", "Month").agg(F.avg("TMAX").alias("high"), F.avg("TMIN").alias("low"))
    ordered = F.array_sort(F.collect_list(F.struct("Month", "high", "low")))
    return (
        months.groupBy("station_id")
        .agg(ordered.alias("m"))
        .where(F.size("m") == 12)
        .select("station_id", F.concat("m.high", "m.low").alias("profile"))
    )


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Root mean squared differences of every row of ``a`` from every row of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0) / a.shape[1])


def _nearest_in_block(seekers: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """The nearest members of a block for each seeker, with exact distances."""
    columns = ["station_id", "similar_id", "distance"]
    if seekers.empty or members.empty:
        return pd.DataFrame(columns=columns)
    a, b = np.stack(seekers["profile"]), np.stack(members["profile"])
    ids, own = members["station_id"].to_numpy(), seekers["station_id"].to_numpy()
    apart = _distances(a, b)
    apart[own[:, None] == ids[None, :]] = np.inf
    n = min(NEIGHBOURS, len(ids))
    best = np.argpartition(apart, n - 1, axis=1)[:, :n]
    rows = np.repeat(np.arange(len(own)), n)
    exact = np.sqrt(((a[rows] - b[best.ravel()]) ** 2).mean(axis=1))
    found = pd.DataFrame({"station_id": own[rows], "similar_id": ids[best.ravel()], "distance": exact})
    return found[np.isfinite(apart[rows, best.ravel()])]


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({k: F.col(k).cast("long") for k in ("cell", "block", "part")})


def nearest_profiles(profiles: DataFrame, n_stations: int) -> DataFrame:
    """The ``NEIGHBOURS`` most similar others of every station: ``rank``, ``similar_id``, ``distance``.

    About the square root of all stations serve as landmarks. Every station belongs to the cell of
    its nearest landmark and is compared with the members of the ``LOOKUPS`` nearest cells. Cells
    are compared in blocks, so a climate that very many stations share burdens no single task.
    Up to ``LOOKUPS`` squared stations, all are compared.
    """
    n_landmarks = min(MAX_LANDMARKS, max(1, math.isqrt(n_stations)))
    drawn = profiles.orderBy(F.xxhash64("station_id"), "station_id").limit(n_landmarks)
    landmarks = np.array([r["profile"] for r in drawn.select("profile").collect()])

    @F.pandas_udf("array<int>")
    def cells(values: pd.Series) -> pd.Series:
        near = np.argsort(_distances(np.stack(values), landmarks), axis=1, kind="stable")[:, :LOOKUPS]
        return pd.Series(list(near.astype(np.int32)))

    placed = profiles.withColumn("cells", cells("profile"))
    members = placed.select("station_id", "profile", F.col("cells")[0].alias("cell"))
    seekers = placed.select("station_id", "profile", F.explode("cells").alias("cell"))

    def pieces(rows: DataFrame) -> Column:
        """How many pieces of at most about ``BLOCK`` rows each cell makes; NULL for empty cells."""
        sizes = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
        return F.create_map(*(F.lit(x) for cell, n in sizes.items() for x in (cell, -(-n // BLOCK))))[F.col("cell")]

    # Every piece of a cell's members meets every piece of those who look there.
    blocks, parts = pieces(members), pieces(seekers)
    members = members.withColumns(
        {"block": F.pmod(F.xxhash64("station_id"), blocks), "part": F.explode(F.sequence(F.lit(0), parts - 1))}
    )
    seekers = seekers.where(blocks.isNotNull()).withColumns(
        {"part": F.pmod(F.xxhash64("station_id"), parts), "block": F.explode(F.sequence(F.lit(0), blocks - 1))}
    )
    key = ["cell", "block", "part"]
    found = _keyed(seekers).groupBy(*key).cogroup(_keyed(members).groupBy(*key)).applyInPandas(
        _nearest_in_block, "station_id string, similar_id string, distance double"
    )
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("distance", "similar_id"))
    return found.select("station_id", rank.alias("rank"), "similar_id", "distance").where(F.col("rank") <= NEIGHBOURS)


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stations with the most similar yearly climate, for every station with a full year."""
    daily = daily_temperatures(read_table(spark, data_dir, "observations"))
    profiles = persist_table(spark, climate_profiles(daily), fresh_dir(spark, "climate-profiles"))
    n_stations = profiles.count()
    if not n_stations:
        return spark.createDataFrame([], "station_id string, rank int, similar_id string, distance double")
    return nearest_profiles(profiles, n_stations)
