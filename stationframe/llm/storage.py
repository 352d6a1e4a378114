"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.sources.files import persist_table
from stationframe.sources.tables import fresh_dir

# Keys are hashed to this many bits (8 MB) to tell most rows without a partner before a join.
KEY_BITS = 1 << 26


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the table read back.

    Later readers neither repeat the work behind it nor depend on the executors that
    did it, and Spark plans joins from the table's real size.
    """
    spark = df.sparkSession
    return persist_table(spark, df, fresh_dir(spark, label))


def with_likely_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``keys``, and few others, found without moving any row.

    The keys become a bitmap of their hashes, whose size is bounded however many there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("key_bits")
    marked = keys.groupBy(F.bitmap_bucket_number(place).alias("key_bucket")).agg(bits)
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("key_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == F.col("key_bucket")) & (F.getbit(byte, at % 8) == 1)
    return rows.join(F.broadcast(marked), found, "left_semi")


def labelled_rows(texts: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Inner join of ``texts`` and ``labels`` on ``key`` that moves hardly any text without a label.

    Labels grow with the texts, so they are shuffled and never sent whole to every task.
    """
    return with_likely_keys(texts, labels, key).join(labels.hint("shuffle_hash"), key)
