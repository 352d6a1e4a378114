"""Exact deduplication: 128-bit content hashes, checked byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def md5_digest(content: Column) -> Column:
    """The 128-bit MD5 digest of a string, as 16 bytes."""
    return F.unhex(F.md5(content))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = md5_digest,
) -> DataFrame:
    """Find documents whose texts are equal once white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row of its group with
    the most code points in the original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` (lowercase hex of the text without white space).

    Rows meet on ``digest`` alone. Texts that share a digest are then compared as
    bytes; should two differ, that digest's rows are grouped by the text itself.
    NULL texts equal empty ones. NULL ids order last. Rows that share an id are one
    document, kept or dropped together. Other columns are ignored, whatever their names.
    An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        without_white_space(F.col(text_col)).alias("content"),
    ).withColumn("digest", digest(F.col("content")))

    collisions = materialize(
        texts.select("digest", "content")
        .distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("n_texts"))
        .where("n_texts > 1")
        .select("digest", F.lit(True).alias("collides")),
        "digest-collisions",
    )
    members = materialize(
        texts.join(collisions, "digest", "left").select(
            "doc_id",
            "n_chars",
            "digest",
            F.when(F.col("collides"), F.col("content")).alias("variant"),
            F.sha2(F.col("content"), 256).alias("text_sha256"),
        ),
        "content-digests",
    )
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = materialize(
        members.groupBy("digest", "variant")
        .agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
        .where("group_size > 1")
        .select("digest", "variant", "group_size", F.col("best.doc_id").alias("keep_id")),
        "copy-groups",
    )
    m, g = members.alias("m"), groups.alias("g")
    same = (F.col("m.digest") == F.col("g.digest")) & F.col("m.variant").eqNullSafe(F.col("g.variant"))
    keep_id = F.when(F.col("g.group_size").isNull(), F.col("m.doc_id")).otherwise(F.col("g.keep_id"))
    return m.join(g, same, "left").select(
        "m.doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("g.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("m.doc_id").eqNullSafe(keep_id).alias("kept"),
        "m.text_sha256",
    )
