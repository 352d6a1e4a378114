"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. ``data_dir`` holds the raw tables.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.llm.decontamination import with_benchmark_items
from stationframe.llm.exact_dedup import exact_duplicates
from stationframe.llm.language_id import UNDETERMINED, train_language_model, with_language
from stationframe.llm.packing import packed_documents
from stationframe.llm.simhash_dedup import near_duplicates
from stationframe.llm.storage import materialize
from stationframe.llm.tokens import read_tokenizer
from stationframe.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED_COLUMNS = ("doc_id", "text", "lang")


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage add columns of its own, and return those of its input unchanged.

    Columns that no stage uses are renamed meanwhile, so they may have any name.
    """

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in USED_COLUMNS else f"other_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).select(names).toDF(*docs.columns)

    return apart


@keeps_columns
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in the language where it is missing.

    If no text with letters has a language, there is none to learn, and it stays missing.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if lettered.where("lang is not null").isEmpty():
        return lettered
    found = with_language(docs, train_language_model(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred"))


@keeps_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    rows = _with_row_keys(docs)
    kept = exact_duplicates(rows, id_col="row_key").where("kept")
    return _keep(rows, kept)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = _with_row_keys(docs)
    groups = near_duplicates(rows, shingle_words=3, max_bits=2, id_col="row_key")
    return _keep(rows, groups.where("doc_id.number = component_id.number"))


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = with_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences of 2048 tokens."""
    return packed_documents(docs, read_tokenizer())


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Write ``docs`` with ``row_key``, which no two rows share.

    Ids may be missing or repeated. Keys sort by ``doc_id``, with missing ones last, and
    then by a number that is fixed once the table is written.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number")
    )
    return materialize(docs.withColumn("row_key", key), "numbered-documents")


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose keys are the ``doc_id`` of ``kept``."""
    numbers = kept.select(F.col("doc_id.number").alias("kept_number"))
    return rows.join(numbers, F.col("row_key.number") == F.col("kept_number"), "left_semi")


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
