"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationframe.llm.storage import materialize

DICTIONARY_BYTES = 1 << 17
COMPRESSION_LEVEL = 3
# Texts are compressed in blocks of this many bytes, so that a long one is judged by the
# dictionaries throughout and not by its own repetitions.
BLOCK_BYTES = 2048


class QualityModel(NamedTuple):
    """The two dictionaries, and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """(size with the bad dictionary - size with the good one) / length, over the whole text.

    Above 0, the good dictionary fits better. Repetitive text needs few bytes with either
    and comes out near 0. Empty and NULL texts give 0.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    if not blocks:
        return 0.0
    sizes = [sum(len(x) for x in map(_compressor(d).compress, blocks)) for d in (good, bad)]
    return (sizes[1] - sizes[0]) / len(data)


def sampled_blocks(text: str, sample_chars: int) -> list[bytes]:
    """Blocks of about ``sample_chars`` characters in all, drawn by hash from the whole text."""
    data = text.encode("utf-8", "surrogatepass")
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    if len(text) <= sample_chars:
        return blocks
    n = -(-len(blocks) * sample_chars // len(text))
    drawn = sorted(range(len(blocks)), key=lambda i: (crc32(blocks[i], i), i))[:n]
    return [blocks[i] for i in sorted(drawn)]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary trained on text blocks, or their text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=COMPRESSION_LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def train_quality_model(
    labelled: DataFrame, sample_per_label: int = 1500, sample_chars: int = 8192
) -> QualityModel:
    """Fit the dictionaries and the curve on ``text`` and ``quality`` (1 good, 0 bad) rows.

    About ``sample_per_label`` texts of each label build the dictionaries, a longer one with
    blocks of about ``sample_chars`` characters from all over it; about twice as many others fit the curve on
    their whole text. Both are drawn by a hash of the text, and copies of a text fall on
    the same side. The curve is weighted to the labels' true shares. If a side lacks a label,
    for want of texts, the whole sample serves as both.
    """
    known = labelled.select("text", F.col("quality").cast("double").alias("label")).where(
        "label in (0, 1) and length(text) > 0"
    )
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("labelled text of both qualities is needed")
    share = {label: 3 * sample_per_label / n for label, n in counts.items()}
    bound = F.when(F.col("label") == 1, F.lit(share[1.0])).otherwise(F.lit(share[0.0]))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    part = F.when(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3)) == 0, "dictionary").otherwise("curve")
    # The first bound needs the text alone, so Spark applies it before labels are joined to texts.
    sample = materialize(
        known.where((draw < max(share.values())) & (draw < bound)).withColumn("part", part).dropDuplicates(["text", "label"]),
        "quality-sample",
    )

    apart = sample.select("label", "part").distinct().count() == 4
    for_dictionaries, for_curve = (sample.where(F.col("part") == x) if apart else sample for x in ("dictionary", "curve"))

    @F.pandas_udf(T.ArrayType(T.BinaryType()))
    def drawn_blocks(values: pd.Series) -> pd.Series:
        return values.map(lambda t: sampled_blocks(t, sample_chars))

    blocks: dict[float, list[bytes]] = {0.0: [], 1.0: []}
    for row in (
        for_dictionaries
        .select("label", F.xxhash64("text").alias("place"), drawn_blocks("text").alias("blocks"))
        .orderBy("place")
        .collect()
    ):
        blocks[row["label"]] += map(bytes, row["blocks"])
    good, bad = _dictionary(blocks[1.0]), _dictionary(blocks[0.0])

    @F.pandas_udf(T.DoubleType())
    def difference(values: pd.Series) -> pd.Series:
        return values.map(lambda t: size_difference(t, good, bad))

    kept = {label: min(1.0, x) for label, x in share.items()}
    curve = materialize(
        for_curve.select(
            "label",
            difference("text").alias("difference"),
            F.when(F.col("label") == 1, 1 / kept[1.0]).otherwise(1 / kept[0.0]).alias("weight"),
        ),
        "quality-differences",
    ).withColumn("features", array_to_vector(F.array("difference")))
    fitted = LogisticRegression(weightCol="weight", maxIter=100).fit(curve)
    return QualityModel(good, bad, float(fitted.coefficients[0]), float(fitted.intercept))


def quality_scores(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``size_difference`` and ``score`` (0 to 1, likelihood of good text) per row.

    Every whole text counts. Empty and NULL texts get the score of difference 0. Other
    columns are ignored, whatever their names; repeated rows are scored alike.
    """
    good, bad = model.good, model.bad

    @F.pandas_udf(T.DoubleType())
    def difference(values: pd.Series) -> pd.Series:
        return values.map(lambda t: size_difference(t, good, bad)).astype(float)

    found = docs.select(
        F.col(id_col).alias("doc_id"), difference(F.col(text_col)).alias("size_difference")
    )
    logit = F.lit(model.slope) * F.col("size_difference") + F.lit(model.intercept)
    return found.withColumn("score", 1 / (1 + F.exp(-logit)))
