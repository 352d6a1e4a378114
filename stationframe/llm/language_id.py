"""Language identification: first the family, then linear SVMs between its languages."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationframe.llm.storage import materialize

UNDETERMINED = "und"
# Families of languages that share much of their spelling, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
}
# Buckets for hashed runs of three bytes.
BUCKETS = 1024
MIXER = np.uint32(2654435761)
FAMILY_ITERATIONS, SVM_EPOCHS, REGULARIZATION = 25, 30, 1e-4


class LanguageModel(NamedTuple):
    """Linear models over ``text_features``: between families, and between two languages."""

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    family_bias: np.ndarray
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte triples in the whole lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    wide = data.astype(np.uint32)
    triples = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    buckets = triples * MIXER >> np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(buckets, minlength=BUCKETS)
    return np.sqrt(counts / len(triples))


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def linear_svm(x: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine for sides -1 and 1.

    Stochastic subgradient steps on the hinge loss, each of length 1 / (regularization *
    step), in a fixed random order; the steps of the second half are averaged.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    order = np.random.default_rng(0)
    weights, average = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step, steps = 0, SVM_EPOCHS * len(x)
    for _ in range(SVM_EPOCHS):
        for i in order.permutation(len(x)):
            step += 1
            missed = side[i] * (x[i] @ weights) < 1
            weights *= 1 - 1 / step
            if missed:
                weights += side[i] / (REGULARIZATION * step) * x[i]
            if 2 * step > steps:
                average += weights
    average /= steps - steps // 2
    return average[:-1], float(average[-1])


def _fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
    """Fit one pair of languages on its bounded sample."""
    rows = rows.iloc[np.lexsort([rows["values"].map(lambda v: v.tobytes()), rows["side"]])]
    weights, bias = linear_svm(np.stack(rows["values"]), rows["side"].to_numpy())
    return pd.DataFrame({"pair": [rows["pair"].iloc[0]], "weights": [weights], "bias": [bias]})


def train_language_model(docs: DataFrame, sample_per_language: int = 800) -> LanguageModel:
    """Fit the models on about ``sample_per_language`` different labelled texts of each ``lang``.

    The sample is drawn by a hash of the text, so it does not depend on the order or
    layout of the rows, and copies of a text count once. Rows without a language or
    without letters teach nothing; a language found only on such rows is never predicted.
    """
    labelled = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    counts = {r["lang"]: r["n"] for r in texts.collect()}
    if not counts:
        raise ValueError("no labelled text to learn languages from")
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, sample_per_language / n)))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t) if has_letters(t) else None)

    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for lang in sorted(counts):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    families = tuple(tuple(langs) for langs in groups.values())
    number = {lang: i for i, langs in enumerate(families) for lang in langs}

    def numbered(values: dict[str, int]) -> Column:
        return F.create_map(*(F.lit(x) for kv in values.items() for x in kv))[F.col("lang")].cast("double")

    sample = materialize(
        labelled.where(draw < share[F.col("lang")])
        .dropDuplicates(["text", "lang"])
        .select("lang", numbered(number).alias("family"), features("text").alias("values"))
        .where("values is not null"),
        "language-sample",
    ).withColumn("features", array_to_vector("values"))

    if len(families) > 1:
        fitted = LogisticRegression(
            labelCol="family", maxIter=FAMILY_ITERATIONS, regParam=REGULARIZATION, family="multinomial"
        ).fit(sample)
        weights, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    else:
        weights, bias = np.zeros((1, BUCKETS)), np.zeros(1)
    duels = [(a, b) for langs in families for a, b in combinations(langs, 2)]
    sides = [(f"{a} {b}", lang, side) for a, b in duels for lang, side in ((a, -1.0), (b, 1.0))]
    fitted_pairs = (
        sample.join(docs.sparkSession.createDataFrame(sides, "pair string, lang string, side double"), "lang")
        .select("pair", "side", "values")
        .groupBy("pair")
        .applyInPandas(_fit_pair, "pair string, weights array<double>, bias double")
        .collect()
        if duels
        else []
    )
    pairs = {tuple(r["pair"].split(" ")): (np.array(r["weights"]), r["bias"]) for r in fitted_pairs}
    return LanguageModel(families, weights, bias, pairs)


def predict_language(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The most likely language of a text, with a score from 0 to 1.

    The family is chosen first. Each pair of its languages then gives its vote to one of
    them; equal votes go to the larger sum of margins, then to the first code. The score is
    the family's probability times the logistic of the winner's smallest margin.
    """
    if not has_letters(text):
        return UNDETERMINED, 0.0
    x = text_features(text)
    logits = model.family_weights @ x + model.family_bias
    shares = np.exp(logits - logits.max())
    best = int(shares.argmax())
    score = float(shares[best] / shares.sum())
    langs = model.families[best]
    votes = {lang: [0, 0.0, np.inf] for lang in langs}
    for a, b in combinations(langs, 2):
        weights, bias = model.pairs[a, b]
        margin = float(weights @ x + bias)
        for lang, own in ((a, -margin), (b, margin)):
            v = votes[lang]
            votes[lang] = [v[0] + (own > 0), v[1] + own, min(v[2], own)]
    winner = max(langs, key=lambda lang: votes[lang][:2])
    return winner, score / (1 + float(np.exp(-np.clip(votes[winner][2], -500, 500))))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, read from every whole text.

    A text that is NULL or has no letters gets ``und`` and score 0. Existing columns are
    kept, unless they bear one of the two names; rows are neither dropped nor moved.
    """

    @F.pandas_udf("lang_pred string, lang_score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [predict_language(model, t) for t in texts], columns=["lang_pred", "lang_score"]
        )

    found = docs.withColumn("lang_score", predicted(F.col(text_col)))
    return found.withColumns(
        {"lang_pred": F.col("lang_score.lang_pred"), "lang_score": F.col("lang_score.lang_score")}
    )
