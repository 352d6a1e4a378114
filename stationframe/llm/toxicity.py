"""Toxic text by a small convolutional network over hashed word embeddings."""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationframe.llm.storage import materialize

# Frequent short words that tell the languages apart for which thresholds are calibrated.
FUNCTION_WORDS = {
    "en": "the of and to is that it for was with are",
    "de": "der die und das ist nicht mit ein für von auf",
    "fr": "le les et des est une dans que pour qui du",
    "es": "el los y las es por con una del se como",
    "it": "il di che è per non sono della gli anche",
    "pt": "o os e não uma do da em um mais são",
    "nl": "het een van en niet zijn dat op te voor",
}
LANGUAGES = ["other", *FUNCTION_WORDS]
# Words are hashed to this many buckets, which bounds the network however much text there is; only
# buckets that several texts use get an embedding.
BUCKETS = 1 << 20
MIN_TEXTS = 3
WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 8, 8
# Shapes of all parameters but the embeddings: the filters, their biases and the output unit.
SHAPES = [*((w, DIMENSIONS, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS + 1,)]
# Texts that one task learns from in a row, before the networks of all blocks are averaged.
BLOCK_TEXTS = 8192
BLOCK_SCHEMA = "held binary, labels binary, lengths binary, buckets binary"
PARAMETER_SCHEMA = "part int, rows binary, data binary"
# Texts that are scored together.
SCORED_TEXTS = 256
# Groups of parameter rows, by the remainder of their number, that are averaged apart from each other.
PARAMETER_PARTS = 64
# Outputs are counted in steps of this size when thresholds are sought.
OUTPUT_STEP = 0.001
EPOCHS, BATCH, LEARNING_RATE, DECAY = 4, 32, 0.2, 1e-5
# Texts of each kind that every word is credited with before its lean is taken.
DAMPING = 2
# Longest run of words that is convolved at once.
BLOCK_WORDS = 1 << 16
# A text counts as toxic from this probability on, so a miss weighs more than a false alarm.
DECISION = 0.3
# Toxic texts of a language that its own threshold needs.
MIN_TOXIC = 15
PUNCTUATION_TO_SPACE = str.maketrans(dict.fromkeys(string.punctuation, " "))


class Network(NamedTuple):
    """Embeddings of the known buckets, the filters of each width, and the output unit.

    The last row of ``embeddings`` is zero and stands for unknown words and for the margin.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    biases: np.ndarray
    output: np.ndarray


class ToxicityModel(NamedTuple):
    """A trained network and, by language, the output from which a text is toxic."""

    network: Network
    thresholds: np.ndarray


def word_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the lower-cased words of a whole text; ASCII punctuation parts words."""
    words = (text or "").lower().translate(PUNCTUATION_TO_SPACE).split()
    if not words:
        return np.zeros(0, np.int32)
    return (pd.util.hash_array(np.array(words, object), categorize=False) % BUCKETS).astype(np.int32)


@cache
def _language_marks() -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the function words in order, and the number of the language of each."""
    marks = {int(b): i for i, lang in enumerate(LANGUAGES[1:], 1) for b in word_buckets(FUNCTION_WORDS[lang])}
    buckets = sorted(marks)
    return np.array(buckets, np.int32), np.array([marks[b] for b in buckets])


def text_language(buckets: np.ndarray) -> int:
    """The language, as a place in ``LANGUAGES``, whose function words a text uses most."""
    marks, languages = _language_marks()
    at = np.searchsorted(marks, buckets)
    at[at == len(marks)] = 0
    votes = np.bincount(languages[at[marks[at] == buckets]], minlength=len(LANGUAGES))
    return int(votes.argmax())


def rows_of(known: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Embedding rows of a text's words, followed by the margin that the widest filter needs."""
    rows = np.full(len(buckets) + max(WIDTHS), len(known))
    if len(known):
        at = np.searchsorted(known, buckets)
        at[at == len(known)] = 0
        rows[: len(buckets)] = np.where(known[at] == buckets, at, len(known))
    return rows


def responses(embeddings: np.ndarray, filters: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """For each width, what every embedding adds to the filters at each place of a window."""
    return [np.einsum("vd,jdf->jvf", embeddings, w) for w in filters]


def pooled(rows: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter over all windows of a text, and where it is."""
    best, places = [], []
    for width, table in zip(WIDTHS, tables, strict=True):
        top, top_at = np.full(FILTERS, -np.inf), np.zeros(FILTERS, np.int64)
        windows = len(rows) - max(WIDTHS)
        for start in range(0, max(windows, 1), BLOCK_WORDS):
            n = min(BLOCK_WORDS, max(windows, 1) - start)
            total = sum(table[j][rows[start + j : start + j + n]] for j in range(width))
            at = total.argmax(axis=0)
            value = total[at, np.arange(FILTERS)]
            better = value > top
            top, top_at = np.where(better, value, top), np.where(better, at + start, top_at)
        best.append(top)
        places.append(top_at)
    return np.concatenate(best), np.stack(places)


def logits(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Output of the network for the words of each text."""
    found = []
    for start in range(0, len(texts), SCORED_TEXTS):
        rows = [rows_of(network.buckets, t) for t in texts[start : start + SCORED_TEXTS]]
        # Only the words of these texts need responses.
        words, own = _own_words(rows)
        tables = responses(network.embeddings[words].astype(float), network.filters)
        hidden = np.maximum(np.stack([pooled(r, tables)[0] for r in own]) + network.biases, 0)
        found.append(hidden @ network.output[:-1] + network.output[-1])
    return np.concatenate(found) if found else np.zeros(0)


def _own_words(rows: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different embedding rows of some texts, and each text as places among them."""
    words, at = np.unique(np.concatenate(rows), return_inverse=True)
    return words, np.split(at, np.cumsum([len(r) for r in rows])[:-1])


def _parts(table: np.ndarray, words: int) -> list[np.ndarray]:
    """Embeddings, filters, biases and output unit as views of one table of parameters."""
    dense = table[words + 1 :].reshape(-1)
    ends = np.cumsum([math.prod(s) for s in SHAPES])
    return [table[: words + 1], *(dense[e - math.prod(s) : e].reshape(s) for s, e in zip(SHAPES, ends, strict=True))]


def first_parameters(lean: np.ndarray) -> np.ndarray:
    """Parameters before any learning, as rows of ``DIMENSIONS`` numbers.

    The first number of an embedding is how much more often toxic texts use the word (``lean``),
    the others are random. The row after the embeddings is zero.
    """
    random = np.random.default_rng(0)
    rows = -(-sum(map(math.prod, SHAPES)) // DIMENSIONS)
    table = np.zeros((len(lean) + 1 + rows, DIMENSIONS))
    embeddings, *filters, _, output = _parts(table, len(lean))
    embeddings[:-1] = random.normal(0, 0.1, (len(lean), DIMENSIONS))
    embeddings[:-1, 0] = lean
    for w in filters:
        w[:] = random.normal(0, 0.3, w.shape)
    output[:] = np.abs(random.normal(0, 0.3, output.shape))
    return table


def learn(
    known: np.ndarray, table: np.ndarray, squares: np.ndarray, texts: list[np.ndarray],
    toxic: np.ndarray, weight: np.ndarray, random: np.random.Generator,
) -> np.ndarray:
    """Go once through the texts by AdaGrad steps, which change ``table`` and ``squares``.

    Each row of parameters has one step size, from the mean square of its gradients so far.
    Returns the rows of the table that took part. No filter may speak against toxicity, or a
    long text could make up for an insult.
    """
    embeddings, *filters, biases, output = _parts(table, len(known))
    rows = [rows_of(known, t) for t in texts]
    for batch in np.array_split(random.permutation(len(texts)), -(-len(texts) // BATCH)):
        words, own = _own_words([rows[i] for i in batch])
        vectors = embeddings[words]
        tables = responses(vectors, tuple(filters))
        tops = [pooled(r, tables) for r in own]
        raw = np.stack([top for top, _ in tops]) + biases
        hidden = np.maximum(raw, 0)
        error = 1 / (1 + np.exp(-(hidden @ output[:-1] + output[-1]).clip(-500, 500))) - toxic[batch]
        error = error * weight[batch] / len(batch)
        inner = error[:, None] * output[:-1] * (raw > 0)
        change, gradients = DECAY * vectors, []
        for k, width in enumerate(WIDTHS):
            part = inner[:, k * FILTERS : (k + 1) * FILTERS]
            used = np.stack([r[places[k][:, None] + np.arange(width)] for r, (_, places) in zip(own, tops, strict=True)])
            gradients.append(np.einsum("bf,bfjd->jdf", part, vectors[used]) + DECAY * filters[k])
            np.add.at(change, used, np.einsum("bf,jdf->bfjd", part, filters[k]))
        change[words == len(known)] = 0
        gradients += [inner.sum(axis=0), error @ hidden, error.sum()]
        dense = np.zeros_like(table[len(known) + 1 :])
        dense.reshape(-1)[: sum(map(math.prod, SHAPES))] = np.concatenate([np.ravel(g) for g in gradients])
        for at, gradient in ((words, change), (slice(len(known) + 1, None), dense)):
            squares[at] += (gradient * gradient).mean(axis=1, keepdims=True)
            table[at] -= LEARNING_RATE * gradient / np.sqrt(squares[at])
        output[:-1] = np.maximum(output[:-1], 0)
    return np.unique(np.concatenate([*rows, np.arange(len(known), len(table))]))


def best_threshold(outputs: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The output above which calling texts toxic costs least.

    A miss costs ``1 - DECISION`` and a false alarm ``DECISION``, times the text's weight. The
    threshold lies in the middle of the widest gap between outputs that are equally good.
    """
    order = np.argsort(outputs, kind="stable")
    x, y, w = outputs[order], toxic[order], weights[order]
    misses = np.concatenate([[0.0], np.cumsum(w * y)]) * (1 - DECISION)
    alarms = (np.sum(w * (1 - y)) - np.concatenate([[0.0], np.cumsum(w * (1 - y))])) * DECISION
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    gaps = np.diff(edges)
    cost = np.where(gaps > 0, misses + alarms, np.inf)
    at = max(np.flatnonzero(cost <= cost.min() + 1e-9), key=lambda i: gaps[i])
    return float(edges[at : at + 2].mean())


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a whole block of texts."""
    rows = rows.sort_values(["place", "label", "words"])
    words = [zlib.decompress(w) for w in rows["words"]]
    packed = {
        "held": (rows["place"].to_numpy() % 4 == 0).tobytes(),
        "labels": rows["label"].to_numpy(np.int8).tobytes(),
        "lengths": (np.array([len(w) for w in words]) // 4).astype(np.int32).tobytes(),
        "buckets": zlib.compress(b"".join(words), 1),
    }
    return pd.DataFrame({name: [data] for name, data in packed.items()})


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Texts, labels and whether each text is held back from learning, block by block."""
    for batch in batches:
        for held, labels, lengths, buckets in batch.itertuples(index=False):
            ends = np.cumsum(np.frombuffer(lengths, np.int32))[:-1]
            yield np.split(np.frombuffer(zlib.decompress(buckets), np.int32), ends), np.frombuffer(labels, np.int8), np.frombuffer(held, bool)


def _learned(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Texts and labels to learn from, of the blocks that have any."""
    for texts, toxic, held in _blocks(batches):
        if not held.all():
            yield [t for t, h in zip(texts, held, strict=True) if not h], toxic[~held]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many clean and toxic texts of each block use each bucket."""
    for texts, toxic in _learned(batches):
        used = [np.unique(t) for t in texts]
        found, at = np.unique(np.concatenate(used), return_inverse=True)
        label = np.repeat(toxic, [len(t) for t in used])
        counts = [np.bincount(at[label == y], minlength=len(found)) for y in (0, 1)]
        yield pd.DataFrame({"bucket": found, "clean": counts[0], "toxic": counts[1]})


def _short(values: np.ndarray) -> np.ndarray:
    """Numbers rounded to the upper half of their 32 bits: any size, with about 1/500 of error."""
    return ((values.astype(np.float32).view(np.uint32) + 0x8000) >> 16).astype(np.uint16)


def _long(halves: np.ndarray) -> np.ndarray:
    return (halves.astype(np.uint32) << 16).view(np.float32)


def _parameter_rows(part: int, rows: np.ndarray, changes: np.ndarray) -> pd.DataFrame:
    """How some rows of parameters and their squares changed, packed in one row."""
    return pd.DataFrame({"part": [part], "rows": [(rows // PARAMETER_PARTS).astype(np.uint16).tobytes()], "data": [_short(changes).tobytes()]})


def _unpacked(part: int, rows: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Rows of parameters, whose remainder is their part, and how they changed."""
    return np.frombuffer(rows, np.uint16).astype(np.int64) * PARAMETER_PARTS + part, _long(np.frombuffer(data, np.uint16)).reshape(-1, DIMENSIONS + 1)


def _mean_rows(blocks: pd.DataFrame) -> pd.DataFrame:
    """Mean change of each parameter row over the blocks that changed it."""
    part = int(blocks["part"].iloc[0])
    rows, values = _unpacked(part, b"".join(blocks["rows"]), b"".join(blocks["data"]))
    order = np.lexsort([*values.T, rows])
    found, first, n = np.unique(rows[order], return_index=True, return_counts=True)
    means = np.add.reduceat(values[order].astype(float), first) / n[:, None] if len(found) else values
    return _parameter_rows(part, found, means)


def train_network(blocks: DataFrame, clean: int, toxic: int) -> Network:
    """Fit the network on all blocks of texts, ``clean`` and ``toxic`` of which are to be learned.

    Both labels weigh the same in all. Only buckets found in ``MIN_TEXTS`` texts are learned;
    the words of a single text would only be learned by heart. In every epoch each block is
    learned by one task, which starts from the same parameters; their changes are averaged.
    """
    counts = blocks.mapInPandas(_word_counts, "bucket int, clean long, toxic long").groupBy("bucket")
    totals = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = totals.where(F.col("clean") + F.col("toxic") >= MIN_TEXTS).toArrow().sort_by("bucket")
    known = found["bucket"].to_numpy().astype(np.int32)
    shares = [np.log((found[y].to_numpy() + DAMPING) / (n + 2 * DAMPING)) for y, n in (("clean", clean), ("toxic", toxic))]
    table = first_parameters(shares[1] - shares[0]).astype(np.float32)
    squares = np.full((len(table), 1), 0.1, np.float32)
    weights = np.array([0.5 / max(1, clean), 0.5 / max(1, toxic)]) * (clean + toxic)
    for epoch in range(EPOCHS):

        def changed(
            batches: Iterator[pd.DataFrame], table: np.ndarray = table, squares: np.ndarray = squares, epoch: int = epoch
        ) -> Iterator[pd.DataFrame]:
            for texts, labels in _learned(batches):
                own, own_squares = table.astype(float), squares.astype(float)
                random = np.random.default_rng(epoch)
                used = learn(known, own, own_squares, texts, labels.astype(float), weights[labels], random)
                values = np.hstack([own[used] - table[used], own_squares[used] - squares[used]])
                for part in range(PARAMETER_PARTS):
                    at = used % PARAMETER_PARTS == part
                    yield _parameter_rows(part, used[at], values[at])

        means = blocks.mapInPandas(changed, PARAMETER_SCHEMA).groupBy("part").applyInPandas(_mean_rows, PARAMETER_SCHEMA)
        table, squares = table.copy(), squares.copy()
        for r in means.collect():
            rows, values = _unpacked(r["part"], r["rows"], r["data"])
            table[rows] += values[:, :DIMENSIONS]
            squares[rows] += values[:, DIMENSIONS:]
    embeddings, *filters, biases, output = _parts(table, len(known))
    return Network(known, embeddings, tuple(w.astype(float) for w in filters), biases.astype(float), output.astype(float))


def _thresholds(blocks: DataFrame, network: Network, only_held: bool) -> np.ndarray:
    """For each language the output from which a text is toxic, from counts of all outputs."""

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts, toxic, held in _blocks(batches):
            checked = held if only_held else np.ones_like(held)
            texts = [t for t, c in zip(texts, checked, strict=True) if c]
            steps = np.round(logits(network, texts) / OUTPUT_STEP).astype(np.int64)
            languages = np.array([text_language(t) for t in texts], np.int64)
            yield pd.DataFrame({"language": languages, "step": steps, "toxic": toxic[checked]})

    counts = blocks.mapInPandas(outputs, "language int, step long, toxic int").groupBy("language", "step", "toxic")
    found = counts.agg(F.count("*").alias("n")).toPandas().sort_values(["step", "toxic", "language"])
    x, toxic, n = found["step"].to_numpy() * OUTPUT_STEP, found["toxic"].to_numpy(), found["n"].to_numpy(float)
    thresholds = np.full(len(LANGUAGES), best_threshold(x, toxic, n))
    for i in range(len(LANGUAGES)):
        own = found["language"].to_numpy() == i
        if min(n[own & (toxic == y)].sum() for y in (0, 1)) >= MIN_TOXIC:
            thresholds[i] = best_threshold(x[own], toxic[own], n[own])
    return thresholds


def train_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Fit network and thresholds on all ``text`` and ``toxic`` (1 toxic, 0 clean) rows.

    Every different whole text counts once: three quarters teach the network, the others set the
    thresholds. Texts are dealt to blocks by a hash, so the model does not depend on the order
    or layout of the rows. Rows without a text or with another label teach nothing. Languages
    with few toxic texts share one threshold. Raises if there are not texts of both labels.
    """
    known = labelled.select("text", F.col("toxic").cast("double").alias("label")).where(
        "label in (0, 1) and text is not null"
    )
    rows = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(rows) < 2:
        raise ValueError("labelled text of both kinds is needed")

    @F.pandas_udf(T.BinaryType())
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(word_buckets(t).tobytes(), 1))

    place = F.xxhash64("text")
    block = F.pmod(F.shiftright(place, 8), F.lit(-(-sum(rows.values()) // BLOCK_TEXTS)))
    dealt = known.select(block.alias("block"), place.alias("place"), "label", words("text").alias("words"))
    # Copies of a text meet in its block, and only one of them is packed.
    different = dealt.repartition("block").dropDuplicates(["block", "place", "label", "words"])
    blocks = materialize(different.groupBy("block").applyInPandas(_pack, BLOCK_SCHEMA), "toxicity-lessons")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, toxic, held in _blocks(batches):
            yield pd.DataFrame({"toxic": toxic, "held": held}).value_counts().reset_index(name="n")

    counts = blocks.mapInPandas(tally, "toxic int, held boolean, n long").groupBy("toxic", "held").agg(F.sum("n").alias("n"))
    n = {(r["toxic"], r["held"]): r["n"] for r in counts.collect()}
    network = train_network(blocks, n.get((0, False), 0), n.get((1, False), 0))
    return ToxicityModel(network, _thresholds(blocks, network, (0, True) in n and (1, True) in n))


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``language`` and ``score`` (0 to 1, likelihood of toxic text) per row.

    Every whole text counts. The score is ``DECISION`` at the threshold of the text's
    language, which is read from the text itself. NULL counts as empty; empty texts are scored
    like texts of unknown words. Other columns are ignored, whatever their names; repeated
    rows are scored alike.
    """
    prior = math.log(DECISION / (1 - DECISION))

    @F.pandas_udf("language string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        buckets = [word_buckets(t) for t in texts]
        languages = np.array([text_language(b) for b in buckets], np.int64)
        x = logits(model.network, buckets) - model.thresholds[languages] + prior
        return pd.DataFrame({"language": [LANGUAGES[i] for i in languages], "score": 1 / (1 + np.exp(-x.clip(-500, 500)))})

    found = docs.select(F.col(id_col).alias("doc_id"), scored(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.language", "found.score")
