"""Near-duplicate detection: 64-bit SimHash fingerprints matched through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationframe.llm.components import connected_components
from stationframe.llm.storage import materialize

HASH_SEED = 42
MAX_BITS = 2
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the binary Golay code [23, 12, 7].
GOLAY_GENERATOR = 0b110001110101
GOLAY_LENGTH, GOLAY_CHECK_BITS = 23, 11
# First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Distinct fingerprints under one key up to which they are compared pair by pair.
PAIRED_KEY_SIZE = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
    bits = np.unpackbits(hashes).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fingerprint"))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word modulo the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(GOLAY_LENGTH - 1, GOLAY_CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - GOLAY_CHECK_BITS)), rest)
    return rest


def _nearby_errors() -> np.ndarray:
    """Per syndrome, the error patterns that lead to the codewords used as keys.

    The nearest codeword is at most 3 bits away. A word exactly 3 bits away also takes
    the five codewords 4 bits away, so two words that differ in one bit always share a
    codeword. Rows are padded by repeating their first pattern.
    """
    single = 1 << np.arange(GOLAY_LENGTH)
    light = [np.zeros(1, np.int64), single]
    for _ in range(2):
        light.append(np.unique([x | s for s in single for x in light[-1] if not x & s]))
    nearest = np.zeros(1 << GOLAY_CHECK_BITS, np.int64)
    patterns = np.concatenate(light)
    nearest[_syndrome(patterns)] = patterns
    table = np.repeat(nearest[:, None], 6, axis=1)
    for syndrome, error in enumerate(nearest):
        if int(error).bit_count() == 3:
            others = single ^ nearest[syndrome ^ _syndrome(single)]
            table[syndrome] = np.unique(np.append(others, error))
    return table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match keys of 64-bit fingerprints: (position in ``prints``, key), without repeats.

    Of three segments at most two bits differ in, one is equal and the next differs in
    one bit at most, taking the segments in a circle. A key is therefore a whole
    segment with the index of a codeword near the next one. Fingerprints within two
    bits of each other share at least one key.
    """
    errors = _nearby_errors()
    rows, keys = [], []
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    for i, whole in enumerate(parts):
        near = parts[(i + 1) % len(parts)]
        patterns = errors[_syndrome(near)]
        index = (near[:, None] ^ patterns) >> GOLAY_CHECK_BITS
        new = np.ones(index.shape, bool)
        new[:, 1:] = patterns[:, 1:] != patterns[:, :1]
        key = (i << 36) | (whole[:, None] << 12) | index
        rows.append(np.nonzero(new)[0])
        keys.append(key[new])
    return np.concatenate(rows), np.concatenate(keys)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values within ``max_bits`` (1 or 2) bits."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            row, key = golay_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": key, "fingerprint": values[row]})

    keys = materialize(prints.mapInPandas(keyed, "key long, fingerprint long"), "simhash-keys")
    sizes = materialize(
        keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "simhash-key-sizes"
    )
    shared = materialize(keys.join(sizes, "key"), "simhash-shared-keys")

    few = shared.where(F.col("n") <= PAIRED_KEY_SIZE)
    a = few.select("key", F.col("fingerprint").alias("a"))
    b = few.select("key", F.col("fingerprint").alias("b"))
    pairs = a.join(b, "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )

    # Fingerprints under a crowded key meet at the values one bit away instead: two of them
    # are within two bits exactly if they have such a value (or each other) in common.
    one_bit = [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]
    flips = F.array(*(F.lit(x).cast("long") for x in (0, *one_bit)))
    crowded = shared.where(F.col("n") > PAIRED_KEY_SIZE).select("fingerprint").distinct()
    around = materialize(
        crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between")
        ),
        "simhash-neighbours",
    )
    if max_bits == 1:
        hubs = around.where("fingerprint = between").select("between", F.col("between").alias("hub"))
    else:
        hubs = around.groupBy("between").agg(F.min("fingerprint").alias("hub"))
    spokes = around.join(materialize(hubs, "simhash-hubs"), "between").where("fingerprint <> hub")
    return pairs.select("a", "b").union(spokes.select("fingerprint", "hub"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by up to ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id reachable over any number of links,
    the document's own included. Equal fingerprints always link, also those of empty
    and NULL texts, which are 0. Rows with a NULL id take part, but give a component
    its id only if it has no other. Other columns are ignored, whatever their names. An
    empty table gives an empty result.

    Copies collapse to one fingerprint before any comparison. No group is ever listed
    pair by pair beyond ``PAIRED_KEY_SIZE`` fingerprints under a key.
    """
    if max_bits not in range(MAX_BITS + 1):
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}, not {max_bits}")
    members = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    classes = materialize(
        members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes"
    )
    if max_bits == 0:
        labels = classes.select("fingerprint", F.col("first_id").alias("component_id"))
    else:
        nodes = connected_components(_links(classes.select("fingerprint"), max_bits)).select(
            F.col("node").alias("fingerprint"), "component"
        )
        placed = materialize(
            classes.join(nodes, "fingerprint", "left").withColumn(
                "component", F.coalesce("component", "fingerprint")
            ),
            "simhash-components",
        )
        smallest = materialize(
            placed.groupBy("component").agg(F.min("first_id").alias("component_id")),
            "simhash-labels",
        )
        labels = materialize(
            placed.join(smallest, "component").select("fingerprint", "component_id"),
            "simhash-members",
        )
    return members.join(labels, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
