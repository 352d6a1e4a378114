"""Reproducible sampling and splitting driven by a hash of seed and row key.

Selection depends only on the seed and the key columns, never on a row's values,
file order or partitioning, so the same input and seed always give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The draw uses the first 13 hex digits (52 bits) of an MD5 digest, exact in a double.
HASH_HEX_DIGITS = 13
_HASH_SCALE = float(16**HASH_HEX_DIGITS)


def hash_key(seed: int, key_cols: Sequence[str], salt: str = "") -> Column:
    """The text that is hashed: ``salt:seed:key1:key2...`` with keys as strings."""
    return F.concat_ws(
        ":", F.lit(salt), F.lit(str(int(seed))), *[F.col(c).cast("string") for c in key_cols]
    )


def hash_uniform(seed: int, key_cols: Sequence[str], salt: str = "") -> Column:
    """A uniform double in [0, 1) from the MD5 digest of salt, seed and key.

    The digest depends only on the key text, so any engine that can compute MD5
    reproduces the same draw for the same seed.
    """
    digits = F.substring(F.md5(hash_key(seed, key_cols, salt)), 1, HASH_HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(_HASH_SCALE)


def bernoulli_sample(
    df: DataFrame,
    fraction: float,
    seed: int | None = None,
    key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row once, independently, with probability ``fraction``.

    With ``key_cols`` the draw is a hash of seed and key and is reproducible however
    the input is split; without them Spark's own sampler is used (seeded or not).
    """
    if key_cols:
        return df.where(hash_uniform(0 if seed is None else seed, key_cols, "sample") < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def split_label(
    weights: Sequence[float],
    seed: int,
    key_cols: Sequence[str],
    labels: Sequence[str] = ("train", "test"),
) -> Column:
    """Label each row with one of ``labels`` in proportion to ``weights`` (disjoint, exhaustive)."""
    total = float(sum(weights))
    u = hash_uniform(seed, key_cols, "split")
    expr = None
    upper = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        upper += w / total
        expr = (F.when(u < upper, F.lit(label)) if expr is None
                else expr.when(u < upper, F.lit(label)))
    last = F.lit(labels[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def capped(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """At most ``n`` rows, chosen by an independent hash of the key (a distributed top-k)."""
    return (
        df.withColumn("_pick", hash_uniform(seed, key_cols, "cap"))
        .orderBy("_pick", *key_cols)
        .limit(n)
        .drop("_pick")
    )
