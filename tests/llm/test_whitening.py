"""Whitened embeddings against a plain computation in NumPy, and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from stationframe.llm import whitening
from stationframe.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def expected(rows, components, by_rows=False):
    """Deviation and whitened values (but for the sign) by position of the row."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in rows])
    fitted = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ vectors / np.sqrt(values), values


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    found = [[float(np.float32(rng.gauss(0, k + 1))) for k in range(6)] for _ in range(120)]
    return found + found[:7] * 5 + found[:1] * 60


@pytest.mark.parametrize("by_rows", [False, True])
def test_matches_numpy(spark, vectors, by_rows):
    rows = [(i, v, "other", 7) for i, v in enumerate(vectors)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [1.0, None] + [0.0] * 4, [inf] + [0.0] * 5, [nan] + [0.0] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = whitened_embeddings(df, max_components=4, weigh_copies=by_rows).toPandas()
    deviation, whitened, values = expected(vectors, 4, by_rows)
    assert len(got) == 4 * len(vectors) and got["vec_id"].max() < 1000
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * whitened).sum(axis=0))
    assert np.allclose(table, whitened * signs, atol=1e-8)
    assert (got.groupby("vec_id")["deviation"].first().to_numpy() == deviation).all()
    assert got["n"].unique() == [len(vectors) if by_rows else 120]
    assert got["identity_error"].max() < 1e-8
    total = np.cov(np.array([[math.floor(64 * c) for c in v] for v in (vectors if by_rows else vectors[:120])]).T, bias=True)
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(total))


def test_no_hot_vectors_gives_the_same(spark, vectors, monkeypatch):
    df = spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA)
    some = {(r.vec_id, r.component, round(abs(r.whitened), 8)) for r in whitened_embeddings(df).collect()}
    monkeypatch.setattr(whitening, "HOT_SHARE", 1.0)
    assert some == {(r.vec_id, r.component, round(abs(r.whitened), 8)) for r in whitened_embeddings(df).collect()}


def test_nothing_to_whiten(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (None, [1.0, 2.0], "", 0)], SCHEMA)
    assert whitened_embeddings(equal).collect() == []
    assert whitened_embeddings(equal.where("false")).collect() == []


def test_missing_and_repeated_ids_are_kept(spark):
    rows = [(None, [0.0, 1.0], "", 0), (5, [3.0, 1.0], "", 0), (5, [3.0, 1.0], "", 0), (6, [1.0, 4.0], "", 0)]
    got = whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).groupBy("vec_id").count().collect()
    assert {r.vec_id: r["count"] for r in got} == {None: 2, 5: 4, 6: 2}
