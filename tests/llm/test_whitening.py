"""Whitening against numpy's eigendecomposition of the whole covariance matrix."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from hotgrid.jobs import run_dir
from hotgrid.llm import whitening


def expected(vectors):
    """``(x, variances, directions)`` of usable vectors, by one dense eigendecomposition."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors])
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, variances[::-1], directions[:, ::-1], centred


def check(rows, ids, vectors, components=32):
    x, variances, directions, centred = expected(vectors)
    deviation = {i: sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for i, row in zip(ids, x)}
    count = min(components, int((variances > 1e-9 * variances.sum()).sum()))
    got = np.full((len(ids), count), np.nan)
    at = {i: n for n, i in enumerate(ids)}
    for r in rows:
        assert r.n == len(x) and r.deviation == deviation[r[0]] and r.identity_error < 1e-9
        assert math.isclose(r.explained, variances[r.component - 1] / variances.sum(), rel_tol=1e-9)
        got[at[r[0]], r.component - 1] = r.whitened
    want = centred @ directions[:, :count] / np.sqrt(variances[:count])
    signs = np.sign((got * want).sum(axis=0))
    np.testing.assert_allclose(got * signs, want, atol=1e-7)


def test_updates_follow_the_scatter_matrix():
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * 40).astype(int) + 1_000_000
    rows[:, 7] = rows[:, 3]  # one direction without variance
    one, two = whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)
    for i in range(0, 200, 7):
        one.add(rows[i:min(i + 7, 200)])
    two.add(rows[200:])
    one.merge(two)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert np.abs(one.vectors * one.values @ one.vectors.T - scatter).max() < 1e-10 * np.abs(scatter).max()
    assert np.abs(one.vectors.T @ one.vectors - np.eye(12)).max() < 1e-12


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_embeddings(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    usable = [r for r in rows if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    got = whitening.whitened_embeddings(spark, tables).collect()
    ids = [r.vec_id for r in usable]
    assert Counter((r.vec_id, r.component) for r in got) == Counter((i, c) for i in ids for c in range(1, 33))
    check(got, ids, [r.embedding for r in usable])


def test_many_tasks_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(400, 5)) * [1, 5, 0.5, 9, 3]).tolist()
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5, [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>, id string, n int").repartition(40)
    got = whitening.whiten(frame, run_dir(spark, "test-whitening"), components=3).collect()
    check(got, list(range(400)), good, components=3)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert whitening.whiten(frame, run_dir(spark, "test-whitening")).collect() == []
