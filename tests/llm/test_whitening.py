"""Whitened embeddings, against numpy on one machine. Vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from parlex.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, _place string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_equal_those_of_one_machine(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [1e30] * 6]
    docs = frame(spark, vectors + vectors[:1] * 300 + odd)
    docs = whitening.on_grid(docs, "embedding")
    found = {r.vec_id: r for r in whitening.whitened(docs.repartition(5), "embedding", 4).collect()}
    assert set(found) == set(range(700))
    grid = np.floor(np.array(vectors, np.float64) * 64).astype(np.int64) + 1_000_000
    n, total = len(grid), grid.sum(axis=0)
    gap = n * grid - total
    values, directions = np.linalg.eigh(gap.T / n @ (gap / n) / n)
    expected = (gap / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(n)])
    assert np.abs(got * np.sign(got[0] * expected[0]) - expected).max() < 1e-8
    for i in range(700):
        r = found[i]
        assert r.n == n and r.identity_error < 1e-8
        assert r.deviation == sum(int(v) ** 2 for v in gap[i if i < n else 0])
        assert r.whitened == found[i if i < n else 0].whitened
        assert r.explained == pytest.approx(values[::-1][:4] / values.sum())


def test_flat_directions_are_left_out(spark):
    line = [[float(i), 2.0 * i, 1.0] for i in range(9)]
    found = whitening.whitened(whitening.on_grid(frame(spark, line), "embedding"), "embedding").collect()
    assert all(len(r.whitened) == 1 and r.explained == pytest.approx([1.0]) for r in found)
    same = whitening.whitened(whitening.on_grid(frame(spark, [[1.0, 2.0]] * 3), "embedding"), "embedding").collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 3


def test_no_usable_vector_gives_no_rows(spark):
    for vectors in ([], [None, [float("nan")]]):
        found = whitening.whitened(whitening.on_grid(frame(spark, vectors), "embedding"), "embedding")
        assert found.count() == 0 and {"n", "deviation", "whitened", "explained", "identity_error"} <= set(found.columns)
