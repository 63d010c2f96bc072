"""Whitening against numpy's eigenvectors and exact sums in Python."""

import math

import numpy as np
import pytest

from tagsift.llm.whitening import whitened


def check(rows, got, kept=4):
    clean = [(i, [math.floor(256 * float(c)) for c in v]) for i, v in rows]
    fit = np.array(sorted({tuple(v) for _, v in clean}), float)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    e, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, axes = e[::-1], axes[:, ::-1]
    assert len(got) == kept * len(clean)
    exact = sorted((i, sum((n * c - s) ** 2 for c, s in zip(v, sums))) for i, v in clean for _ in range(kept))
    assert sorted((r.vec_id, int(r.deviation)) for r in got) == exact
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    vector = dict(clean)
    for k in range(kept):
        on = [(r.whitened, float((np.array(vector[r.vec_id]) - fit.mean(axis=0)) @ axes[:, k] / np.sqrt(e[k]))) for r in got if r.component == k + 1]
        sign = np.sign(sum(a * b for a, b in on))
        assert np.allclose([a for a, _ in on], [sign * b for _, b in on], atol=1e-7)
        assert all(r.explained == pytest.approx(e[k] / e.sum(), rel=1e-6) for r in got if r.component == k + 1)


def test_equals_eigenvectors_with_a_vector_that_many_rows_share(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(600, 9)) * np.array([9, 7, 5, 3, 2, 1, 1, .5, .1]) + 3
    x[200:400] = x[7]
    rows = [(k, v) for k, v in enumerate(x.tolist())]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, component int").repartition(5)
    check(rows, whitened(frame).collect())


def test_odd_vectors(spark):
    rows = [(1, [1., 0., 5.]), (1, [1., 0., 5.]), (2, [2., 0., 5.]), (3, [2., 0., 5.5]), (4, [0., 0., 0.])]
    odd = [(5, None), (6, [1., None, 2.]), (7, [float("inf"), 1., 2.]), (8, [1., 2.]), (9, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = whitened(frame).collect()
    assert all(r.whitened is None and r.explained < 1e-20 for r in got if r.component == 3)
    check(rows, [r for r in got if r.component < 3], kept=2)
    one = whitened(frame.where("vec_id = 1")).collect()
    assert [(r.vec_id, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in one] == [(1, 0, None, 0.0, 0.0)] * 6
    huge = whitened(spark.createDataFrame([(1, [1e300, 1.]), (2, [-1e300, 2.]), (None, [0., 3.])], "vec_id long, embedding array<double>")).collect()
    assert len(huge) == 6
    assert whitened(frame.limit(0)).count() == 0
