"""Whitening against exact arithmetic and a library's eigenvectors."""

from fractions import Fraction
from math import floor

import numpy as np
from corpus import table

from salesmart.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>"


def test_factor_and_rotation():
    rng = np.random.default_rng(1)
    for width, rank in ((1, 1), (7, 7), (9, 4), (30, 30)):
        a = rng.normal(size=(width, rank)) * np.logspace(0, -3, rank)
        factor = pivoted_cholesky(a @ a.T)
        assert factor.shape == (width, rank) and np.allclose(factor @ factor.T, a @ a.T, atol=1e-14)
        turned = orthogonal_columns(factor)
        lengths = np.sort((turned ** 2).sum(0))[::-1]
        assert np.allclose(lengths, np.linalg.eigvalsh(a @ a.T)[::-1][:rank], rtol=1e-9, atol=1e-15)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(c)) for c in rng.normal(size=6) * (0.9, 0.1, 0.5, 0.3, 0.2, 0.7) + 0.4]) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(200)] + [rows[3], (None, rows[4][1])]
    bad = [(900, None), (901, [float("nan")] * 6), (902, [1.0, None]), (903, [float("inf")]), (904, [])]
    steps = {i: tuple(floor(Fraction(c) * 256) for c in v) for i, v in rows}
    different = sorted(set(steps.values()))
    n, sums = len(different), [sum(c) for c in zip(*different)]
    fit = np.array(different, float)
    fit -= fit.mean(0)
    values, vectors = np.linalg.eigh(fit.T @ fit / n)
    got = whiten(table(spark, rows + bad, SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in rows)
    for r in got:
        x = steps[r.vec_id]
        assert r.n == n and int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        expected = (np.array(x) - np.array(sums) / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r.whitened), np.abs(expected), atol=1e-9)
        assert np.allclose(r.explained, values[::-1][:4] / values.sum()) and r.identity_error < 1e-9
    signs = {tuple(np.sign(np.array(r.whitened) * ((np.array(steps[r.vec_id]) - np.array(sums) / n) @ vectors[:, ::-1][:, :4]))) for r in got}
    assert len(signs) == 1  # either sign, but the same for all


def test_odd_vectors(spark):
    big = 3e38
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [big]), (4, [-big]), (5, [0.0, 0.5, 1.0]), (6, [0.0, 1.0, 2.0])]
    got = {r.vec_id: r for r in whiten(table(spark, rows, SCHEMA)).collect()}
    assert got[1].whitened == [] and got[1].deviation == 0 and got[1].n == 1  # equal vectors do not vary
    assert len(got[3].whitened) == 1 and got[3].n == 2
    assert np.allclose(np.abs(got[5].whitened), 1) and np.allclose(got[5].explained, 1)
    assert whiten(table(spark, [], SCHEMA)).count() == 0
