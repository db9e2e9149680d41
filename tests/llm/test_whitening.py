"""Whitening against a plain eigendecomposition. All vectors are made up for the
tests."""

import numpy as np
import pytest

from markflow.llm import whitening

ROWS = "vec_id long, embedding array<float>, x string, n string"


def vectors(count=400, width=20):
    random = np.random.default_rng(7)
    made = (random.standard_normal((count, width)) * np.linspace(0.2, 2, width)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(made)]
    rows += [(1000 + k, rows[0][1]) for k in range(50)]
    bad = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [1e30] * width, [1.0] * (width - 1)]
    return rows, [(2000 + k, v) for k, v in enumerate(bad)]


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS)


def test_coordinates_match_a_plain_eigendecomposition(table):
    rows, bad = vectors()
    found = whitening.whiten(table(rows + bad))
    got = {(r.vec_id, r.component): r for r in found.collect()}
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1000000 for c in v] for _, v in rows])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((distinct - 1000000).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    assert len(got) == 16 * len(rows)
    seen = np.array([[got[i, c + 1].whitened for c in range(16)] for i, _ in rows])
    assert np.abs(seen * np.sign((seen * want).sum(axis=0)) - want).max() < 1e-8
    for (i, _), row in zip(rows, x.tolist()):
        assert got[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(row, sums.tolist())) and got[i, 1].n == n
    assert all(abs(got[0, c + 1].explained - values[c] / values.sum()) < 1e-12 for c in range(16))
    assert 0 <= got[0, 1].identity_error < 1e-10


@pytest.mark.parametrize("kept", [0, 1])
def test_few_vectors(table, kept):
    rows, bad = vectors()
    found = whitening.whiten(table(bad[:4] + rows[:kept])).collect()
    assert len(found) == 16 * kept
    assert all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in found)


@pytest.mark.parametrize(
    "values",
    [
        [3.0] * 5 + [1.0] * 5 + [0.5],
        [5 + 1e-9 * k for k in range(6)] + [2.0, 1.0],
        [1 + 1e-5 * k for k in range(6)] + [1 + 1e-7 * k for k in range(6)],
        [10.0**-k for k in range(20)],
        [0.0] * 4,
        [2.0],
    ],
)
def test_eigenvectors_of_clustered_values(values):
    random = np.random.default_rng(1)
    turned = np.linalg.qr(random.standard_normal((len(values), len(values))))[0]
    matrix = turned * values @ turned.T
    found, axes = whitening.eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-14 * max(values)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-14 * max(values)
