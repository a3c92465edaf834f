from __future__ import annotations

import math

import numpy as np
import pytest
from larkspur.llm.whitening import Spectrum, embedding_components, whitened_components


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [5, 5, 5, 1, 0], [1e6, 1, 1e-3, 1e-3, 0], [2, 2 - 1e-9, 1, 0, 0],
                                    [0, 0, 0, 0, 0], [3] * 5, [7]])
def test_leading_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, "float64")) @ turn.T
    found, vectors = Spectrum((matrix + matrix.T) / 2).leading(4)
    want = [v for v in values[:4] if v > 0]
    assert found == pytest.approx(want, abs=1e-13 * max(values) * 10)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-12 * max(values)


def test_counts_of_random_matrices():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 17, 64):
        a = rng.standard_normal((size, size))
        spectrum, values = Spectrum(a + a.T), np.linalg.eigvalsh(a + a.T)
        for shift in (-5.0, -0.1, 0.0, 0.1, 3.0):
            assert spectrum.count_above(shift) == (values > shift).sum()


def plain(rows: dict, components: int) -> tuple:
    """Exact whole numbers, then an eigendecomposition by numpy."""
    x = {k: [math.floor(64 * float(c)) + 1_000_000 for c in v] for k, v in rows.items()}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    z = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in fit])
    values, vectors = np.linalg.eigh(z.T @ z / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    apart = {k: sum((n * c - s) ** 2 for c, s in zip(row, sums)) for k, row in x.items()}
    white = {k: np.array([(n * c - s) / n for c, s in zip(row, sums)]) @ vectors / np.sqrt(values) for k, row in x.items()}
    return n, apart, white, values / np.trace(z.T @ z / n)


def assert_whitened(got, rows, components):
    n, apart, white, explained = plain(rows, components)
    assert sorted((r.vec_id, r.component) for r in got) == sorted(
        (k, c + 1) for k in rows for c in range(len(explained)))
    signs = {}
    for r in got:
        want = white[r.vec_id][r.component - 1]
        assert (r.n, int(r.deviation)) == (n, apart[r.vec_id])
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        if abs(want) > 1e-6:
            assert signs.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)


def test_all_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    rows = {r.vec_id: r.embedding for r in table.collect()}
    assert_whitened(embedding_components(spark, small_dir).collect(), rows, 16)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = {i: (rng.standard_normal(3) * [3e6, 1e6, 2e4]).astype("float32").tolist() for i in range(60)}
    rows[2 ** 60 + 1] = rows[0]
    odd = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [1.0, float("nan"), 2.0]), (104, [float("inf"), 0.0, 0.0]),
           (105, [1e30, 0.0, 0.0]), (106, [1.0, 2.0])]
    df = spark.createDataFrame([(k, v, "kept") for k, v in [*rows.items(), *odd]],
                               "vec_id long, embedding array<float>, whitened string")
    assert_whitened(whitened_components(df).collect(), rows, 3)
    assert whitened_components(df.limit(0)).count() == 0
    assert whitened_components(df.where("vec_id IN (0, 1152921504606846977)")).count() == 0
    twice = whitened_components(df.where("vec_id IN (0, 1)").union(df.where("vec_id = 1"))).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in twice) == [(0, 1, 1), (1, 1, 1), (1, 1, 1)]
