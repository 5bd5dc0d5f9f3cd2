"""Whitening against a plain eigendecomposition of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from spindle.llm.whitening import Spectrum, deviations, rank_one_update, whiten, whitening_report


@pytest.mark.parametrize("case", ["spread", "equal", "low rank", "tiny", "zero row"])
def test_rank_one_update(case):
    rng = np.random.default_rng(4)
    values = {"spread": np.sort(rng.random(12)) * 100, "equal": np.repeat([1.0, 5.0], 6), "low rank": np.append(np.zeros(9), [1.0, 2.0, 3.0]),
              "tiny": np.sort(rng.random(12)) * 1e-9, "zero row": np.arange(12.0)}[case]
    vectors = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    row = np.zeros(12) if case == "zero row" else rng.normal(size=12)
    wanted = vectors * values @ vectors.T + np.outer(row, row)
    new_values, new_vectors = rank_one_update(values, vectors, row)
    assert np.allclose(new_vectors.T @ new_vectors, np.eye(12), atol=1e-12)
    assert np.allclose(new_vectors * new_values @ new_vectors.T, wanted, atol=1e-12 * max(1, np.abs(wanted).max()))
    assert np.allclose(new_values, np.linalg.eigvalsh(wanted), atol=1e-12 * max(1, np.abs(wanted).max()))


def test_spectra_add_up():
    x = np.random.default_rng(5).integers(-90, 90, (3000, 10)).astype(float) * np.arange(1, 11)
    own = Spectrum(10)
    for part in np.split(x, [1, 4, 900]):
        own.add_vectors(part)
    assert own.n == 3000 and np.allclose(own.mean, x.mean(axis=0))
    assert np.allclose(own.values / 3000, np.linalg.eigvalsh(np.cov(x.T, bias=True)), rtol=1e-10)


def check(rows, vectors, k=4):
    """``rows``: output of ``whiten`` for ``vectors`` (id -> entries that count)."""
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors}
    fit = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, centre = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((i, c) for i in x for c in range(1, k + 1))
    sums = fit.sum(axis=0)
    signs = {}
    for r in rows:
        v, c = x[r.vec_id], r.component - 1
        assert r.n == n and r.deviation == int(((n * v - sums) ** 2).sum())
        assert abs(r.explained / (values[c] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
        wanted = (v - centre) @ axes[:, c] / np.sqrt(values[c])
        if abs(wanted) > 1e-3:
            assert signs.setdefault(c, np.sign(wanted * r.whitened)) == np.sign(wanted * r.whitened)
        assert abs(abs(r.whitened) - abs(wanted)) < 1e-8


def test_against_plain_eigendecomposition(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, (rng.normal(size=9) * np.linspace(0.1, 2, 9) + 3).tolist()) for i in range(700)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(300)]  # copies carry no weight
    odd = [(5000, None), (5001, [float("nan")] + [0.0] * 8), (5002, [float("inf")] * 9), (5003, [None] + [1.0] * 8), (5004, []), (5005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "a") for i, v in vectors + odd], "vec_id bigint, embedding array<float>, n string").repartition(20)
    check(whiten(table).collect(), vectors)


def test_tables_as_they_are(spark, small_folder, odd):
    for folder in (small_folder, odd):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        whole = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
        check(whitening_report(spark, folder).collect(), whole)


def test_no_variance_and_no_rows(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    rows = whiten(spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], schema)).collect()
    assert len(rows) == 4 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 and r.identity_error is None for r in rows)
    flat = whiten(spark.createDataFrame([(i, [float(i), 1.0, 1.0]) for i in range(5)], schema)).collect()
    assert sorted((r.component, r.whitened is None) for r in flat) == [(1, False)] * 5 + [(2, True)] * 5 + [(3, True)] * 5


def test_deviations_beyond_64_bits():
    x = np.array([[1 << 40, 0], [3, 4]])
    assert deviations(x, 2, [(1 << 40) + 3, 4]).to_pylist() == [None, None]
    assert deviations(x[1:], 1 << 20, [0, 0]).to_pylist() == [25 << 40]
