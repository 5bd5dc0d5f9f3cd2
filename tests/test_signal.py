"""Known answers and properties of the NumPy kernels (no Spark needed)."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spindle.config import ScoringConfig
from spindle.functions import signal


def test_detail_lengths():
    assert [len(signal.wavelet_detail(np.zeros(n))) for n in (32, 64, 3687, 4096)] == [13, 21, 927, 1029]


def test_level_one_detail_of_ramp():
    x = np.arange(1, 17, dtype=float)
    got = signal._dwt_step(x, signal._HI)
    want = [0.023713, 0.040962, -0.064675, 0, 0, 0, 0, 0, -0.023713, -0.040962, 0.064675]
    assert np.allclose(got, want, atol=1e-6)


def test_level_two_detail_of_ramp():
    got = signal.wavelet_detail(np.arange(1, 17, dtype=float))
    want = [-0.424287, -1.134377, 0.995924, -0.323246, -0.016665, 0.645538, -1.014539, 0.340569, 0.030207]
    assert np.allclose(got, want, atol=1e-6)


def test_entropy_known_answers():
    assert math.isclose(signal.approximate_entropy(np.array([85, 80, 89] * 17, float), r=3),
                        -1.0996541e-05, rel_tol=1e-6)
    assert math.isclose(signal.approximate_entropy(np.arange(10.0), r=0.5), math.log(8 / 9), rel_tol=1e-12)
    assert signal.approximate_entropy(np.full(100, 3.5)) == 0.0


def test_entropy_in_blocks(monkeypatch):
    z = np.random.default_rng(8).normal(size=501).cumsum()
    whole = signal.approximate_entropy(z)
    for cells in (1, 501 * 7, 501 * 499, 501 * 500):
        monkeypatch.setattr(signal, "ENTROPY_CELLS", cells)
        assert signal.approximate_entropy(z) == whole


def test_entropy_brute_force():
    rng = np.random.default_rng(7)
    z = rng.normal(size=60)
    r = 0.2 * np.std(z, ddof=1)

    def phi(m):
        n = len(z) - m + 1
        logs = []
        for i in range(n):
            c = sum(1 for j in range(n) if max(abs(z[i + q] - z[j + q]) for q in range(m)) <= r)
            logs.append(math.log(c / n))
        return sum(logs) / n

    assert math.isclose(signal.approximate_entropy(z), phi(2) - phi(3), rel_tol=1e-12)


def test_entropy_at_the_edge_of_the_tolerance():
    # differences of tenths are rounded to either side of 0.3
    z = np.random.default_rng(4).integers(-9, 10, 300) / 10
    runs = [np.stack([z[q:len(z) - m + 1 + q] for q in range(m)]) for m in (2, 3)]
    phi = [np.log((np.abs(x[:, :, None] - x[:, None]).max(axis=0) <= 0.3).mean(axis=1)).mean() for x in runs]
    assert math.isclose(signal.approximate_entropy(z, r=0.3), phi[0] - phi[1], rel_tol=1e-12)


def test_phase_hash_and_surrogate_lengths():
    assert int(hashlib.md5(b"42|a|1").hexdigest()[:8], 16) == 3663230981
    u = signal.phase_draws(42, "a", "b", 16_000_000, 3)
    assert u[0] == int(hashlib.md5(b"42|a|b|16000000|0").hexdigest()[:8], 16) / 2**32
    d = signal.wavelet_detail(np.random.default_rng(1).normal(size=4096))
    draws = signal.phase_draws(42, "s", "c", 1, len(d) // 2 + 1)
    assert len(signal.surrogate(d, draws, "half")) == 1028
    assert len(signal.surrogate(d, draws, "full")) == 1029


def test_gate_threshold():
    assert ScoringConfig().min_samples == 3687


def test_constant_window_scores_zero():
    assert signal.indicator(np.full(4096, 12.5), "s", "c", 1) == 0.0


def test_spikes_score_above_noise():
    rng = np.random.default_rng(3)
    noise = rng.normal(0, 10, 4096)
    spiky = rng.normal(0, 10, 4096)
    spiky[::85] += 300
    assert signal.indicator(noise, "s", "c", 16_000_000) < 0.2
    assert signal.indicator(spiky, "s", "c", 16_000_000) > 0.2


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=8, max_value=300), st.integers(min_value=0, max_value=2**31))
def test_full_surrogate_keeps_spectrum(n, seed):
    d = np.random.default_rng(seed).normal(size=n)
    u = np.random.default_rng(seed + 1).random(n // 2 + 1)
    y = signal.surrogate(d, u, "full")
    assert len(y) == n
    assert math.isclose(y.mean(), d.mean(), abs_tol=1e-9)
    assert np.allclose(np.abs(np.fft.rfft(y)), np.abs(np.fft.rfft(d)), atol=1e-8)


@settings(max_examples=20, deadline=None)
@given(st.floats(min_value=0.5, max_value=50), st.floats(min_value=-100, max_value=100))
def test_entropy_ignores_shift_and_scale(scale, shift):
    z = np.random.default_rng(11).normal(size=80)
    a = signal.approximate_entropy(z)
    b = signal.approximate_entropy(z * scale + shift)
    assert math.isclose(a, b, abs_tol=1e-9)


def test_surrogates_together_equal_single_draws():
    d = signal.wavelet_detail(np.random.default_rng(3).normal(size=900))
    together = signal.surrogates(d, "s", "c", 5, 19)
    for i, own in enumerate(together, 1):
        assert np.allclose(own, signal.surrogate(d, signal.phase_draws(i, "s", "c", 5, len(d) // 2 + 1)), atol=1e-12)
