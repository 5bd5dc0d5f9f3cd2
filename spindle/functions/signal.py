"""NumPy kernels of the abnormality indicator, applied to one window at a time.

    d2        = level-2 Daubechies-4 detail of the window's ordered voltages
    indicator = ApEn(phase-randomised surrogate of d2) - ApEn(d2)

These run inside Arrow-batched pandas UDFs; Spark does the grouping, ordering and
gating, and hands each call a single window's series.
"""

from __future__ import annotations

import hashlib

import numpy as np

from spindle.config import DB4_HIGH, DB4_LOW

_LO = np.asarray(DB4_LOW, dtype=np.float64)
_HI = np.asarray(DB4_HIGH, dtype=np.float64)


def _dwt_step(x: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """One analysis step with half-sample symmetric extension, downsampled by two.

    out[k] = sum_j taps[j] * ext(x, 2k + 1 - j), k = 0 .. floor((n + 7) / 2) - 1,
    where ext mirrors x about its ends (x[-1] = x[0], x[n] = x[n-1], period 2n).
    """
    n = x.shape[0]
    half = (n + 7) // 2
    idx = np.arange(-6, 2 * half) % (2 * n)
    ext = np.where(idx < n, x[np.minimum(idx, n - 1)], x[np.clip(2 * n - 1 - idx, 0, n - 1)])
    return np.convolve(ext, taps, mode="valid")[0:2 * half:2]


def wavelet_detail(x: np.ndarray, level: int = 2) -> np.ndarray:
    """Detail coefficients at ``level``: low-pass steps, then one high-pass step."""
    a = np.asarray(x, dtype=np.float64)
    for _ in range(level - 1):
        a = _dwt_step(a, _LO)
    return _dwt_step(a, _HI)


def spectrum(d: np.ndarray) -> np.ndarray:
    """Real DFT X[k], k = 0 .. floor(L/2)."""
    return np.fft.rfft(np.asarray(d, dtype=np.float64))


def phase_draws(seed: int, subject: str, channel: str, window_end_us: int, count: int) -> np.ndarray:
    """Repeatable uniform draws u[k] in [0, 1): md5 of 'seed|subject|channel|end_us|k'.

    The first eight hex digits of the digest, read as an unsigned integer, over 2^32.
    """
    prefix = f"{seed}|{subject}|{channel}|{window_end_us}|".encode("utf-8")
    digests = b"".join([hashlib.md5(b"%b%d" % (prefix, k)).digest() for k in range(count)])
    return np.frombuffer(digests, ">u4")[::4] / 4294967296.0


def surrogate(d: np.ndarray, u: np.ndarray, mode: str = "half") -> np.ndarray:
    """Phase-randomised surrogate of ``d`` given the draws ``u`` (one per rfft bin).

    mode "half": phases pi*u on every bin, inverted to M = 2*floor(L/2) points.
    mode "full": phases 2*pi*u, none on the zero and Nyquist bins, M = L points, so
    length, mean and amplitude spectrum are kept.
    """
    d = np.asarray(d, dtype=np.float64)
    n = d.shape[0]
    X = np.fft.rfft(d)
    if mode == "half":
        m = 2 * (X.shape[0] - 1)
        if m == 0:
            return np.empty(0)
        return np.fft.irfft(X * np.exp(1j * np.pi * u), n=m)
    if mode == "full":
        phi = 2.0 * np.pi * u
        phi[0] = 0.0
        if n % 2 == 0:
            phi[-1] = 0.0
        return np.fft.irfft(X * np.exp(1j * phi), n=n)
    raise ValueError(f"unknown surrogate mode {mode!r}")


def surrogates(d: np.ndarray, subject: str, channel: str, window_end_us: int, count: int) -> np.ndarray:
    """``count`` surrogates of ``d`` in mode "half", one per row, drawn with the seeds 1, 2 and so on; the
    spectrum is taken once and inverted for all of them together."""
    X = np.fft.rfft(np.asarray(d, dtype=np.float64))
    u = np.stack([phase_draws(seed, subject, channel, window_end_us, X.shape[0]) for seed in range(1, count + 1)])
    return np.fft.irfft(X * np.exp(1j * np.pi * u), n=2 * (X.shape[0] - 1), axis=1)


def significance(x: np.ndarray, subject: str, channel: str, window_end_us: int, count: int = 19,
                 order: int = 2, r_factor: float = 0.2) -> tuple[float, float, float]:
    """Entropy of the detail band of ``x``, and the least and mean entropy of ``count`` surrogates of it.
    A constant window has 0 everywhere, as for ``indicator``."""
    x = np.asarray(x, dtype=np.float64)
    if np.ptp(x) == 0.0:
        return 0.0, 0.0, 0.0
    d = wavelet_detail(x)
    drawn = [approximate_entropy(s, order, r_factor) for s in surrogates(d, subject, channel, window_end_us, count)]
    return approximate_entropy(d, order, r_factor), min(drawn), float(np.mean(drawn))


ENTROPY_CELLS = 1 << 16  # comparisons held at a time; they stay in the processor's cache


def _close_ranks(z: np.ndarray, r: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rank of each value of ``z``, the lowest rank whose value is at most ``r`` away, and how many ranks above
    that the highest one is, as small whole numbers."""
    values, ranks = np.unique(z, return_inverse=True)
    # one step further than r, as a difference may be rounded down to it; then back to what is close
    high = np.searchsorted(values, values + np.nextafter(r, np.inf), side="right") - 1
    while (far := values[high] - values > r).any():
        high -= far
    low = np.searchsorted(high, np.arange(len(values)))
    small = np.uint16 if len(values) <= 1 << 16 else np.uint32
    return ranks.astype(small), low[ranks].astype(small), (high - low)[ranks].astype(small)


def approximate_entropy(z: np.ndarray, order: int = 2, r_factor: float = 0.2,
                        r: float | None = None) -> float:
    """Approximate entropy Phi(m) - Phi(m+1), Chebyshev distance, self-matches counted,
    tolerance r = r_factor * sample standard deviation (divisor L - 1) unless given.

    Ranks are compared instead of distances, in blocks of rows, so memory grows with the length of ``z`` only."""
    z = np.asarray(z, dtype=np.float64)
    n = z.shape[0]
    if n < order + 2:
        return float("nan")
    if r is None:
        r = r_factor * np.std(z, ddof=1)
    if not (r >= 0 and np.isfinite(z).all()):
        return float("nan")
    ranks, low, width = _close_ranks(z, r)
    k = n - order + 1
    short, longer = np.zeros(k), np.zeros(k - 1)
    rows = min(255, max(1, ENTROPY_CELLS // n))  # a block's counts fit a byte
    for lo in range(0, k, rows):
        hi, last = min(k, lo + rows), min(k - 1, lo + rows)
        # ranks below the lowest wrap around to large numbers
        close = ranks - low[lo:hi + order, None] <= width[lo:hi + order, None]
        match = close[:hi - lo, :k].copy()
        for q in range(1, order):
            match &= close[q:hi - lo + q, q:k + q]
        # closeness is mutual, so columns count the same as rows
        short += match.view(np.uint8).sum(axis=0, dtype=np.uint8)
        match = match[:last - lo, :-1] & close[order:last - lo + order, order:]
        longer += match.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return float(np.log(short / k).mean() - np.log(longer / (k - 1)).mean())


def indicator(x: np.ndarray, subject: str, channel: str, window_end_us: int,
              seed: int = 42, mode: str = "half", order: int = 2, r_factor: float = 0.2) -> float:
    """Surrogate entropy minus observed entropy of the level-2 detail band of ``x``.

    A constant window scores 0: its detail band and surrogate hold nothing but
    floating-point rounding, which must not turn into an entropy difference.
    """
    x = np.asarray(x, dtype=np.float64)
    if x.shape[0] == 0 or np.ptp(x) == 0.0:
        return 0.0
    d = wavelet_detail(x)
    u = phase_draws(seed, subject, channel, window_end_us, d.shape[0] // 2 + 1)
    s = surrogate(d, u, mode)
    return approximate_entropy(s, order, r_factor) - approximate_entropy(d, order, r_factor)
