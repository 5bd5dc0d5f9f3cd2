"""Arrow-batched pandas UDFs over the NumPy kernels.

Each UDF receives whole windows (one array per row) and returns one value or
array per row. A NULL series passes through as NULL, so gated-out windows cost
no kernel time and only a null slot in the Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from spindle.functions import signal


def _valid(series) -> bool:
    return series is not None and not (isinstance(series, float) and np.isnan(series))


@pandas_udf(ArrayType(DoubleType()))
def wavelet_detail_udf(series: pd.Series) -> pd.Series:
    """Level-2 db4 detail band of each ordered series (NULL or empty in, NULL out)."""
    return pd.Series([signal.wavelet_detail(np.asarray(x, dtype=np.float64))
                      if _valid(x) and len(x) > 0 else None for x in series])


_SPECTRUM = StructType([StructField("re", ArrayType(DoubleType())),
                        StructField("im", ArrayType(DoubleType()))])


@pandas_udf(_SPECTRUM)
def spectrum_udf(detail: pd.Series) -> pd.DataFrame:
    """Real DFT of each detail band, as parallel arrays of real and imaginary parts."""
    re, im = [], []
    for d in detail:
        if _valid(d) and len(d) > 0:
            X = signal.spectrum(np.asarray(d, dtype=np.float64))
            re.append(X.real)
            im.append(X.imag)
        else:
            re.append(None)
            im.append(None)
    return pd.DataFrame({"re": re, "im": im})


def surrogate_udf(seed: int = 42, mode: str = "half"):
    """UDF (detail, subject, channel, window_end_us) -> surrogate array."""

    @pandas_udf(ArrayType(DoubleType()))
    def _surrogate(detail: pd.Series, subject: pd.Series, channel: pd.Series,
                   end_us: pd.Series) -> pd.Series:
        out = []
        for d, s, c, e in zip(detail, subject, channel, end_us):
            if not _valid(d) or len(d) == 0:
                out.append(None)
                continue
            d = np.asarray(d, dtype=np.float64)
            u = signal.phase_draws(seed, s, c, int(e), d.shape[0] // 2 + 1)
            out.append(signal.surrogate(d, u, mode))
        return pd.Series(out)

    return _surrogate


def apen_udf(order: int = 2, r_factor: float = 0.2):
    """UDF series -> approximate entropy (NULL for fewer than order + 2 points)."""

    @pandas_udf(DoubleType())
    def _apen(series: pd.Series) -> pd.Series:
        out = []
        for z in series:
            if not _valid(z) or len(z) < order + 2:
                out.append(None)
            else:
                out.append(signal.approximate_entropy(np.asarray(z, dtype=np.float64), order, r_factor))
        return pd.Series(out, dtype="float64")

    return _apen


def indicator_udf(seed: int = 42, mode: str = "half", order: int = 2, r_factor: float = 0.2):
    """UDF (series, subject, channel, window_end_us) -> abnormality indicator."""

    @pandas_udf(DoubleType())
    def _indicator(series: pd.Series, subject: pd.Series, channel: pd.Series,
                   end_us: pd.Series) -> pd.Series:
        out = []
        for x, s, c, e in zip(series, subject, channel, end_us):
            if not _valid(x):
                out.append(None)
            else:
                out.append(signal.indicator(np.asarray(x, dtype=np.float64), s, c, int(e),
                                            seed, mode, order, r_factor))
        return pd.Series(out, dtype="float64")

    return _indicator


_SIGNIFICANCE = StructType([StructField(n, DoubleType()) for n in ("apen_detail", "surrogate_min", "surrogate_mean")])


def significance_udf(count: int = 19, order: int = 2, r_factor: float = 0.2):
    """UDF (series, subject, channel, window_end_us) -> entropies of the detail band and of ``count`` surrogates."""

    @pandas_udf(_SIGNIFICANCE)
    def _significance(series: pd.Series, subject: pd.Series, channel: pd.Series, end_us: pd.Series) -> pd.DataFrame:
        rows = [signal.significance(np.asarray(x), s, c, int(e), count, order, r_factor) for x, s, c, e in zip(series, subject, channel, end_us)]
        return pd.DataFrame(rows, columns=_SIGNIFICANCE.names, dtype="float64")

    return _significance


def score_column(series: Column, subject: Column, channel: Column, end_us: Column,
                 seed: int = 42, mode: str = "half", order: int = 2,
                 r_factor: float = 0.2) -> Column:
    """The indicator as a column expression."""
    return indicator_udf(seed, mode, order, r_factor)(series, subject, channel, end_us)
