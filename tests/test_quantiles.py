"""Exact quantiles and the report of bad channels against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from spindle.operators import quantiles
from spindle.operators.quantiles import exact_quantiles
from spindle.operators.recordings import ROBUST_SD, bad_channels
from spindle.plans import recordings


@pytest.mark.parametrize("buckets", [3, 4096])
def test_quantiles_equal_numpy(spark, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    rng = np.random.default_rng(1)
    groups = {"noise": rng.normal(size=501), "ties": rng.integers(0, 3, 400) * 1.5, "flat": np.full(9, -2.0), "one": np.array([7.0]),
              "two": np.array([1.0, 2.0]), "far": np.append(rng.random(50), [1e12, -1e12]), "close": 1 + np.arange(20) * 2.3e-16}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("noise", None), ("none", None), ("none", float("nan"))]
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, x double").repartition(5), ["g"], "x", shares).collect()}
    for g, vs in groups.items():
        assert got[g].n == len(vs) and got[g].quantiles == pytest.approx(np.quantile(vs, shares), rel=1e-12)
    assert got["none"].n == 0 and got["none"].quantiles is None and len(got) == len(groups) + 1


def test_bad_channels(spark):
    rng = np.random.default_rng(2)
    scale = {"a": 1.0, "b": 1.1, "c": 0.9, "d": 1.05, "loud": 30.0, "flat": 0.0}
    rows = [("edf", "r", c, float(rng.normal() * s + 5)) for c, s in scale.items() for _ in range(300)] + [("edf", "r", "gone", None), ("csv", "r", "a", 1.0)]
    got = {(r.format, r.channel): r for r in bad_channels(spark.createDataFrame(rows, "format string, recording_id string, channel string, voltage double")).collect()}
    assert {c for (f, c), r in got.items() if r.is_bad and f == "edf"} == {"loud", "flat", "gone"}
    assert got["edf", "gone"].spread is None and got["edf", "gone"].samples == 0 and got["csv", "a"].deviation is None
    loud = [v for _, _, c, v in rows if c == "loud"]
    assert got["edf", "loud"].spread == pytest.approx(ROBUST_SD * np.subtract(*np.quantile(loud, [0.75, 0.25])))


def test_report_on_tables(spark, odd):
    rows = recordings.bad_channel_report(spark, odd).collect()
    assert {r.format for r in rows} == {"edf", "csv"} and len({r[:3] for r in rows}) == len(rows)
    assert len(rows) % 23 == 0
