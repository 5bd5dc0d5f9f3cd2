"""Window grouping and scoring on a synthetic 256 Hz signal."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import signal_samples
from spindle.functions import signal
from spindle.operators import scoring as S
from spindle.operators.windows import sliding_windows
from spindle.session import task_count


def _score(df):
    return {(r.subject_id, r.channel, r.ingest_time): r for r in S.score_windows(sliding_windows(df)).collect()}


def test_indicator_matches_numpy_and_separates_spikes(spark):
    samples = signal_samples(spark)
    got = _score(samples)
    pdf = samples.toPandas()
    full = [k for k, r in got.items() if r.num_datapoints == 4096]
    assert len(full) == 2 * 3 * 5
    for (subj, ch, end), r in got.items():
        end_us = int(end.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1e6)
        sel = pdf[(pdf.subject_id == subj) & (pdf.channel == ch)]
        t = sel.ingest_time.astype("int64") // 1000 if sel.ingest_time.dtype.kind == "M" else None
        in_win = sel[(t >= end_us - 16_000_000) & (t < end_us)].sort_values("offset")
        assert r.num_datapoints == len(in_win)
        if r.num_datapoints < 3687:
            assert r.abnormality_indicator is None
            continue
        x = in_win.voltage.to_numpy(dtype=np.float32).astype(np.float64)
        want = signal.indicator(x, subj, ch, end_us)
        assert math.isclose(r.abnormality_indicator, np.float32(want), rel_tol=1e-5, abs_tol=1e-6)
        if ch == "CH-0":
            assert r.abnormality_indicator > 0.2
        else:
            assert r.abnormality_indicator < 0.2


def test_order_partitioning_and_copies_do_not_change_scores(spark):
    samples = signal_samples(spark, subjects=1, channels=2, seconds=20)
    a = _score(samples)
    shuffled = samples.union(samples.where(F.col("offset") % 7 == 0)).repartition(5, F.rand(3))
    b = _score(shuffled)
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].num_datapoints == b[k].num_datapoints
        assert a[k].abnormality_indicator == b[k].abnormality_indicator


def test_gate_boundary(spark):
    samples = signal_samples(spark, subjects=1, channels=1, seconds=16)
    start = samples.agg(F.min("ingest_time")).first()[0]
    base = samples.where(F.col("ingest_time") >= F.lit(start))
    at = base.orderBy("offset").limit(3687)
    below = base.orderBy("offset").limit(3686)
    win_at = {r.ingest_time: r for r in S.score_windows(sliding_windows(at)).collect()}
    win_below = {r.ingest_time: r for r in S.score_windows(sliding_windows(below)).collect()}
    assert any(r.num_datapoints == 3687 and r.abnormality_indicator is not None for r in win_at.values())
    assert all(r.abnormality_indicator is None for r in win_below.values())


def test_ordered_series_breaks_ties_by_offset(spark):
    # Made-up samples sharing one instrument time: order must follow the offsets.
    rows = [("s", "c", 5, 1.0), ("s", "c", 3, 9.0), ("s", "c", 4, -2.0)]
    df = spark.createDataFrame(rows, "subject_id string, channel string, offset long, voltage float").select(
        F.timestamp_seconds(F.lit(1000)).alias("ingest_time"), "subject_id", "channel",
        F.timestamp_seconds(F.lit(1000)).alias("instr_time"), "voltage", F.lit(0).alias("partition"), "offset")
    out = S.ordered_series(sliding_windows(df)).collect()
    assert all(list(r.series) == [9.0, -2.0, 1.0] for r in out)


def test_surrogate_significance(spark):
    windows = sliding_windows(signal_samples(spark, subjects=1, channels=2, seconds=16))
    rows = S.surrogate_significance(windows, surrogates=3).collect()
    assert len(rows) == 2
    full = {(r.channel, r.window_end): r for r in windows.where("num_datapoints >= 3687").collect()}
    for r in rows:
        x = np.array([p.v for p in sorted(full[r.channel, r.window_end].points)], float)
        least = signal.approximate_entropy(signal.wavelet_detail(x))
        end = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        d = signal.wavelet_detail(x)
        drawn = [signal.approximate_entropy(signal.surrogate(d, signal.phase_draws(i, r.subject_id, r.channel, end, len(d) // 2 + 1))) for i in (1, 2, 3)]
        assert (r.apen_detail, r.surrogate_min, r.surrogate_mean) == pytest.approx((least, min(drawn), sum(drawn) / 3), abs=1e-9)
        assert r.significant == (least < min(drawn)) and r.mean_indicator == pytest.approx(sum(drawn) / 3 - least, abs=1e-9)
    assert signal.significance(np.full(4096, 2.5), "s", "c", 0) == (0.0, 0.0, 0.0)


def test_score_drift_with_a_clock_an_hour_off(spark):
    schema = "subject_id string, channel string, instr_time timestamp, ingest_time timestamp, abnormality_indicator float"
    at = lambda s: dt.datetime(2026, 3, 10, 8, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    # the instrument is an hour behind; its windows end at the slide nearest to the latest instrument time
    live = [("s", "c", at(15.9 - 3600), at(16), 0.5), ("s", "c", at(18 - 3600), at(20), 0.25), ("s", "c", at(30 - 3600), at(40), 0.5), ("s", "c", at(0), at(4), None)]
    rescored = [("s", "c", None, at(16 - 3600), 0.25), ("s", "c", None, at(20 - 3600), 0.75), ("s", "c", None, at(24 - 3600), 0.5),
                ("s", "c", None, at(32 - 3600), None), ("s", "d", None, at(0), None)]
    rows = {r.channel: tuple(r)[2:] for r in S.score_drift(spark.createDataFrame(live, schema), spark.createDataFrame(rescored, schema)).collect()}
    assert rows == {"c": (3, 3, 2, -0.125, 0.5), "d": (0, 0, 0, None, None)}


def test_windows_take_one_shuffle_shared_by_the_size_of_the_table(spark):
    samples = signal_samples(spark, subjects=1, channels=1, seconds=70)
    assert task_count(samples, rows_per_task=1000) == 18
    windows = sliding_windows(samples, tasks=18)
    plan = windows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert plan.count("Exchange ") == 1
    assert windows.rdd.getNumPartitions() == 18
    # windows on both sides of a block's end are whole
    assert [r.records for r in windows.orderBy("window_start").collect()] == [1024, 2048, 3072, *[4096] * 14, 3584, 2560, 1536, 512]


def test_missed_windows(spark):
    first, *others = signal_samples(spark, subjects=1, channels=1, seconds=4).randomSplit([0.5, 0.5], 1)
    late = others[0].withColumn("missed", F.lit(3))
    # a copy that came later takes nothing away from the record
    samples = first.withColumn("missed", F.lit(0)).union(late).union(first.withColumn("missed", F.lit(4)))
    got = [r.records for r in sliding_windows(samples).orderBy("window_start").collect()]
    assert got == [first.count()] * 3 + [1024]
