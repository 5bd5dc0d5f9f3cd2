"""The sweep over alert thresholds against one run of the episode job for each."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spindle.operators import results as R
from spindle.plans import results


def test_sweep_equals_single_thresholds(spark, odd):
    rows = {r.threshold: r for r in results.alert_threshold_sweep(spark, odd).collect()}
    assert len(rows) == 101
    history = results.result_dedup(spark, odd).cache()
    scored = history.where(R.is_scored(F.col("abnormality_indicator")))
    monitored = scored.select("subject_id", "ingest_time").distinct().count()
    for t in (0.0, 0.07, 0.2, 0.55, 1.0):
        row = rows[Decimal(f"{t:.2f}")]
        episodes = R.subject_alert_episodes(history, t)
        assert (row.episodes, row.subjects) == (episodes.count(), episodes.select("subject_id").distinct().count())
        alerts = R.threshold_alerts(history, t).select("subject_id", "ingest_time").distinct().count()
        assert row.alert_share == pytest.approx(alerts / monitored)
        assert row.episodes_per_day == pytest.approx(row.episodes / (monitored * 4 / 86_400))


def test_no_results(spark, odd):
    empty = results.result_dedup(spark, odd).where("false")
    rows = R.threshold_sweep(empty, [Decimal("0.20"), Decimal("0.50")]).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, None, None)] * 2
