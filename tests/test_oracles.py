"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from spindle.plans import monitoring, oracles, results, scoring

CASES = {
    "window_stats": (scoring.window_stats, ["subject_id", "channel", "window_start"]),
    "completeness_gate": (scoring.completeness_gate, ["subject_id", "channel", "window_start"]),
    "ingest_rate": (monitoring.ingest_rate, ["subject_id", "second"]),
    "clock_drift_report": (monitoring.clock_drift_report, ["subject_id", "window_start"]),
    "series_inventory": (monitoring.series_inventory, ["subject_id", "channel"]),
    "late_record_report": (monitoring.late_record_report, ["partition", "offset"]),
    "sample_gap_report": (monitoring.sample_gap_report, ["subject_id", "channel", "gap_start"]),
    "ingest_gap_report": (monitoring.ingest_gap_report, ["subject_id", "gap_start"]),
    "result_dedup": (results.result_dedup, ["subject_id", "channel", "ingest_time"]),
    "latest_indicator": (results.latest_indicator, ["subject_id", "channel"]),
    "threshold_alerts": (results.threshold_alerts, ["subject_id", "channel", "ingest_time"]),
    "subject_alert_counts": (results.subject_alert_counts, ["subject_id", "day"]),
    "indicator_time_buckets": (results.indicator_time_buckets, ["subject_id", "channel", "minute"]),
    "window_completeness_summary": (results.window_completeness_summary, ["subject_id", "channel"]),
    "alert_episodes": (results.alert_episodes, ["subject_id", "channel", "first_end"]),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    job, key = CASES[name]
    expected = duck(folder).execute(oracles.load_sql(name)).df()
    assert_same(job(spark, folder), expected, key, rel=1e-5, abs_=1e-6)
