"""Signal excerpts around alert episodes."""

from __future__ import annotations

import datetime as dt

from spindle.operators.results import episode_excerpts
from spindle.plans import scoring

RESULTS = "instr_time timestamp, ingest_time timestamp, subject_id string, channel string, abnormality_indicator float, num_datapoints int"
SAMPLES = "ingest_time timestamp, subject_id string, channel string, instr_time timestamp, voltage float, partition int, offset bigint"


def at(seconds):
    return dt.datetime(2026, 3, 10, 8, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_excerpts_of_two_episodes(spark):
    # Made-up results and one sample a second on two channels.
    results = [(at(t), at(t), "s", c, x, 9) for t, c, x in ((100, "a", 0.5), (104, "b", 0.3), (104, "a", 0.1), (120, "b", 0.9), (120, "a", None))]
    samples = [(at(t), "s", c, at(t - 3600), float(t), 0, 2 * t + (c == "b")) for t in range(200) for c in "ab"]
    samples += [(at(90), "s", "a", at(90 - 3600), 5.0, 0, 9_000), (at(91), "s", "a", at(0), None, 0, 9_001), (at(91), "t", "a", at(0), 1.0, 0, 9_002)]
    rows = episode_excerpts(spark.createDataFrame(samples, SAMPLES), spark.createDataFrame(results, RESULTS), 0.2).collect()
    got = {}
    for r in rows:
        got.setdefault((r.first_end, r.last_end, r.channel, r.alerting), []).append(r.voltage)
    naive = lambda t: at(t).replace(tzinfo=None)
    wanted = {(naive(100), naive(104), c, True): range(74, 114) for c in "ab"} | {(naive(120), naive(120), c, c == "b"): range(94, 130) for c in "ab"}
    assert {k: sorted(v) for k, v in got.items()} == {k: [float(t) for t in v] for k, v in wanted.items()}


def test_every_episode_has_rows(spark, data_root):
    rows = scoring.alert_signal_excerpts(spark, f"{data_root}/sf0.001")
    assert rows.columns == ["subject_id", "first_end", "last_end", "channel", "instr_time", "voltage", "alerting"]
    keys = ["subject_id", "first_end", "channel", "instr_time"]
    assert rows.count() == rows.select(*keys).distinct().count() > 0
    assert rows.where("alerting").select("subject_id", "first_end").distinct().count() == rows.select("subject_id", "first_end").distinct().count()
