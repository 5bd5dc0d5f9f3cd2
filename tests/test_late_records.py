"""Late records of a replayed stream: what is dropped, what still counts, and the repair of results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spindle.config import ScoringConfig
from spindle.operators.scoring import score_samples
from spindle.sources import messages
from spindle.sources.messages import decode_messages
from spindle.streaming.replay import arrival_slices

T0 = dt.datetime(2026, 3, 10, 8, tzinfo=dt.timezone.utc)
# ten samples a second, so that small windows pass the gate
SLOW = ScoringConfig(rate_hz=10)


def _message(partition, offset, seconds, ch="c0"):
    # Made-up messages; the voltage depends on the time only.
    value = f'{{"timestamp": {1_773_129_600 + seconds:.6f}, "v": {math.sin(seconds * 3) * 9 + seconds % 7:.6f}}}'
    return (f'{{"subject": "s{partition}", "ch": "{ch}"}}'.encode(), value.encode(), "eeg-raw", partition, offset,
            T0 + dt.timedelta(seconds=seconds), 0)


def expected(records):
    """Per window end: records in time, late but counted, dropped; and (partition, end) with drops."""
    ordered, seen = [], {}
    for (partition, offset), time in sorted(records.items()):
        seen[partition] = max(seen.get(partition, time), time)
        ordered.append((int((seen[partition] - T0).total_seconds() // 5), partition, (time - T0).total_seconds()))
    counts, dropped = {}, set()
    last = max(t for _, _, t in ordered)
    for k, partition, t in ordered:
        watermark = max((u for j, _, u in ordered if j < k), default=-1e9) - 4
        for end in range(int(t // 4) * 4 + 4, int(t // 4) * 4 + 20, 4):
            if end <= last - 4:
                place = 2 if end <= watermark else int(t < watermark)
                counts.setdefault(end, [0, 0, 0])[place] += 1
                if place == 2:
                    dropped.add((f"s{partition}", end))
    return counts, dropped


def _end(column):
    return (F.unix_micros(column) / 1_000_000 - int(T0.timestamp())).cast("int")


def test_arrival_order_is_shared_out_evenly(spark):
    """A single stream partition is dealt to all tasks, not to one or two of them."""
    none = F.lit(None).cast("binary")
    raw = spark.range(300_000).select(none.alias("key"), none.alias("value"), F.lit("eeg-raw").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                      F.timestamp_millis(1_773_129_600_000 + F.col("id")).alias("timestamp"), F.lit(0).alias("timestampType"))
    sliced = arrival_slices(raw.union(raw.where("offset % 1000 = 7")))
    assert sliced.count() == sliced.select("offset").distinct().count() == 300_000
    # each task wrote one file
    shares = [spark.read.parquet(path).count() for path in sliced.inputFiles()]
    assert max(shares) < 0.75 * sum(shares)
