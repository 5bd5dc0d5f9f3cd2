"""The clean topic: each valid message once, however late it comes again."""

from __future__ import annotations

import datetime as dt

from spindle.plans import messages
from spindle.streaming import publish

T0 = dt.datetime(2026, 3, 9, 8, tzinfo=dt.timezone.utc)


def _row(offset, key, value, minutes=0):
    return key, value, "eeg-raw", 0, offset, T0 + dt.timedelta(minutes=minutes), 0


def test_kafka_rows(spark):
    rows = spark.createDataFrame([("k", "v", T0)], "key string, value string, timestamp timestamp")
    row = publish.kafka_records(rows).first()
    assert (row.key, row.value) == ("k", "v")
    assert [(h.key, bytes(h.value)) for h in row.headers] == [("record_time_us", str(int(T0.timestamp()) * 1_000_000).encode())]
