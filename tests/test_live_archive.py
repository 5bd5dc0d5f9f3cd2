"""Recordings cut from the live stream: pauses, resends, files and registrations."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from spindle.config import MONTAGE_CHANNELS, MONTAGE_COLUMNS
from spindle.plans import recordings
from spindle.sources import frames

T0 = dt.datetime(2026, 3, 9, 8, tzinfo=dt.timezone.utc)


def test_every_sample_has_its_cell(spark, odd):
    out = recordings.live_recording_archive(spark, odd)
    cells = sum(F.count(c) for c in MONTAGE_COLUMNS)
    samples = recordings.messages.decode_messages(recordings.tables.messages(spark, odd)).where(F.col("voltage").isNotNull() & F.col("channel").isin(*MONTAGE_CHANNELS))
    assert out.select(cells).first()[0] == samples.select("subject_id", "channel", "instr_time").distinct().count() > 0
    at = F.unix_micros("start_time") + F.round(F.col("offset_s") * 1_000_000).cast("bigint")
    assert out.where(at != F.unix_micros("instr_time")).isEmpty()
    assert out.count() == out.select("subject_id", "instr_time").distinct().count()
