"""EDF and frame CSV archives: header parsing, decoding, montage and CSV round trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from spindle.config import MONTAGE_CHANNELS, TAPE_LAYOUTS, channel_column
from spindle.operators import recordings as Rec
from spindle.plans import recordings
from spindle.sources import edf, frames

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def make_edf(labels, seconds=2, spr=256, start=("11.02.26", "02.54.54"), records=None, cut=0):
    """A small made-up EDF file; the digital value of signal p at sample i is p*100 + i % 50."""
    ns = len(labels)
    head = b"0".ljust(8) + b"patient".ljust(80) + b"recording".ljust(80)
    head += start[0].encode().ljust(8) + start[1].encode().ljust(8)
    head += str(256 * (ns + 1)).encode().ljust(8) + b"".ljust(44)
    head += str(seconds if records is None else records).encode().ljust(8) + b"1".ljust(8)
    head += str(ns).encode().ljust(4)
    fields = [[lab.encode().ljust(16) for lab in labels], [b"".ljust(80)] * ns, [b"uV".ljust(8)] * ns,
              [b"-3276.8".ljust(8)] * ns, [b"3276.7".ljust(8)] * ns, [b"-32768".ljust(8)] * ns,
              [b"32767".ljust(8)] * ns, [b"".ljust(80)] * ns, [str(spr).encode().ljust(8)] * ns,
              [b"".ljust(32)] * ns]
    for f in fields:
        head += b"".join(f)
    data = b""
    for _r in range(seconds):
        for p in range(1, ns + 1):
            data += (np.arange(spr) % 50 + p * 100).astype("<i2").tobytes()
    content = head + data
    return content[:len(content) - cut] if cut else content


def _files(spark, items):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, t, len(c), c) for p, c in items], FILE_SCHEMA)


def _labels(tape_type):
    n, dropped = TAPE_LAYOUTS[tape_type]
    names = iter(MONTAGE_CHANNELS[:-1] + ("T8-P8",))
    return [("-" if p in dropped else next(names, "REF")) for p in range(1, n + 1)]


def test_catalogue_and_validation(spark):
    items = [(f"archive/edf/s1/s1_0{t}.edf", make_edf(_labels(t))) for t in TAPE_LAYOUTS]
    items.append(("archive/edf/s2/s2_01.edf", make_edf(_labels("1"), cut=100)))
    items.append(("archive/edf/s3/s3_01.edf", make_edf([])))
    files = _files(spark, items)
    cat = edf.edf_catalogue(files)
    assert cat.where(F.col("recording_id") == "s1_04").count() == 38
    assert cat.where(F.col("recording_id") == "s3_01").count() == 0
    row = cat.where((F.col("recording_id") == "s1_01") & (F.col("position") == 1)).first()
    assert row.rate_hz == 256.0 and row.n_samples == 512 and row.header_records == 2
    registry = spark.createDataFrame(
        [(f"s1_0{t}", "s1", int(t), f" {t} ", None, None, dt.datetime(2026, 3, 1)) for t in TAPE_LAYOUTS]
        + [("s2_01", "s2", 1, "1", None, None, dt.datetime(2026, 3, 1))],
        "recording_id string, subject_id string, tape_no int, tape_type string, start_time timestamp, "
        "edf_path string, registered_at timestamp")
    checked = {r.recording_id: r for r in Rec.validate(edf.edf_headers(files), registry).collect()}
    assert all(checked[f"s1_0{t}"].is_valid for t in TAPE_LAYOUTS)
    assert checked["s2_01"].reason == "truncated"
    assert checked["s3_01"].reason == "no_signals"


def test_montage_keeps_the_right_signals(spark):
    items = [(f"archive/edf/s1/s1_0{t}.edf", make_edf(_labels(t), seconds=1)) for t in TAPE_LAYOUTS]
    files = _files(spark, items)
    registry = spark.createDataFrame(
        [(f"s1_0{t}", "s1", int(t), t, None, None, dt.datetime(2026, 3, 1)) for t in TAPE_LAYOUTS],
        "recording_id string, subject_id string, tape_no int, tape_type string, start_time timestamp, "
        "edf_path string, registered_at timestamp")
    checked = Rec.validate(edf.edf_headers(files, keep_content=True), registry)
    samples = Rec.normalised_samples(checked)
    for t, (n, dropped) in TAPE_LAYOUTS.items():
        kept = [p for p in range(1, n + 1) if p not in dropped]
        got = (samples.where((F.col("recording_id") == f"s1_0{t}") & (F.col("sample_idx") == 0))
               .orderBy("channel_position").collect())
        assert [r.channel_position for r in got] == list(range(1, 24))
        # Digital value p*100 at sample 0 maps to p*10 microvolts (0.1 uV per unit).
        assert [round(r.voltage, 1) for r in got] == [round(p * 10.0, 1) for p in kept]
        assert got[-1].channel == "T8-P8.1"


def test_frame_scan_tolerates_variants(spark):
    names = [channel_column(n) for n in MONTAGE_CHANNELS]
    good = ",".join(["0.003906"] + ["1.500000"] * 22 + ["nan"])
    # Made-up frame files: CRLF lines, a header without '# ', a short line and a cut last line.
    crlf = "# Time,...\r\n" + good + "\r\n" + good.replace("0.003906", "0.007812") + "\r\n"
    cut = "Time,...\n" + good + "\n1,2,3\n" + good[:20]
    files = spark.createDataFrame([("archive/frames/s1/s1_01.csv", dt.datetime(2026, 3, 1), crlf),
                                   ("archive/frames/s1/s1_02.csv", dt.datetime(2026, 3, 1), cut)],
                                  "path string, modificationTime timestamp, content string")
    rows = frames.frame_scan(files, names).orderBy("recording_id", "offset_s").collect()
    assert [(r.recording_id, r.offset_s) for r in rows] == [("s1_01", 0.003906), ("s1_01", 0.007812),
                                                             ("s1_02", 0.003906)]
    assert rows[0].fp1_f7 == 1.5 and rows[0].t8_p8_1 is None


def test_timeline_chains_after_registered_start(spark):
    body = "\n".join(",".join([f"{i / 256:.6f}"] + ["0.0"] * 23) for i in range(512)) + "\n"
    files = spark.createDataFrame(
        [(f"archive/frames/s1/s1_0{k}.csv", dt.datetime(2026, 3, 1), "# h\n" + body) for k in (1, 2, 3)],
        "path string, modificationTime timestamp, content string")
    start = dt.datetime(2026, 3, 1, 9, 0, 0)
    registry = spark.createDataFrame(
        [("s1_01", "s1", 1, "1", start, None, dt.datetime(2026, 3, 1))],
        "recording_id string, subject_id string, tape_no int, tape_type string, start_time timestamp, "
        "edf_path string, registered_at timestamp")
    tl = {r.recording_id: r for r in Rec.recording_timeline(files, registry).collect()}
    assert tl["s1_01"].source == "registry" and tl["s1_01"].frames == 512
    assert tl["s1_02"].source == "chained"
    assert tl["s1_02"].start_time == start + dt.timedelta(seconds=2)
    assert tl["s1_03"].start_time == start + dt.timedelta(seconds=4)


def test_headers_with_blank_numbers_are_skipped(spark):
    good = make_edf(["A", "B"])
    calibration = 256 + 2 * (16 + 80 + 8)  # physical minimum of the first signal
    # deliberately corrupted for the test
    blank = [good[:at] + b" " * 8 + good[at + 8:] for at in (244, calibration, calibration + 16, calibration + 32)]
    files = _files(spark, [(f"archive/edf/s1/s1_0{i}.edf", c) for i, c in enumerate([good, *blank])])
    samples = edf.decode_signals(edf.all_signals(edf.edf_headers(files, keep_content=True)))
    assert {(r.recording_id, r["count"]) for r in samples.groupBy("recording_id").count().collect()} == {("s1_00", 1024)}


def test_samples_are_joined_with_nothing_after_decoding(spark, sf001):
    samples = recordings._edf_valid_samples(spark, sf001, 4)
    plan = samples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Join")
    first = {r.recording_id: r.t for r in samples.groupBy("recording_id").agg(F.min("instr_time").alias("t")).collect()}
    headers = edf.edf_headers(spark.read.parquet(f"{sf001}/edf_files.parquet"))
    starts = {r.recording_id: r.start_time for r in headers.collect()}
    assert first and all(starts[k] == t for k, t in first.items())
