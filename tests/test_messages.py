"""Decoding, quarantine and re-encoding of keyed messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spindle.plans import messages
from spindle.sources import messages as M
from spindle.sources import tables

T0 = dt.datetime(2026, 3, 9, 8, 0, 0, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(k, v, "eeg-raw", 0, i, T0, 0) for i, (k, v) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")


def test_each_reject_reason(spark):
    # Made-up messages, one per failure, plus two valid ones.
    good_v = b'{"timestamp": 1773043205.0080389999, "v": -3.25}'
    rows = [
        (None, good_v),
        (b'\xff\xfe', good_v),
        (b'{"subject": 7, "ch": "C3-P3"}', good_v),
        (b'{"subject": "s1"}', good_v),
        (b'{"subject": "s1", "ch": "C3-P3"}', None),
        (b'{"subject": "s1", "ch": "C3-P3"}', b'{"timestamp": 1773043205.5, "v": nan}'),
        (b'{"subject": "s1", "ch": "C3-P3"}', b'{"v": 1.0}'),
        (b'{"ch":"C3-P3","subject":"s1"}', good_v),
        (b'{"subject": " S1 ", "ch": "C3-P3"}', b'{"timestamp": 1773043205, "v": "x", "meta": {"note": "n"}}'),
    ]
    raw = _raw(spark, rows)
    rej = {r.offset: r.reason for r in M.reject_messages(raw).collect()}
    assert rej == {0: "key_missing", 1: "key_invalid", 2: "subject_missing", 3: "channel_missing",
                   4: "value_missing", 5: "value_invalid", 6: "time_missing"}
    ok = {r.offset: r for r in M.decode_messages(raw).collect()}
    assert set(ok) == {7, 8}
    assert ok[7].subject_id == "s1" and ok[7].channel == "C3-P3"
    assert ok[7].instr_time == dt.datetime(2026, 3, 9, 8, 0, 5, 8038)
    assert abs(ok[7].voltage + 3.25) < 1e-6
    assert ok[8].subject_id == " S1 " and ok[8].voltage is None


def test_decode_and_rejects_partition_the_records(spark, odd):
    raw = tables.messages(spark, odd)
    accepted = M.decode_messages(raw).select("partition", "offset")
    rejected = M.reject_messages(raw).select("partition", "offset")
    distinct = raw.select("partition", "offset").distinct()
    assert accepted.count() + rejected.count() == distinct.count()
    assert accepted.union(rejected).distinct().count() == distinct.count()


def test_roundtrip_decodes_to_the_same_samples(spark, odd):
    decoded = messages.message_decode(spark, odd)
    encoded = messages.encode_samples(decoded)
    again_raw = (encoded.join(decoded.select("partition", "offset", "ingest_time"), ["partition", "offset"])
                 .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         "partition", "offset", F.col("ingest_time").alias("timestamp")))
    again = M.decode_messages(again_raw)
    cols = ["partition", "offset", "subject_id", "channel", "instr_time", "voltage", "ingest_time"]
    a, b = again.select(*cols), decoded.select(*cols)
    assert a.count() == b.count()
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_canonical_keys_come_back_byte_for_byte(spark, odd):
    raw = tables.messages(spark, odd)
    enc = messages.message_roundtrip(spark, odd)
    joined = enc.join(raw.select("partition", "offset", F.col("key").cast("string").alias("sent")),
                      ["partition", "offset"])
    canonical = joined.where(F.col("sent").rlike(r'^\{"subject": "[^"\\]*", "ch": "[^"\\]*"\}$'))
    assert canonical.count() > 0
    assert canonical.where(F.col("sent") != F.col("key")).count() == 0


def test_six_decimal_text(spark):
    from spindle.functions import text

    df = spark.createDataFrame([(2 / 256,), (-0.5,), (123.4567895,), (0.0,)], "x double")
    got = [r[0] for r in df.select(text.fixed6(F.col("x"))).collect()]
    assert got == ["0.007812", "-0.500000", "123.456790", "0.000000"]


def test_trailing_text_and_impossible_times_are_rejected(spark, tmp_path):
    # Made-up messages: the second and third hold more than one value, the last two lie outside the calendar.
    key = b'{"subject": "s1", "ch": "C3-P3"}'
    values = [b' {"timestamp": 5, "v": 1} ', b'{"timestamp": 5} {"x": 1}', b'{"timestamp": 5} junk}', b'{"timestamp": 5}, {"x": 1}',
              b'{"timestamp": 1773043205000000}', b'{"timestamp": -1e15}']
    rows = M.parse_messages(_raw(spark, [(key, v) for v in values])).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, "value_invalid", "value_invalid", "value_invalid", "time_missing", "time_missing"]
    _raw(spark, [(key, values[0])]).write.parquet(str(tmp_path / "eeg_messages.parquet"))
    assert messages.message_rejects(spark, str(tmp_path)).count() == 0


def test_plain_messages_are_read_as_parsed_ones(spark):
    # Made-up messages; a space more makes each take the way through the JSON parser.
    numbers = ["5", "-0.0", "0.1", "1773045604.622903", "-1.99999999", "9999999999.12345678", "8.700000", "16777217.5"]
    plain = [(f'{{"subject": "s {i}", "ch": "C3-P3"}}', f'{{"timestamp": {n}, "v": {n}}}') for i, n in enumerate(numbers)]
    rows = [(k.encode(), v.encode()) for k, v in plain + [(k + " ", v + " ") for k, v in plain]]
    raw = _raw(spark, rows)
    is_plain = M._is_plain(F.col("key"), M._PLAIN_KEY) & M._is_plain(F.col("value"), M._PLAIN_VALUE)
    assert [r[0] for r in raw.orderBy("offset").select(is_plain).collect()] == [True] * len(plain) + [False] * len(plain)
    for voltage in ("float", "double"):
        read = M.parse_messages(raw, voltage=voltage).orderBy("offset").select("subject_id", "channel", "reason", F.unix_micros("instr_time"), F.col("voltage").cast("string"))
        got = [tuple(r) for r in read.collect()]
        assert got[:len(plain)] == got[len(plain):] and got[3][3] == 1_773_045_604_622_903
