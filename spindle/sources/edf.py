"""EDF recordings stored one whole file per row (path, modificationTime, length, content).

The header is parsed by Spark with byte substrings of the content column: a
256-byte fixed part, then each per-signal field for all signals in turn. Only the
data records (little-endian int16) are decoded in Python, file by file inside an
Arrow-batched ``mapInArrow`` that emits bounded batches of samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-signal header fields, in file order, with their widths in bytes.
SIGNAL_FIELDS = (("label", 16), ("transducer", 80), ("unit", 8), ("pmin", 8), ("pmax", 8),
                 ("dmin", 8), ("dmax", 8), ("prefilter", 80), ("spr", 8), ("reserved", 32))


def _ascii(content: Column, start0: Column | int, width: int) -> Column:
    """Trimmed ASCII text of ``width`` bytes starting at 0-based ``start0``."""
    pos = (start0 if isinstance(start0, Column) else F.lit(start0)) + F.lit(1)
    return F.trim(F.substring(content, pos, F.lit(width)).cast("string"))


def _signal_field_offset(name: str, ns: Column, i: Column) -> Column:
    """0-based byte offset of field ``name`` of signal ``i`` (0-based)."""
    before = 0
    for field, width in SIGNAL_FIELDS:
        if field == name:
            return F.lit(256) + F.lit(before) * ns + F.lit(width) * i
        before += width
    raise KeyError(name)


def _signal_array(name: str, ns: Column, cast: str | None = None) -> Column:
    """Array of field ``name`` over all signals (empty when there are none)."""
    width = dict(SIGNAL_FIELDS)[name]
    idx = F.when(ns > 0, F.sequence(F.lit(0), ns - F.lit(1))).otherwise(F.array().cast("array<int>"))

    def one(i: Column) -> Column:
        txt = _ascii(F.col("content"), _signal_field_offset(name, ns, i), width)
        return txt.try_cast(cast) if cast else txt

    return F.transform(idx, one)


def path_keys(path: Column) -> tuple[Column, Column]:
    """(recording_id, subject_id): file name without extension, and its directory."""
    rec = F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)
    subj = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    return rec, subj


def header_start(date_txt: Column, time_txt: Column) -> Column:
    """Recording start from 'dd.mm.yy' and 'hh.mm.ss' (UTC); years 85-99 are 19xx."""
    d = F.split(date_txt, r"\.")
    t = F.split(time_txt, r"\.")
    yy = d[2].try_cast("int")
    year = F.when(yy >= 85, yy + 1900).otherwise(yy + 2000)
    return F.try_make_timestamp(year, d[1].try_cast("int"), d[0].try_cast("int"),
                                t[0].try_cast("int"), t[1].try_cast("int"),
                                t[2].try_cast("decimal(8,6)"), F.lit("UTC"))


def edf_headers(files: DataFrame, keep_content: bool = False) -> DataFrame:
    """One row per file with its parsed header and per-signal arrays.

    complete = whole data records present (capped by the header count unless that
    is -1); partial = bytes of an incomplete trailing record.
    """
    c = F.col("content")
    ns = F.coalesce(_ascii(c, 252, 4).try_cast("int"), F.lit(0))
    rec, subj = path_keys(F.col("path"))
    df = files.select(
        "path", "length", *(["content"] if keep_content else []),
        rec.alias("recording_id"), subj.alias("subject_id"),
        ns.alias("n_signals"),
        _ascii(c, 236, 8).try_cast("bigint").alias("header_records"),
        _ascii(c, 244, 8).try_cast("double").alias("record_seconds"),
        header_start(_ascii(c, 168, 8), _ascii(c, 176, 8)).alias("start_time"),
        _signal_array("label", ns).alias("labels"),
        _signal_array("spr", ns, "int").alias("spr"),
        _signal_array("pmin", ns, "double").alias("pmin"),
        _signal_array("pmax", ns, "double").alias("pmax"),
        _signal_array("dmin", ns, "double").alias("dmin"),
        _signal_array("dmax", ns, "double").alias("dmax"),
    )
    record_bytes = F.lit(2) * F.aggregate("spr", F.lit(0).cast("bigint"),
                                          lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint"))
    data_bytes = F.col("length") - F.lit(256) * (F.col("n_signals") + F.lit(1))
    whole = F.when(F.col("record_bytes") > 0, F.floor(data_bytes / F.col("record_bytes")))
    df = df.withColumn("record_bytes", record_bytes)
    df = df.withColumn("_whole", F.greatest(whole, F.lit(0)))
    capped = F.when((F.col("header_records").isNotNull()) & (F.col("header_records") != -1),
                    F.least(F.col("_whole"), F.col("header_records"))).otherwise(F.col("_whole"))
    partial = F.when(F.col("record_bytes") > 0,
                     F.greatest(data_bytes, F.lit(0)) % F.col("record_bytes")).otherwise(F.lit(0))
    return (df.withColumn("complete", capped.cast("bigint"))
            .withColumn("partial_bytes", partial.cast("bigint")).drop("_whole"))


def edf_catalogue(files: DataFrame) -> DataFrame:
    """One row per file and signal: position, label, rate and length."""
    h = edf_headers(files)
    sig = h.select("recording_id", "subject_id", "n_signals", "header_records", "record_seconds",
                   "complete", F.posexplode(F.arrays_zip("labels", "spr")).alias("i", "s"))
    return sig.select(
        "recording_id", "subject_id",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("s.labels").alias("label"),
        (F.col("s.spr") / F.col("record_seconds")).cast("double").alias("rate_hz"),
        (F.col("complete") * F.col("s.spr")).cast("bigint").alias("n_samples"),
        F.col("n_signals").cast("int").alias("n_signals"),
        F.col("header_records").cast("bigint").alias("header_records"))


# Output of the sample decoder.
SAMPLE_SCHEMA = ("recording_id string, subject_id string, position int, channel_position int, "
                 "channel string, label string, sample_idx bigint, offset_s double, voltage double, start_us bigint")
_SAMPLE_ARROW = pa.schema([
    ("recording_id", pa.string()), ("subject_id", pa.string()), ("position", pa.int32()),
    ("channel_position", pa.int32()), ("channel", pa.string()), ("label", pa.string()),
    ("sample_idx", pa.int64()), ("offset_s", pa.float64()), ("voltage", pa.float64()),
    ("start_us", pa.int64())])


def _decode_batches(batches, max_rows: int = 1 << 16):
    """mapInArrow body: decode the selected signals of each file into sample rows.

    Files whose header lacks the record duration or a calibration value have no samples.
    """
    for batch in batches:
        cols = batch.to_pydict()
        for r in range(batch.num_rows):
            content = cols["content"][r]
            ns = cols["n_signals"][r]
            complete = cols["complete"][r] or 0
            spr = cols["spr"][r]
            if not ns or not complete or content is None or not cols["record_seconds"][r]:
                continue
            if any(x is None for name in ("spr", "pmin", "pmax", "dmin", "dmax") for x in cols[name][r]):
                continue
            header_bytes = 256 * (ns + 1)
            per_record = int(sum(spr))
            data = np.frombuffer(content, dtype="<i2", offset=header_bytes,
                                 count=int(complete) * per_record).reshape(int(complete), per_record)
            starts = np.concatenate([[0], np.cumsum(spr)[:-1]]).astype(np.int64)
            rec_s = cols["record_seconds"][r]
            for pos, ch_pos, ch in zip(cols["emit_positions"][r], cols["emit_channel_positions"][r],
                                       cols["emit_channels"][r]):
                i = pos - 1
                n = spr[i]
                digital = data[:, starts[i]:starts[i] + n].reshape(-1).astype(np.float64)
                pmin, pmax = cols["pmin"][r][i], cols["pmax"][r][i]
                dmin, dmax = cols["dmin"][r][i], cols["dmax"][r][i]
                scale = (pmax - pmin) / (dmax - dmin) if dmax != dmin else float("nan")
                volts = pmin + (digital - dmin) * scale
                rate = n / rec_s
                total = volts.shape[0]
                for lo in range(0, total, max_rows):
                    hi = min(total, lo + max_rows)
                    idx = np.arange(lo, hi, dtype=np.int64)
                    m = hi - lo
                    yield pa.RecordBatch.from_arrays([
                        pa.array([cols["recording_id"][r]] * m, pa.string()),
                        pa.array([cols["subject_id"][r]] * m, pa.string()),
                        pa.array(np.full(m, pos, np.int32)),
                        pa.array(np.full(m, ch_pos if ch_pos is not None else 0, np.int32),
                                 mask=np.full(m, ch_pos is None)),
                        pa.array([ch] * m, pa.string()),
                        pa.array([cols["labels"][r][i]] * m, pa.string()),
                        pa.array(idx), pa.array(idx / rate), pa.array(volts[lo:hi]),
                        pa.array([cols["start_us"][r]] * m, pa.int64()),
                    ], schema=_SAMPLE_ARROW)


def decode_signals(headers: DataFrame) -> DataFrame:
    """Samples of the selected signals of each file, with the start of the recording (``start_us``, in µs).

    ``headers`` is :func:`edf_headers` with ``keep_content=True`` plus three
    parallel arrays naming what to emit: ``emit_positions`` (1-based signal
    positions), ``emit_channel_positions`` and ``emit_channels``.
    """
    cols = ["recording_id", "subject_id", "content", "n_signals", "complete", "record_seconds",
            "labels", "spr", "pmin", "pmax", "dmin", "dmax",
            "emit_positions", "emit_channel_positions", "emit_channels"]
    return headers.select(*cols, F.unix_micros("start_time").alias("start_us")).mapInArrow(_decode_batches, SAMPLE_SCHEMA)


def all_signals(headers: DataFrame) -> DataFrame:
    """Select every signal of every file, named by its header label."""
    pos = F.when(F.col("n_signals") > 0, F.sequence(F.lit(1), F.col("n_signals"))
                 ).otherwise(F.array().cast("array<int>"))
    return headers.select(
        "*", pos.alias("emit_positions"),
        F.transform(pos, lambda p: F.lit(None).cast("int")).alias("emit_channel_positions"),
        F.col("labels").alias("emit_channels"))
