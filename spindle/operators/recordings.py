"""Archive operators: validate recordings, normalise montages, assemble and export
frames, anchor recordings in time and turn them into samples or messages.

Everything keyed by recording works on one row per file (headers, counts, the
registry) until samples are needed; samples are only produced for the files and
signals that survive those file-level steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.config import MONTAGE_CHANNELS, SAMPLE_RATE_HZ, TAPE_LAYOUTS, channel_column
from spindle.functions import text
from spindle.operators.quantiles import exact_quantiles
from spindle.sources import edf, frames

TAPE_TYPES = tuple(TAPE_LAYOUTS)


# --------------------------------------------------------------------------- registry

def registry_by_recording(registry: DataFrame) -> DataFrame:
    """One row per registered recording_id: agreed tape type (trimmed; NULL when null
    or when rows disagree), agreed start time, edf paths and a conflict flag."""
    reg = registry.distinct()
    tt = F.trim(F.col("tape_type"))
    out = reg.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(tt).alias("_typed"),
        F.count_distinct(tt).alias("_types"), F.max(tt).alias("_type"),
        F.count_distinct("start_time").alias("_starts"), F.max("start_time").alias("_start"),
        F.collect_set("edf_path").alias("edf_paths"),
        F.first("subject_id").alias("reg_subject"))
    agreed = (F.col("_typed") == F.col("_rows")) & (F.col("_types") == 1)
    conflict = (F.col("_types") > 1) | ((F.col("_typed") > 0) & (F.col("_typed") < F.col("_rows")))
    return out.select(
        "recording_id", "reg_subject", "edf_paths",
        F.when(agreed, F.col("_type")).alias("tape_type"),
        conflict.alias("conflict"),
        F.when(F.col("_starts") == 1, F.col("_start")).alias("reg_start"))


def _layout_ok(tape_type: Column, n_signals: Column) -> Column:
    cond = F.lit(False)
    for t, (n, _dropped) in TAPE_LAYOUTS.items():
        cond = cond | ((tape_type == F.lit(t)) & (n_signals == F.lit(n)))
    return F.coalesce(cond, F.lit(False))


def validate(headers: DataFrame, registry: DataFrame) -> DataFrame:
    """Headers joined with the registry's tape type, with is_valid and the first
    failing reason."""
    reg = registry_by_recording(registry).select("recording_id", "tape_type")
    df = headers.join(reg, "recording_id", "left")
    rates = F.transform("spr", lambda x: x / F.col("record_seconds"))
    mixed = F.size(F.array_distinct(rates)) > 1
    truncated = (((F.col("header_records") != -1) & (F.col("complete") < F.col("header_records")))
                 | (F.col("partial_bytes") > 0))
    reason = (F.when(F.col("n_signals") == 0, "no_signals")
              .when(~F.coalesce(F.col("tape_type").isin(*TAPE_TYPES), F.lit(False)), "unknown_tape_type")
              .when(~_layout_ok(F.col("tape_type"), F.col("n_signals")), "layout_mismatch")
              .when(F.coalesce(mixed, F.lit(False)), "mixed_rates")
              .when(F.coalesce(truncated, F.lit(False)), "truncated"))
    return df.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


# --------------------------------------------------------------------------- montage

def _kept_positions(tape_type: Column) -> Column:
    """Raw signal positions kept for each tape type, in order (montage positions 1..23)."""
    expr = None
    for t, (n, dropped) in TAPE_LAYOUTS.items():
        kept = [p for p in range(1, n + 1) if p not in dropped]
        arr = F.array(*[F.lit(p) for p in kept])
        expr = F.when(tape_type == F.lit(t), arr) if expr is None else expr.when(tape_type == F.lit(t), arr)
    return expr


def select_montage(checked: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """Emit arrays that map the kept signals of each recognised layout onto the
    montage positions 1..23 and names."""
    ok = checked.where(_layout_ok(F.col("tape_type"), F.col("n_signals")))
    kept = _kept_positions(F.col("tape_type"))
    return ok.select("*", kept.alias("emit_positions"),
                     F.sequence(F.lit(1), F.lit(len(names))).alias("emit_channel_positions"),
                     F.array(*[F.lit(n) for n in names]).alias("emit_channels"))


def normalised_samples(checked_with_content: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """Samples of the kept montage signals: recording_id, subject_id,
    channel_position, channel, label, sample_idx, offset_s, voltage, start_us."""
    s = edf.decode_signals(select_montage(checked_with_content, names))
    return s.select("recording_id", "subject_id", "channel_position", "channel", "label",
                    "sample_idx", "offset_s", "voltage", "start_us")


def label_channels(catalogue: DataFrame) -> DataFrame:
    """Unique channel names: the n-th repeat of a label in a file gets '.n'."""
    w = Window.partitionBy("recording_id", "label").orderBy("position")
    k = F.row_number().over(w) - 1
    return catalogue.select("recording_id", "position", "label",
                            F.when(k == 0, F.col("label")).otherwise(
                                F.concat(F.col("label"), F.lit("."), k.cast("string"))).alias("channel"))


def assemble_frames(samples: DataFrame, key: str = "offset_s",
                    names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """Wide frames: one row per recording and ``key`` with a column per montage
    channel (NULL where the channel has no sample at that key)."""
    positions = list(range(1, len(names) + 1))
    wide = (samples.groupBy("recording_id", "subject_id", key)
            .pivot("channel_position", positions).agg(F.first("voltage")))
    return wide.select("recording_id", "subject_id", key,
                       *[F.col(f"`{p}`").cast("double").alias(channel_column(n))
                         for p, n in zip(positions, names)])


def frame_header(names: Sequence[str] = MONTAGE_CHANNELS) -> str:
    return "# Time," + ",".join(names)


def frame_line(names: Sequence[str] = MONTAGE_CHANNELS) -> Column:
    """A wide frame as CSV text: offset and voltages with 6 decimals, 'nan' for missing ones."""
    return F.concat_ws(",", text.fixed6(F.col("offset_s")), *[F.coalesce(text.fixed6(F.col(channel_column(n))), F.lit("nan")) for n in names])


def frame_text_lines(frames_df: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """Frame CSV lines: line 0 is the header, line i >= 1 the i-th frame
    (``frame_no`` 0-based), every number with 6 decimals."""
    body = frames_df.select(
        "subject_id", "recording_id", (F.col("frame_no") + 1).cast("int").alias("line"),
        frame_line(names).alias("text"))
    header = (frames_df.select("subject_id", "recording_id").distinct()
              .select("subject_id", "recording_id", F.lit(0).alias("line"),
                      F.lit(frame_header(names)).alias("text")))
    return body.unionByName(header)


# --------------------------------------------------------------------------- frame files

def frames_long(frames_df: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """Wide frames to one row per frame and montage channel (NULL voltages kept)."""
    cols = [channel_column(n) for n in names]
    cells = F.arrays_zip(F.sequence(F.lit(1), F.lit(len(cols))).alias("p"),
                         F.array(*[F.lit(n) for n in names]).alias("c"),
                         F.array(*[F.col(c) for c in cols]).alias("v"))
    return frames_df.select("recording_id", "subject_id", "offset_s",
                            F.inline(cells)).select(
        "recording_id", "subject_id", "offset_s", F.col("p").cast("int").alias("channel_position"),
        F.col("c").alias("channel"), F.col("v").cast("double").alias("voltage"))


def recording_timeline(files: DataFrame, registry: DataFrame, rate_hz: int = SAMPLE_RATE_HZ) -> DataFrame:
    """Anchor frame recordings: the registry's start, else chained after the
    subject's previous file (ascending path) that has a start."""
    rec, subj = edf.path_keys(F.col("path"))
    paths = files.select("path", rec.alias("recording_id"), subj.alias("subject_id"))
    counts = frames.frame_lines(files.select("path", "content")).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("frames"))
    reg = registry_by_recording(registry).select("recording_id", "reg_start")
    df = (paths.join(counts, "recording_id", "left").join(reg, "recording_id", "left")
          .withColumn("frames", F.coalesce(F.col("frames"), F.lit(0)).cast("bigint")))
    dur_us = F.floor(F.col("frames") * F.lit(1_000_000) / F.lit(rate_hz))
    w = Window.partitionBy("subject_id").orderBy("path")
    df = df.withColumn("_d", dur_us).withColumn(
        "_grp", F.count("reg_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = Window.partitionBy("subject_id", "_grp").orderBy("path")
    anchor = F.first("reg_start", ignorenulls=True).over(g.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum("_d").over(g.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chained = F.timestamp_micros(F.unix_micros(anchor) + before)
    start = F.when(F.col("reg_start").isNotNull(), F.col("reg_start")).when(F.col("_grp") > 0, chained)
    source = (F.when(F.col("reg_start").isNotNull(), "registry")
              .when(F.col("_grp") > 0, "chained").otherwise("none"))
    df = df.select("recording_id", "subject_id", "frames",
                   (F.col("frames") / F.lit(float(rate_hz))).cast("double").alias("duration_s"),
                   start.alias("start_time"), "_d", source.alias("source"))
    return df.select("recording_id", "subject_id", "frames", "duration_s", "start_time",
                     F.timestamp_micros(F.unix_micros("start_time") + F.col("_d")).alias("end_time"),
                     "source")


def at_offset(start: Column, offset_s: Column) -> Column:
    """start + offset seconds, rounded to the microsecond."""
    return F.timestamp_micros(F.unix_micros(start) + F.round(offset_s * F.lit(1_000_000)).cast("bigint"))


def replay_messages(lines: DataFrame, starts: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """Frame lines of anchored recordings to keyed messages, one per non-'nan' field.

    ``lines`` is :func:`spindle.sources.frames.frame_lines` output; ``starts`` has
    recording_id and start_time.
    """
    anchored = lines.join(starts.where(F.col("start_time").isNotNull()), "recording_id")
    cells = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("c"),
                         F.slice("f", 2, len(names)).alias("v"))
    long = anchored.select("recording_id", "subject_id", "start_time",
                           F.col("f")[0].alias("_off"), F.inline(cells)).where(F.col("v") != "nan")
    off_dec = F.col("_off").try_cast("decimal(38,18)")
    instr_us = F.unix_micros("start_time") + F.round(off_dec * F.lit(1_000_000)).cast("bigint")
    volt = F.col("v").try_cast("decimal(38,18)")
    return long.select(
        "recording_id", F.col("_off").try_cast("double").alias("offset_s"), F.col("c").alias("channel"),
        text.message_key(F.col("subject_id"), F.col("c")).alias("key"),
        F.concat(F.lit('{"timestamp": '), text.micros_seconds_text(instr_us),
                 F.lit(', "v": '), text.fixed6_decimal(volt), F.lit("}")).alias("value"),
        F.timestamp_micros(instr_us).alias("instr_time"))


# --------------------------------------------------------------------------- channel quality

ROBUST_SD = 0.7413  # interquartile range to standard deviation, for normal noise


def bad_channels(samples: DataFrame, limit: float = 5.0) -> DataFrame:
    """Flat or abnormally noisy channels of each recording.

    ``samples`` has format, recording_id, channel and voltage. A channel's spread is compared with
    those of the recording's other channels, all by quartiles, so single artefacts don't count.
    """
    recording = ["format", "recording_id"]
    keys = [*recording, "channel"]
    channels = exact_quantiles(samples, keys, "voltage", [0.25, 0.75])
    channels = channels.select(*keys, F.col("n").alias("samples"), (ROBUST_SD * (F.col("quantiles")[1] - F.col("quantiles")[0])).alias("spread"))
    # a recording has a few dozen channels
    own = channels.groupBy(*recording).agg(F.percentile("spread", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    unit = ROBUST_SD * (F.col("q")[2] - F.col("q")[0])
    deviation = F.when(unit != 0, (F.col("spread") - F.col("q")[1]) / unit)
    bad = F.col("spread").isNull() | (F.col("spread") == 0) | (F.abs("deviation") > limit)
    return (channels.join(own, recording).withColumn("deviation", deviation)
            .select(*keys, "samples", "spread", "deviation", F.coalesce(bad, F.lit(False)).alias("is_bad")))
