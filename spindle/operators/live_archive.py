"""Recordings cut from a live sample stream.

A monitored subject's samples are put side by side as wide frames, one per instant, and a
subject's frames form recordings, which end where the signal pauses. All steps group by
subject and a stretch of time, so one subject may hold a large share of the samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.config import MONTAGE_CHANNELS, channel_column
from spindle.operators.monitoring import time_gaps
from spindle.operators.recordings import frame_header, frame_line

BLOCK_SECONDS = 60


def live_frames(samples: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """subject_id, instr_time and a column per montage channel, NULL where it has no sample.

    Of samples for the same place the first by partition and offset counts, so resends and
    stored copies change nothing. Samples of other channels or without voltage are left out.
    """
    instant = ["subject_id", "instr_time"]
    known = samples.where(F.col("voltage").isNotNull() & F.col("channel").isin(list(names)))
    # one exchange serves both groupings
    cells = known.repartition(*instant).groupBy(*instant, "channel").agg(F.min(F.struct("partition", "offset", "voltage")).alias("first"))
    return cells.groupBy(*instant).agg(*[F.max(F.when(F.col("channel") == n, F.col("first.voltage"))).alias(channel_column(n)) for n in names])


def recording_spans(frames: DataFrame, max_pause_us: int = 1_000_000) -> DataFrame:
    """subject_id, start and end (µs) of each recording: it ends where no frame follows for longer than ``max_pause_us``."""
    whole = frames.groupBy("subject_id").agg(F.unix_micros(F.min("instr_time")).alias("start"), F.unix_micros(F.max("instr_time")).alias("last"))
    pauses = time_gaps(frames, ["subject_id"], "instr_time", max_pause_us, BLOCK_SECONDS)
    starts = (whole.withColumn("before", F.lit(None).cast("bigint"))
              .unionByName(pauses.select("subject_id", F.col("gap_end").alias("start"), F.col("gap_start").alias("before")), allowMissingColumns=True))
    subject = Window.partitionBy("subject_id")
    end = F.coalesce(F.lead("before").over(subject.orderBy("start")), F.max("last").over(subject))
    return starts.select("subject_id", "start", end.alias("end"))


def _block(us: Column) -> Column:
    return F.floor(us / (BLOCK_SECONDS * 1_000_000))


def recorded_frames(frames: DataFrame, spans: DataFrame) -> DataFrame:
    """``frames`` with the start_time of their recording and their offset_s from it."""
    blocks = F.sequence(_block(F.col("start")), _block(F.col("end")))
    starts = (spans.select("subject_id", "start", F.explode(blocks).alias("_block")).groupBy("subject_id", "_block")
              .agg(F.sort_array(F.collect_list("start")).alias("_starts")))
    at = F.unix_micros("instr_time")
    start = F.element_at(F.filter("_starts", lambda s: s <= at), -1)
    placed = frames.withColumn("_block", _block(at)).join(starts, ["subject_id", "_block"]).withColumn("_start", start)
    columns = [c for c in frames.columns if c not in ("subject_id", "instr_time")]
    return placed.select("subject_id", "instr_time", F.timestamp_micros("_start").alias("start_time"),
                         ((at - F.col("_start")) / F.lit(1e6)).alias("offset_s"), *columns)


def file_subject(subject: Column) -> Column:
    """The subject as a name that any file system takes as one folder; usual ones stay as they are."""
    return F.replace(F.url_encode(subject), F.lit("."), F.lit("%2E"))


def recording_name(subject: Column, start: Column) -> Column:
    """The subject and the start to the microsecond, which name a recording the same way in every run."""
    return F.concat(file_subject(subject), F.lit("_"), F.date_format(start, "yyyyMMdd'T'HHmmssSSSSSS"))


def recording_lines(recorded: DataFrame, spans: DataFrame, names: Sequence[str] = MONTAGE_CHANNELS) -> DataFrame:
    """subject_id, recording_id, line and text of each recording's frame CSV file; ``line`` gives their order."""
    key = lambda start: (file_subject(F.col("subject_id")).alias("subject_id"), recording_name(F.col("subject_id"), start).alias("recording_id"))
    body = recorded.select(*key(F.col("start_time")), (F.unix_micros("instr_time") - F.unix_micros("start_time")).alias("line"), frame_line(names).alias("text"))
    header = spans.select(*key(F.timestamp_micros("start")), F.lit(-1).cast("bigint").alias("line"), F.lit(frame_header(names)).alias("text"))
    return body.union(header)


def registrations(spans: DataFrame) -> DataFrame:
    """recording_id, subject_id, start_time and end_time of each recording."""
    start = F.timestamp_micros("start")
    return spans.select(recording_name(F.col("subject_id"), start).alias("recording_id"), "subject_id", start.alias("start_time"),
                        F.timestamp_micros("end").alias("end_time"))
