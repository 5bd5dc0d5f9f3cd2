"""Load, completeness and timing reports over decoded samples.

Sequential questions (the previous value of a series, the running maximum of a
stream partition) are answered in bounded blocks: rows are ordered inside
(key, block) groups, and a small per-block table carries the last value of each
block into the next. A series or stream partition that holds a large share of
all rows therefore still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.config import MONTAGE_CHANNELS, SAMPLE_RATE_HZ
from spindle.functions.timeutil import floor_to

NOMINAL_PER_SECOND = len(MONTAGE_CHANNELS) * SAMPLE_RATE_HZ
SAMPLE_PERIOD_US = 1_000_000 / SAMPLE_RATE_HZ


def distinct_records_by(samples: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Hash-partition samples by the columns ``keys`` and drop stored copies (same
    partition and offset) in the same step, so a grouping on ``keys`` needs no
    further shuffle. ``tasks`` says how many tasks share them."""
    return samples.repartition(*([tasks] if tasks else []), *keys).dropDuplicates([*keys, "partition", "offset"])


def _span_us(c: str) -> Column:
    return F.unix_micros(F.max(c)) - F.unix_micros(F.min(c))


def clock_drift(samples: DataFrame, interval_seconds: int = 5, tasks: int | None = None) -> DataFrame:
    """Per subject and tumbling interval of instrument time: sample count and how far
    the instrument clock's span departs from the record-time span, in ms."""
    start = floor_to(F.col("instr_time"), interval_seconds)
    df = distinct_records_by(samples.withColumn("window_start", start), ["subject_id", "window_start"], tasks)
    out = df.groupBy("subject_id", "window_start").agg(
        F.count(F.lit(1)).alias("samples"),
        ((_span_us("instr_time") - _span_us("ingest_time")) / F.lit(1000.0)).alias("deviation_ms"))
    return out.select("subject_id", "window_start",
                      (F.col("window_start") + F.expr(f"INTERVAL {interval_seconds} SECONDS")).alias("window_end"),
                      "samples", F.col("deviation_ms").cast("double"))


def ingest_rate(samples: DataFrame, tasks: int | None = None) -> DataFrame:
    """Accepted messages per subject and record-time second, against the nominal
    23 channels x 256 Hz."""
    df = distinct_records_by(samples.withColumn("second", floor_to(F.col("ingest_time"), 1)),
                             ["subject_id", "second"], tasks)
    return rate_by_second(df)


def rate_by_second(df: DataFrame) -> DataFrame:
    out = df.groupBy("subject_id", "second").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("channel").alias("channels"),
        F.count("voltage").alias("samples"))
    return out.withColumn("share", (F.col("messages") / F.lit(float(NOMINAL_PER_SECOND))).cast("double"))


def duplicate_messages(accepted: DataFrame) -> DataFrame:
    """Per series: records, resends (same key bytes, value bytes and record time as an
    earlier record) and distinct samples. ``accepted`` carries key and value bytes."""
    grp = ["key", "value", "ingest_time"]
    per_msg = (accepted.repartition(*grp).dropDuplicates([*grp, "partition", "offset"])
               .groupBy(*grp, "subject_id", "channel").agg(F.count(F.lit(1)).alias("n")))
    out = per_msg.groupBy("subject_id", "channel").agg(
        F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("resends"))
    return out.withColumn("distinct_samples", F.col("records") - F.col("resends"))


def series_inventory(samples: DataFrame, rate_hz: int = SAMPLE_RATE_HZ) -> DataFrame:
    """Per series: counts, first and last times on both clocks, and coverage of the
    instrument-time span at the nominal rate. ``samples`` must be distinct records."""
    out = samples.groupBy("subject_id", "channel").agg(
        F.count(F.lit(1)).alias("records"), F.count("voltage").alias("samples"),
        F.min("instr_time").alias("first_instr"), F.max("instr_time").alias("last_instr"),
        F.min("ingest_time").alias("first_ingest"), F.max("ingest_time").alias("last_ingest"))
    seconds = (F.unix_micros("last_instr") - F.unix_micros("first_instr")) / F.lit(1e6)
    return out.withColumn("coverage", (F.col("samples") / (F.lit(float(rate_hz)) * seconds + 1)).cast("double"))


def distinct_series_estimate(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate live series and subjects per record-time minute (HyperLogLog++;
    stored copies do not change a distinct count)."""
    return samples.groupBy(floor_to(F.col("ingest_time"), 60).alias("minute")).agg(
        F.approx_count_distinct(F.struct("subject_id", "channel"), rsd).cast("bigint").alias("series"),
        F.approx_count_distinct("subject_id", rsd).cast("bigint").alias("subjects"))


def time_gaps(df: DataFrame, keys: Sequence[str], ts: str, min_gap_us: int, block_seconds: int = 60) -> DataFrame:
    """keys, gap_start and gap_end (µs) wherever the next value of ``ts`` per ``keys`` comes more than
    ``min_gap_us`` after the one before.

    Values are put in order within blocks of time; only each block's first and last one and its own
    gaps go on to the step that compares neighbouring blocks.
    """
    us = F.unix_micros(ts)
    block = F.floor(us / (block_seconds * 1_000_000)).alias("_block")
    blocks = df.where(F.col(ts).isNotNull()).groupBy(*keys, block).agg(F.sort_array(F.collect_set(us)).alias("_times"))
    between = lambda a, b: F.struct(a.alias("gap_start"), b.alias("gap_end"))
    wide = lambda gap: gap["gap_end"] - gap["gap_start"] > min_gap_us
    steps = F.zip_with(F.slice("_times", 1, F.size("_times") - 1), F.slice("_times", 2, F.size("_times")), between)
    blocks = blocks.select(*keys, "_block", F.element_at("_times", 1).alias("_first"), F.element_at("_times", -1).alias("_last"),
                           F.filter(steps, wide).alias("_gaps"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
    across = F.filter(F.array(between(before, F.col("_first"))), lambda gap: F.coalesce(wide(gap), F.lit(False)))
    return blocks.select(*keys, F.concat("_gaps", across).alias("_gaps")).select(*keys, F.inline("_gaps"))


def sample_gaps(samples: DataFrame, min_gap_us: int = 8000) -> DataFrame:
    """Stretches of instrument time in which a series misses two or more samples."""
    gaps = time_gaps(samples.where(F.col("voltage").isNotNull()), ["subject_id", "channel"], "instr_time", min_gap_us)
    missing = F.round((F.col("gap_end") - F.col("gap_start")) / F.lit(SAMPLE_PERIOD_US)) - 1
    return gaps.select("subject_id", "channel", F.timestamp_micros("gap_start").alias("gap_start"),
                       F.timestamp_micros("gap_end").alias("gap_end"), missing.cast("bigint").alias("missing"))


def ingest_gaps(samples: DataFrame, min_gap_ms: int = 1000) -> DataFrame:
    """Stretches in which a subject's stream delivered nothing for over a second."""
    gaps = time_gaps(samples, ["subject_id"], "ingest_time", min_gap_ms * 1000)
    return gaps.select("subject_id", F.timestamp_micros("gap_start").alias("gap_start"), F.timestamp_micros("gap_end").alias("gap_end"),
                       ((F.col("gap_end") - F.col("gap_start")) / 1000).cast("bigint").alias("gap_ms"))


def seen_before(samples: DataFrame, block_bits: int = 20, tasks: int | None = None) -> DataFrame:
    """Distinct records with ``seen``: the greatest record time among records of the
    same stream partition at smaller offsets (NULL for the first).

    Offsets are cut into blocks of 2^block_bits; the running maximum is taken inside
    each block and carried across blocks through a per-block maximum table.
    """
    df = samples.withColumn("_blk", F.shiftright("offset", block_bits))
    blocks = df.groupBy("partition", "_blk").agg(F.max("ingest_time").alias("_bmax"))
    carry = blocks.select("partition", "_blk", F.max("_bmax").over(
        Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    ).alias("_carry"))
    df = df.repartition(*([tasks] if tasks else []), "partition", "_blk")
    # in order of offset, stored copies stand side by side: the first one counts
    w = Window.partitionBy("partition", "_blk").orderBy("offset")
    df = df.withColumns({"_inner": F.max("ingest_time").over(w.rowsBetween(Window.unboundedPreceding, -1)), "_last": F.lag("offset").over(w)})
    df = df.where(F.col("_last").isNull() | (F.col("_last") != F.col("offset"))).join(carry, ["partition", "_blk"], "left")
    return df.withColumn("seen", F.greatest(F.col("_inner"), F.col("_carry"))).drop("_inner", "_carry", "_blk", "_last")


def late_records(samples: DataFrame, delay_seconds: int = 4, block_bits: int = 20) -> DataFrame:
    """Records whose record time is more than ``delay_seconds`` behind the greatest
    record time seen earlier in the same stream partition (by offset)."""
    df = seen_before(samples, block_bits)
    lateness = F.unix_micros("seen") - F.unix_micros("ingest_time")
    return df.where(lateness > F.lit(delay_seconds * 1_000_000)).select(
        "partition", "offset", "subject_id", "channel", "ingest_time",
        (lateness / F.lit(1000)).cast("bigint").alias("lateness_ms"))
