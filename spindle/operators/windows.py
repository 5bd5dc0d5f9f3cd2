"""Sliding-window grouping of samples per subject and channel.

Windows are ``window_seconds`` long and start every ``slide_seconds`` at multiples of
the slide since the epoch (start included, end excluded), so each sample falls in
``window / slide`` windows. Batch jobs build them in one shuffle that keeps rows narrow:

1. **Blocks.** The windows of one series that start within ``BLOCK_PANES`` slides are one
   block. Samples are hash-partitioned by (subject, channel, block); only those
   in the windows across a block's end go to two blocks.
2. **Panes.** Inside a block, samples are grouped by pane (one slide of time). Stored copies
   of one record (same partition and offset) fall in the same pane and are removed here.
3. **Windows.** Each window of the block is put together from the panes that it holds:
   counts add up, the latest instrument time is a max, and the point arrays are joined.

Every group is bounded by the sampling rate times the block length (more after a
stall), whatever the number of subjects, so a hot subject spreads over as many
tasks as it has blocks. ``tasks`` says how many tasks share the blocks (see
:func:`spindle.session.task_count`), so that a task's memory need not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.config import DEFAULT, ScoringConfig

SERIES_KEYS = ("subject_id", "channel")
BLOCK_PANES = 16


def _micros(seconds: int) -> int:
    return int(seconds) * 1_000_000


def _panes(samples: DataFrame, time_col: str, cfg: ScoringConfig, tie_cols: Sequence[str],
           dedup_cols: Sequence[str] | None, with_points: bool, tasks: int | None) -> DataFrame:
    """One row per (subject_id, channel, block, pane, missed): records, num_datapoints, instr_time
    and, with ``with_points``, the pane's non-null samples as
    ``array<struct<t: bigint, <ties>..., v: float>>`` (t = instr_time in µs)."""
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(_micros(cfg.slide_seconds)))
    missed = F.col("missed") if "missed" in samples.columns else F.lit(0)
    ids = list(dedup_cols or [])
    values = ["instr_time", "voltage", *[c for c in tie_cols if with_points and c not in ids]]
    df = samples.select(*SERIES_KEYS, *ids, *values, missed.alias("missed"), pane.alias("pane"))
    first, last = [F.floor((F.col("pane") - k) / F.lit(BLOCK_PANES)) for k in (cfg.panes_per_window - 1, 0)]
    df = df.withColumn("block", F.explode(F.sequence(first, last)))
    df = df.repartition(*([tasks] if tasks else []), *SERIES_KEYS, "block")
    keys = [*SERIES_KEYS, "block", "pane"]
    if ids:
        # of several copies the one that came first counts
        df = df.groupBy(*keys, *ids).agg(F.min("missed").alias("missed"), *[F.first(c).alias(c) for c in values])
    aggs = [F.count(F.lit(1)).alias("records"),
            F.count("voltage").alias("num_datapoints"),
            F.max("instr_time").alias("instr_time")]
    if with_points:
        point = F.struct(F.unix_micros("instr_time").alias("t"),
                         *[F.col(c) for c in tie_cols], F.col("voltage").alias("v"))
        aggs.append(F.collect_list(F.when(F.col("voltage").isNotNull(), point)).alias("points"))
    return df.groupBy(*keys, "missed").agg(*aggs)


def sliding_windows(samples: DataFrame, time_col: str = "ingest_time", cfg: ScoringConfig = DEFAULT,
                    tie_cols: Sequence[str] = ("offset", "partition"),
                    dedup_cols: Sequence[str] | None = ("partition", "offset"),
                    with_points: bool = True, tasks: int | None = None) -> DataFrame:
    """Samples to sliding windows on ``time_col`` (see the module notes): subject_id, channel,
    window_start, window_end, records, num_datapoints, instr_time and (unordered) points.

    ``dedup_cols`` identify one stored record; rows repeating them are counted once. A column
    ``missed`` tells of how many of its windows, counted from the earliest, a sample is no part.
    """
    panes = _panes(samples, time_col, cfg, tie_cols, dedup_cols, with_points, tasks)
    columns = ["pane", "missed", "records", "num_datapoints", "instr_time", *(["points"] if with_points else [])]
    blocks = panes.groupBy(*SERIES_KEYS, "block").agg(F.collect_list(F.struct(*columns)).alias("panes"))

    def window(start: Column) -> Column:
        # the windows of a pane start up to panes_per_window - 1 slides before it, the earliest first
        inside = lambda p: (p["pane"] - start).between(0, F.lit(cfg.panes_per_window - 1) - p["missed"])
        return F.struct(start.alias("start"), F.filter("panes", inside).alias("panes"))

    start = F.col("block") * F.lit(BLOCK_PANES)
    windows = blocks.select(*SERIES_KEYS, F.explode(F.transform(F.sequence(start, start + F.lit(BLOCK_PANES - 1)), window)).alias("w"))
    windows = windows.where(F.size("w.panes") > 0)
    total = lambda name: F.aggregate(F.col("w.panes"), F.lit(0).cast("bigint"), lambda n, p: n + p[name])
    start_us = F.col("w.start") * F.lit(_micros(cfg.slide_seconds))
    return windows.select(
        *SERIES_KEYS,
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(_micros(cfg.window_seconds))).alias("window_end"),
        total("records").alias("records"), total("num_datapoints").alias("num_datapoints"),
        F.array_max("w.panes.instr_time").alias("instr_time"),
        *([F.flatten("w.panes.points").alias("points")] if with_points else []))


def ordered_points(points: Column) -> Column:
    """Points sorted by instrument time, then by the tie-breakers (never by voltage
    first: the voltage is the struct's last field)."""
    return F.sort_array(points)


def ordered_voltages(points: Column) -> Column:
    """The window's voltages in instrument-time order."""
    return F.transform(ordered_points(points), lambda p: p["v"])


def gate(n: Column, cfg: ScoringConfig = DEFAULT) -> Column:
    """True when a window holds enough samples to be scored (no upper limit)."""
    return n >= F.lit(cfg.min_samples)
