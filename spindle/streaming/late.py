"""What the watermark of a live job does to late records, counted per window.

The live job's watermark follows the latest record time by a few seconds. Records behind it are
late; they still join windows that are open and are dropped from those that have closed. This job
reads the same stream with the same watermark. Each micro-batch adds the counts of its own records
to the windows they belong to, so the sums over all that went out are the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from spindle.config import DEFAULT, ScoringConfig
from spindle.streaming.arrivals import Arrivals, start_arrivals

COUNTS = ("on_time", "joined_late", "dropped")


def late_record_counts(arrived: Arrivals, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """start_ms (of a window), what a micro-batch adds to its ``COUNTS``, and the watermark after it."""
    slide = cfg.slide_seconds * 1000
    # a record that is stored twice comes in one batch, as its place in the partition is the same
    records = arrived.samples.where("fresh").repartition(arrived.tasks, "partition", "offset").dropDuplicates(["partition", "offset"])
    us = F.unix_micros("ingest_time")
    panes = records.groupBy(F.floor(us / (slide * 1000)).alias("pane"), "missed", F.coalesce(us < F.col("watermark"), F.lit(False)).alias("late")).count()
    # a pane's windows are told apart by where they end, in slides from the pane's start
    ends = panes.select("*", F.explode(F.sequence(F.lit(1), F.lit(cfg.panes_per_window))).alias("end"))
    place = F.when(F.col("end") <= F.col("missed"), "dropped").when(F.col("late"), "joined_late").otherwise("on_time")
    start = ((F.col("pane") + F.col("end") - cfg.panes_per_window) * slide).alias("start_ms")
    counts = ends.select(start, *[F.when(place == c, F.col("count")).otherwise(0).alias(c) for c in COUNTS])
    return counts.groupBy("start_ms").agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn("watermark", F.lit(arrived.after).cast("bigint"))


def start_late_report(raw: DataFrame, path: str, checkpoint: str, cfg: ScoringConfig = DEFAULT, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append the counts of every micro-batch to ``path``."""

    def use(arrived: Arrivals, batch_id: int) -> None:
        late_record_counts(arrived, cfg).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return start_arrivals(raw, use, checkpoint, cfg, trigger)


def late_report(counts: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """One row per closed window: window_start, window_end, on_time, joined_late and dropped, which
    add up to all records of the window's time."""
    sums = counts.groupBy("start_ms").agg(*[F.sum(c).alias(c) for c in COUNTS])
    end_ms = F.col("start_ms") + cfg.window_seconds * 1000
    closed = sums.crossJoin(F.broadcast(counts.agg(F.max("watermark").alias("watermark")))).where(end_ms * 1000 <= F.col("watermark"))
    return closed.select(F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis(end_ms).alias("window_end"), *COUNTS)
