"""Results of windows from which the live job dropped late records, computed again from all records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.config import DEFAULT, ScoringConfig
from spindle.operators.scoring import RESULT_COLUMNS, score_windows
from spindle.operators.windows import SERIES_KEYS, sliding_windows

RESULT_KEYS = ("subject_id", "channel", "ingest_time")


def windows_with_drops(samples: DataFrame, watermarks: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """subject_id, channel and end (in slides since the epoch) of the windows that had closed when one of
    their records came. ``samples`` carry the slice they came in."""
    slide = cfg.slide_seconds * 1_000_000
    pane = F.floor(F.unix_micros("ingest_time") / slide)
    last = F.least(pane + cfg.panes_per_window, F.floor(F.col("met") / slide))
    late = samples.join(F.broadcast(watermarks), "slice").select(*SERIES_KEYS, (pane + 1).alias("first"), last.alias("last")).where("first <= last")
    return late.distinct().select(*SERIES_KEYS, F.explode(F.sequence("first", "last")).alias("end")).distinct()


def repaired_results(samples: DataFrame, dropped: DataFrame, cfg: ScoringConfig = DEFAULT, tasks: int | None = None) -> DataFrame:
    """Result rows of the windows in ``dropped``, from all of their ``samples``; no other sample is grouped."""
    slide = cfg.slide_seconds * 1_000_000
    panes = dropped.select(*SERIES_KEYS, F.explode(F.sequence(F.col("end") - cfg.panes_per_window, F.col("end") - 1)).alias("pane")).distinct()
    needed = samples.withColumn("pane", F.floor(F.unix_micros("ingest_time") / slide)).join(panes, [*SERIES_KEYS, "pane"], "left_semi")
    windows = sliding_windows(needed.drop("pane"), cfg=cfg, tasks=tasks).withColumn("end", F.floor(F.unix_micros("window_end") / slide))
    return score_windows(windows.join(dropped, [*SERIES_KEYS, "end"], "left_semi"), cfg)


def beside_live(repaired: DataFrame, live: DataFrame) -> DataFrame:
    """``repaired`` rows with what the live job had found, if anything."""
    found = live.select(*RESULT_KEYS, F.col("abnormality_indicator").alias("live_indicator"), F.col("num_datapoints").alias("live_datapoints"))
    return repaired.join(found, list(RESULT_KEYS), "left").select(*RESULT_COLUMNS, "live_indicator", "live_datapoints")
