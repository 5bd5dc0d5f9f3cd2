"""Batch scoring of the message table, stage by stage and end to end.

Each function takes the session and the folder of the tables and returns a
DataFrame; the staged ones expose the intermediate arrays of the kernel for
inspection and dashboards, one row per coefficient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.config import DEFAULT, DEFAULT_ALERT_THRESHOLD, ScoringConfig
from spindle.operators import scoring as S
from spindle.operators.results import episode_excerpts
from spindle.operators.windows import sliding_windows
from spindle.session import scratch_path, task_count
from spindle.sinks.files import overwrite_partitions
from spindle.sources import messages as M
from spindle.sources import tables


def message_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted samples; stored copies are removed later, inside the pane grouping."""
    return M.decode_messages(tables.messages(spark, folder), distinct=False)


def message_windows(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT,
                    with_points: bool = True, time_col: str = "ingest_time") -> DataFrame:
    tasks = task_count(tables.messages(spark, folder))
    return sliding_windows(message_samples(spark, folder), time_col, cfg, with_points=with_points, tasks=tasks)


def window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.window_stats(message_windows(spark, folder, with_points=False))


def ordered_series(spark: SparkSession, folder: str) -> DataFrame:
    return S.ordered_series(message_windows(spark, folder))


def completeness_gate(spark: SparkSession, folder: str) -> DataFrame:
    return S.completeness_gate(message_windows(spark, folder, with_points=False))


def wavelet_detail(spark: SparkSession, folder: str) -> DataFrame:
    return S.wavelet_detail(message_windows(spark, folder))


def window_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    return S.window_spectrum(message_windows(spark, folder))


def surrogate_series(spark: SparkSession, folder: str) -> DataFrame:
    return S.surrogate_series(message_windows(spark, folder))


def approximate_entropy(spark: SparkSession, folder: str) -> DataFrame:
    return S.approximate_entropy(message_windows(spark, folder))


def abnormality_indicator(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Indicator of every window, subject and channel, in the result table's layout."""
    return S.score_windows(message_windows(spark, folder, cfg), cfg)


def abnormality_indicator_full(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """As :func:`abnormality_indicator` with the spectrum-preserving surrogate."""
    return S.score_windows(message_windows(spark, folder, cfg), cfg, mode="full")


def sample_archive_rescoring(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT,
                             archive: DataFrame | None = None) -> DataFrame:
    """Rescore stored samples on instrument time, so delivery stalls leave no trace."""
    if archive is None:
        return S.score_windows(message_windows(spark, folder, cfg, time_col="instr_time"), cfg)
    return S.score_samples(archive, "instr_time", cfg)


def _ward_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded samples of the ward monitors, kept for jobs that read them more than once."""
    path = scratch_path(spark, "ward-samples")
    M.decode_messages(tables.ward_messages(spark, folder), distinct=False).write.parquet(path)
    return spark.read.parquet(path)


def surrogate_significance(spark: SparkSession, folder: str, surrogates: int = 19, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Whether each full window of the ward monitors' signal is more regular than chance."""
    samples = M.decode_messages(tables.ward_messages(spark, folder), distinct=False)
    tasks = task_count(tables.ward_messages(spark, folder))
    return S.surrogate_significance(sliding_windows(samples, cfg=cfg, tasks=tasks), surrogates, cfg)


def window_score_drift(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """How far scores on record time differ from scores on instrument time, per series of the ward monitors."""
    samples = _ward_samples(spark, folder)
    tasks = task_count(samples)
    return S.score_drift(S.score_samples(samples, cfg=cfg, tasks=tasks), S.score_samples(samples, "instr_time", cfg, tasks=tasks), cfg)


def alert_signal_excerpts(spark: SparkSession, folder: str, threshold: float = DEFAULT_ALERT_THRESHOLD, margin_seconds: int = 10,
                          cfg: ScoringConfig = DEFAULT, path: str | None = None) -> DataFrame:
    """The signal behind each alert of the ward monitors, on all channels, from before the episode until after
    it; written by subject and episode, so that one can be read without the others."""
    samples, scored = _ward_samples(spark, folder), scratch_path(spark, "ward-results")
    S.score_samples(samples, cfg=cfg, tasks=task_count(samples)).write.parquet(scored)
    found = episode_excerpts(samples, spark.read.parquet(scored), threshold, margin_seconds, cfg.window_seconds)
    path = path or scratch_path(spark, "alert-excerpts")
    episode = F.date_format("first_end", "yyyyMMdd-HHmmss")
    overwrite_partitions(found.withColumns({"subject": F.col("subject_id"), "episode": episode}), path, ["subject", "episode"], ["channel", "instr_time"])
    return spark.read.schema(found.schema).parquet(path).select(found.columns)
