"""Jobs over the appended result table (indicator history)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spindle.config import DEFAULT_ALERT_THRESHOLD
from spindle.operators import results as R
from spindle.sinks.files import job_output, replace_table
from spindle.sources import tables

# Dashboard defaults: the continuously monitored subject, a commonly reviewed
# channel and the last full week of history.
DEFAULT_SUBJECT = "sbj-0000007"
DEFAULT_CHANNEL = "CZ-PZ"
SWEPT_THRESHOLDS = tuple(Decimal(i) / 100 for i in range(101))
DEFAULT_RANGE = (datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 3, 9, tzinfo=timezone.utc))


def result_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The at-least-once result table as one row per subject, channel and window."""
    return R.dedup_results(tables.indicator_history(spark, folder))


def latest_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_per_series(result_dedup(spark, folder))


def threshold_alerts(spark: SparkSession, folder: str,
                     threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    return R.threshold_alerts(result_dedup(spark, folder), threshold)


def alert_episodes(spark: SparkSession, folder: str,
                   threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    return R.alert_episodes(result_dedup(spark, folder), threshold)


def subject_alert_episodes(spark: SparkSession, folder: str,
                           threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    return R.subject_alert_episodes(result_dedup(spark, folder), threshold)


def alert_threshold_sweep(spark: SparkSession, folder: str, thresholds: Sequence[Decimal] = SWEPT_THRESHOLDS) -> DataFrame:
    """How many notifications, subjects and how much alert time every candidate threshold would have caused."""
    return R.threshold_sweep(result_dedup(spark, folder), thresholds)


def subject_alert_counts(spark: SparkSession, folder: str,
                         threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    return R.subject_alert_counts(result_dedup(spark, folder), threshold)


def indicator_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return R.indicator_time_buckets(result_dedup(spark, folder))


def indicator_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.indicator_quantiles(result_dedup(spark, folder))


def montage_names(spark: SparkSession, folder: str) -> list[str]:
    """Channel names of the montage table in position order (a fixed 23-row table)."""
    rows = (tables.montage_channels(spark, folder).orderBy("position")
            .select("channel").collect())
    return [r.channel for r in rows]


def indicator_channel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return R.indicator_channel_pivot(result_dedup(spark, folder), montage_names(spark, folder))


def window_completeness_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.window_completeness_summary(result_dedup(spark, folder))


def subject_timeline(spark: SparkSession, folder: str, subject: str = DEFAULT_SUBJECT,
                     start: datetime = DEFAULT_RANGE[0], end: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    return R.timeline(result_dedup(spark, folder), "subject_id", subject, start, end, "channel")


def channel_timeline(spark: SparkSession, folder: str, channel: str = DEFAULT_CHANNEL,
                     start: datetime = DEFAULT_RANGE[0], end: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    return R.timeline(result_dedup(spark, folder), "channel", channel, start, end, "subject_id")


def result_table_compaction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite the history deduplicated, partitioned by instrument date and sorted by
    subject, channel and time within each date; a rerun replaces the table."""
    path = target or job_output(spark, "results_compacted", folder)
    rows = R.with_instr_date(result_dedup(spark, folder))
    replace_table(rows, path, ["instr_date"], ["subject_id", "channel", "instr_time"])
    return spark.read.parquet(path).select(*R.RESULT_COLUMNS, "instr_date")
