"""Load and completeness reports over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import monitoring as Mon
from spindle.session import task_count
from spindle.sources import messages as M
from spindle.sources import tables


def _samples(spark: SparkSession, folder: str, distinct: bool) -> DataFrame:
    return M.decode_messages(tables.messages(spark, folder), distinct=distinct)


def clock_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.clock_drift(_samples(spark, folder, distinct=False), tasks=task_count(tables.messages(spark, folder)))


def ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.ingest_rate(_samples(spark, folder, distinct=False), task_count(tables.messages(spark, folder)))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    accepted = M.parse_messages(tables.messages(spark, folder)).where(F.col("reason").isNull())
    return Mon.duplicate_messages(accepted)


def series_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.series_inventory(_samples(spark, folder, distinct=True))


def distinct_series_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.distinct_series_estimate(_samples(spark, folder, distinct=False))


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.late_records(_samples(spark, folder, distinct=False))


def sample_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.sample_gaps(_samples(spark, folder, distinct=False))


def ingest_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.ingest_gaps(_samples(spark, folder, distinct=False))
