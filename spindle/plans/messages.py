"""Message-table jobs: decode, quarantine, re-encode and archive samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions import text
from spindle.functions.timeutil import utc_date
from spindle.sinks.files import job_output, overwrite_partitions
from spindle.sources import messages as M
from spindle.sources import tables

ARCHIVE_COLUMNS = (*M.SAMPLE_COLUMNS, "ingest_date")


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted stream record as one typed sample row."""
    return M.decode_messages(tables.messages(spark, folder))


def message_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write every record that cannot become a sample to the quarantine folder, with
    the first reason it fails, and return the quarantined rows."""
    path = quarantine or job_output(spark, "quarantine", folder)
    M.write_quarantine(M.reject_messages(tables.messages(spark, folder)), path)
    schema = "partition int, offset bigint, key binary, value binary, reason string"
    return spark.read.schema(schema).parquet(path).select("partition", "offset", "key", "value", "reason")


def encode_samples(samples: DataFrame) -> DataFrame:
    """Samples back to the producer's key and value text."""
    return samples.select(
        "partition", "offset",
        text.message_key(F.col("subject_id"), F.col("channel")).alias("key"),
        text.message_value(F.col("instr_time"), F.col("voltage")).alias("value"))


def message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded samples encoded again as producer key and value text."""
    return encode_samples(message_decode(spark, folder))


def archive_rows(samples: DataFrame) -> DataFrame:
    return samples.withColumn("ingest_date", utc_date(F.col("ingest_time")))


def sample_archive(spark: SparkSession, folder: str, archive: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Persist decoded samples as Parquet partitioned by ingest date (a rerun replaces
    the dates it covers), quarantine rejects, and return the archived rows."""
    raw = tables.messages(spark, folder)
    path = archive or job_output(spark, "sample_archive", folder)
    overwrite_partitions(archive_rows(M.decode_messages(raw)), path, ["ingest_date"],
                         ["subject_id", "channel", "instr_time"])
    M.write_quarantine(M.reject_messages(raw), quarantine or job_output(spark, "quarantine", folder))
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)
