"""Synthetic 256 Hz samples built with Spark, for scoring tests.

The signal is made up for the tests: Gaussian noise (sd 10) from a hash of the
sample's coordinates, so it does not depend on partitioning; one channel gets
+300 on every 85th sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START = dt.datetime(2026, 3, 9, 8, 0, 0, tzinfo=dt.timezone.utc)


def signal_samples(spark: SparkSession, subjects: int = 2, channels: int = 3, seconds: int = 32,
                   rate: int = 256) -> DataFrame:
    n = subjects * channels * seconds * rate
    base_us = int(START.timestamp() * 1_000_000)
    df = spark.range(n).select(
        F.floor(F.col("id") / (channels * seconds * rate)).alias("s"),
        (F.floor(F.col("id") / (seconds * rate)) % channels).alias("c"),
        (F.col("id") % (seconds * rate)).alias("i"))
    u1 = (F.abs(F.xxhash64("s", "c", "i", F.lit(1))) % 1_000_000 + 0.5) / 1_000_000
    u2 = (F.abs(F.xxhash64("s", "c", "i", F.lit(2))) % 1_000_000 + 0.5) / 1_000_000
    gauss = F.sqrt(-2 * F.log(u1)) * F.cos(2 * 3.141592653589793 * u2) * 10
    spike = F.when((F.col("c") == 0) & (F.col("i") % 85 == 0), 300.0).otherwise(0.0)
    t_us = F.lit(base_us) + F.col("i") * F.lit(1_000_000) / F.lit(rate)
    ts = F.timestamp_micros(F.round(t_us).cast("bigint"))
    return df.select(
        ts.alias("ingest_time"),
        F.format_string("sbj-%02d", "s").alias("subject_id"),
        F.format_string("CH-%d", "c").alias("channel"),
        ts.alias("instr_time"),
        (gauss + spike).cast("float").alias("voltage"),
        F.lit(0).alias("partition"),
        (F.col("s") * 10_000_000 + F.col("c") * 100_000 + F.col("i")).alias("offset"))
