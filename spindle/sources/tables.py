"""Readers for the archived tables, all Parquet with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("eeg_messages", "ward_messages", "edf_files", "frame_files", "tape_registry",
          "indicator_history", "montage_channels")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eeg_messages")


def ward_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ward_messages")


def edf_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edf_files")


def frame_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frame_files")


def tape_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tape_registry")


def indicator_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_history")


def montage_channels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "montage_channels")
