"""Frame CSV files stored one whole text per row (path, modificationTime, content).

Every line after the header holds an offset in seconds and 23 voltages, read by
position. Lines are cut and checked with built-in string functions; nothing is
parsed in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.config import MONTAGE_COLUMNS
from spindle.sources.edf import path_keys

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def frame_lines(files: DataFrame) -> DataFrame:
    """Kept data lines: recording_id, subject_id, line_no (1-based after the header)
    and the 24 text fields.

    The content is split at LF with one trailing CR removed per line; the header,
    blank lines and a last line without a line break are skipped, and a line needs
    exactly 24 fields, the first a decimal number and the others decimal numbers or
    'nan'.
    """
    rec, subj = path_keys(F.col("path"))
    lines = F.split(F.col("content"), "\n")
    # Drop the header and the last element (empty after a final LF, else a cut line)
    # before exploding, so no per-line expression refers back to the whole text.
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 2, F.lit(0)))
    df = files.select(rec.alias("recording_id"), subj.alias("subject_id"),
                      F.posexplode(body).alias("line_no", "_line"))
    df = df.withColumn("line_no", F.col("line_no") + 1)
    line = F.regexp_replace(F.col("_line"), "\r$", "")
    df = df.select("recording_id", "subject_id", "line_no", F.split(line, ",").alias("f"))
    ok_values = F.forall(F.slice("f", 2, 23), lambda x: x.rlike(_NUMBER) | (x == F.lit("nan")))
    return df.where((F.size("f") == 24) & F.col("f")[0].rlike(_NUMBER) & ok_values)


def frame_scan(files: DataFrame, columns: Sequence[str] = MONTAGE_COLUMNS) -> DataFrame:
    """Typed wide frames: recording_id, subject_id, offset_s and one DOUBLE per
    channel position (NULL for 'nan')."""
    df = frame_lines(files)
    vals = [F.when(F.col("f")[p] == "nan", F.lit(None)).otherwise(F.col("f")[p].try_cast("double")
                                                                   ).alias(name)
            for p, name in enumerate(columns, start=1)]
    return df.select("recording_id", "subject_id",
                     F.col("f")[0].try_cast("double").alias("offset_s"), *vals)


def frame_counts(files: DataFrame) -> DataFrame:
    """Kept lines per file: recording_id, subject_id, frames."""
    return (frame_lines(files).groupBy("recording_id", "subject_id")
            .agg(F.count(F.lit(1)).alias("frames")))
