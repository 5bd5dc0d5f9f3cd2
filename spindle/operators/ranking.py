"""Global ordinal positions without funnelling the rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import checkpoint_root

_INDEX_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted by Spark, checkpointed so both passes
    below see the same partitions, and numbered inside each partition; a small
    table of per-partition counts (one row per partition) gives each partition its
    offset. No partition ever holds more than its share of the rows.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    idx = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    out = ordered.join(F.broadcast(offsets), part == F.col("_part"), "left")
    return out.select(
        *[c for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + idx + F.lit(1)).alias(name))
