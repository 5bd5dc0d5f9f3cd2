"""Replay an archived message table as a stream, in arrival order.

Records arrive per stream partition in offset order. A record's arrival time is
taken as the greatest record time seen so far in its partition, and the archive
is cut into slices of a few seconds of arrival, as the live job's micro-batches are.
The slices are landed in the stream's source folder in a few steps, each processed before the next one
lands. Records carry their slice, so watermarks and late records behave as they would have live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.window import Window

from spindle.config import DEFAULT, ScoringConfig
from spindle.operators.monitoring import seen_before
from spindle.session import path_exists, scratch_path, task_count

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` written once below the shared checkpoint folder."""
    path = scratch_path(rows.sparkSession, "arrival-slices")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def arrival_slices(raw: DataFrame, seconds: int = DEFAULT.trigger_seconds, most: int | None = None,
                   cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Distinct raw messages, kept below the shared checkpoint folder, with ``slice``, counted from 0 in order of arrival.

    With ``most``, time is cut before and after those stretches only in which most late records
    arrive, into about that many slices; the others are joined to longer ones.
    """
    # blocks are much smaller than a task's share, so that tasks get about the same however many there are
    keyed = seen_before(raw.withColumn("ingest_time", F.col("timestamp")), block_bits=13, tasks=task_count(raw))
    arrival = F.unix_micros(F.greatest("seen", "ingest_time"))
    late = F.unix_micros("seen") - F.unix_micros("ingest_time") > cfg.watermark_seconds * 1_000_000
    keyed = _kept(keyed.select(*MESSAGE_COLUMNS, F.floor(arrival / (seconds * 1_000_000)).alias("block"), F.coalesce(late, F.lit(False)).alias("late")))
    # one row for every few seconds of the archive
    blocks = keyed.groupBy("block").agg(F.count_if("late").alias("late"))
    in_order = Window.orderBy("block")
    if most:
        chosen = F.coalesce(F.row_number().over(Window.orderBy(F.desc("late"), "block")) <= most // 2, F.lit(False)) & (F.col("late") > 0)
        blocks = blocks.withColumn("chosen", chosen)
        cut = F.col("chosen") | F.coalesce(F.lag("chosen").over(in_order), F.lit(False))
        blocks = blocks.withColumn("cut", cut.cast("int")).withColumn("slice", F.sum("cut").over(in_order))
    else:
        blocks = blocks.withColumn("slice", F.row_number().over(in_order) - 1)
    slices = _kept(blocks.select("block", F.col("slice").cast("int").alias("slice")))
    return keyed.drop("late").join(F.broadcast(slices), "block").drop("block")


def replay(sliced: DataFrame, source: str, start: Callable[[], StreamingQuery], steps: int = 4) -> None:
    """Land the slices of ``sliced`` in about ``steps`` steps, unless an earlier run did. The query that ``start()``
    begins or resumes runs only while nothing lands, as it would take the files of half a step for all of it."""
    count = (sliced.agg(F.max("slice")).first()[0] or 0) + 1
    for k in range(min(steps, count)):
        path = f"{source}/step={k:06d}"
        if not path_exists(sliced.sparkSession, f"{path}/_SUCCESS"):
            step = F.floor(F.col("slice") * steps / count) if steps < count else F.col("slice")
            sliced.where(step == k).write.mode("overwrite").parquet(path)
        query = start()
        query.processAllAvailable()
        query.stop()
