"""Two-pass external shuffle of a corpus into equal shards.

Pass one scatters the rows into buckets by a seeded hash; a bucket fits into one task's
memory whatever the corpus size. Pass two puts each bucket into a random order with a
Fisher-Yates shuffle seeded by bucket and writes it. Rows are then dealt to the shards in
turn, so shard sizes differ by one row at most and slots within a shard have no gaps.

The same seed and rows give the same shards, also when tasks are repeated. Null texts and
ids and repeated rows are rows like any others. An empty table gives empty shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents
from spindle.session import scratch_path

BUCKET_BYTES = 32 << 20
SHARDS = 8
SCHEMA = "doc_id bigint, text string, slot bigint, shard int"


def _bucket_shuffle(seed: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shuffled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(parts)
            bucket, before = rows["bucket"][0].as_py(), rows["before"][0].as_py()
            # NumPy's permutation is a Fisher-Yates shuffle of 0 .. n - 1
            order = np.random.default_rng([seed, bucket]).permutation(len(rows))
            place = before + np.arange(len(rows))
            rows = rows.select(["doc_id", "text"]).take(pa.array(order))
            rows = rows.append_column("slot", pa.array(place // shards)).append_column("shard", pa.array((place % shards).astype(np.int32)))
            yield from rows.to_batches(max_chunksize=2000)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            for start, stop in zip(cuts, cuts[1:]):
                if held and held[0]["bucket"][0].as_py() != buckets[start]:
                    yield from shuffled(held)
                    held = []
                if stop > start:
                    held.append(batch.slice(start, stop - start))
        if held:
            yield from shuffled(held)

    return run


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` in random order as Parquet folders ``path/shard=0 ..`` and read them back.

    Rows have doc_id, text, slot (place within the shard, from 0) and shard.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)))
    counts = rows.groupBy("bucket").count()
    # one row for each bucket
    before = counts.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    scattered = rows.join(F.broadcast(before), "bucket").repartition("bucket").sortWithinPartitions("bucket", "doc_id", "text")
    scattered.mapInArrow(_bucket_shuffle(seed, shards), SCHEMA).write.partitionBy("shard").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


def shuffled_shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the ``documents`` table into eight shards and read back where each row lies.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law (``rows``:
    shard counts differ by one at most), shard, slot and grown_shard (null: the number of
    shards is not meant to grow).
    """
    shards = shuffle_into_shards(documents(spark, folder), scratch_path(spark, "llm", "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
