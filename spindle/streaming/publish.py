"""Republish the raw stream as a clean keyed topic: valid samples, each once, in the producer's form.

Each micro-batch first writes what is new in it to an outbox, a Parquet table with one folder per
batch, and then sends that folder to Kafka. A batch that is repeated after a failure writes the
same folder again, so the outbox holds every message once; the topic may get the messages
of that one batch twice, as Spark's Kafka sink has no transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from spindle.functions import text
from spindle.functions.timeutil import floor_to
from spindle.sources import messages as M
from spindle.streaming.live import start_each_batch

MESSAGE = ("key", "value", "timestamp")
OUTBOX_SCHEMA = "key string, value string, timestamp timestamp, hour timestamp, batch bigint"


def clean_messages(raw: DataFrame) -> DataFrame:
    """key, value and timestamp of every accepted record, written anew."""
    samples = M.decode_messages(raw, distinct=False)
    return samples.select(text.message_key(F.col("subject_id"), F.col("channel")).alias("key"),
                          text.message_value(F.col("instr_time"), F.col("voltage")).alias("value"), F.col("ingest_time").alias("timestamp"))


def unseen(rows: DataFrame, stored: DataFrame, part: str, keys: list[str]) -> DataFrame:
    """The distinct ``rows`` by ``keys`` that ``stored`` lacks. Equal rows lie in one partition ``part`` of
    it, so only partitions that ``rows`` reach are read, however long the table is."""
    reached = [r[0] for r in rows.select(part).distinct().collect()]
    return rows.dropDuplicates(keys).join(stored.where(F.col(part).isin(reached)).select(part, *keys), [part, *keys], "left_anti").select(rows.columns)


def kafka_records(rows: DataFrame) -> DataFrame:
    """Rows for Kafka's writer. It stamps records itself, so the record time goes along as a header."""
    time = F.struct(F.lit("record_time_us").alias("key"), F.unix_micros("timestamp").cast("string").cast("binary").alias("value"))
    return rows.select("key", "value", F.array(time).alias("headers"))


def start_clean_topic(raw: DataFrame, outbox: str, checkpoint: str, brokers: str | None = None, topic: str | None = None,
                      trigger: str | None = "5 seconds", **kafka_options: str) -> StreamingQuery:
    """Publish each valid message once, however late it is repeated. Without ``brokers`` the outbox is the output."""
    rows = clean_messages(raw).withColumn("hour", floor_to(F.col("timestamp"), 3600))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{outbox}/batch={batch_id}"
        new = batch.dropDuplicates(MESSAGE)
        if batch_id:
            stored = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox).where(F.col("batch") < batch_id)
            new = unseen(batch, stored, "hour", list(MESSAGE))
        new.write.mode("overwrite").partitionBy("hour").parquet(own)
        if brokers:
            written = spark.read.schema(OUTBOX_SCHEMA).parquet(own)
            (kafka_records(written).write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
             .options(**kafka_options).save())

    return start_each_batch(rows, write_batch, checkpoint, trigger)
