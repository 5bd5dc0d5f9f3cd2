"""Reading document tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import scratch_path, ship_code
from spindle.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id and text, with the package on the executors."""
    ship_code(spark)
    return read_table(spark, folder, "documents")


def id_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as bigint) and the text, null texts as empty; other columns are ignored."""
    return docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back: later steps reuse the
    files, which outlive lost executors, instead of computing ``df`` again."""
    spark = df.sparkSession
    path = scratch_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which must be cheap to count (a kept table), marked for broadcast if it has
    at most ``rows`` rows; a larger one is left to be joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
