"""Exact quantiles of groups of any size, by selecting ranks instead of sorting groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import scratch_path

BUCKETS = 4096


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, "quantiles", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """keys, n (values that are neither null nor NaN) and ``quantiles``, one for each of ``shares``: the value
    at rank share * (n - 1), counted from 0 and interpolated between neighbours; null without values.

    Values are counted, and each wanted rank is narrowed down: the range that holds it is cut into
    ``BUCKETS`` parts, their counts tell which part it lies in, and so on until one value is
    left. No step holds more of a group than one row per part.
    """
    keys = list(keys)
    number = F.col(value).cast("double")
    counts = _kept(df.groupBy(*keys, F.when(~F.isnan(number), number).alias("v")).agg(F.count("*").alias("n")), "counts")
    total = F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("total")
    totals = _kept(counts.groupBy(*keys).agg(total, F.min("v").alias("low"), F.max("v").alias("high")), "totals")
    place = F.explode(F.array(*[F.lit(float(s)) for s in shares]))
    wanted = totals.where("total > 0").select(*keys, "total", "low", "high", place.alias("share")).withColumn("at", F.col("share") * (F.col("total") - 1))
    ranks = wanted.select(*keys, "low", "high", F.explode(F.array(F.floor("at"), F.ceil("at"))).alias("rank")).distinct().withColumn("below", F.lit(0).cast("bigint"))
    found = None
    while True:
        ranks = _kept(ranks, "ranks")
        single = ranks.where("low = high").select(*keys, "rank", F.col("low").alias("v"))
        found = single if found is None else found.union(single)
        ranks = ranks.where("low < high")
        if ranks.isEmpty():
            break
        part = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * BUCKETS).alias("part")
        parts = (counts.join(ranks, keys).where("v between low and high").groupBy(*keys, "rank", "below", part)
                 .agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")))
        upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("part"))
        ranks = (parts.withColumn("upto", upto).where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))
                 .select(*keys, "low", "high", "rank", (F.col("upto") - F.col("n")).alias("below")))
    at_rank = lambda name, column: found.select(*keys, F.col("rank").alias(name), F.col("v").alias(column))
    both = (wanted.withColumns({"first": F.floor("at"), "second": F.ceil("at")})
            .join(at_rank("first", "a"), [*keys, "first"]).join(at_rank("second", "b"), [*keys, "second"]))
    between = F.col("a") + (F.col("b") - F.col("a")) * (F.col("at") - F.col("first"))
    by_share = F.map_from_entries(F.collect_list(F.struct("share", between)))
    found = both.groupBy(*keys).agg(by_share.alias("q")).select(*keys, F.array(*[F.col("q")[F.lit(float(s))] for s in shares]).alias("quantiles"))
    return totals.select(*keys, F.col("total").alias("n")).join(found, keys, "left")
