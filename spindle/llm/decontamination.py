"""Benchmark passages in a corpus, found by SimHash over windows of an item's size.

All steps are DataFrame operations. Words are runs of letters and digits in lower case.

1. Windows. A window can only resemble an item if it holds one of the benchmark's
   five-word shingles, so windows are laid where such a shingle puts them: as many words as
   the item it comes from has, with the shingle at its place in that item.
2. Fingerprints. Each distinct window gets a 64-bit SimHash of its words.
3. Multi-index search. Two fingerprints that differ in at most ``RADIUS`` bits differ in at most
   ``RADIUS // 4`` bits in one of their four 16-bit blocks. Items are listed under all blocks
   that near to theirs, so a lookup by block misses none within the radius.
4. Partly quoted items. Other words around a quote can move a fingerprint beyond any useful
   radius. So windows are also looked up by each item's rarest shingles, as many as weigh more
   than a match may lack: every match holds one of them.
5. Verification. A window matches if it holds at least ``SIMILARITY`` of the weight of the
   item's shingles, where a shingle weighs less the more items share it.

Items of fewer than five words are too short to tell and match nothing. Null texts have no
words. Copies of a row give the same matches once each; null ids are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text, keep, small
from spindle.sources.tables import read_table

RADIUS = 15
SIMILARITY = 0.75
BROADCAST_ROWS = 1_000_000

WORDS = r"filter(split(lower(text), '[^\\p{L}\\p{N}]+'), w -> w != '')"
SHINGLES = """if(size(words) < 5, array(), transform(sequence(0, size(words) - 5),
              i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))"""
# bit b is set if most words have it set in their hash
SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
             if(2 * aggregate(hashes, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int)) > size(hashes), 1L, 0L), b))"""


def with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", F.expr(WORDS)).drop("text")


def fingerprint(windows: DataFrame) -> DataFrame:
    """``windows`` with the SimHash of their ``words``."""
    return windows.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))")).withColumn("simhash", F.expr(SIMHASH)).drop("hashes")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_id, n (words), simhash, and shingles with their weights; a kept table."""
    items = with_words(id_text(benchmark, "item_id").withColumnRenamed("doc_id", "item_id")).where("size(words) >= 5")
    items = fingerprint(items).select("item_id", F.size("words").alias("n"), "simhash", F.expr(SHINGLES).alias("all"))
    places = items.select("item_id", "n", "simhash", F.posexplode_outer("all").alias("place", "shingle"))
    shared = places.groupBy("shingle").agg((1 / F.count_distinct("item_id")).alias("weight"))
    shingle = F.struct("shingle", "weight", "place")
    return keep(places.join(shared, "shingle").groupBy("item_id", "n", "simhash").agg(F.collect_list(shingle).alias("shingles")), "benchmark-items")


def windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, first (word), n and words of the windows that may match an item."""
    places = keep(items.select("n", F.explode("shingles").alias("s")).select("s.shingle", "n", "s.place").distinct(), "benchmark-places")
    row = F.xxhash64("text").alias("text_hash")
    lines = with_words(docs.select("doc_id", row, "text")).select("doc_id", "text_hash", F.size("words").alias("length"), F.expr(SHINGLES).alias("all"))
    # the outer form keeps Spark from testing beforehand, word by word, whether the array is empty
    seen = lines.select("doc_id", "text_hash", "length", F.posexplode_outer("all").alias("at", "shingle"))
    first = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("length") - F.col("n")))
    laid = (seen.join(small(places, BROADCAST_ROWS), "shingle").select("doc_id", "text_hash", first.alias("first"), "n").distinct()
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "n")).alias("laid")))
    laid = keep(laid, "benchmark-windows").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    found = docs.withColumn("text_hash", F.xxhash64("text")).join(
        small(laid, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    return (with_words(found.select("doc_id", "text", "laid")).select("doc_id", "words", F.explode("laid").alias("w"))
            .select("doc_id", "w.first", "w.n", F.expr("slice(words, w.first + 1, w.n)").alias("words")))


def near_items(found: DataFrame, items: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs of ``found`` (window, simhash) and items whose fingerprints differ in ``radius`` bits at most."""
    block = F.expr("transform(sequence(0, 3), b -> struct(b, shiftrightunsigned(simhash, 16 * b) & 65535 as value))")
    masks = items.sparkSession.range(1 << 16).where(F.bit_count("id") <= radius // 4)
    masks = masks.agg(F.collect_list("id").alias("masks"))  # one row: the ways to change a block
    item = items.select("item_id", F.col("simhash").alias("item_simhash"), F.explode(block).alias("block"))
    near = item.join(F.broadcast(masks)).select("item_id", "item_simhash", "block.b", F.explode(
        F.expr("transform(masks, m -> m ^ block.value)")).alias("value"))
    looked_up = found.select("window", "simhash", F.explode(block).alias("block")).select("window", "simhash", "block.b", "block.value")
    return (looked_up.join(near, ["b", "value"]).where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= radius)
            .select("window", "item_id").distinct())


def quoted_items(found: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``found`` (window, words) and items that include all whose similarity suffices."""
    item = Window.partitionBy("item_id", "n", "simhash")
    before = F.sum("weight").over(item.orderBy(F.desc("weight"), "shingle", "place")) - F.col("weight")
    may_lack = (1 - SIMILARITY) * F.sum("weight").over(item) + 1e-6
    rare = items.select("item_id", "n", "simhash", F.inline("shingles")).select("item_id", "shingle", (before <= may_lack).alias("rare"))
    rare = keep(rare.where("rare").select("item_id", "shingle").distinct(), "benchmark-rare-shingles")
    own = found.select("window", F.expr(SHINGLES).alias("all")).select("window", F.explode_outer("all").alias("shingle"))
    return own.join(small(rare, BROADCAST_ROWS), "shingle").select("window", "item_id").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words of each benchmark item's best match in each text."""
    docs, items = id_text(docs, id_col, text_col), benchmark_items(benchmark)
    laid = keep(windows(docs, items).withColumn("window", F.xxhash64("words")), "window-words")
    # texts that share a passage share its windows, which are compared once
    distinct = keep(fingerprint(laid.groupBy("window").agg(F.first("words").alias("words"))), "window-fingerprints")
    pairs = near_items(distinct, items).union(quoted_items(distinct, items)).distinct()
    pairs = pairs.join(distinct, "window").join(items.select("item_id", "shingles"), "item_id")
    pairs = pairs.withColumn("own", F.expr(SHINGLES))
    weight = "aggregate({}, 0D, (sum, s) -> sum + s.weight)"
    similarity = F.expr(weight.format("filter(shingles, s -> array_contains(own, s.shingle))") + " / " + weight.format("shingles"))
    matches = pairs.select("window", "item_id", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", -F.col("first"), "n")).alias("best")
    return (laid.drop("words").join(matches, "window").groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), F.col("best.n").alias("n_words")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) that hold no benchmark passage."""
    leaked = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    leaked = keep(leaked, "leaked-ids")
    return docs.join(small(leaked, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table; see ``benchmark_matches``."""
    return benchmark_matches(documents(spark, folder), read_table(spark, folder, "benchmark"))
