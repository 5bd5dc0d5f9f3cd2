"""Frequent phrases that hold together, per language, by Toivonen's mining.

A sample of the texts proposes which phrases are frequent. One pass over all texts then counts,
exactly, every phrase whose shorter parts were all proposed: the proposed phrases and their
negative border, the ones just beyond them. A phrase of the border that turns out frequent
was missed by the sample, so phrases built on it have not been counted yet; further passes
count those, until no new ones turn up. No frequent phrase is missed then.

A phrase's score compares its count with those of its two parts, at the cut where they hold
together least. Phrases that mostly occur inside a longer frequent phrase are left out.

A-Z count as a-z. Phrases don't run across ``.,;:!?`` or line ends. Null texts are empty, texts
without a language belong to ``und``; repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.chunks import Words, hash_ranges, pack_hashes, pack_numbers, text_chunks, unpack_hashes, unpack_numbers
from spindle.llm.common import documents, keep, small
from spindle.llm.rolling import mix
from spindle.llm.shingles import LOWER

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80  # so much of a phrase's count inside a longer one drops it
SCALE = 2_000_000
FIRST = 2000
SAMPLED = 4  # one text in so many is in the sample
RANGE_BYTES = 16 << 20  # bytes of text for each range of hashes, which bounds a merge's memory
FILTER_WORDS = 1 << 19  # 64-bit words at most
GROUP_ROWS = 50_000

STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN = STOPS.copy()
BETWEEN[[9, 32]] = True


class Phrases(Words):
    """Hashes of all phrases of a chunk by their number of words and first word; ``whole`` tells
    which of them lie within one piece of text."""

    def __init__(self, row: dict, longest: int):
        super().__init__(row, BETWEEN, LOWER)
        self.languages = row["labels"]
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.languages], np.uint64)
        self.hashes = mix(self.hashes ^ seeds[self.text])
        piece = np.cumsum(STOPS[self.data], dtype=np.uint32)[self.starts]
        self.hashes_of, self.whole = {}, {}
        for n in range(1, min(longest, len(piece)) + 1):
            self.hashes_of[n] = self.runs(n)
            self.whole[n] = piece[:len(piece) - n + 1] == piece[n - 1:]

    def spelled(self, at: int, n: int) -> str:
        return b" ".join(self.data[i:j].tobytes().lower() for i, j in zip(self.starts[at:at + n], self.ends[at:at + n])).decode()


def bit_filter(hashes: DataFrame, words: int) -> np.ndarray:
    """A bit for each of ``hashes`` (hash) in ``words`` 64-bit words, a power of two. Others may share
    a bit, which makes a pass count more phrases than it has to."""
    word = F.shiftrightunsigned("hash", 6).bitwiseAND(words - 1)
    table = hashes.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(words, np.uint64)
    out[table.word.to_numpy(np.int64)] = table.bits.to_numpy(np.int64).view(np.uint64)
    return out


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word = (hashes >> np.uint64(6) & np.uint64(len(bits) - 1)).astype(np.int64)
    return bits[word] >> (hashes & np.uint64(63)) & np.uint64(1) > 0


def local_filter(hashes: np.ndarray, words: int = 1 << 14) -> np.ndarray:
    out = np.zeros(words, np.uint64)
    np.bitwise_or.at(out, (hashes >> np.uint64(6) & np.uint64(words - 1)).astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return out


def beyond(phrases: Phrases, n: int, bits: np.ndarray) -> np.ndarray:
    """Which phrases of ``n`` words have only parts that ``bits`` holds."""
    if n == 1:
        return np.ones(len(phrases.hashes_of[1]), bool)
    parts = holds(bits, phrases.hashes_of[n - 1])
    return parts[:-1] & parts[1:]


def count_phrases(chunks: DataFrame, ranges: int, longest: int, least: int, chosen: Callable[[dict, Phrases, int], np.ndarray]) -> DataFrame:
    """hash, words, count and first chunk of the phrases that ``chosen`` picks, if they occur ``least``
    times. Each chunk sends each phrase once, with its count there."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                phrases, rows = Phrases(row, longest), []
                for n, hashes in phrases.hashes_of.items():
                    hashes, counts = np.unique(hashes[phrases.whole[n] & chosen(row, phrases, n)], return_counts=True)
                    rows += [(n, part, row["chunk"], j - i, pack_hashes(hashes[i:j]), pack_numbers(counts[i:j])) for part, i, j in hash_ranges(hashes, ranges)]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                                 names=["words", "part", "chunk", "n", "hashes", "counts"])

    def merge(key: tuple, sent: pa.Table) -> pa.Table:
        sizes = sent["n"].to_pylist()
        hashes = np.concatenate([unpack_hashes(x, n) for x, n in zip(sent["hashes"].to_pylist(), sizes)])
        counts = np.concatenate([unpack_numbers(x, n) for x, n in zip(sent["counts"].to_pylist(), sizes)])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        heads = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        total = np.add.reduceat(counts[order], heads)
        often = total >= least
        chunk = np.minimum.reduceat(np.repeat(sent["chunk"].to_numpy(), sizes)[order], heads)[often]
        return pa.table({"hash": hashes[heads][often].view(np.int64), "words": np.full(len(chunk), key[0].as_py(), np.int32), "count": total[often], "chunk": chunk})

    rows = chunks.mapInArrow(send, "words int, part int, chunk bigint, n bigint, hashes binary, counts binary")
    return rows.groupBy("words", "part").applyInArrow(merge, "hash bigint, words int, count bigint, chunk bigint")


def frequent_phrases(chunks: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, sampled: int = SAMPLED) -> DataFrame:
    """hash, words, count and first chunk of all phrases that occur ``least`` times or more."""
    total = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1

    def in_sample(row: dict, phrases: Phrases, n: int) -> np.ndarray:
        texts = mix(np.arange(len(row["labels"]), dtype=np.uint64) + np.uint64(row["chunk"] + 1 << 20 & (1 << 63) - 1))
        return (texts % np.uint64(sampled) == 0)[phrases.text[:len(phrases.whole[n])]]

    # half of what a frequent phrase has in the sample on average will do, so that few are missed
    proposed = keep(count_phrases(chunks, ranges, longest - 1, max(1, least // sampled // 2), in_sample), "proposed-phrases")
    words = min(FILTER_WORDS, max(1 << 10, 1 << (proposed.count() // 4).bit_length()))
    before, now = None, bit_filter(proposed, words)
    found = []
    while True:
        shared = chunks.sparkSession.sparkContext.broadcast((before, now))

        def new_ones(row: dict, phrases: Phrases, n: int) -> np.ndarray:
            before, now = shared.value
            chosen = beyond(phrases, n, now)
            return chosen if before is None else chosen & ~beyond(phrases, n, before)

        found.append(keep(count_phrases(chunks, ranges, longest, least, new_ones), "frequent-phrases"))
        built_on = found[-1].where(F.col("words") < longest)
        before, now = now, now | bit_filter(built_on, words)
        if (before == now).all():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return keep(every, "all-frequent-phrases")


def spell(chunks: DataFrame, frequent: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Each phrase of two words or more in its own text: hash, lang, phrase, count, the hashes of both
    parts at each cut, and of the shorter phrases within it."""
    schema = "hash bigint, lang string, phrase string, count bigint, firsts array<bigint>, rests array<bigint>, within array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                phrases, rows = Phrases(row, longest), []
                of = {n: h.view(np.int64) for n, h in phrases.hashes_of.items()}
                counts = {p["hash"]: p["count"] for p in row["own"]}
                wanted = np.fromiter(counts, np.int64)
                bits = local_filter(wanted.view(np.uint64))  # most phrases need no closer look
                for n in range(2, len(of) + 1):
                    places = np.flatnonzero(phrases.whole[n] & holds(bits, phrases.hashes_of[n]))
                    places = places[np.isin(of[n][places], wanted)]
                    for at in places[np.unique(of[n][places], return_index=True)[1]].tolist():
                        part = lambda i, k: int(of[k][at + i])
                        rows.append((part(0, n), phrases.languages[phrases.text[at]], phrases.spelled(at, n), counts[part(0, n)],
                                     [part(0, k) for k in range(1, n)], [part(k, n - k) for k in range(1, n)],
                                     [part(i, k) for k in range(2, n) for i in range(n - k + 1)]))
                lists = pa.list_(pa.int64())
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), lists, lists, lists]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                                 names=["hash", "lang", "phrase", "count", "firsts", "rests", "within"])

    own = frequent.where("words > 1").groupBy("chunk").agg(F.collect_list(F.struct("hash", "count")).alias("own"))
    return chunks.join(own, "chunk").mapInArrow(run, schema)


def first_of_each(rows: DataFrame, group: str, order: list, first: int) -> DataFrame:
    """The first rows of each group, with their ``rank``. Large groups are dealt out by chance, and only
    what is among the first of its share goes on, so no task orders a whole group."""
    shares = rows.count() // GROUP_ROWS + 1
    while shares > 1:
        share = F.pmod(F.xxhash64("hash"), F.lit(shares))
        rows = keep(rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, share).orderBy(*order))).where(F.col("rank") <= first).drop("rank"), "first-of-shares")
        shares //= 16
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint")
    return rows.withColumn("rank", rank).where(F.col("rank") <= first)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, first: int = FIRST, longest: int = LONGEST, sampled: int = SAMPLED,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``first`` phrases of each language by score: lang, rank, phrase, a (its count), l and r (those
    of its parts at the weakest cut), n (all words of the language) and score (2,000,000 a / (l + r))."""
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    chunks = text_chunks(texts, "phrase-chunks")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(row["labels"], pa.string()), pa.array(np.diff(Words(row, BETWEEN).firsts))], names=["lang", "n"])

    totals = keep(chunks.mapInArrow(count_words, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    frequent = frequent_phrases(chunks, longest, least, sampled)
    spelled = keep(spell(chunks, frequent, longest), "spelled-phrases")

    counts = small(frequent.select("hash", "count"), 2_000_000)
    cuts = spelled.select("hash", F.col("count").alias("a"), F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "part"))
    cuts = (cuts.select("hash", "a", "cut", F.col("part.firsts").alias("left"), F.col("part.rests").alias("right"))
            .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right"))
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCALE}) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("hash").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    covered = spelled.select(F.explode("within").alias("hash"), "count").groupBy("hash").agg(F.max("count").alias("longer"))
    apart = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20, 0)") * 100 < F.col("count").cast("decimal(20, 0)") * COVERED_PERCENT
    scored = spelled.join(weakest, "hash").join(covered, "hash", "left").where(apart)
    scored = keep(scored.select("hash", "lang", "phrase", F.col("count").alias("a"), "weakest.l", "weakest.r", "weakest.score"), "scored-phrases")
    best = first_of_each(scored, "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], first)
    return best.join(small(totals, 100_000), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the ``documents`` table that hold together most; see ``collocations``."""
    return collocations(documents(spark, folder))
