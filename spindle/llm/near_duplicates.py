"""Near duplicates by a size-aware similarity join on word shingles.

Texts link when their sets of five-word shingles have a Jaccard similarity of at least
0.75. Equal sets are one class, and only classes are compared.

Small and large sets are joined in different ways (a light and a heavy part), with the
boundary between them chosen by estimated cost:

* Two small sets that link share at least two of their rarer shingles, so each small set
  is listed under every pair of those.
* A large set is looked up in inverted lists: it is listed under its rarer shingles one by
  one, as many as it takes to have one in common with every set it links to.

How rare a shingle is, is counted over all texts. A list first compares all its members with
one, the member whose shingles are the most common ones, which settles groups of copies
without pairing them up. What is still apart in a list after that is compared pair by
pair. Every comparison is exact, on whole texts.

Null texts and texts without words link with nothing. Rows without an id get the component
of the texts they equal, else null. Rows that repeat an id count as texts of that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text, keep, small
from spindle.llm.components import components
from spindle.llm.rolling import mix
from spindle.llm.shingles import PERCENT, linked_pairs, shingle_sets

BLOCK_SHINGLES = 1 << 21  # shingles that are packed or compared at a time
MOST_LIGHT = 32


def set_hashes(docs: DataFrame) -> DataFrame:
    """doc_id, n (set size) and two hashes of the whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(own), own.sum(dtype=np.uint64).astype(np.int64), mix(own).sum(dtype=np.uint64).astype(np.int64))
                    for own in shingle_sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                                             names=["doc_id", "n", "h1", "h2"])

    return docs.mapInArrow(run, "doc_id bigint, n bigint, h1 bigint, h2 bigint")


def pack(ids: list[int], sets: list[np.ndarray], bits: int) -> Iterator[tuple]:
    """The shingles of some sets by the first ``bits`` bits of their hash: that part, the next 32
    bits of each, the place of its set in the last two values, and ids and sizes of the sets."""
    hashes = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes)
    hashes, owners, ids = hashes[order], owners[order], np.array(ids, np.int64)
    parts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    edges = [*np.searchsorted(hashes, parts).tolist(), len(hashes)]
    rest = ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    for part, (start, stop) in enumerate(zip(edges, edges[1:])):
        if start < stop:
            there = np.zeros(len(sets), bool)
            there[owners[start:stop]] = True
            place = (np.cumsum(there) - 1)[owners[start:stop]].astype(np.uint16)
            yield part, rest[start:stop].tobytes(), place.tobytes(), ids[there].tobytes(), sizes[there].astype(np.uint32).tobytes()


def shared_shingles(docs: DataFrame, total: int) -> DataFrame:
    """id, n, count and shingle for every shingle that several texts of ``docs`` have.

    Most shingles are in one text only, so they are exchanged in packed blocks and only shared
    ones become rows. ``total`` is about how many shingles there are. Hashes are cut to 38 bits
    or more; should two shingles meet there, a comparison too many is made and none is missed.
    """
    bits = max(6, (total // BLOCK_SHINGLES).bit_length())
    names = ["part", "hashes", "places", "ids", "sizes"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed():
            columns = list(zip(*pack(ids, sets, bits)))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names=names)

        ids, sets, size = [], [], 0
        for batch in batches:
            for doc_id, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist())):
                if len(own):
                    ids.append(doc_id), sets.append(own)
                    size += len(own)
                if size >= BLOCK_SHINGLES or len(ids) == 1 << 16:
                    yield packed()
                    ids, sets, size = [], [], 0
        if ids:
            yield packed()

    def shared(key: tuple, rows: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
        places = column("places", np.uint16)
        hashes = np.concatenate(column("hashes", np.uint32))
        ids = np.concatenate([x[at] for x, at in zip(column("ids", np.int64), places)])
        sizes = np.concatenate([x[at] for x, at in zip(column("sizes", np.uint32), places)])
        ordered = np.sort(hashes)
        several = np.isin(hashes, ordered[1:][ordered[1:] == ordered[:-1]])
        hashes, ids, sizes = hashes[several], ids[several], sizes[several]
        order = np.lexsort((sizes, ids, hashes))
        hashes, ids, sizes = hashes[order], ids[order], sizes[order]
        # a row that is there twice shares nothing with itself
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1]) | (sizes[1:] != sizes[:-1])
        hashes, ids, sizes = hashes[new], ids[new], sizes[new]
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        counts = counts[which]
        more = counts > 1
        shingles = hashes[more].astype(np.int64) + (key[0].as_py() << 32)
        return pa.table({"id": ids[more], "n": sizes[more].astype(np.int64), "count": counts[more].astype(np.int64), "shingle": shingles})

    rows = docs.mapInArrow(blocks, "part int, hashes binary, places binary, ids binary, sizes binary")
    return rows.groupBy("part").applyInArrow(shared, "id bigint, n bigint, count bigint, shingle bigint")


def light_boundary(sizes: dict[int, int], list_length: float) -> int:
    """Largest set size to list under pairs of shingles: least total of list entries made for
    small sets and entries read for large ones. ``sizes`` counts sets by size."""

    def cost(boundary: int) -> float:
        total = 0.0
        for n, count in sizes.items():
            apart = n - -(-PERCENT * n // 100)
            total += count * (comb(apart + 2, 2) if n <= boundary else (apart + 1) * list_length)
        return total

    return min(range(2, MOST_LIGHT + 1), key=cost)


def candidate_lists(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Lists (key) of class representatives (id, n) that may link. ``most`` is how many shingles
    a member can share with another whose rarest common shingle is that of the list;
    ``weight`` tells how common its shingles are."""
    ids = classes.select(F.col("id").alias("doc_id")).distinct()
    total = classes.agg(F.sum("n")).first()[0] or 0
    entries = shared_shingles(docs.join(small(ids, 2_000_000), "doc_id", "left_semi"), total)
    # linked sets share this many shingles at least, so one of the size - need + 1 rarest and two of one more
    need = F.ceil(F.col("n") * PERCENT / 100)
    shared = (entries.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
              .withColumn("size", F.size("shared")).where(F.col("size") >= need))
    weight = F.aggregate("shared", F.lit(0.0), lambda a, s: a + F.log2(s["count"].cast("double")))
    middle = F.element_at("shared", F.expr("(size + 1) div 2").cast("int"))["count"]
    shared = keep(shared.select("id", "n", "size", weight.alias("weight"), middle.alias("middle"),
                                F.slice("shared", 1, (F.col("size") - need + 2).cast("int")).alias("rare")), "shared-shingles")
    sizes = {r.n: r["count"] for r in classes.where(F.col("n") <= MOST_LIGHT).groupBy("n").count().collect()}
    boundary = light_boundary(sizes, shared.agg(F.avg("middle")).first()[0] or 1.0)

    # shingles are in order of rarity, so those before the first common one are not shared
    most = (F.col("size") - F.col("at")).cast("bigint").alias("most")
    single = (shared.where(F.col("n") * 100 / PERCENT > boundary)
              .select("id", "n", "weight", "size", F.posexplode(F.slice("rare", 1, (F.col("size") - need + 1).cast("int"))).alias("at", "s"))
              .select(F.xxhash64("s.shingle").alias("key"), "id", "n", most, "weight"))
    pairs = F.flatten(F.transform("rare", lambda x, i: F.transform(F.filter("rare", lambda y, j: j > i), lambda y: F.struct(
        F.xxhash64(x["count"], x["shingle"], y["count"], y["shingle"]).alias("key"), i.alias("at")))))
    double = shared.where(F.col("n") <= boundary).select("id", "n", "weight", "size", F.inline(pairs)).select("key", "id", "n", most, "weight")
    return single.union(double)


def can_link(n: str, n_most: str, m: str, m_most: str):
    """Whether sets of ``n`` and ``m`` shingles are similar enough if they share all they can; true
    in one list at least for sets that are."""
    common = F.least(n_most, m_most)
    return 100 * common >= PERCENT * (F.col(n) + F.col(m) - common)


def near_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all near duplicates among ``classes`` (id, n)."""
    lists = keep(candidate_lists(docs, classes), "candidate-lists")
    hubs = lists.groupBy("key").agg(F.max(F.struct("weight", "id", "n", "most")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    pairs = (lists.join(hubs, "key").where((F.col("id") != F.col("hub.id")) & can_link("n", "most", "hub.n", "hub.most"))
             .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
    pairs = keep(pairs, "hub-pairs")
    links = keep(linked_pairs(pairs, docs), "hub-links")
    found = components(links).toDF("id", "component")
    apart = lists.select("key", "id", "n", "most").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    apart = keep(apart.join(open_keys, "key").select("key", "id", "n", "most", "component"), "open-lists")
    left, right = apart.toDF("key", "a", "n", "n_most", "ca"), apart.toDF("key", "b", "m", "m_most", "cb")
    rest = (left.join(right, "key").where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & can_link("n", "n_most", "m", "m_most"))
            .select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"))
    return links.union(linked_pairs(keep(rest, "rest-pairs"), docs))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable by links) of every row."""
    docs = id_text(docs, id_col, text_col)
    sets = keep(set_hashes(docs), "shingle-sets")
    classes = keep(sets.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("id")), "set-classes")
    links = near_links(docs, classes.where("id is not null").select("id", "n"))
    found = components(links).toDF("id", "component")
    named = classes.join(found, "id", "left").select("n", "h1", "h2", F.coalesce("component", "id").alias("component"))
    return (sets.select("doc_id", "n", "h1", "h2").join(named, ["n", "h1", "h2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) whose id is the smallest of their near duplicates."""
    groups = near_duplicate_groups(docs).where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.join(groups, docs.doc_id.eqNullSafe(groups.doc_id), "left_semi")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table; see ``near_duplicate_groups``."""
    return near_duplicate_groups(documents(spark, folder))
