"""The external shuffle keeps every row, deals shards evenly and repeats itself by seed."""

from __future__ import annotations

import zlib

from odd_texts import ODD_TEXTS

from spindle.llm.shuffle import shuffle_into_shards, shuffled_shard_report


def places(shards):
    return sorted((r.doc_id, r.shard, r.slot) for r in shards.collect())


def test_all_rows_once_in_even_shards(make_docs, tmp_path):
    texts = ODD_TEXTS + [f"row {i}" for i in range(300)]
    docs = make_docs(texts)
    a = shuffle_into_shards(docs.repartition(3), str(tmp_path / "a"), bucket_bytes=5000)
    b = shuffle_into_shards(docs.repartition(5), str(tmp_path / "b"), bucket_bytes=5000)
    c = shuffle_into_shards(docs, str(tmp_path / "c"), seed=18, bucket_bytes=5000)
    assert places(a) == places(b) != places(c)
    assert {r.doc_id: r.text for r in a.collect()} == dict(enumerate(texts))
    by_shard = {}
    for r in a.collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in by_shard.values())
    sizes = [len(v) for v in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1


def test_order_is_random(make_docs, tmp_path):
    docs = make_docs([f"row {i}" for i in range(4000)])
    rows = sorted((r.slot, r.shard, r.doc_id) for r in shuffle_into_shards(docs, str(tmp_path / "a")).collect())
    first = [d for _, _, d in rows[:2000]]
    assert 1850 < sum(first) / len(first) < 2150
    assert sum(a < b for a, b in zip(first, first[1:])) < 1150


def test_repeated_rows_nulls_and_no_rows(spark, make_docs, tmp_path):
    docs = spark.createDataFrame([(None, "a", 1), (None, "a", 2), (3, None, 3), (3, None, 3)], "doc_id bigint, text string, slot int")
    assert shuffle_into_shards(docs, str(tmp_path / "a")).count() == 4
    assert shuffle_into_shards(make_docs([]), str(tmp_path / "b")).count() == 0


def test_report(spark, small_folder):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()}
    got = shuffled_shard_report(spark, small_folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
