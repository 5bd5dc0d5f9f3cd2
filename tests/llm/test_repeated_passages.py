"""Removal of repeated passages against a brute-force search."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from odd_texts import ODD_TEXTS

from spindle.llm import repeated_passages
from spindle.llm.repeated_passages import front_code, front_decode, remove_repeats

N = repeated_passages.LENGTH


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + N] for d in data for i in range(len(d) - N + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - N + 1):
            if seen[d[i:i + N]] > 1:
                gone[i:i + N] = b"\1" * N
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, b"\0" + gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_against_brute_force(make_docs):
    rng = np.random.default_rng(3)

    def noise(n):
        return "".join(rng.choice(list("abcdefgh é"), n))

    shared, short = noise(700), noise(N // 2)
    exact = noise(2 * N)[:N]  # fewer characters than bytes, so a little longer than one string
    texts = ODD_TEXTS + [noise(300) + shared + noise(200), shared[:500] + noise(100), noise(50) + shared[150:] + noise(10) + shared,
                         short + noise(500), noise(20) + short, exact, "x" + exact, exact[1:], noise(3000), "ab" * 400, "q" * N, "q" * (N + 1)]
    texts += [texts[-4]] * 3
    # periodic stretches too short to repeat a whole string
    texts += [noise(100) + (noise(150) * 4)[:450] + noise(100) for _ in range(300)]
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(make_docs(texts).repartition(4)).collect()}
    expected = brute_force(texts)
    assert len(got) == len(texts)
    for i, row in enumerate(expected):
        assert got[i] == row, (i, texts[i] and texts[i][:40])
    assert sum(r[1] > 0 for r in expected) > 8


def test_tables_as_they_are(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    rows = docs.orderBy("doc_id").collect()
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.repeated_passage_report(spark, small_folder).collect()}
    assert [got[r.doc_id] for r in rows] == brute_force([r.text for r in rows])


def test_no_rows_and_codes(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 1000, dtype=np.uint64))
    assert (front_decode(front_code(keys), len(keys)) == keys).all()


def test_blocks_hold_whole_texts_and_fit_the_cache():
    sizes = np.random.default_rng(5).integers(0, 5000, 1000)
    data = np.random.default_rng(6).integers(0, 256, sizes.sum(), dtype=np.uint8)
    blocks = list(repeated_passages._blocks(data, sizes))
    assert (np.concatenate([block for _, block, _ in blocks]) == data).all()
    assert (np.concatenate([room for _, _, room in blocks]) == np.concatenate([np.arange(n, 0, -1) for n in sizes])).all()
    assert max(8 * len(block) for _, block, _ in blocks) < 1 << 20  # bytes of hashes
