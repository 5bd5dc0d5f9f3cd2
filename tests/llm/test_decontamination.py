"""Benchmark passages planted in made-up texts, and a plain search of the tables."""

from __future__ import annotations

import re

import numpy as np
from odd_texts import ODD_TEXTS

from spindle.llm.decontamination import RADIUS, benchmark_leak_report, benchmark_matches, clean_documents, near_items


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_planted_passages(spark, make_docs):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [prose(n) for n in (16, 30, 45, 60)] + [prose(3), None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    changed = items[3].split()
    changed[10] = "other"
    texts = ODD_TEXTS + [prose(300) for _ in range(20)]
    clean = len(texts)
    texts += [f"{prose(100)} {items[0]}, {prose(50)}", items[1].upper(), f"{prose(9)}\n{items[2]}*** {items[3]}", " ".join(changed) + " " + prose(70)]
    half = f"{prose(40)} {' '.join(items[3].split()[:25])} {prose(40)}"
    docs = make_docs(texts + [half])
    got = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, benchmark).collect()}
    assert set(got) == {(clean, 0), (clean + 1, 1), (clean + 2, 2), (clean + 2, 3), (clean + 3, 3)}
    assert (got[clean, 0].first_word, got[clean, 0].n_words, got[clean, 0].similarity) == (100, 16, 1.0)
    assert 0.75 <= got[clean + 3, 3].similarity < 1
    kept = clean_documents(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(clean), clean + 4] and kept.columns == docs.columns
    assert benchmark_matches(make_docs([]), benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_partly_quoted_items(spark, make_docs):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    prose = lambda n: list(rng.choice(vocabulary, n))
    items = [prose(n) for n in (24, 44, 60, 84) for _ in range(10)]
    texts = [" ".join(prose(20) + item[:round(len(item) * part)] + prose(90)) for item in items for part in (0.7, 0.8, 0.9)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    sets = [shingles(" ".join(item)) for item in items]
    expected = {(d, i) for d, t in enumerate(map(shingles, texts)) for i, s in enumerate(sets) if len(s & t) >= 0.75 * len(s)}
    assert len(expected) >= 60
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(make_docs(texts), benchmark).collect()} == expected


def test_search_finds_all_within_radius(spark):
    rng = np.random.default_rng(1)
    items = [int(x) for x in rng.integers(-2**63, 2**63, 5)]
    found = []
    for i, x in enumerate(items):
        for n in range(0, 22):
            flip = sum(1 << int(b) for b in rng.choice(64, n, False))
            y = (x ^ (flip - (1 << 64) if flip >= 1 << 63 else flip))
            found.append((100 * i + n, y))
    pairs = near_items(spark.createDataFrame(found, "window bigint, simhash bigint"),
                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, simhash bigint")).collect()
    expected = {(w, i) for w, y in found for i, x in enumerate(items) if ((x ^ y) & (1 << 64) - 1).bit_count() <= RADIUS}
    assert {tuple(r) for r in pairs} == expected and len(pairs) == len(expected)


def test_against_plain_search(spark, sf001):
    items = {r.item_id: shingles(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    texts = {r.doc_id: shingles(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    whole = {(d, i) for i, s in items.items() for d, t in texts.items() if s and s <= t}
    some = {(d, i) for i, s in items.items() for d, t in texts.items() if len(s & t) >= 0.6 * len(s) > 0}
    got = {(r.doc_id, r.item_id) for r in benchmark_leak_report(spark, sf001).collect()}
    assert whole and whole <= got <= some
