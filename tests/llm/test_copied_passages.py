"""Removal of copied passages against a brute-force search, and the sources of factors."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from spindle.llm.copied_passages import WINDOW, copied_factors, copied_passage_report, remove_copied_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    """(id, n_words, n_removed, kept_sha256) of each (id, text)."""
    split = [(i, WORD.findall(text or "")) for i, text in rows]
    rank = lambda i: (i is None, i or 0)
    first = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            run = tuple(words[k:k + WINDOW])
            first[run] = min(first.get(run, rank(i)), rank(i))
    out = []
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - WINDOW + 1):
            if first[tuple(words[k:k + WINDOW])] < rank(i):
                gone[k:k + WINDOW] = [True] * WINDOW
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out.append((i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def result(docs):
    return sorted((tuple(r[:4]) for r in remove_copied_passages(docs).collect()), key=str)


def passages():
    rng = np.random.default_rng(12)
    noise = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 300, n))
    shared, other = noise(40), noise(30)
    cut = " ".join(shared.split()[5:5 + WINDOW])
    texts = [noise(30) + " " + shared, shared + "\n" + other, noise(9) + " " + other + "\t" + shared + " " + noise(20), cut, cut[:-2] + "x",
             noise(20) + " " + cut + " " + noise(3), "a b " * 60, "a b " * 9, noise(500), other]
    # texts put together from pieces of each other, so that factors meet and overlap
    pieces = " ".join(texts[:3]).split()
    for _ in range(60):
        at = rng.integers(0, len(pieces) - 25, 4)
        texts.append(" ".join(" ".join(pieces[a:a + rng.integers(5, 25)]) for a in at))
    return texts + texts[:3]


def test_against_brute_force(make_docs):
    texts = ODD_TEXTS + passages()
    got = result(make_docs(texts).repartition(5))
    assert got == brute_force(list(enumerate(texts)))
    assert sum(r[2] > 0 for r in got) > 40


def test_repeated_and_missing_ids(spark):
    texts = passages()
    rows = [(None if i % 9 == 0 else i // 2 - 20, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept_sha256 string").repartition(3)
    assert result(docs) == brute_force([r[:2] for r in rows])


def test_factors_are_what_their_sources_say(make_docs):
    texts = passages()
    split = [WORD.findall(t) for t in texts]
    factors = copied_factors(make_docs(texts).repartition(4)).collect()
    covered = {}
    for f in factors:
        assert f.source_id < f.doc_id
        assert split[f.doc_id][f.start:f.start + f.n_words] == split[f.source_id][f.source_start:f.source_start + f.n_words]
        covered.setdefault(f.doc_id, []).extend(range(f.start, f.start + f.n_words))
    assert all(len(set(c)) == len(c) for c in covered.values())
    removed = {r.doc_id: r.n_removed for r in remove_copied_passages(make_docs(texts)).collect() if r.n_removed}
    assert removed == {i: len(c) for i, c in covered.items()}


def test_tables_as_they_are(spark, small_folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted((tuple(r[:4]) for r in copied_passage_report(spark, small_folder).collect()), key=str)
    assert got == brute_force(rows)


def test_no_rows_and_one_long_text(make_docs):
    assert remove_copied_passages(make_docs([])).count() == 0
    long = " ".join(f"n{i}" for i in range(900_000))
    got = remove_copied_passages(make_docs([long, "new " + long])).agg(F.sum("n_words"), F.sum("n_removed")).first()
    assert tuple(got) == (1_800_001, 900_000)
