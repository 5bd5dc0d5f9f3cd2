"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
from odd_texts import ODD_TEXTS

from spindle.llm.near_duplicates import light_boundary, near_duplicate_groups, near_duplicate_report, one_of_each_group


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            a, b = sets[i], sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_against_all_pairs(make_docs):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(400)]

    def prose(n):
        return list(rng.choice(vocabulary, n))

    passage, texts = prose(40), list(ODD_TEXTS)
    for n in (1, 3, 6, 9, 12, 20, 33, 60, 90, 130, 260, 700):
        for _ in range(4):
            base = prose(n)
            texts.append(" ".join(base))
            for changes in (0, 1, 2, max(1, n // 45), max(1, n // 25)):
                copy = list(base)
                for at in rng.integers(0, n, changes):
                    copy[at] = str(rng.choice(vocabulary))
                texts.append(" ".join(copy + (prose(1) if changes == 2 else [])).upper() if changes == 0 else " ".join(copy))
    texts += [" ".join(passage + prose(n)) for n in (5, 8, 11, 40, 41, 60)]
    # a chain: neighbours link, ends do not
    chain = prose(200)
    texts += [" ".join(chain[i:i + 100]) for i in range(0, 60, 8)]
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(make_docs(texts).repartition(3)).collect()}
    expected = all_pairs(list(enumerate(texts)))
    assert len({c for _, c in expected.values()}) < len(texts) - 60
    assert got == expected


def test_long_texts_just_similar_enough(make_docs):
    # Each second text is the one before and a third more: a similarity of exactly 0.75. The numbers
    # are those of texts whose common shingles are unevenly spread over the range of hashes.
    texts = []
    for i in (3477, 3539, 5419):
        words = [f"{i}w{j}" for j in range(684)]
        texts += [" ".join(words[:514]), " ".join(words)]
    groups = near_duplicate_groups(make_docs(texts))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_tables_as_they_are(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_report(spark, sf001).collect()} == all_pairs(rows)


def test_one_of_each_group_stays(make_docs):
    docs = make_docs(["a b c d e f g", None, "A b c d e f  g", "", "z"])
    kept = one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4] and kept.columns == docs.columns
    assert near_duplicate_groups(make_docs([])).count() == 0


def test_boundary_follows_list_lengths():
    sizes = {n: 100 for n in range(1, 96)}
    assert light_boundary(sizes, 1.0) < light_boundary(sizes, 20.0)


def test_ids_near_the_largest(make_docs):
    rng = np.random.default_rng(9)
    text = " ".join(f"w{i}" for i in rng.integers(0, 99, 40))
    first = (1 << 62) + 5
    got = {r[0]: r[2] for r in near_duplicate_groups(make_docs([text + " x", text, text + " y", text + " z", "other"], first)).collect()}
    assert got == {first: first, first + 1: first, first + 2: first, first + 3: first, first + 4: first + 4}
