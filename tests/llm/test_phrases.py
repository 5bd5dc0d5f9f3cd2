"""Phrase mining against a count of all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from spindle.llm import phrases
from spindle.llm.phrases import collocation_report, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least=30, first=2000):
    """(lang, rank, phrase, a, l, r, n, score) from (lang, text) rows."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        found = []
        for p, a in often.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first])]
    return sorted(out)


def prose(rng, n):
    words = [f"{a}{b}" for a in ("Ka", "lo", "mé", "ti", "ß") for b in ("n", "R", "s", "'t")]
    picks = words + ["New York City", "as well as", "state of the art", ",", ". ", "\n", "\t"]
    return " ".join(rng.choice(picks, n, p=np.append(np.linspace(3, 1, 20) / 50, [0.03, 0.03, 0.02, 0.04, 0.04, 0.02, 0.02])))


@pytest.mark.parametrize("sampled", [1, 3, 40])
def test_against_all_counts(spark, sampled, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_ROWS", 40)
    rng = np.random.default_rng(8)
    rows = [(lang, prose(rng, 200), "x") for lang in ("en", "fr", None) for _ in range(150)] + [("en", t, "x") for t in ODD_TEXTS * 2]
    docs = spark.createDataFrame(rows, "lang string, text string, count string").repartition(3)
    got = sorted(map(tuple, collocations(docs, first=50, sampled=sampled).collect()))
    wanted = brute_force([r[:2] for r in rows], first=50)
    assert got == wanted and len(wanted) > 100


def test_tables_as_they_are(spark, small_folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_folder}/documents.parquet").select("lang", "text").collect()]
    got = sorted(map(tuple, collocation_report(spark, small_folder).collect()))
    assert got == brute_force(rows) and got


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two")], "lang string, text string"), least=1).count() == 1
