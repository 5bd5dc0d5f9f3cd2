"""Quality counts against a plain computation, and verdicts on labelled texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_texts import ODD_TEXTS

from spindle.llm.quality import COUNTS, Forest, counted, fit, good_documents, judged, quality_report, text_counts


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab \n\t|*é\x1c\x85"), max_size=60))
def test_counts(text):
    assert text_counts(text)[:5] == plain_counts(text)


def test_forest_scores_outliers_higher():
    rng = np.random.default_rng(0)
    data = np.concatenate([rng.normal(0.3, 0.05, (2000, 4)), np.full((20, 4), 0.95)])
    score = Forest.grow(data).score(data)
    assert score[2000:].min() > np.quantile(score[:2000], 0.99)


def test_labelled_texts(spark, sf001):
    report = quality_report(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert len(report) == docs.count()
    assert (report.base_failed == ((report.n_words < 50) | (100 * report.n_repeat_words > 50 * report.n_words))).all()
    known = report[~report.base_failed].merge(labels, on="doc_id")
    assert known[known.quality == 1].kept.mean() > 0.97
    assert known[known.quality == 0].kept.mean() < 0.1
    kept = good_documents(docs, spark.createDataFrame(labels)).toPandas()
    assert set(kept.doc_id) == set(report[report.kept].doc_id) and list(kept.columns) == docs.columns


def test_texts_odd_in_one_way_only(spark, sf001):
    # Made-up texts: hexadecimal words, run-together words, few different words, repeated lines.
    rng = np.random.default_rng(0)
    words = lambda n, letters, size: ["".join(rng.choice(list(letters), size)) for _ in range(n)]
    few = words(12, "abcdefghij", 5)
    lines = [" ".join(words(8, "abcdefghij", 5)) + "\nread more" for _ in range(40)]
    odd = [" ".join(words(200, "0123456789abcdef", 32)), " ".join(words(200, "abcdefghij", 25)), " ".join(rng.choice(few, 300)), "\n".join(lines)]
    model = fit(counted(spark.read.parquet(f"{sf001}/documents.parquet")), spark.read.parquet(f"{sf001}/labels.parquet"))
    failed, _, kept = model.judge(pd.DataFrame([text_counts(t) for t in odd], columns=list(COUNTS)))
    assert not failed.any() and not kept.any()


def test_odd_rows_and_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = make_docs(ODD_TEXTS)
    counts = counted(docs)
    rows = judged(counts, fit(counts, none)).toPandas()
    assert len(rows) == len(ODD_TEXTS) and not rows.kept.any()
    assert good_documents(make_docs([]), none).count() == 0
    assert pd.Series(text_counts(""), list(COUNTS)).sum() == 0
