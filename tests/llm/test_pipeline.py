"""The stages one after the other on a small table."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import STAGES, run


def test_stages_narrow_the_corpus(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, small_folder), "test")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[2] > sizes[0] / 2
    result = run(spark, small_folder)
    assert {r.doc_id for r in result.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(len(r.ids) == r.n_tokens for r in result.collect())
