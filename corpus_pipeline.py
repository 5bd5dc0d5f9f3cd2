"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder), where docs has the columns of the ``documents``
table and folder holds the tables it may consult, and returns what goes on to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spindle.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from spindle.llm.common import documents, keep
from spindle.session import ship_code
from spindle.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    ship_code(spark)
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_code(spark)
    return near_duplicates.one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    ship_code(spark)
    return secret_scan.redact_texts(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with checksums of the ids and of the decoded text."""
    ship_code(spark)
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), with_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret redaction", without_secrets),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table of ``folder`` through all stages."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
