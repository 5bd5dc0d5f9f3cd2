"""Token-id files: documents encoded with a public tokenizer, packed with Simple-8b.

``write_token_files`` lays a corpus out in ascending id order as one stream of token
ids, each document followed by an end id. A file record holds the packed ids of about
``RECORD_IDS`` tokens, the documents in it and their token counts; records are rows of a
Parquet table, so any store that Spark writes to can hold them. ``read_token_files``
gives the ids back, record by record.

Null texts count as empty (only the end id). Rows with a null id come first; rows that
repeat an id are all kept, next to each other. An empty table gives no records.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text, keep
from spindle.llm.simple8b import pack, unpack
from spindle.llm.word_table import WordTable, groups

END_ID = 2
RECORD_IDS = 1 << 20
TOKENIZER = "word_bpe_49k.json"
RECORD_SCHEMA = "part int, first_id bigint, doc_ids array<bigint>, n_tokens array<bigint>, payload binary"

_tables: dict[str, WordTable] = {}


def library_words(path: str) -> WordTable:
    """A word table over the tokenizer file at ``path``, one for each worker process.

    The tokenizer splits at white space before it merges, so a text's ids are those of
    its space-separated words in turn. New words go to the library joined by its end
    marker, whose id tells them apart again.
    """
    if path in _tables:
        return _tables[path]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    marker = "<|endoftext|>"
    marker_id = tokenizer.token_to_id(marker)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [w if "<|" not in w else "" for w in words]
        ids = np.array(tokenizer.encode_batch_fast([marker.join(plain) + marker], add_special_tokens=False)[0].ids,
                       np.int64)
        ends = np.flatnonzero(ids == marker_id)
        per_word = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != marker_id]
        odd = [i for i, w in enumerate(words) if "<|" in w]
        if odd:
            pieces = np.split(ids, np.cumsum(per_word)[:-1])
            for i in odd:
                pieces[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, np.int64)
            ids, per_word = np.concatenate(pieces), np.array([len(p) for p in pieces])
        return ids.astype(np.uint32), per_word.astype(np.int64)

    return _tables.setdefault(path, WordTable(encode))


def _encoder(path: str, end_id: int):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = library_words(path), TaskContext.get().partitionId()
        first = 0
        ids, doc_ids, counts, size = [], [], [], 0

        def record():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([pack(np.concatenate(ids))], pa.binary())],
                names=["part", "first_id", "doc_ids", "n_tokens", "payload"])

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, stop in groups(texts):
                flat, per_text = table.encode([t.split(" ") for t in texts[start:stop]])
                # the end id goes after each text's last id
                flat = np.insert(flat, np.cumsum(per_text), end_id)
                ids.append(flat)
                doc_ids += keys[start:stop]
                counts += (per_text + 1).tolist()
                size += len(flat)
                if size >= RECORD_IDS:
                    yield record()
                    first += size
                    ids, doc_ids, counts, size = [], [], [], 0
        if doc_ids:
            yield record()

    return records


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode and write all ``docs``; returns the written record table."""
    ordered = id_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return keep(ordered.mapInArrow(_encoder(tokenizer_path, end_id), RECORD_SCHEMA), "token-files")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["payload"]).astype("<u4")
            counts = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(counts)
            crcs = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(counts), pa.int32()),
                 pa.array(row["first_id"] + ends - counts), pa.array(counts), pa.array(crcs, pa.int64())],
                names=["doc_id", "part", "start", "n_tokens", "ids_crc32"])


def read_digests(records: DataFrame) -> DataFrame:
    """Each document's place in the id stream and the checksum of its decoded ids."""
    parts = records.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    # one row for each written partition
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = records.mapInArrow(_decode, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the ``documents`` table into token files and read back where each text lies.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 of the ids as little-endian 32-bit integers.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_digests(write_token_files(documents(spark, folder), path))
