"""Removal of passages that an earlier document already holds, by relative Lempel-Ziv parsing.

The reference of every document is all text with a smaller id. Its index holds each run of
``WINDOW`` words with the first place that has it, and is dealt into blocks by hash. Documents
are factored against every block: from left to right, a factor begins at the first word
whose run stands in the reference and goes on as long as its source does. Where a source ends,
the runs across the factor's boundary are looked up as well, and the next factor begins there if
one of them is known. So a word is removed if and only if some run around it also starts
in a document with a smaller id; runs are judged on the input, not on what is left.

Chunks of text exchange their distinct runs only, each once, so neither long copies nor
passages that a third of all documents share gather in one task.

Words stand between ASCII white space and are compared as they are. Null texts have no
words. Rows that repeat an id count as one document's, so they take nothing from each
other. Rows without an id come after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.chunks import Words, hash_ranges, pack_hashes, pack_numbers, text_chunks, unpack_hashes, unpack_numbers
from spindle.llm.common import documents, id_text, keep

WINDOW = 13
RANGE_BYTES = 16 << 20  # bytes of text for each block of the index, which bounds its memory
LAST = (1 << 63) - 1
RUN_SCHEMA = "part int, chunk bigint, n bigint, runs binary, ids binary, places binary"
ANSWER_SCHEMA = "chunk bigint, part int, n bigint, found binary, ids binary, places binary"


def _ids(row: dict) -> np.ndarray:
    return np.array([LAST if i is None else i for i in row["labels"]], np.int64)


def _runs(row: dict, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a chunk, and the first word and hash of every run within one text."""
    words = Words(row)
    hashes = words.runs(window)
    inside = np.flatnonzero(words.text[:len(hashes)] == words.text[window - 1:])
    return words, inside, hashes[inside]


def _table(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(schema)], names=[n for n, _ in schema])


def _send(row: dict, window: int, ranges: int) -> pa.RecordBatch:
    """The distinct runs of a chunk by block of the index, with the first place of each."""
    words, at, hashes = _runs(row, window)
    unique, first = np.unique(hashes, return_index=True)  # texts are in order of id
    first = at[first]
    ids, places = _ids(row)[words.text[first]], first - words.firsts[words.text[first]]
    rows = [(part, row["chunk"], j - i, pack_hashes(unique[i:j]), pack_numbers(ids[i:j]), pack_numbers(places[i:j]))
            for part, i, j in hash_ranges(unique, ranges)]
    return _table(rows, [("part", pa.int32()), ("chunk", pa.int64()), ("n", pa.int64()), ("runs", pa.binary()), ("ids", pa.binary()), ("places", pa.binary())])


def _index(sent: pa.Table) -> pa.Table:
    """One block of the index, asked for the runs of each chunk: which of them stand in a document
    with a smaller id than the chunk's own first one, and where first."""
    sizes = sent["n"].to_pylist()
    hashes = np.concatenate([unpack_hashes(x, n) for x, n in zip(sent["runs"].to_pylist(), sizes)])
    order = np.argsort(hashes, kind="stable")  # merges runs that are sorted already
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    order, heads = order[several], np.flatnonzero(~np.concatenate([[False], same])[several])
    del hashes, same, several
    ids = np.concatenate([unpack_numbers(x, n) for x, n in zip(sent["ids"].to_pylist(), sizes)])
    places = np.concatenate([unpack_numbers(x, n) for x, n in zip(sent["places"].to_pylist(), sizes)])
    found = np.zeros(len(ids), bool)
    if len(order):
        members = np.diff(heads, append=len(order))
        least = np.repeat(np.minimum.reduceat(ids[order], heads), members)
        place = np.repeat(np.minimum.reduceat(np.where(ids[order] == least, places[order], LAST), heads), members)
        earlier = least < ids[order]
        order = order[earlier]
        found[order], ids[order], places[order] = True, least[earlier], place[earlier]
    rows, start = [], 0
    for chunk, part, n in zip(sent["chunk"].to_pylist(), sent["part"].to_pylist(), sizes):
        own = slice(start, start + n)
        start += n
        hit = found[own]
        rows.append((chunk, part, n, np.packbits(hit).tobytes(), pack_numbers(ids[own][hit]), pack_numbers(places[own][hit])))
    return pa.Table.from_batches([_table(rows, [("chunk", pa.int64()), ("part", pa.int32()), ("n", pa.int64()), ("found", pa.binary()), ("ids", pa.binary()), ("places", pa.binary())])])


class Factors:
    """The greedy parse of all texts of a chunk: for each factor its text, first word, length,
    and the id and word where its source begins."""

    def __init__(self, row: dict, window: int):
        self.words, at, hashes = _runs(row, window)
        unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        own, texts = _ids(row), self.words.text
        first = at[first]
        ids, places = own[texts[first]], first - self.words.firsts[texts[first]]
        start = 0
        for answer in row["answers"] or []:
            hit = start + np.flatnonzero(np.unpackbits(np.frombuffer(answer["found"], np.uint8), count=answer["n"]))
            start += answer["n"]
            ids[hit], places[hit] = unpack_numbers(answer["ids"], len(hit)), unpack_numbers(answer["places"], len(hit))
        ids, places = ids[which], places[which]
        known = ids < own[texts[at]]
        at, ids, places = at[known], ids[known], places[known]
        # a factor goes on while both the text and its source do
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) != 1) | (ids[1:] != ids[:-1]) | (np.diff(places) != 1) | (texts[at[1:]] != texts[at[:-1]])
        heads = np.flatnonzero(begins)
        lasts = np.append(heads[1:], len(at))[:len(heads)] - 1
        starts, ends = at[heads], at[lasts] + window
        # what the factor before covers already is left to it
        trimmed = np.maximum(starts, np.append(0, ends[:-1])[:len(ends)])
        self.text, self.start, self.length = texts[starts], trimmed - self.words.firsts[texts[starts]], ends - trimmed
        self.source, self.source_start = ids[heads], places[heads] + trimmed - starts
        self.gone = np.zeros(len(texts) + 1, np.int32)
        np.add.at(self.gone, trimmed, 1)
        np.add.at(self.gone, ends, -1)
        self.gone = np.cumsum(self.gone)[:-1] > 0


def _parsed(docs: DataFrame, window: int) -> DataFrame:
    """Chunks of ``docs`` (doc_id, text) with the answers of every block of the index."""
    chunks = text_chunks(docs, "copied-passage-chunks")
    total = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _send(row, window, ranges)

    answers = keep(chunks.mapInArrow(send, RUN_SCHEMA).groupBy("part").applyInArrow(_index, ANSWER_SCHEMA), "copied-passage-answers")
    answers = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "n", "found", "ids", "places"))).alias("answers"))
    return chunks.join(answers, "chunk", "left")


def copied_factors(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage that repeats a document with a smaller id: doc_id, start, n_words, source_id and
    source_start, counted in words from 0. Factors do not overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = Factors(row, window)
                ids = pa.array(row["labels"], pa.int64()).take(pa.array(found.text))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in (found.start, found.length, found.source, found.source_start))],
                                                 names=["doc_id", "start", "n_words", "source_id", "source_start"])

    return _parsed(id_text(docs, id_col, text_col), window).mapInArrow(run, "doc_id bigint, start bigint, n_words bigint, source_id bigint, source_start bigint")


def remove_copied_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Remove every passage of ``window`` words or more that a document with a smaller id has.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words that stay, joined by one space)
    and n_factors; with ``with_text`` also those words, as ``kept``.
    """
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, n_factors bigint" + (", kept string" if with_text else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _without_factors(row, Factors(row, window), with_text)

    return _parsed(id_text(docs, id_col, text_col), window).mapInArrow(run, schema)


def _without_factors(row: dict, found: Factors, with_text: bool) -> pa.RecordBatch:
    rows, data, at = [], found.words.data.tobytes(), 0
    factors = np.bincount(found.text, minlength=len(row["labels"])).tolist()
    for i, size in enumerate(row["sizes"]):
        words = data[at:at + size].split()
        at += size + 1
        gone = found.gone[found.words.firsts[i]:found.words.firsts[i + 1]]
        kept = b" ".join(compress(words, (~gone).tolist()) if gone.any() else words)
        rows.append((row["labels"][i], len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), factors[i], kept.decode() if with_text else None))
    columns = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("n_factors", pa.int64()), ("kept", pa.string())]
    return _table(rows, columns[:len(columns) - (not with_text)])


def copied_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What ``remove_copied_passages`` takes from each row of the ``documents`` table."""
    return remove_copied_passages(documents(spark, folder))
