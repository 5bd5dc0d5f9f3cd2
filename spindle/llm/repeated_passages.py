"""Removal of passages that occur more than once, whatever documents they stand in.

Every byte covered by a ``LENGTH``-byte string that also starts anywhere else is removed.
Strings are compared as they stand in the input, and never run across two documents.

Only strings of ``LENGTH`` bytes are sorted, not whole suffixes, and each is represented by a
64-bit fingerprint. The corpus is cut into chunks of a few megabytes. Each chunk's
fingerprints are sorted into a run, front-coded (only the difference from the one before
is kept) and exchanged by value range. A range merges its runs, finds the fingerprints that
several runs share and answers each run with one bit per entry.

Most strings never enter a run. A string's smallest inner fingerprint of ``INNER`` bytes is
the same wherever the string stands; strings whose smallest inner fingerprint occurs once
in the corpus cannot repeat. The repeated ones are noted in a bit filter of fixed size,
which may let single strings through but never keeps out repeated ones.

Long repeats are settled before that. Inner fingerprints also cut each text into segments of
about ``SEGMENT`` strings, at the same places wherever a passage stands. All strings of a
segment that occurs twice are repeated. Only where a single segment may share strings with it
are they exchanged at all, and then one chunk sends them for all that hold the segment.

Null texts are empty and lose nothing; repeated rows are separate documents, so texts of at
least ``LENGTH`` bytes that occur twice lose everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text, keep
from spindle.llm.rolling import PrefixHash, mix, sliding

LENGTH = 400
INNER = 256
SEGMENT = 64
CHUNK_BYTES = 4 << 20
BLOCK_BYTES = 1 << 16  # hashes of a block stay in the processor's cache
RANGE_BYTES = 16 << 20  # bytes of text for each value range, which bounds a merge's memory
FILTER_WORDS = 1 << 21  # 64-bit words
BROADCAST_SEGMENTS = 8_000_000  # 8 bytes each
CHUNK_SCHEMA = "chunk bigint, doc_ids array<bigint>, sizes array<bigint>, data binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, n = TaskContext.get().partitionId(), 0
    ids, texts, size = [], [], 0

    def chunk():
        data = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([part << 32 | n]), pa.array([ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
             pa.array([data], pa.binary())], names=["chunk", "doc_ids", "sizes", "data"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(doc_id)
            texts.append(text.encode())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield chunk()
                n, ids, texts, size = n + 1, [], [], 0
    if ids:
        yield chunk()


def _blocks(data: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole documents of about ``BLOCK_BYTES`` together: offset, bytes, and room left in the
    document at each position."""
    start = at = 0
    ends = np.cumsum(sizes)
    for i, end in enumerate(ends.tolist()):
        if end - at >= BLOCK_BYTES or i + 1 == len(ends):
            if end > at:
                own = ends[start:i + 1] - at
                yield at, data[at:end], np.repeat(own, sizes[start:i + 1]) - np.arange(end - at)
            start, at = i + 1, end


def _inner(hashes: PrefixHash, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each possible string: whether it lies in one document, and its smallest inner
    fingerprint; and the fingerprints at all positions."""
    inner = hashes.windows(INNER)
    return room[:len(room) - LENGTH + 1] >= LENGTH, sliding(inner, LENGTH - INNER + 1, np.minimum), inner


def _row_arrays(row: dict) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array(row["sizes"], np.int64)
    data = pa.decompress(row["data"], decompressed_size=int(sizes.sum()), codec="zstd", asbytes=True)
    return np.frombuffer(data, np.uint8), sizes


def _segments(hashes: PrefixHash, inner: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, and fingerprint of each segment of some documents."""
    cut = np.diff(room, prepend=0) > 0  # a document begins
    cut[:len(inner)] |= inner < np.uint64((1 << 64) // SEGMENT)
    firsts = np.flatnonzero(cut & (room >= LENGTH))
    strings = np.minimum(np.diff(firsts, append=len(room)), room[firsts] - LENGTH + 1)
    return firsts, strings, hashes.spans(firsts, firsts + strings + LENGTH - 1)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct smallest inner fingerprints of each chunk and how often each is chosen."""
    span = LENGTH - INNER + 1
    for batch in batches:
        for row in batch.to_pylist():
            found = [np.empty(0, np.uint64)]
            for _, data, room in _blocks(*_row_arrays(row)):
                if len(data) < LENGTH:
                    continue
                whole, least, inner = _inner(PrefixHash(data), room)
                # a position is chosen if its value is the least of some string around it
                edge = np.zeros(span - 1, np.uint64)
                around = sliding(np.concatenate([edge, np.where(whole, least, 0), edge]), span, np.maximum)
                found.append(inner[inner == around])
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.minimum(times, 2))], names=["key", "times"])


def bit_filter(keys: DataFrame) -> np.ndarray:
    """Bit filter of ``FILTER_WORDS`` words that holds all of ``keys`` (key). Places come from the
    low bits, as smallest values have high bits in common."""
    word = F.shiftrightunsigned("key", 6).bitwiseAND(FILTER_WORDS - 1)
    bits = keys.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
    table = bits.toPandas()  # bounded by the filter's size
    out = np.zeros(FILTER_WORDS, np.uint64)
    out[table.word.to_numpy(np.int64)] = table.bits.to_numpy(np.int64).view(np.uint64)
    return out


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = (keys >> np.uint64(6) & np.uint64(FILTER_WORDS - 1)).astype(np.int64)
    return bits[word] >> (keys & np.uint64(63)) & np.uint64(1) > 0


def _chunk_segments(row: dict, bits: np.ndarray) -> pa.RecordBatch:
    """The distinct segments of a chunk with strings that may be repeated, once for each smallest
    inner fingerprint (anchor) of those strings, and how often each occurs."""
    keys, anchors = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for _, data, room in _blocks(*_row_arrays(row)):
        if len(data) < LENGTH:
            continue
        hashes = PrefixHash(data)
        whole, least, inner = _inner(hashes, room)
        _, strings, segments = _segments(hashes, inner, room)
        least, which = least[whole], np.repeat(np.arange(len(strings)), strings)
        new = np.diff(which, prepend=-1) > 0
        new[1:] |= least[1:] != least[:-1]
        new = np.flatnonzero(new)
        new = new[_holds(bits, least[new])]
        # in periodic text an anchor comes back within a segment
        new = new[np.unique(mix(which[new].astype(np.uint64)) ^ least[new], return_index=True)[1]]
        keys.append(segments[which[new]])
        anchors.append(least[new])
    keys, anchors = np.concatenate(keys), np.concatenate(anchors)
    _, first, times = np.unique(mix(keys) ^ anchors, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), row["chunk"], np.int64)), pa.array(keys[first].view(np.int64)), pa.array(anchors[first].view(np.int64)),
         pa.array(np.minimum(times, 2))], names=["chunk", "key", "anchor", "times"])


def repeated_segments(segments: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """For each chunk, the repeated segments it may send (``sent``) and those left to another
    (``left``); and a filter of the anchors in segments that occur once."""
    counted = keep(segments.groupBy("key", "anchor").agg(F.min("chunk").alias("sender"), F.sum("times").alias("n")), "counted-segments")
    repeated = counted.where("n > 1").groupBy("key").agg(F.min("sender").alias("sender"))
    sent = F.col("sender") == F.col("chunk")
    by_chunk = segments.select("chunk", "key").distinct().join(repeated, "key").groupBy("chunk").agg(
        F.collect_list(F.when(sent, F.col("key"))).alias("sent"), F.collect_list(F.when(~sent, F.col("key"))).alias("left"))
    return keep(by_chunk, "repeated-segments"), bit_filter(counted.where("n = 1").select(F.col("anchor").alias("key")))


def candidates(row: dict, data: np.ndarray, sizes: np.ndarray, bits: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and fingerprints of the strings that a chunk sends; and the positions of all
    strings in repeated segments. ``bits`` and ``single`` are filters of the anchors that are
    repeated, and of those in segments that occur once."""
    places, keys, known = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    sent, left = (np.array(row[name] or [], np.int64).view(np.uint64) for name in ("sent", "left"))
    for at, block, room in _blocks(data, sizes):
        if len(block) < LENGTH:
            continue
        hashes = PrefixHash(block)
        whole, least, inner = _inner(hashes, room)
        _, strings, segments = _segments(hashes, inner, room)
        # segments hold all whole strings, in order
        inside, least = np.flatnonzero(whole), least[whole]
        elsewhere, here = np.repeat(np.isin(segments, left), strings), np.repeat(np.isin(segments, sent), strings)
        known.append(inside[elsewhere | here] + at)
        place = inside[_holds(bits, least) & ~elsewhere & (~here | _holds(single, least))]
        places.append(place + at)
        keys.append(hashes.spans(place, place + LENGTH))
    return np.concatenate(places), np.concatenate(keys), np.concatenate(known)


def front_code(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences, one plane for each byte of them."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def front_decode(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel(), dtype=np.uint64)


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal value ranges begins in sorted ``keys``, and the end."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _merge(runs: pa.Table) -> pa.Table:
    """Answer each run of one value range: which of its entries are in another run too."""
    keys = [front_decode(d, n) for d, n in zip(runs["run"].to_pylist(), runs["n"].to_pylist())]
    # a stable sort merges runs that are in order already
    merged = np.sort(np.concatenate(keys), kind="stable")
    shared = merged[1:][merged[1:] == merged[:-1]]
    shared = shared[np.diff(shared, prepend=~shared[:1]) != 0]
    answers = []
    for own in keys:
        at = np.searchsorted(own, shared)
        hit = np.zeros(len(own), bool)
        at, wanted = at[at < len(own)], shared[at < len(own)]
        hit[at[own[at] == wanted]] = True
        answers.append(np.packbits(hit).tobytes())
    return pa.table([runs["chunk"], runs["part"], pa.array(answers, pa.binary())], names=["chunk", "part", "bits"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Remove repeated passages from every text.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the
    bytes that stay; with ``with_text`` also those bytes, as ``kept``. A cut may fall inside a
    character, so they need not be valid UTF-8.
    """
    rows = id_text(docs, id_col, text_col)
    chunks = keep(rows.mapInArrow(_chunks, CHUNK_SCHEMA), "passage-chunks")
    total = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1
    anchors = chunks.mapInArrow(_anchors, "key bigint, times bigint").groupBy("key").agg(F.sum("times").alias("n"))
    bits = rows.sparkSession.sparkContext.broadcast(bit_filter(anchors.where("n > 1")))

    def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _chunk_segments(row, bits.value)

    segments = keep(chunks.mapInArrow(segment_rows, "chunk bigint, key bigint, anchor bigint, times bigint"), "passage-segments")
    segments, single = repeated_segments(segments)
    single = rows.sparkSession.sparkContext.broadcast(single)
    if (segments.agg(F.sum(F.size("sent") + F.size("left"))).first()[0] or 0) <= BROADCAST_SEGMENTS:
        segments = F.broadcast(segments)
    chunks = chunks.join(segments, "chunk", "left")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.unique(candidates(row, *_row_arrays(row), bits.value, single.value)[1])
                cuts = _ranges(keys, ranges)
                filled = np.flatnonzero(np.diff(cuts))
                coded = [front_code(keys[cuts[r]:cuts[r + 1]]) for r in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled.astype(np.int32)), pa.array([row["chunk"]] * len(filled), pa.int64()),
                     pa.array(np.diff(cuts)[filled]), pa.array(coded, pa.binary())], names=["part", "chunk", "n", "run"])

    answers = (chunks.mapInArrow(runs, "part int, chunk bigint, n bigint, run binary").groupBy("part")
               .applyInArrow(_merge, "chunk bigint, part int, bits binary")
               .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias("answers")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _cut(row, bits.value, single.value, ranges, with_text)

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return chunks.join(answers, "chunk", "left").mapInArrow(cut, schema + (", kept binary" if with_text else ""))


def _cut(row: dict, bits: np.ndarray, single: np.ndarray, ranges: int, with_text: bool) -> pa.RecordBatch:
    data, sizes = _row_arrays(row)
    places, keys, known = candidates(row, data, sizes, bits, single)
    unique, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    cuts, repeated = _ranges(unique, ranges), times > 1
    for answer in row["answers"] or []:
        start, stop = cuts[answer["part"]], cuts[answer["part"] + 1]
        repeated[start:stop] |= np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=stop - start).astype(bool)
    starts = np.zeros(len(data), bool)
    starts[places[repeated[which]]] = starts[known] = True
    # a byte is covered if a repeated string starts at it or up to LENGTH - 1 bytes before
    begun = np.cumsum(starts, dtype=np.int32)
    gone = begun > 0
    gone[LENGTH:] = begun[LENGTH:] > begun[:-LENGTH]
    rows, at = [], 0
    for n in sizes.tolist():
        own, text = gone[at:at + n], data[at:at + n]
        at += n
        removed = int(own.sum())
        kept = (text[~own] if removed else text).tobytes()
        spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed else 0
        rows.append((n, removed, spans, hashlib.sha256(kept).hexdigest(), kept))
    types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 if with_text else 4]
    columns = [pa.array([r[i] for r in rows], types[i]) for i in range(len(names))]
    return pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), *columns], names=["doc_id", *names])


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What ``remove_repeats`` takes from each row of the ``documents`` table."""
    return remove_repeats(documents(spark, folder))
