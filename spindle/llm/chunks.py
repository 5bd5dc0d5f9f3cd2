"""Texts packed in chunks of a few megabytes, and their words as arrays of hashes.

A table of chunks is written once and read by every later step, so all steps agree on which
texts a chunk holds and where each word stands in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from spindle.llm.common import keep
from spindle.llm.rolling import BYTES, PrefixHash, mix, powers

CHUNK_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def text_chunks(texts: DataFrame, name: str) -> DataFrame:
    """``texts`` (a label of any type, and a text that is not null) as rows of chunk, labels, sizes
    and data; within a chunk, texts are in order of their labels, null ones last."""

    def packed(number: int, rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: (row[0] is None, row[0] if row[0] is not None else 0))
        data = pa.compress(b"".join(text + b"\n" for _, text in rows), codec="zstd", asbytes=True)
        labels = pa.array([[label for label, _ in rows]], pa.list_(kind))
        sizes = pa.array([[len(text) for _, text in rows]], pa.list_(pa.int64()))
        chunk = TaskContext.get().partitionId() << 32 | number
        return pa.RecordBatch.from_arrays([pa.array([chunk]), labels, sizes, pa.array([data], pa.binary())], names=["chunk", "labels", "sizes", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = 0, [], 0
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.append((label, text.encode()))
                size += len(rows[-1][1])
                if size >= CHUNK_BYTES:
                    yield packed(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield packed(number, rows)

    label = texts.schema[0].dataType
    kind = pa.string() if label.typeName() == "string" else pa.int64()
    schema = StructType([StructField("chunk", LongType()), StructField("labels", ArrayType(label)),
                         StructField("sizes", ArrayType(LongType())), StructField("data", BinaryType())])
    return keep(texts.mapInArrow(pack, schema), name)


class Words:
    """The words of a chunk: where each starts and ends in ``data``, its hash, and the number of its text.

    ``between`` marks the bytes that part words; ``table`` may give bytes that count as equal one value.
    """

    def __init__(self, row: dict, between: np.ndarray = SPACE, table: np.ndarray = BYTES):
        sizes = np.array(row["sizes"], np.int64) + 1
        self.data = np.frombuffer(pa.decompress(row["data"], decompressed_size=int(sizes.sum()), codec="zstd", asbytes=True), np.uint8)
        edges = np.flatnonzero(np.diff(~between[self.data], prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.firsts = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]))
        self.text = np.repeat(np.arange(len(sizes)), np.diff(self.firsts))
        self.hashes, self.sums = np.empty(len(self.starts), np.uint64), None
        blocks = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.data) + BLOCK_BYTES, BLOCK_BYTES)))
        for i, j in zip(blocks[:-1].tolist(), blocks[1:].tolist()):
            at = self.starts[i]
            part = PrefixHash(self.data[at:self.ends[j - 1]], table)
            self.hashes[i:j] = part.spans(self.starts[i:j] - at, self.ends[i:j] - at)

    def runs(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from every word that has as many after it in the chunk."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64)
        power, inverse = powers(n + 1)
        if self.sums is None:
            self.sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.hashes * power[:n], out=self.sums[1:])
        return mix((self.sums[size:] - self.sums[:-size]) * inverse[:n - size + 1] + np.uint64(size))


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers compressed in planes, one for each of their eight bytes."""
    return pa.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as compressed differences from one to the next."""
    return pack_numbers(np.diff(hashes, prepend=np.uint64(0)).view(np.int64))


def unpack_hashes(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack_numbers(data, n).view(np.uint64), dtype=np.uint64)


def hash_ranges(hashes: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """(range, start, stop) of each of ``ranges`` equal ranges of values that sorted ``hashes`` reach."""
    width = np.uint64(min((1 << 64) // ranges + 1, (1 << 64) - 1))
    found, starts = np.unique(hashes // width, return_index=True)
    yield from zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)])
