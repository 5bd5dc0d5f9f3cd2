"""Word shingles of texts as sets of 64-bit hashes, and exact similarities of text pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import id_text, keep, small
from spindle.llm.rolling import BYTES, PrefixHash, mix

WORDS = 5
PERCENT = 75  # two texts are near duplicates from this Jaccard similarity on
BLOCK_BYTES = 1 << 20
LOWER = BYTES.copy()
LOWER[65:91] = LOWER[97:123]
BETWEEN = np.zeros(256, bool)
BETWEEN[[32, *range(9, 14)]] = True
FACTORS = [np.uint64(f) for f in (0x8CB92BA72F3D8DD7, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of every text's shingles of ``WORDS`` words.

    Words stand between ASCII white space, A-Z count as a-z. A text with fewer words has one
    shingle of all of them; one without words has none.
    """
    held, size = [], 0
    for text in texts:
        held.append(text.encode())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield from _block_sets(held)
            held, size = [], 0
    yield from _block_sets(held)


def _block_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = ~BETWEEN[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    words = PrefixHash(data, LOWER).spans(starts, ends)
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    firsts = np.searchsorted(starts, offsets)
    n = max(0, len(words) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for i, factor in enumerate(FACTORS):
        runs += words[i:i + n] * factor
    runs = mix(runs)
    for start, stop in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if stop - start >= WORDS:
            yield np.unique(runs[start:stop - WORDS + 1])
        elif stop > start:
            few = words[start:stop] * np.array(FACTORS[:stop - start])
            yield mix(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(stop - start))
        else:
            yield np.empty(0, np.uint64)


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two shingle sets have a Jaccard similarity of at least ``percent`` / 100."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a) or not len(b):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b: ids in ``docs``; a kept table) whose texts are near duplicates."""
    ids = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    texts = keep(id_text(docs).join(small(ids, 2_000_000), "doc_id", "left_semi"), "pair-texts")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep_row = []
            others = batch.column("text_b").to_pylist()
            for own, other in zip(shingle_sets(batch.column("text_a").to_pylist()), others):
                if other != last:  # pairs of one text tend to come together
                    last, last_set = other, next(shingle_sets([other]))
                keep_row.append(linked(own, last_set))
            yield batch.select(["a", "b"]).filter(pa.array(keep_row, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a bigint, b bigint")
