"""Byte-level BPE encoding and decoding with contiguous rank arrays.

A text is split into pieces by the vocabulary's pattern; each distinct piece is merged
once per worker. A short piece is held as its part ids and the merge ranks of adjacent
parts, two small arrays: the lowest rank is found by a scan, its pair becomes one part,
and the two neighbouring ranks are looked up anew. Pieces of more than ``SHORT`` bytes
use linked parts and a heap, which gives the same merges without rescanning.

Null and empty texts have no ids. All rows are kept, repeated ids and null ids too.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from spindle.llm.common import documents, id_text
from spindle.llm.word_table import WordTable, groups, ragged

VOCABULARY = "byte_bpe_50k.json"
SHORT = 100
NONE = 1 << 60
# Words and pieces whose ids a worker remembers: some tens of megabytes, as workers live on
# through later steps of a job.
KNOWN_WORDS, KNOWN_PIECES = 250_000, 100_000
SPACE = r"\p{White_Space}"
# The public split pattern of this vocabulary.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                       rf"|{SPACE}+(?!\P{{White_Space}})|{SPACE}+")
# A space between two other characters always begins a piece.
DOUBLE_SPACE = regex.compile(rf"{SPACE}{{2}}")
INNER_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable Latin-1 characters
    stand for themselves, the other bytes for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """One vocabulary file: encodes texts to ids and decodes ids to texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        letters, vocab = byte_letters(), file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in file["model"]["merges"]:
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[a] << 32 | vocab[b]] = len(self.merged)
            self.merged.append(vocab[a + b])
        words = {i: bytes(letters[c] for c in w) for w, i in vocab.items()}
        words |= {i: w.encode() for w, i in self.special.items()}
        tokens = [words.get(i, b"") for i in range(max(words) + 1)]
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces: dict[str, list[int]] = {}
        self.words = WordTable(self._encode_words, KNOWN_WORDS)

    def merge(self, data: bytes) -> list[int]:
        """Ids of one piece."""
        parts = [self.first[b] for b in data]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank, merged = self.rank.get, self.merged
        ranks = [rank(a << 32 | b, NONE) for a, b in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NONE:
                break
            i = ranks.index(least)
            parts[i] = merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | parts[i], NONE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 32 | parts[i + 1], NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n, rank = len(parts), self.rank.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := rank(parts[i] << 32 | parts[i + 1], NONE)) != NONE]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = self.merged[r], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := rank(parts[k] << 32 | parts[after[k]], NONE)) != NONE:
                    heapq.heappush(heap, (r, k, parts[k], parts[after[k]]))
        return [p for p in parts if p >= 0]

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.merge(piece.encode())
            if len(piece) < SHORT:
                if len(self.pieces) >= KNOWN_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return ids

    def _encode_words(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for word in words:
            # a word in a tuple begins a text; any other one follows a space
            text, before = word[0] if isinstance(word, tuple) else " " + word, len(ids)
            for part in self.split_special.split(text) if self.split_special else [text]:
                if part in self.special:
                    ids.append(self.special[part])
                else:
                    for piece in PIECES.findall(part):
                        ids += self._piece(piece)
            lengths.append(len(ids) - before)
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and ids per text."""
        rows = []
        for text in texts:
            words = INNER_SPACE.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
            words[0] = (words[0],)
            rows.append(words)
        return self.words.encode(rows)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.token_bytes[ragged(self.token_starts[ids], self.token_lengths[ids])].tobytes()


_vocabularies: dict[str, BytePairs] = {}


def vocabulary(path: str) -> BytePairs:
    """The vocabulary at ``path``, loaded once per worker process."""
    if path not in _vocabularies:
        _vocabularies[path] = BytePairs(path)
    return _vocabularies[path]


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8); with ``with_ids`` also the ids.
    """
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in groups(texts):
                ids, counts = pairs.encode(texts[start:stop])
                ids, rows, at = ids.astype("<u4"), [], 0
                for n in counts.tolist():
                    own = ids[at:at + n]
                    at += n
                    text = pairs.decode(own).decode("utf-8", "replace").encode()
                    rows.append((n, hashlib.sha256(own.tobytes()).hexdigest(), hashlib.sha256(text).hexdigest(), own))
                columns = [batch.column(0).slice(start, stop - start), pa.array([r[0] for r in rows], pa.int64()),
                           pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array([r[3].astype(np.int32) for r in rows], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return id_text(docs, id_col, text_col).mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))


def byte_pair_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of the ``documents`` table; see ``encode_documents``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(documents(spark, folder), path)
