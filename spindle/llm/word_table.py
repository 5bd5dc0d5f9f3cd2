"""Encoding texts word by word, each distinct word only once per worker process."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence

import numpy as np


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length - 1`` of every pair, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


class WordTable:
    """Word -> ids, filled as words come up.

    ``encode_words`` turns a list of new words into (all their ids, ids per word).
    The table starts afresh once it holds ``limit`` words, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode_words: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self.encode_words, self.limit = encode_words, limit
        self._clear()

    def _clear(self) -> None:
        self.index: dict[Hashable, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.used = 0
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _add(self, words: list) -> None:
        ids, lengths = self.encode_words(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(1 << 16, len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used:self.used + len(ids)] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def encode(self, texts: Sequence[Sequence[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (lists of words) one after the other, and ids per text."""
        if len(self.index) >= self.limit:
            self._clear()
        index, known = self.index, len(self.index)
        rows = [[index.setdefault(w, len(index)) for w in words] for words in texts]
        if len(index) > known:
            # dictionaries keep insertion order, so the new words are the last ones
            self._add([w for w, _ in zip(reversed(index), range(len(index) - known))][::-1])
        n_words = np.fromiter(map(len, rows), np.int64, len(rows))
        at = np.fromiter((i for row in rows for i in row), np.int64, int(n_words.sum()))
        lengths = self.lengths[at]
        ids = self.ids[ragged(self.starts[at], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(n_words)])
        return ids, np.diff(ends[bounds])


def groups(texts: Sequence[str], chars: int = 1 << 20):
    """Slices (start, stop) of ``texts`` of about ``chars`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
