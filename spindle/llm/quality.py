"""Quality rules: fixed limits, then an isolation forest on rule statistics.

Every text gets a few counts (``text_counts``). Too short or mostly repeated texts fail
outright. For the others an isolation forest looks at shares made from the counts: random
splits separate an unusual row after few steps, so a short mean path marks an anomaly.
The path length at which a text is rejected is set from the labelled rows, all of them.

Trees are grown from the ``TREES * TREE_ROWS`` rows with the smallest hash of id and
counts; that bound is part of the method. Everything else covers all rows. Without labels
of both kinds the score ``DEFAULT_LIMIT`` decides; without rows to grow trees from, the
fixed limits alone do. Null texts have no words and fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, id_text, keep
from spindle.sources.tables import read_table

TREES = 100
TREE_ROWS = 256
DEPTH = 10
DEFAULT_LIMIT = 0.65
CLEAN_WEIGHT = 4.0  # rejecting a share of clean texts counts this much against catching that share of bad ones
MIN_WORDS = 50
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper",
          "n_lower", "n_marks", "n_bars", "n_exclaims")


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS``; words are what stands between ASCII white space."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words])
    repeated = np.zeros(len(ids), bool)
    if len(ids) > 3:
        # number the pairs of neighbours first, so that triples fit 64 bits
        _, pair = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)
        _, triple, times = np.unique(pair[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[triple] > 1)
        for step in range(3):
            repeated[found + step] = True
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = lambda chars: int(sum(byte[ord(c)] for c in chars))
    return (len(words), len(text) - n(SPACES), n("#*$%&|<>"), len(lines) - len(set(lines)), int(repeated.sum()), len(index),
            int(byte[65:91].sum()), int(byte[97:123].sum()), n("#*$%&<>"), n("|"), n("!"))


def shares(counts: pd.DataFrame) -> np.ndarray:
    """What the forest looks at: all counts, put in relation to the length of the text."""
    words = counts.n_words.clip(lower=1)
    # the vocabulary grows more slowly than the text, about as a power of its length
    variety = np.log(counts.n_distinct_words + 1) / np.log(words + 1)
    upper = counts.n_upper / (counts.n_upper + counts.n_lower + 1)
    others = [counts[c] / words for c in ("n_marks", "n_bars", "n_exclaims", "n_repeat_words", "word_chars", "n_dup_lines", "n_symbols")]
    return np.column_stack([upper, variety, *others]).astype(float)


def mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class Forest:
    """Isolation trees as arrays: at node i of a tree, feature[i] < split[i] goes to left[i],
    else to left[i] + 1; leaves have left 0 and their path length in split."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    @classmethod
    def grow(cls, data: np.ndarray, seed: int = 5) -> Forest:
        rng = np.random.default_rng(seed)
        rows = min(TREE_ROWS, len(data))
        return cls([cls._tree(data[rng.choice(len(data), rows, False)], rng) for _ in range(TREES)], rows)

    @staticmethod
    def _tree(data: np.ndarray, rng) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        feature, split, left = [0], [0.0], [0]
        work = [(0, data, 0)]
        while work:
            node, own, depth = work.pop()
            low, high = own.min(0), own.max(0)
            wide = np.flatnonzero(high > low)
            if depth >= DEPTH or not len(wide):
                split[node] = depth + mean_path(len(own))
                continue
            f = int(rng.choice(wide))
            at = rng.uniform(low[f], high[f]) or high[f]
            at = at if at > low[f] else high[f]
            feature[node], split[node], left[node] = f, at, len(left)
            goes = own[:, f] < at
            for part in (own[goes], own[~goes]):
                work.append((len(left), part, depth + 1))
                feature.append(0), split.append(0.0), left.append(0)
        return np.array(feature), np.array(split), np.array(left)

    def score(self, data: np.ndarray) -> np.ndarray:
        """2 ** (-mean path / expected path): about 0.5 for usual rows, towards 1 for odd ones."""
        total = np.zeros(len(data))
        for feature, split, left in self.trees:
            node = np.zeros(len(data), int)
            for _ in range(DEPTH):
                inner = left[node] > 0
                right = data[np.arange(len(data)), feature[node]] >= split[node]
                node = np.where(inner, left[node] + right, node)
            total += split[node]
        return 2.0 ** (-total / len(self.trees) / max(mean_path(self.rows), 1e-9))


@dataclass
class QualityModel:
    forest: Forest | None
    limit: float

    def judge(self, counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the fixed limits fail, the anomaly score, and whether the text is kept."""
        failed = ((counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > 50 * counts.n_words)).to_numpy()
        score = self.forest.score(shares(counts)) if self.forest and len(counts) else np.zeros(len(counts))
        return failed, score, ~failed & (score < self.limit)


def counted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``COUNTS`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *COUNTS])

    return id_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def judged(counts: DataFrame, model: QualityModel) -> DataFrame:
    """``counts`` with base_failed, score and kept."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            failed, score, kept = model.judge(rows)
            yield rows.assign(base_failed=failed, score=score, kept=kept)

    return counts.mapInPandas(run, ", ".join(f"{n} {t}" for n, t in counts.dtypes) + ", base_failed boolean, score double, kept boolean")


def fit(counts: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest from ``counts`` and set its limit from ``labels`` (doc_id, quality 0 or 1)."""
    usual = counts.where((F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= 50 * F.col("n_words")))
    sample = usual.orderBy(F.xxhash64(*counts.columns), *counts.columns).limit(TREES * TREE_ROWS).toPandas()
    if not len(sample):
        return QualityModel(None, DEFAULT_LIMIT)
    model = QualityModel(Forest.grow(shares(sample)), 2.0)
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    bins = (judged(usual, model).select("doc_id", F.floor(F.col("score") * 1000).alias("bin"))
            .join(known, "doc_id").groupBy("bin", "quality").count().toPandas())  # 2,000 rows at most
    table = np.zeros((2, 1002))
    table[bins.quality.astype(int), bins.bin.astype(int)] = bins["count"]
    if (table.sum(1) == 0).any():
        return QualityModel(model.forest, DEFAULT_LIMIT)
    # share of each kind with a score in this bin or above
    above = np.cumsum(table[:, ::-1], axis=1)[:, ::-1] / table.sum(1, keepdims=True)
    gain = above[0] - CLEAN_WEIGHT * above[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return QualityModel(model.forest, float(best[len(best) // 2]) / 1000)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) that the fixed limits and the forest keep."""
    model = fit(keep(counted(docs), "quality-counts"), labels)

    def good(texts: pd.Series) -> pd.Series:
        rows = pd.DataFrame([text_counts(t or "") for t in texts], columns=list(COUNTS))
        return pd.Series(model.judge(rows)[2])

    return docs.where(F.pandas_udf(good, "boolean")("text"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table, with limits set from ``labels``.

    Returns doc_id, ``COUNTS``, base_failed (fixed limits), score and kept.
    """
    counts = keep(counted(documents(spark, folder)), "quality-counts")
    return judged(counts, fit(counts, read_table(spark, folder, "labels")))
