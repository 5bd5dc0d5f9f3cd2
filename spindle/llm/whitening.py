"""Whitening of embeddings by an incremental eigendecomposition.

Entries are rounded down to 1/256. The covariance is that of the distinct vectors, so copies
carry no weight. Its leading eigenvectors are found in three steps:

1. Every partition keeps the eigenvalues and eigenvectors of the scatter of the vectors it has
   read. A batch of vectors, centred and turned into a triangle of at most as many rows as
   there are dimensions, is added row by row: each row is a rank-one update, whose new
   eigenvalues are the roots of a secular equation. Directions that an update leaves as
   they are get deflated.
2. Spectra are combined in the same way, sixteen at a time, until one is left.
3. Rayleigh-Ritz: all distinct vectors are projected on the leading eigenvectors, and the small
   covariance there, summed up over the cluster, gives the final ones.

Vectors that are null, hold null or non-finite entries, or have another length than most are
left out. Components without variance have null ``whitened`` values. Repeated rows stay rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import keep
from spindle.session import ship_code
from spindle.sources.tables import read_table

COMPONENTS = 4
SPARE = 12  # further eigenvectors that the refinement may draw on
STEPS = 1 / 256
FAN_IN = 16
BATCH_ROWS = 4096
EPSILON = np.finfo(float).eps
SPECTRUM = "node int, n bigint, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + z z' for rising, distinct d and z without zeros; and the matrix of
    d minus each eigenvalue, kept apart because it is exact where the two nearly agree."""
    z2 = z * z
    gaps = np.append(np.diff(d), z2.sum())
    right = np.append(d[1:], d[-1] + gaps[-1])
    from_left = d[:, None] - d[None, :]

    def secular(offset: np.ndarray, away: np.ndarray) -> np.ndarray:
        return 1 + (z2[:, None] / (away - offset)).sum(axis=0)

    # each root is measured from the nearer end of its gap
    near_left = secular(gaps / 2, from_left) >= 0
    near_left[-1] = True
    away = np.where(near_left, from_left, d[:, None] - right[None, :])
    low, high = np.where(near_left, 0.0, -gaps / 2), np.where(near_left, gaps / 2, 0.0)
    high[-1] = gaps[-1]
    for _ in range(64):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = secular(middle, away) >= 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    offset = np.where(near_left, high, low)
    return np.where(near_left, d, right) + offset, away - offset


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after ``row`` row' is added to a matrix."""
    z = row @ vectors
    scale = max(abs(values[-1]), z @ z)
    if scale == 0:
        return values, vectors
    small = 8 * EPSILON * scale
    values, vectors = values.copy(), vectors.copy()
    # of eigenvectors with one eigenvalue, a rotation leaves a single one to be changed
    for i in np.flatnonzero(np.diff(values) <= small):
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    changed = np.flatnonzero(np.abs(z) * np.sqrt(scale) > small)
    # those that are still too close to be told apart keep their value
    if len(changed) > 1:
        changed = changed[np.append(np.diff(values[changed]) > 0, True)]
    if not len(changed):
        return values, vectors
    d = values[changed]
    roots, apart = secular_roots(d, z[changed])
    # the row that has exactly these roots, which keeps the eigenvectors orthogonal
    ratio = -apart
    others = d[None, :] - d[:, None]
    np.fill_diagonal(others, 1.0)
    fitted = np.copysign(np.sqrt(np.abs(np.prod(ratio / others, axis=1))), z[changed])
    turned = fitted[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    values[changed] = roots
    vectors[:, changed] = vectors[:, changed] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, mean, and eigenvalues and eigenvectors of the scatter of some vectors."""

    def __init__(self, dim: int):
        self.n, self.mean = 0, np.zeros(dim)
        self.values, self.vectors = np.zeros(dim), np.eye(dim)

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` vectors with this mean, whose scatter is rows' rows."""
        apart = np.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)
        for row in [*rows, apart]:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n += n
        self.mean = self.mean + (mean - self.mean) * (n / self.n)

    def add_vectors(self, x: np.ndarray) -> None:
        mean = x.mean(axis=0)
        rows = x - mean
        self.add(len(x), mean, np.linalg.qr(rows, mode="r") if len(x) > x.shape[1] else rows)

    def batch(self, node: int) -> pa.RecordBatch:
        lists = [pa.array([x.ravel()], pa.list_(pa.float64())) for x in (self.mean, self.values, self.vectors)]
        return pa.RecordBatch.from_arrays([pa.array([node], pa.int32()), pa.array([self.n]), *lists],
                                          names=["node", "n", "mean", "eigenvalues", "eigenvectors"])


def _matrix(column: pa.ListArray, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def spectrum_of(fit: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the scatter of all vectors ``x`` in ``fit``."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(dim)
        for batch in batches:
            x = _matrix(batch.column(0), dim).astype(float)
            for at in range(0, len(x), BATCH_ROWS):
                own.add_vectors(x[at:at + BATCH_ROWS])
        if own.n:
            yield own.batch(TaskContext.get().partitionId())

    def combined(key: tuple, rows: pa.Table) -> pa.Table:
        own = Spectrum(dim)
        for row in rows.sort_by("node").to_pylist():
            vectors = np.array(row["eigenvectors"]).reshape(dim, dim)
            own.add(row["n"], np.array(row["mean"]), np.sqrt(np.maximum(row["eigenvalues"], 0))[:, None] * vectors.T)
        return pa.Table.from_batches([own.batch(key[0].as_py())])

    spectra = keep(fit.select("x").mapInArrow(partition, SPECTRUM), "spectra")
    while spectra.count() > 1:
        group = F.floor(F.col("node") / FAN_IN).cast("int").alias("group")
        spectra = keep(spectra.groupBy(group).applyInArrow(combined, SPECTRUM), "spectra")
    last = spectra.first()
    return np.array(last.eigenvalues), np.array(last.eigenvectors).reshape(dim, dim)


def projected_covariance(fit: DataFrame, centre: np.ndarray, basis: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Covariance of the vectors ``x`` after projection on the columns of ``basis``, and the whole variance."""
    dim, k = basis.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, variance = np.zeros((k, k)), 0.0
        for batch in batches:
            x = _matrix(batch.column(0), dim) - centre
            y = x @ basis
            total += y.T @ y
            variance += float((x * x).sum())
        cells = np.append(total.ravel(), variance)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "part"])

    sums = fit.select("x").mapInArrow(run, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("total"))
    cells = np.array([r.total for r in sums.orderBy("cell").collect()]) / n
    return cells[:-1].reshape(k, k), float(cells[-1])


def exact_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """How many vectors ``x`` there are, and the sum of each entry; halves are summed apart, so nothing overflows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), len(batch.column(0)[0]))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))),
                                                  pa.array((x >> 32).sum(axis=0)), pa.array((x & 0xFFFFFFFF).sum(axis=0))], names=["at", "n", "high", "low"])

    rows = (fit.select("x").mapInArrow(run, "at bigint, n bigint, high bigint, low bigint").groupBy("at")
            .agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("at").collect())
    return (rows[0].n, [(r.high << 32) + r.low for r in rows]) if rows else (0, [])


def deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum of (n * x - sum) squared of each row, exact; null where it passes 64 bits."""
    farthest = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
    exact = np.int64 if farthest ** 2 * len(sums) < 1 << 63 else object
    apart = x.astype(exact) * n - np.array(sums, exact)
    return pa.array([d if d < 1 << 63 else None for d in map(int, (apart * apart).sum(axis=1))], pa.int64())


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (n times n times the squared distance from the mean, in steps of 1/256), whitened,
    explained (the component's share of all variance) and identity_error (how far the covariance of all
    whitened values is from the identity)."""
    entries = F.col(f"`{vector_col}`")
    unfit = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    rows = (vectors.where(entries.isNotNull() & (F.size(entries) > 0)).where(~unfit)
            .select(F.col(f"`{id_col}`").alias("vec_id"), F.transform(entries, lambda c: F.floor(c.cast("double") / STEPS).cast("bigint")).alias("x")))
    rows = keep(rows, "rounded-vectors")
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    usual = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    dim = usual.dim
    rows = rows.where(F.size("x") == dim)
    fit = keep(rows.select("x").distinct(), "distinct-vectors")
    n, sums = exact_sums(fit)
    centre = np.array([s / n for s in sums])

    _, found = spectrum_of(fit, dim)
    basis = np.linalg.qr(found[:, ::-1][:, :components + SPARE])[0]
    small, variance = projected_covariance(fit, centre, basis, n)
    values, turns = np.linalg.eigh(small)
    k = min(components, dim)
    values, axes = values[::-1][:k], (basis @ turns)[:, ::-1][:, :k]
    varied = values > dim * EPSILON * max(variance, 1e-300)
    scaled = axes[:, varied] / np.sqrt(values[varied])
    error = None
    if varied.any():
        error = float(np.abs(projected_covariance(fit, centre, scaled, n)[0] - np.eye(varied.sum())).max())
    explained = [float(v) / variance if ok else 0.0 for v, ok in zip(values, varied)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1), dim)
            white = np.full((len(x), k), np.nan)
            white[:, varied] = (x - centre) @ scaled
            each = lambda a: a.take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays(
                [each(batch.column(0)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)),
                 each(deviations(x, n, sums)), pa.array(white.ravel(), from_pandas=True), pa.array(explained * len(x)),
                 pa.array([error] * (len(x) * k), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInArrow(run, schema)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of the ``embeddings`` table; see ``whiten``."""
    ship_code(spark)
    return whiten(read_table(spark, folder, "embeddings"))
