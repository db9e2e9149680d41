"""Whitens embeddings: projects them on their principal components, each scaled
to unit variance.

The covariance is summed over all vectors in parallel. Its eigenvectors are
found in single precision and corrected by matrix products in double precision
(Ogita and Aishima's refinement, which doubles the right digits each turn).
Where eigenvalues lie too close together for that, the vectors of the cluster
are told apart by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.sources.storage import cut_lineage

COMPONENTS = 16
GRID = 64  # steps of the whole-number grid in one unit
ZERO = 1000000  # where 0 lies on it
LARGEST = float(1 << 44)  # entries from here on have no exact place on it
TURNS = 20
SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Groups of two or more indices whose sorted values follow each other
    within ``gap``."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1)
    return [g for g in groups if len(g) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric
    matrix to double precision. Those of equal eigenvalues are an orthonormal
    basis of their common space."""
    scale = float(np.abs(matrix).max(initial=0.0)) or 1.0
    a = (matrix + matrix.T) / (2 * scale)
    one = np.eye(len(a))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    noise = 8 * len(a) * np.finfo(np.float64).eps
    for _ in range(TURNS):
        r = one - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        error = np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r)
        gap = max(2 * error, noise)
        apart = values[None, :] - values[:, None]
        close = np.abs(apart) <= gap
        change = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1.0, apart))
        x = x + x @ change
        mixed = False
        for group in _clusters(values, gap):
            part = x[:, group]
            inner = part.T @ (a @ part - values[group].mean() * part)
            if np.abs(inner - np.diag(np.diag(inner))).max() > noise:
                mixed = True
                x[:, group] = part @ np.linalg.eigh((inner / np.abs(inner).max()).astype(np.float32))[1]
        if error <= noise and not mixed:
            break
    for _ in range(2):  # what eigenvalues near each other leave of angles between their vectors
        x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """A list column without nulls, all lists of length ``width``."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(rows: DataFrame, width: int, cells: int, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``rows`` of the ``cells`` numbers that ``measure`` gives
    for a block of them. Each task adds up its own blocks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch, "x", width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(cells), "value": total})

    out = np.zeros(cells, dtype=np.int64 if kind == "long" else np.float64)
    for row in rows.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row.cell] = row.value
    return out


class Fit(NamedTuple):
    """What whitening needs to know of all vectors; its size depends on their
    length alone."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean. The whole part is taken off first, so nothing
        is rounded away."""
        whole = self.sums // self.n
        return (x - whole).astype(np.float64) - (self.sums - whole * self.n) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Projections in units of their deviation; not a number where there is none."""
        deviation = np.sqrt(np.where(self.values > 0, self.values, np.nan))
        return self.centred(x) @ self.vectors / deviation

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """The exact sum of (n x - sums)^2 per row, masked where a long can't hold it."""
        rough = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        fits = rough < 9.2e18
        apart = self.n * x[fits] - self.sums
        out = np.zeros(len(x), dtype=np.int64)
        out[fits] = (apart * apart).sum(axis=1)
        return np.ma.array(out, mask=~fits)


def fit(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Fit:
    """Learns the components from a stored table of vectors ``x``."""
    n = distinct.count()
    sums = _add_up(distinct, width, width, "long", lambda x: x.sum(axis=0))
    start = Fit(n, sums, np.empty(0), np.empty(0), np.empty(0))

    def products(x: np.ndarray) -> np.ndarray:
        apart = start.centred(x)
        return apart.T @ apart

    covariance = _add_up(distinct, width, width * width, "double", products).reshape(width, width) / n
    values, vectors = eigenvectors(covariance)
    total = float(np.trace(covariance))
    values = np.where(values > 1e-13 * total, values, 0.0)[:components]
    return Fit(n, sums, values, vectors[:, :components], values / total if total else np.zeros(len(values)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``) and component, by
    falling share of the variance, the whitened coordinate.

    Entries are put on a grid of whole numbers, so sums over them are exact.
    Each distinct vector counts once in the fit. Also returned are ``n``, their
    number; ``deviation``, the exact sum over dimensions of the squared distance
    from the mean times ``n`` (null beyond a long); ``explained``, the
    component's share of the variance; and ``identity_error``, how far the
    covariance of the whitened vectors is from the identity at most.

    Rows whose vector is null or empty, holds null, non-finite or huge (2^44)
    entries, or has another length than most vectors are left out. A component
    without variance has null coordinates. An empty table gives an empty result.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    placed = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + ZERO)
    rows = vectors.where(sound & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), placed.alias("x"))
    distinct = cut_lineage(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max_by("width", F.struct("n", "width"))).first()[0]
    if usual is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    alike = F.size("x") == usual
    model = fit(distinct.where(alike), usual, components)

    def spread(x: np.ndarray) -> np.ndarray:
        found = model.whiten(x)
        return found.T @ found

    shown = model.values > 0
    covariance = _add_up(distinct.where(alike), usual, len(shown) ** 2, "double", spread).reshape(len(shown), -1) / model.n
    error = float(np.abs(covariance - np.eye(len(shown)))[np.ix_(shown, shown)].max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            x = _matrix(batch, "x", usual)
            deviation = model.deviations(x)
            whitened = model.whiten(x).ravel()
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * k, model.n),
                "deviation": pa.array(np.repeat(deviation.data, k), mask=np.repeat(np.ma.getmaskarray(deviation), k)),
                "whitened": pa.array(whitened, mask=np.isnan(whitened)),
                "explained": np.tile(model.explained, len(x)),
                "identity_error": np.full(len(x) * k, error),
            })

    return rows.where(alike).mapInArrow(project, SCHEMA)
