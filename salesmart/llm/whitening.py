"""Whitening of embeddings: centred, turned to their main components, each with variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

STEPS = 256  # vectors are measured in steps of 1/256, so that sums over them are exact
_PARTIAL = "width int, line int, share int, sums array<double>"


@dataclass
class Whitening:
    """How vectors of one length are whitened: ``count`` different ones with the exact per-dimension
    ``sums``, and ``axes``, one column per component, already divided by its deviation."""

    count: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def in_steps(vector: Column) -> Column:
    """The vector in whole steps; null if it is null or holds a null or non-finite entry."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``: the largest remaining diagonal entry leads each step, and
    what is left at the level of rounding is dropped, so ``L`` has one column per rank."""
    rest = np.diag(matrix).copy()
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0.0)
    factor = np.zeros(matrix.shape)
    for k in range(len(matrix)):
        lead = int(np.argmax(rest))
        if rest[lead] <= least:
            return factor[:, :k]
        factor[:, k] = (matrix[:, lead] - factor[:, :k] @ factor[lead, :k]) / np.sqrt(rest[lead])
        rest -= factor[:, k] ** 2
        rest[lead] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi). A round works on
    disjoint pairs at once, and the pairs of a sweep meet as in a tournament."""
    rows = factor.T.copy()
    order = np.arange(len(rows) + len(rows) % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            i, j = order[: len(order) // 2], order[len(order) // 2:][::-1]
            real = np.maximum(i, j) < len(rows)
            i, j = i[real], j[real]
            x, y = rows[i], rows[j]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            slant = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, slant.max(initial=0.0))
            turn = slant > 1e-17
            ratio = (yy - xx)[turn] / (2 * xy[turn])
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cosine = 1 / np.hypot(1.0, tangent)
            c, s = cosine[:, None], (cosine * tangent)[:, None]
            rows[i[turn]], rows[j[turn]] = c * x[turn] - s * y[turn], s * x[turn] + c * y[turn]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15:
            break
    return rows.T


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors ``x`` of each length, and the rows at which they stand."""
    widths = batch["x"].value_lengths().to_numpy()
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        yield int(width), at, batch["x"].take(pa.array(at)).flatten().to_numpy().reshape(len(at), width)


def _scatter(fit: DataFrame, means: dict[int, np.ndarray], axes: dict[int, np.ndarray] | None = None) -> dict[int, np.ndarray]:
    """Per vector length, the sum over ``fit(x)`` of each centred vector times itself, turned to
    ``axes`` first if given. A task sends one matrix, and these are added up in two steps."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        share = TaskContext.get().partitionId() % 256
        for batch in batches:
            for width, _, x in _by_width(batch):
                centred = x - means[width]
                if axes is not None:
                    centred = centred @ axes[width]
                sums[width] = sums.get(width, 0.0) + centred.T @ centred
        for width, matrix in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([width] * len(matrix), pa.int32()), pa.array(range(len(matrix)), pa.int32()),
                 pa.array([share] * len(matrix), pa.int32()), pa.array(list(matrix), pa.list_(pa.float64()))],
                ["width", "line", "share", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = np.sum(group["sums"].to_pylist(), axis=0)
        return group.slice(0, 1).set_column(3, "sums", pa.array([total], pa.list_(pa.float64())))

    sums = fit.mapInArrow(partial, _PARTIAL).groupBy("width", "line", "share").applyInArrow(add, _PARTIAL) \
        .groupBy("width", "line").applyInArrow(add, _PARTIAL)
    lines: dict[int, dict[int, list[float]]] = {}
    for r in sums.collect():
        lines.setdefault(r.width, {})[r.line] = r.sums
    return {width: np.array([rows[i] for i in range(len(rows))]) for width, rows in lines.items()}


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """Learn from ``vectors(embedding)``, each different vector counting once, up to ``components``
    directions in which they vary most. What the driver holds depends on their length alone.

    Their scatter is factored, and the columns of the factor are rotated until orthogonal: their
    squared lengths are then the variances, and their directions the components. Vectors of
    different lengths are fitted apart; directions without variance are left out."""
    fit = stored(vectors.select(in_steps(F.col("embedding")).alias("x")).where("size(x) > 0").distinct(), "different-vectors")
    sums = fit.select(F.size("x").alias("width"), F.posexplode("x")).groupBy("width", "pos").agg(
        F.count("*").alias("count"), F.sum(F.col("col").cast("decimal(19,0)")).alias("sum"))
    counts, totals = {}, {}
    for r in sums.orderBy("width", "pos").collect():
        counts[r.width] = r["count"]
        totals.setdefault(r.width, []).append(int(r["sum"]))
    found = {w: Whitening(counts[w], totals[w], np.zeros((w, 0)), []) for w in counts}
    means = {w: f.mean for w, f in found.items()}
    for width, scatter in _scatter(fit, means).items():
        own, covariance = found[width], scatter / counts[width]
        turned = orthogonal_columns(pivoted_cholesky(covariance))
        variance = (turned ** 2).sum(0)
        main = np.argsort(-variance, kind="stable")[:components]
        own.axes = turned[:, main] / variance[main]  # a unit vector over its deviation
        own.explained = (variance[main] / np.trace(covariance)).tolist() if len(main) else []
    for width, scatter in _scatter(fit, means, {w: f.axes for w, f in found.items()}).items():
        found[width].identity_error = float(np.abs(scatter / counts[width] - np.eye(len(scatter))).max(initial=0.0))
    return found


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whiten ``vectors(vec_id, embedding)`` with what :func:`fit_whitening` learns from them.

    Returns for each vector ``vec_id, n, deviation, whitened, explained, identity_error``: how many
    different vectors were learned from; the exact squared distance, in steps, of ``n`` times the
    vector from their sum, null beyond 38 digits; its coordinates along the components; the share of
    all variance that each explains; and how far the learned vectors' covariance is from the
    identity after whitening.

    Vectors that are null or empty or hold null or non-finite entries are left out. Repeated rows
    are each whitened, other columns are ignored, a table of equal vectors has no components, and
    an empty table gives an empty result."""
    fits = fit_whitening(vectors, components)
    rows = vectors.select("vec_id", in_steps(F.col("embedding")).alias("x")).where("size(x) > 0")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, x in _by_width(batch):
                own = fits[width]
                n, size = own.count, int(np.abs(x).max()) + max(map(abs, own.sums)) // own.count + 1
                # Whole numbers of 64 bits where the result fits them, else Python's.
                kind = np.int64 if width * (2 * n * size) ** 2 < 1 << 63 else object
                far = ((n * x.astype(kind) - np.array(own.sums, kind)) ** 2).sum(1).tolist()
                whitened = (x - own.mean) @ own.axes
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(at)), pa.array([n] * len(at), pa.int64()),
                     pa.array([d if d < 10 ** 38 else None for d in far], pa.decimal128(38, 0)),
                     pa.array(list(whitened), pa.list_(pa.float64())), pa.array([own.explained] * len(at), pa.list_(pa.float64())),
                     pa.array([own.identity_error] * len(at), pa.float64())],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, n long, deviation decimal(38,0), whitened array<double>, "
                                    "explained array<double>, identity_error double")
