"""Whitening of vectors: shifted by their mean, turned to their principal components, scaled to variance one.

Sums and covariance come from two passes over the vectors.  Components are whole numbers, taken relative
to a whole number near their mean before they are multiplied, so that every sum is exact and neither
partitioning nor retries change a digit.  Only the covariance, of one number per pair of dimensions, reaches
the driver, where its largest eigenvectors are found (see ``eigen``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm import eigen

# Vectors that a task multiplies at a time.
ROWS = 4096


@dataclass
class Whitening:
    """A fitted whitening of vectors with ``len(sums)`` dimensions.

    ``sums`` are those of the scaled whole numbers over all ``n`` vectors.  ``axes`` holds one
    unit vector per column, by falling ``variances``.  Components without variance have none.
    """

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    components: int

    @property
    def explained(self) -> list[float | None]:
        """Each component's share of the whole variance; None if there is none at all."""
        rest = [0.0] * (self.components - len(self.variances))
        return [v / self.total_variance for v in self.variances.tolist()] + rest if self.total_variance > 0 else [None] * self.components


def usable(vector: Column) -> Column:
    """Whether a vector holds components, all of them finite."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(wide) > 0), F.lit(False))


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """floor(scale * x) of all vectors, one per row; they have the same length."""
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def _summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], scale: float) -> np.ndarray:
    """Sum a matrix over all vectors: each task adds up its own, then equal rows of the matrices meet."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                one = part(whole_numbers(batch.column(vector)[start : start + ROWS], scale))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "line"])

    def meet(lines: pa.Table) -> pa.Table:
        held = np.asarray(lines["line"].combine_chunks().flatten()).reshape(lines.num_rows, -1)
        return pa.table({"row": lines["row"][:1], "line": pa.array([held.sum(0)])})

    schema = "row bigint, line array<double>"
    lines = rows.select(vector).mapInArrow(add, schema).groupBy("row").applyInArrow(meet, schema).collect()
    return np.array([r["line"] for r in sorted(lines, key=lambda r: r["row"])])


def fit(rows: DataFrame, vector: str, components: int, scale: float = 64.0) -> Whitening:
    """Fit on all vectors of ``rows``, which are usable and of one length."""
    sums = _summed(rows, vector, lambda x: np.concatenate((x.sum(0), [len(x)]))[None], scale)
    if not len(sums):
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0)
    n, sums = int(sums[0, -1]), [int(s) for s in sums[0, :-1]]
    # Whole numbers close to the means keep the products small and exact.
    near = [(2 * s + n) // (2 * n) for s in sums]
    shift = np.array(near, float)
    products = _summed(rows, vector, lambda x: (x - shift).T @ (x - shift), scale)
    off = np.array([(s - c * n) / n for s, c in zip(sums, near)])
    covariance = products / n - np.outer(off, off)
    total = float(np.trace(covariance))
    least = 8 * len(sums) * np.finfo(float).eps * total
    components = min(components, len(sums))
    variances, axes = eigen.largest(covariance, components, least)
    return Whitening(n, sums, variances, axes, total, components)


def whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Whitened components of scaled whole numbers, one vector per row; NaN where a component has no variance."""
    # Whole and remaining parts of the mean are taken off one after the other, which keeps every digit.
    mean = np.array([s // model.n for s in model.sums], float)
    rest = np.array([s % model.n / model.n for s in model.sums])
    out = np.full((len(x), model.components), np.nan)
    out[:, : len(model.variances)] = (x - mean - rest) @ (model.axes / np.sqrt(model.variances))
    return out


def deviations(model: Whitening, x: np.ndarray) -> list[int]:
    """Sum over dimensions of (n * x - sum) squared, exactly."""
    off = x - np.array([s // model.n for s in model.sums], float)
    if np.abs(off).max(initial=0.0) * model.n < 2.0**31 / np.sqrt(x.shape[1]) / 2:
        whole = off.astype(np.int64) * model.n - np.array([s % model.n for s in model.sums])
        return (whole * whole).sum(1).tolist()
    return [sum((int(v) * model.n - s) ** 2 for v, s in zip(row, model.sums)) for row in x]


def identity_error(rows: DataFrame, vector: str, model: Whitening, scale: float = 64.0) -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity, measured on all of them."""
    used = len(model.variances)
    if not used:
        return None
    products = _summed(rows, vector, lambda x: (w := whitened(model, x)[:, :used]).T @ w, scale)
    return float(np.abs(products / model.n - np.eye(used)).max())


def common_length(df: DataFrame, vector: str) -> DataFrame:
    """The rows with usable vectors of the most frequent length, the longer one on ties."""
    rows = df.where(usable(F.col(vector)))
    most = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (most["n"] if most else 0))


def whiten(
    df: DataFrame, components: int = 32, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, Whitening]:
    """Whiten floor(scale * x) of every vector; returns a table and the fitted model.

    The table has ``key``, ``whitened`` (a list of up to ``components`` numbers, NULL for those
    without variance) and ``deviation`` (sum of squares of n * x - sum, exact; NULL beyond 38 digits).

    Vectors that are NULL, empty, or hold NULL or non-finite components take no part, nor do those
    whose length is not the most frequent one.  Rows with NULL or equal keys are kept one by one.
    Other columns are left out.  An empty table gives an empty one.
    """
    rows = common_length(df.select(F.col(key), F.col(vector).cast("array<double>").alias("__vector")), "__vector")
    model = fit(rows, "__vector", components, scale)

    def run(vectors: pa.Array) -> pa.Array:
        values, off = [], []
        for start in range(0, len(vectors), ROWS):
            x = whole_numbers(vectors[start : start + ROWS], scale)
            values.append(whitened(model, x))
            off += [d if d < 10**38 else None for d in deviations(model, x)]
        flat = np.concatenate(values).ravel() if values else np.zeros(0)
        offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * model.components)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(flat, mask=np.isnan(flat))), pa.array(off, pa.decimal128(38, 0))],
            ["whitened", "deviation"],
        )

    result = F.arrow_udf(run, "struct<whitened:array<double>,deviation:decimal(38,0)>")("__vector")
    return rows.select(F.col(key), result.alias("__result")).select(key, "__result.whitened", "__result.deviation"), model
