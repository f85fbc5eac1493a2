"""Which feature moved a score how far: Shapley values of single predictions.

The value of a tree when only some features are known follows the row's branch at splits on
those, and elsewhere takes the mean of both children, weighted by their cover.  A feature's Shapley
value is what it adds on average over all orders in which the features can become known.

No order is tried out.  A leaf's share of a feature j is its value times ``(o_j - z_j)`` times the
integral from 0 to 1 of the product of ``z_i (1 - t) + o_i t`` over the path's other features i, where
``o_i`` tells whether the row stays on the path at splits on i, and ``z_i`` is the share of cover that does.
The integrand is a polynomial, so a few points of Gauss-Legendre quadrature give it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sylvan.operators.trees import Node, TreeEnsemble

# Rows that are explained at a time.
ROWS = 2048


@dataclass
class Path:
    """A leaf of a tree: its value, and for each feature tested on the way the share of cover that
    stays on the path and the tests passed, as (threshold, default_left, left)."""

    value: float
    shares: dict[int, float]
    tests: dict[int, list[tuple[float, bool, bool]]]


def paths(tree: dict[int, Node], node: int = 0) -> list[Path]:
    """All leaves below a node; an absent node is a leaf of value 0."""
    at = tree.get(node)
    if at is None or at.feature is None:
        return [Path(float(at.leaf or 0.0) if at else 0.0, {}, {})]
    cover = [float(tree[k].cover or 0.0) if k in tree else 0.0 for k in (2 * node + 1, 2 * node + 2)]
    total = sum(cover)
    threshold = float("nan") if at.threshold is None else float(np.float32(at.threshold))
    out = []
    for side in (0, 1):
        for path in paths(tree, 2 * node + 1 + side):
            share = cover[side] / total if total > 0 else 0.5
            path.shares[at.feature] = path.shares.get(at.feature, 1.0) * share
            path.tests.setdefault(at.feature, []).append((threshold, bool(at.default_left), side == 0))
            out.append(path)
    return out


def expected_value(tree: dict[int, Node]) -> float:
    """A tree's value when no feature is known."""
    return sum(path.value * float(np.prod(list(path.shares.values()))) for path in paths(tree))


def bias(model: TreeEnsemble) -> float:
    """The first margin when no feature is known."""
    return float(model.base_score) + sum(expected_value(tree) for _, cls, tree in model.trees() if cls == 0)


def _add(path: Path, x: np.ndarray, out: np.ndarray) -> None:
    """Add one leaf's share of every feature on its path to ``out``, for all rows of ``x``."""
    features = list(path.shares)
    known = np.empty((len(features), len(x)))
    for i, f in enumerate(features):
        value = x[:, f] if f < x.shape[1] else np.full(len(x), np.nan, np.float32)
        stays = np.ones(len(x), bool)
        for threshold, default_left, left in path.tests[f]:
            with np.errstate(invalid="ignore"):
                stays &= np.where(np.isnan(value), default_left, value < np.float32(threshold)) == left
        known[i] = stays
    unknown = np.array([path.shares[f] for f in features])[:, None]
    points, weights = np.polynomial.legendre.leggauss(len(features) // 2 + 1)
    sums = np.zeros_like(known)
    for t, weight in zip((points + 1) / 2, weights / 2):
        factors = unknown * (1 - t) + known * t
        # Products of all factors but one, from those before it and those after it.
        before, after = np.ones_like(factors), np.ones_like(factors)
        np.cumprod(factors[:-1], axis=0, out=before[1:])
        after[:-1] = np.cumprod(factors[:0:-1], axis=0)[::-1]
        sums += weight * before * after
    out[:, features] += (path.value * (known - unknown) * sums).T


def contributions(model: TreeEnsemble, values: list[Column]) -> Column:
    """One Shapley value per feature of the model's first margin, as ``array<double>``.

    ``values`` are double feature columns in the model's order; NULL and NaN are missing.  The values and
    ``bias(model)`` add up to the margin.
    """
    leaves = [path for _, cls, tree in model.trees() if cls == 0 for path in paths(tree) if path.value and path.shares]
    width = max([len(values), *(f + 1 for path in leaves for f in path.shares)])

    def explain(*columns: pa.Array) -> pa.Array:
        x = np.stack([c.to_numpy(zero_copy_only=False).astype(np.float32) for c in columns], axis=1)
        out = np.zeros((len(x), width))
        for start in range(0, len(x), ROWS):
            for path in leaves:
                _add(path, x[start : start + ROWS], out[start : start + ROWS])
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(columns))
        return pa.ListArray.from_arrays(offsets, pa.array(out[:, : len(columns)].ravel()))

    return F.arrow_udf(explain, "array<double>")(*[F.coalesce(v.cast("double"), F.lit(float("nan"))) for v in values])
