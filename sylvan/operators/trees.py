"""Boosted-tree ensembles as node tables, and their evaluation.

A model is a node table ``(round, cls, node, feature, threshold, default_left,
leaf, gain, cover)``: node 0 is a root, the children of node n are 2n+1 (left)
and 2n+2 (right), ``feature`` is NULL at a leaf.  A row goes left when its value
is below the threshold, both compared as 32-bit floats; a missing value (NULL or
NaN) takes the node's default branch.  The margin of class k is ``base_score``
plus the leaf values of the trees with ``cls = k``, added in round order.

Two evaluators give bit-identical margins: nested ``CASE`` expressions (kept in
the JVM and whole-stage code generation, best for small models) and a NumPy
evaluator over Arrow batches (for models too large for generated code).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    StructField,
    StructType,
)

NODE_SCHEMA = StructType(
    [
        StructField("round", IntegerType()),
        StructField("cls", IntegerType()),
        StructField("node", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("threshold", FloatType()),
        StructField("default_left", BooleanType()),
        StructField("leaf", DoubleType()),
        StructField("gain", DoubleType()),
        StructField("cover", DoubleType()),
    ]
)
NODE_COLUMNS = [f.name for f in NODE_SCHEMA.fields]

# Rows that the NumPy scorer takes at a time.
SCORE_ROWS = 4096
# Models up to this many split nodes are scored with generated expressions.
EXPRESSION_SPLITS = 120
# Largest node table a model may hold on the driver.
MAX_MODEL_NODES = 5_000_000


@dataclass
class Node:
    round: int
    cls: int
    node: int
    feature: int | None = None
    threshold: float | None = None
    default_left: bool | None = None
    leaf: float | None = None
    gain: float | None = None
    cover: float = 0.0

    def as_tuple(self):
        thr = None if self.threshold is None else float(np.float32(self.threshold))
        return (self.round, self.cls, self.node, self.feature, thr, self.default_left, self.leaf, self.gain, float(self.cover))


@dataclass
class TreeEnsemble:
    """A trained or loaded model: objective, class count, base margin and nodes."""

    objective: str
    num_class: int
    base_score: float = 0.0
    nodes: list[Node] = field(default_factory=list)

    @property
    def margins(self) -> int:
        return self.num_class if self.objective.startswith("multi:") else 1

    # ----- construction -------------------------------------------------
    @classmethod
    def from_rows(cls, objective: str, num_class: int, base_score: float, rows) -> TreeEnsemble:
        nodes = [
            Node(int(r["round"]), int(r["cls"]), int(r["node"]),
                 None if r["feature"] is None else int(r["feature"]),
                 None if r["threshold"] is None else float(r["threshold"]),
                 None if r["default_left"] is None else bool(r["default_left"]),
                 None if r["leaf"] is None else float(r["leaf"]),
                 None if r["gain"] is None else float(r["gain"]),
                 float(r["cover"] or 0.0))
            for r in rows
        ]
        return cls(objective, int(num_class), float(base_score), sorted(nodes, key=lambda n: (n.round, n.cls, n.node)))

    @classmethod
    def from_node_table(cls, nodes: DataFrame, objective: str, num_class: int, base_score: float) -> TreeEnsemble:
        """Collect a node table; it is a model, bounded by rounds x classes x 2^depth."""
        n = nodes.count()
        if n > MAX_MODEL_NODES:
            raise ValueError(f"model has {n} nodes, more than the {MAX_MODEL_NODES} a driver may hold")
        return cls.from_rows(objective, num_class, base_score, nodes.select(*NODE_COLUMNS).collect())

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([n.as_tuple() for n in self.nodes], NODE_SCHEMA)

    def trees(self) -> list[tuple[int, int, dict[int, Node]]]:
        """``(round, cls, {node: Node})`` in round, then class order."""
        out: dict[tuple[int, int], dict[int, Node]] = {}
        for n in self.nodes:
            out.setdefault((n.round, n.cls), {})[n.node] = n
        return [(r, c, out[(r, c)]) for (r, c) in sorted(out)]

    @property
    def rounds(self) -> int:
        """Number of boosting rounds, counted from 0 without gaps."""
        return max((n.round for n in self.nodes), default=-1) + 1

    @property
    def num_splits(self) -> int:
        return sum(1 for n in self.nodes if n.feature is not None)

    @property
    def num_features(self) -> int:
        used = [n.feature for n in self.nodes if n.feature is not None]
        return (max(used) + 1) if used else 0

    # ----- expression evaluator -----------------------------------------
    def margin_columns(self, values: list[Column]) -> list[Column]:
        """One margin column per class, from feature columns (double, NaN or NULL missing)."""
        x32 = [v.cast("float") for v in values]
        per_class: list[list[Column]] = [[] for _ in range(self.margins)]
        for _, c, tree in self.trees():
            per_class[c].append(tree_value_expr(tree, x32))
        out = []
        for k in range(self.margins):
            out.append(reduce(lambda a, b: a + b, per_class[k], F.lit(float(self.base_score))))
        return out

    # ----- array evaluator ----------------------------------------------
    def packed(self) -> PackedTrees:
        return PackedTrees.build(self)


def tree_value_expr(tree: dict[int, Node], x32: list[Column], node: int = 0) -> Column:
    """Leaf value reached by a row, as a nested ``CASE`` over float feature columns."""
    n = tree.get(node)
    if n is None:
        return F.lit(0.0)
    if n.feature is None:
        return F.lit(float(n.leaf or 0.0))
    x = x32[n.feature] if n.feature < len(x32) else F.lit(None).cast("float")
    # A split without a threshold sends no present value left ("x < NULL" is not
    # true); a NULL default branch is not left either.
    below = F.lit(False) if n.threshold is None else x < F.lit(float(np.float32(n.threshold))).cast("float")
    go_left = F.when(x.isNull() | F.isnan(x), F.lit(bool(n.default_left))).otherwise(below)
    return F.when(go_left, tree_value_expr(tree, x32, 2 * node + 1)).otherwise(tree_value_expr(tree, x32, 2 * node + 2))


@dataclass
class PackedTrees:
    """Trees as padded arrays (tree x node position), for vectorised evaluation."""

    feature: np.ndarray
    threshold: np.ndarray
    default_left: np.ndarray
    leaf: np.ndarray
    cls: np.ndarray
    depth: int
    base: float
    margins: int

    @classmethod
    def build(cls, model: TreeEnsemble) -> PackedTrees:
        trees = model.trees()
        width = max((max(t.keys()) for _, _, t in trees), default=0) + 1
        t_count = max(len(trees), 1)
        feature = np.full((t_count, width), -1, dtype=np.int32)
        threshold = np.zeros((t_count, width), dtype=np.float32)
        default_left = np.zeros((t_count, width), dtype=bool)
        leaf = np.zeros((t_count, width), dtype=np.float64)
        classes = np.zeros(t_count, dtype=np.int32)
        for i, (_, c, tree) in enumerate(trees):
            classes[i] = c
            for pos, n in tree.items():
                if n.feature is not None:
                    feature[i, pos] = n.feature
                    threshold[i, pos] = np.float32(n.threshold)
                    default_left[i, pos] = bool(n.default_left)
                else:
                    leaf[i, pos] = float(n.leaf or 0.0)
        # The levels that have splits.
        depth = int(np.log2(2 * np.flatnonzero((feature >= 0).any(axis=0)).max(initial=-1) + 3))
        if not trees:
            leaf[:] = 0.0
        return cls(feature, threshold, default_left, leaf, classes, depth, float(model.base_score), model.margins)

    def evaluate(self, x: np.ndarray) -> np.ndarray:
        """Margins ``(rows, margins)`` for a float64 matrix in which NaN is missing."""
        return make_evaluator(self)(x)


def make_evaluator(packed: PackedTrees):
    """A self-contained NumPy function ``x -> margins`` over the packed trees.

    It closes over plain arrays only, so it can be shipped to executors without
    the package being importable there.
    """
    classes, depth, base, margins = packed.cls, packed.depth, packed.base, packed.margins
    trees, width = len(packed.leaf), 2 ** (depth + 1) - 1
    pad = lambda values, fill: np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))), constant_values=fill)[:, :width]
    feature, threshold, default_left, leaf = pad(packed.feature, -1), pad(packed.threshold, 0), pad(packed.default_left, False), pad(packed.leaf, 0.0)
    # Leaves reach down to the last level, so that every row takes the same number of steps.
    for level in range(depth):
        nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
        for child in (2 * nodes + 1, 2 * nodes + 2):
            leaf[:, child] = np.where(feature[:, nodes] < 0, leaf[:, nodes], leaf[:, child])
            feature[:, child] = np.where(feature[:, nodes] < 0, -1, feature[:, child])
    # A value is below the k-th threshold of its feature if at most k of them are at or below it.
    used = np.unique(feature[feature >= 0])
    cuts = [np.unique(threshold[(feature == f) & ~np.isnan(threshold)]) for f in used]
    most = max(map(len, cuts), default=0) + 1
    # Each feature has two places in a row: missing values come first in one of them and last in the other.
    place, cut = np.zeros(feature.shape, np.int32), np.full(feature.shape, -1, np.int32)
    for i, (f, own) in enumerate(zip(used, cuts)):
        at = feature == f
        place[at] = 2 * i + default_left[at]
        known = at & ~np.isnan(threshold)
        cut[known] = np.searchsorted(own, threshold[known])

    def evaluate(x):
        # Blocks of rows bound the memory.
        if len(x) > SCORE_ROWS:
            return np.concatenate([evaluate(x[i : i + SCORE_ROWS]) for i in range(0, len(x), SCORE_ROWS)])
        n, columns = x.shape[0], max(1, 2 * len(used))
        out = np.full((margins, n), base, dtype=np.float64)
        ranks = np.empty((n, columns), np.int64)
        for i, (f, own) in enumerate(zip(used, cuts)):
            values = x[:, f].astype(np.float32) if f < x.shape[1] else np.full(n, np.nan, np.float32)
            rank, missing = np.searchsorted(own, values, side="right"), np.isnan(values)
            ranks[:, 2 * i], ranks[:, 2 * i + 1] = np.where(missing, most, rank), np.where(missing, -2, rank)
        flat, first = ranks.ravel(), np.arange(n) * columns
        for t in range(trees):
            node = np.zeros(n, np.int64)
            for level in range(depth):
                if level == 0:
                    left = ranks[:, place[t, 0]] <= cut[t, 0]
                else:
                    left = flat.take(first + place[t].take(node)) <= cut[t].take(node)
                node = 2 * node + 2 - left
            out[classes[t]] += leaf[t].take(node)
        return np.ascontiguousarray(out.T)

    return evaluate
