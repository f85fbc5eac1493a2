"""The numeric core of tree training: gradients, dense histograms and the split search.

Training rows are kept in blocks, one table row for some thousand of them, whose columns hold
the binned features, labels, weights and margins as arrays.  A task adds up the gradients of its
rows per tree, node, feature and bin in dense arrays, so it sends on no more numbers than the
histogram has cells, however many rows it read.

Features with few bins are bundled: a row has one code for all of them, which stands for their bins together.
A bundle is added up at once, and the sums of its features are taken from it at the end.

Sums are exact, so neither partitioning nor the order of partial sums changes a model.  A
row's gradient is rounded to a whole number of small units, and a sum is kept as two integers,
``high * 2**32 + low``.

The best split has the largest gain
``1/2 [T(GL)^2/(HL+lambda) + T(GR)^2/(HR+lambda) - T(G)^2/(H+lambda)] - gamma`` with
``T(G) = sign(G) max(|G| - alpha, 0)``; ties go to the lowest feature, then the lowest cut,
then to missing values going left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from sylvan.operators.histogram import SplitParams

# Code of a missing value among the bins.
MISSING = 0xFFFF
HALF = 32
# Training rows in a block.
BLOCK_ROWS = 1 << 14
# Codes that a bundle of several features may have.
BUNDLE_CODES = 600
HISTOGRAM = "tree int, node int, cells binary, sums binary"
SPLITS = (
    "tree int, node int, G double, H double, f int, k int, default_left boolean, gain double, "
    "GL double, HL double, GR double, HR double"
)


def encode(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Bins of 32-bit floats: the number of cuts at or below a value; NaN is missing."""
    return np.where(np.isnan(values), MISSING, np.searchsorted(cuts, values, side="right")).astype("<u2")


def whole_units(x: np.ndarray, weight: np.ndarray, unit: float, weight_unit: float) -> np.ndarray:
    """Weighted gradients as whole numbers of units, still as doubles (under 2**53)."""
    return np.rint(np.floor(x * unit + 0.5) * (weight * weight_unit))


def times(x: np.ndarray, n: np.ndarray, less: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """``x * n - less`` for whole numbers: as doubles where these are exact, else as high and low halves.

    ``less`` is given in halves.
    """
    if less is None:
        product = x * n
        if np.abs(product).max(initial=0.0) < 2.0**53:
            return product
        less = (0, 0)
    whole, n = x.astype(np.int64), n.astype(np.int64)
    low = (whole & (2**HALF - 1)) * n - less[1]
    return (whole >> HALF) * n - less[0] + (low >> HALF), low & (2**HALF - 1)


def add_exactly(
    cells: np.ndarray, values: np.ndarray | tuple[np.ndarray, np.ndarray], size: int, largest: float | None = None
) -> tuple[np.ndarray | int, np.ndarray]:
    """Sums per cell, as high and low halves, of whole numbers given as doubles or in halves.

    Sums that doubles hold exactly are left whole in the low half.  ``largest`` is the largest absolute value, if known.
    """
    if isinstance(values, tuple):
        high, low = (np.bincount(cells, half, size).astype(np.int64) for half in values)
        return high, low
    if (np.abs(values).max(initial=0.0) if largest is None else largest) * len(values) < 2.0**53:
        return 0, np.bincount(cells, values, size).astype(np.int64)
    high = np.floor(values / 2.0**HALF)
    low = np.bincount(cells, values - high * 2**HALF, size).astype(np.int64)
    return np.bincount(cells, high, size).astype(np.int64), low


def carry(sums: np.ndarray) -> None:
    """Move what exceeds the low halves, every second row, to the high halves above them."""
    sums[0::2] += sums[1::2] >> HALF
    sums[1::2] &= 2**HALF - 1


def draws(keys: np.ndarray, rnd: int) -> np.ndarray:
    """A number below 2**32 for every row key and round: the low half of xxHash64 of the round, seeded with the key."""
    one, two, three, five = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    with np.errstate(over="ignore"):
        h = (keys.view(np.uint64) + (five + np.uint64(4))) ^ (np.uint64(rnd) * one)
        h = (h << np.uint64(23) | h >> np.uint64(41)) * two + three
        h = (h ^ h >> np.uint64(33)) * two
        h = (h ^ h >> np.uint64(29)) * three
        return (h ^ h >> np.uint64(32)) & np.uint64(2**32 - 1)


def real(high: np.ndarray, low: np.ndarray, unit: float) -> np.ndarray:
    """Exact sums as the nearest doubles, in real units."""
    high, low = high + (low >> HALF), low & (2**HALF - 1)
    return (high * 2.0**HALF + low) / unit


def gradients(objective: str, margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss by each margin, one column per class."""
    if objective == "reg:squarederror":
        return margins - y[:, None], np.ones_like(margins)
    if objective == "binary:logistic":
        p = 1.0 / (1.0 + np.exp(-margins))
        return p - y[:, None], np.maximum(p * (1.0 - p), 1e-16)
    exps = np.exp(margins - margins.max(axis=1, keepdims=True))
    total = exps[:, 0].copy()
    for k in range(1, exps.shape[1]):
        total += exps[:, k]
    p = exps / total[:, None]
    return p - (y[:, None] == np.arange(p.shape[1])), np.maximum(2.0 * p * (1.0 - p), 1e-16)


@dataclass
class Shape:
    """A tree as far as it has grown, in arrays by node position; ``feature`` is -1 where a node has no split."""

    feature: np.ndarray = field(default_factory=lambda: np.full(1, -1, np.int32))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    default_left: np.ndarray = field(default_factory=lambda: np.zeros(1, bool))
    leaf: np.ndarray = field(default_factory=lambda: np.zeros(1))
    steps: int = 0

    def split(self, node: int, feature: int, cut: int, default_left: bool) -> None:
        if 2 * node + 2 >= len(self.feature):
            more = len(self.feature) + 1
            self.feature = np.concatenate((self.feature, np.full(more, -1, np.int32)))
            self.cut = np.concatenate((self.cut, np.zeros(more, np.int32)))
            self.default_left = np.concatenate((self.default_left, np.zeros(more, bool)))
            self.leaf = np.concatenate((self.leaf, np.zeros(more)))
            self.steps += 1
        self.feature[node], self.cut[node], self.default_left[node] = feature, cut, default_left


@dataclass
class Growing:
    """One tree of a round: its place among all margins, its model's settings and its open nodes.

    ``drawn`` is the place of its model's row sample in the blocks, if it learns from a sample.
    """

    shape: Shape
    model: int
    cls: int
    first_feature: int = 0
    held_out: int | None = None
    drawn: int | None = None
    open: list[int] = field(default_factory=lambda: [0])


@dataclass
class Bundles:
    """How features share codes: the bundle of each feature, its stride in the code and its number of bins."""

    bundle: np.ndarray
    stride: np.ndarray
    width: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, cuts: list[list[float]], view: int) -> Bundles:
        """Bundle neighbouring features; each ``view`` of them is apart.  Bin 0 is for missing values."""
        width = np.array([len(c) + 2 for c in cuts], np.int64)
        # With thousands of features the sums of bundles would take more room than they save time.
        most = min(BUNDLE_CODES, (1 << 17) // max(view, 1))
        bundle, stride, sizes = [], [], []
        for start in range(0, len(cuts), max(view, 1)):
            first = len(sizes)
            for w in width[start : start + view].tolist():
                own = next((b for b in range(max(first, len(sizes) - 8), len(sizes)) if sizes[b] * w <= most), None)
                if own is None:
                    own = len(sizes)
                    sizes.append(1)
                bundle.append(own)
                stride.append(sizes[own])
                sizes[own] *= w
        return cls(np.array(bundle, np.int64), np.array(stride, np.int64), width, sizes)

    def codes(self, bins: list[np.ndarray], rows: int) -> np.ndarray:
        """One array of codes per bundle, from one array of bins per feature."""
        out = np.zeros((len(self.sizes), rows), "<i4")
        for own, stride, values in zip(self.bundle, self.stride, bins):
            out[own] += np.where(values == MISSING, 0, values + 1) * stride
        return out

    @property
    def kind(self) -> str:
        """The type of the codes in a block."""
        return "<u2" if max(self.sizes, default=0) <= 1 << 16 else "<i4"

    def bins_of(self, feature: int) -> np.ndarray:
        """The feature's bin, 0 if missing, for every code of its bundle."""
        return np.arange(self.sizes[self.bundle[feature]]) // self.stride[feature] % self.width[feature]


class Router:
    """Finds the node that each row of a block reaches in a tree."""

    def __init__(self, shape: Shape, bundles: Bundles, first_feature: int):
        split = np.flatnonzero(shape.feature >= 0)
        self.steps = shape.steps
        if not self.steps:
            return
        self.bundle = bundles.bundle[np.where(shape.feature < 0, shape.feature[0], shape.feature) + first_feature]
        self.codes = max(bundles.sizes[b] for b in set(self.bundle.tolist()))
        # The next node by node and code; leaves and open nodes lead to themselves.
        after = np.repeat(np.arange(len(shape.feature))[:, None], self.codes, axis=1)
        for node in split:
            bins = bundles.bins_of(shape.feature[node] + first_feature)
            left = np.where(bins == 0, shape.default_left[node], bins <= shape.cut[node] + 1)
            after[node, : len(bins)] = 2 * node + 2 - left
        self.after = after.ravel()

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        n = codes.shape[1]
        if not self.steps:
            return np.zeros(n, np.int64)
        # All rows start at the root, so they read the same bundle.
        node = self.after[codes[self.bundle[0]]]
        flat, rows, start = codes.ravel(), np.arange(n), self.bundle * n
        for _ in range(self.steps - 1):
            node = self.after[node * self.codes + flat[start[node] + rows]]
        return node


def numbers(values: np.ndarray) -> bytes:
    """Numbers as bytes: one byte each where all are small and whole, else doubles."""
    small = values.astype("i1") if len(values) and np.abs(values).max() < 128 else None
    return (small if small is not None and (small == values).all() else values.astype("<f8")).tobytes()


def array_of(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, "i1" if len(data) == rows else "<f8").astype(np.float64, copy=False)


def run_starts(rows: pa.Table) -> np.ndarray:
    """The positions of rows that differ from the one before."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for column in rows.columns:
        column = column.combine_chunks()
        values = (column.flatten() if pa.types.is_list(column.type) else column).to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        new[1:] |= (values[1:] != values[:-1]).any(axis=1)
    return np.flatnonzero(new)


def blocks(
    batches: Iterator[pa.RecordBatch], bundles: Bundles, block: int, columns: list[str], base: float, margins: int, runs: bool = False
) -> Iterator[pa.RecordBatch]:
    """Pack rows with bundle codes ``b0, b1, ...`` into blocks of up to ``block`` rows with the given ``columns``.

    Rows without a margin start with ``base`` in each of ``margins``.  With ``runs``, neighbours that differ in nothing but
    their row key become one row with their number ``n``; the block keeps all their keys.
    """

    def pack(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        if runs:
            keys, starts = rows["rk"].to_numpy(), run_starts(rows.drop_columns("rk"))
            ends = np.append(starts[1:], rows.num_rows)
            rows = rows.take(pa.array(starts)).append_column("n", pa.array(ends - starts)).combine_chunks()
        for start in range(0, rows.num_rows, block):
            part = rows.slice(start, block)
            value = lambda name: part[name].to_numpy()
            out = {}
            for name in columns:
                if name == "codes":
                    codes = np.array([value(f"b{i}") for i in range(len(bundles.sizes))]).reshape(-1, part.num_rows)
                    out[name] = codes.astype(bundles.kind).tobytes()
                elif name == "margin" and name in part.column_names:
                    own = part[name].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
                    out[name] = np.ascontiguousarray(own.T).tobytes()
                elif name == "margin":
                    out[name] = np.full(part.num_rows * margins, base).tobytes()
                elif name == "past":
                    out[name] = b""
                elif name == "rk" and runs:
                    out[name] = keys[starts[start] : ends[start + part.num_rows - 1]].astype("<i8").tobytes()
                else:
                    out[name] = value(name).astype("<i8").tobytes() if name in ("rk", "y_high", "y_low") else numbers(value(name))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.num_rows], pa.int32()), *(pa.array([out[c]], pa.binary()) for c in columns)], ["size", *columns]
            )

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= (16 if runs else 4) * block:
            yield from pack(held)
            held, n = [], 0
    if n:
        yield from pack(held)


@dataclass
class Block:
    """The columns of a block as arrays; codes have a row per bundle, margins one per model and class.

    A row may stand for ``n`` equal ones; ``rk`` then has the keys of all of them, in order.  ``labels`` are the sums of
    their labels in halves, where these differ.  ``drawn`` says, per sampling rate, how many of the equal rows the round draws.
    """

    codes: np.ndarray
    y: np.ndarray | None
    w: np.ndarray
    n: np.ndarray | None
    margin: np.ndarray
    fold: np.ndarray | None
    rk: np.ndarray | None
    labels: tuple[np.ndarray, np.ndarray] | None
    drawn: np.ndarray | None

    @classmethod
    def all_of(cls, rows: pa.RecordBatch, bundles: Bundles) -> Iterator[Block]:
        for row in range(rows.num_rows):
            size = rows.column("size")[row].as_py()
            data = {name: rows.column(name)[row].as_buffer() for name in rows.schema.names if name != "size"}
            number = lambda name: array_of(data[name], size) if name in data else None
            yield cls(
                np.frombuffer(data["codes"], bundles.kind).reshape(-1, size), number("y"), number("w"), number("n"),
                np.frombuffer(data["margin"], "<f8").reshape(-1, size), number("fold"),
                np.frombuffer(data["rk"], "<i8") if "rk" in data else None,
                tuple(np.frombuffer(data[c], "<i8") for c in ("y_high", "y_low")) if "y_high" in data else None,
                np.frombuffer(data["drawn"], "<i4").reshape(-1, size) if "drawn" in data else None,
            )

    def draw(self, below: list[int], rnd: int) -> bytes:
        """The column ``drawn`` for a round, which draws the row keys whose number is ``below`` that of a sampling rate."""
        numbers, counts = draws(self.rk, rnd), []
        for bound in below:
            drawn = (numbers < bound).astype("<i4")
            counts.append(drawn if self.n is None else np.add.reduceat(drawn, (np.cumsum(self.n) - self.n).astype(np.int64)))
        return np.array(counts, "<i4").tobytes()


def first_draws(batches: Iterator[pa.RecordBatch], bundles: Bundles, below: list[int], rnd: int) -> Iterator[pa.RecordBatch]:
    """Add the rows that round ``rnd`` draws."""
    for rows in batches:
        drawn = [part.draw(below, rnd) for part in Block.all_of(rows, bundles)]
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(drawn, pa.binary())], [*rows.schema.names, "drawn"])


def histograms(
    batches: Iterator[pa.RecordBatch], trees: list[Growing], objective: str, classes: int, features: int, bins: int,
    units: tuple[float, float], weight_unit: float, bundles: Bundles,
) -> Iterator[pa.RecordBatch]:
    """The task's sums of gradients and hessians for every open node; empty cells are left out.

    ``units`` are those of gradients and of hessians.
    """
    growing = [(i, t) for i, t in enumerate(trees) if t.open]
    routers = {i: Router(t.shape, bundles, t.first_feature) for i, t in growing}
    own_bundles = {i: sorted(set(bundles.bundle[t.first_feature : t.first_feature + features].tolist())) for i, t in growing}
    # Rows outside the open nodes are added to one more node, which is dropped.
    sums = {i: {b: np.zeros((4, (len(t.open) + 1) * bundles.sizes[b]), np.int64) for b in own_bundles[i]} for i, t in growing}
    places, added = {}, 0
    for i, t in growing:
        places[i] = np.full(len(t.shape.feature), len(t.open))
        places[i][t.open] = np.arange(len(t.open))
    for rows in batches:
        for part in Block.all_of(rows, bundles):
            known, derived = None, (None, None)
            for i, tree in growing:
                if tree.model != known:
                    known = tree.model
                    # Where labels were added up, they are taken from the sums below.
                    y = np.zeros(part.codes.shape[1]) if part.labels else part.y
                    derived = gradients(objective, part.margin[known * classes : (known + 1) * classes].T, y)
                at = places[i][routers[i](part.codes)]
                if tree.held_out is not None:
                    at[part.fold == tree.held_out] = len(tree.open)
                n = part.n
                if tree.drawn is not None and n is None:
                    at[part.drawn[tree.drawn] == 0] = len(tree.open)
                elif tree.drawn is not None:
                    n = part.drawn[tree.drawn]
                whole = [whole_units(x[:, tree.cls], part.w, unit, weight_unit) for x, unit in zip(derived, units)]
                if n is not None:
                    whole = [times(whole[0], n, part.labels), times(whole[1], n)]
                largest = [None if isinstance(x, tuple) else float(np.abs(x).max()) for x in whole]
                for b, own in sums[i].items():
                    cells = at * bundles.sizes[b] + part.codes[b]
                    for row, values in enumerate(whole):
                        high, low = add_exactly(cells, values, own.shape[1], largest[row])
                        if isinstance(high, np.ndarray):
                            own[2 * row] += high
                        own[2 * row + 1] += low
            added += 1
            if added % 512 == 0:
                # Before the low halves can overflow.
                for own in (own for of_tree in sums.values() for own in of_tree.values()):
                    carry(own)
    for own in (own for of_tree in sums.values() for own in of_tree.values()):
        carry(own)
    out: list[tuple] = []
    for i, tree in growing:
        for n, node in enumerate(tree.open):
            one = np.zeros((4, features, bins), np.int64)
            for f in range(features):
                g = tree.first_feature + f
                size, stride, width = bundles.sizes[bundles.bundle[g]], bundles.stride[g], bundles.width[g]
                cells = sums[i][bundles.bundle[g]][:, n * size : (n + 1) * size]
                one[:, f, :width] = cells.reshape(4, -1, width, stride).sum(axis=(1, 3))
            carry(one)
            one = one.reshape(4, -1)
            filled = np.flatnonzero(one.any(axis=0))
            if len(filled):
                out.append((i, node, filled.astype("<i4").tobytes(), one[:, filled].astype("<i8").tobytes()))
    if out:
        tree, node, cells, values = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [pa.array(tree, pa.int32()), pa.array(node, pa.int32()), pa.array(cells, pa.binary()), pa.array(values, pa.binary())],
            ["tree", "node", "cells", "sums"],
        )


def best_splits(
    parts: pa.Table, cuts: dict[int, np.ndarray], allowed: dict[int, np.ndarray], params: dict[int, SplitParams],
    features: int, bins: int, units: tuple[float, float],
) -> pa.Table:
    """Add up partial histograms and find each node's best split.

    ``cuts`` holds the number of cuts per feature, ``allowed`` the flags of the features a split may use,
    both by tree.  ``f`` is NULL for nodes without a valid split.
    """
    nodes: dict[tuple[int, int], np.ndarray] = {}
    for tree, node, cells, sums in zip(*(parts[c].to_pylist() for c in ("tree", "node", "cells", "sums"))):
        total = nodes.setdefault((tree, node), np.zeros((4, features * bins), np.int64))
        total[:, np.frombuffer(cells, "<i4")] += np.frombuffer(sums, "<i8").reshape(-1, len(cells) // 4)[:4]
    out = [(*key, *_search(total.reshape(4, features, bins), cuts[key[0]], allowed[key[0]], params[key[0]], units)) for key, total in nodes.items()]
    names = [column.split()[0] for column in SPLITS.split(", ")]
    kinds = {"int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
    columns = list(zip(*out)) if out else [()] * len(names)
    return pa.table({n: pa.array(c, kinds[s.split()[1]]) for n, s, c in zip(names, SPLITS.split(", "), columns)})


def _search(total: np.ndarray, cuts: np.ndarray, allowed: np.ndarray, p: SplitParams, units: tuple[float, float]) -> tuple:
    def score(g, h):
        if p.alpha:
            g = np.sign(g) * np.maximum(np.abs(g) - p.alpha, 0.0)
        return g * g / (h + p.reg_lambda)

    # Sums over all bins of any one feature are those of the node.
    whole = total[:, 0].sum(axis=1)
    G, H = (float(real(whole[i], whole[i + 1], units[i // 2])) for i in (0, 2))
    # Left sums by feature, cut and whether missing values go left.
    left = np.cumsum(total[:, :, 1:], axis=2)[:, :, :-1, None]
    left = np.concatenate((left + total[:, :, :1, None], left), axis=3)
    right = whole[:, None, None, None] - left
    GL, HL, GR, HR = (real(side[i], side[i + 1], units[i // 2]) for side in (left, right) for i in (0, 2))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 0.5 * (score(GL, HL) + score(GR, HR) - score(np.float64(G), np.float64(H))) - p.gamma
    valid = (HL >= p.min_child_weight) & (HR >= p.min_child_weight) & (gain > 0)
    valid &= ((np.arange(gain.shape[1]) < cuts[:, None]) & allowed[:, None])[:, :, None]
    gain = np.where(valid, gain, -np.inf)
    best = np.unravel_index(int(gain.argmax()), gain.shape) if gain.size else None
    if best is None or gain[best] == -np.inf:
        return (G, H, *[None] * 8)
    return (G, H, int(best[0]), int(best[1]), best[2] == 0, *(float(x[best]) for x in (gain, GL, HL, GR, HR)))


def advance(
    batches: Iterator[pa.RecordBatch], trees: list[Growing], classes: int, bundles: Bundles, remember: int, below: list[int], rnd: int
) -> Iterator[pa.RecordBatch]:
    """Add the finished trees' leaf values to the margins, and draw the rows of the next round ``rnd``.

    The column ``past``, if there is one, collects the margins of held-out rows over up to ``remember`` rounds; then it
    starts afresh.
    """
    routers = [Router(t.shape, bundles, t.first_feature) for t in trees]
    for rows in batches:
        margins, past, drawn = [], [], []
        for i, part in enumerate(Block.all_of(rows, bundles)):
            margin = part.margin.copy()
            for tree, route in zip(trees, routers):
                margin[tree.model * classes + tree.cls] += tree.shape.leaf[route(part.codes)]
            margins.append(margin.tobytes())
            if below:
                drawn.append(part.draw(below, rnd))
            if "past" in rows.schema.names:
                now = margin[0, part.fold == trees[0].held_out].tobytes()
                before = rows.column("past")[i].as_py()
                past.append(before + now if len(before) < remember * len(now) else now)
        new = {"margin": margins, "past": past, "drawn": drawn}
        columns = [pa.array(new[c], pa.binary()) if c in new else rows.column(c) for c in rows.schema.names]
        yield pa.RecordBatch.from_arrays(columns, rows.schema.names)


def scored_rows(batches: Iterator[pa.RecordBatch], bundles: Bundles, held_out: int | None) -> Iterator[pa.RecordBatch]:
    """Unpack blocks to rows: label, fold, number of equal rows and margins, or for ``held_out`` rows alone their past margins."""
    for rows in batches:
        for i, part in enumerate(Block.all_of(rows, bundles)):
            used = np.full(len(part.y), True) if held_out is None else part.fold == held_out
            n, values = int(used.sum()), part.margin
            if n == 0:
                continue
            if held_out is not None:
                values = np.frombuffer(rows.column("past")[i].as_buffer(), "<f8").reshape(-1, n)
            equal = np.ones(n) if part.n is None else part.n[used]
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.y[used]), pa.array(part.fold[used].astype(np.int32)), pa.array(equal.astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(values.T.ravel()))],
                ["y", "fold", "n", "margin"],
            )
